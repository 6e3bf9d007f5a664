"""Joins over a symmetric time band: pairs, existence and as-of running totals.

Records of one key (a station or a location) spread over a long history, and
one key can hold a large share of all rows. Every operator here therefore
adds an epoch-aligned time bucket to the key, so the work of a hot key is cut
into many independent tasks:

* ``band_pairs``: equi-join on (key, bucket) with a residual range test. The
  smaller side is copied to each bucket its band touches; the other side keeps
  its single bucket, so every pair is produced exactly once.
* ``band_exists``: whether a row has any partner within the band, found from
  the nearest partners before and after its (key, bucket), of which there is one
  small row each. No pairs are formed, so its cost is linear in the rows.
* ``band_stats``: count, sum, minimum and maximum of values within the band
  around each probe. With buckets as wide as the band, the band around t is
  the tail of the previous bucket, the whole current bucket and the head of
  the next one; running aggregates within (key, bucket), taken ascending at
  t + band and descending at t - band, give the head and the tail, and
  per-bucket totals give the middle. Linear in the rows, no pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from stormline.functions.timecols import bucket_of, micros

BAND = timedelta(minutes=60)


def _bucket_copies(frame: DataFrame, ts: str, band: timedelta, width: timedelta,
                   name: str = "_bucket") -> DataFrame:
    """One copy of each row per bucket that its band [ts - band, ts + band] touches."""
    lo = bucket_of(F.col(ts) - F.expr(f"INTERVAL {micros(band)} MICROSECONDS"), width)
    hi = bucket_of(F.col(ts) + F.expr(f"INTERVAL {micros(band)} MICROSECONDS"), width)
    return frame.withColumn(name, F.explode(F.sequence(lo, hi)))


def within_band(left_ts, right_ts, band: timedelta):
    """|left_ts - right_ts| <= band, both bounds inclusive."""
    delta = F.expr(f"INTERVAL {micros(band)} MICROSECONDS")
    return (left_ts >= right_ts - delta) & (left_ts <= right_ts + delta)


def band_pairs(big: DataFrame, small: DataFrame, keys: Sequence[str], big_ts: str,
               small_ts: str, band: timedelta = BAND, width: timedelta | None = None,
               dedupe: bool = False) -> DataFrame:
    """Inner join of rows with equal non-null ``keys`` and times within ``band``.

    ``big`` and ``small`` must not share column names other than ``keys``.
    ``small`` is the side copied to up to three buckets (with the default
    bucket width equal to the band), ``big`` is partitioned by its own bucket.
    With ``dedupe``, repeated rows of either side are dropped inside the
    (key, bucket) shuffle the join needs anyway (copies share key and bucket).
    """
    width = width or band
    left = big.withColumn("_bucket", bucket_of(big_ts, width))
    right = _bucket_copies(small, small_ts, band, width)
    if dedupe:
        left = left.repartition(*keys, "_bucket").distinct()
        right = right.repartition(*keys, "_bucket").distinct()
    cond = [left[k] == right[k] for k in keys] + [left["_bucket"] == right["_bucket"]]
    joined = left.join(
        right, _and(cond + [within_band(left[big_ts], right[small_ts], band)]), "inner")
    return joined.select(*[left[k] for k in keys],
                         *[left[c] for c in big.columns if c not in keys],
                         *[right[c] for c in small.columns if c not in keys])


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def band_exists(rows: DataFrame, partners: DataFrame, keys: Sequence[str], ts: str = "ts",
                partner_ts: str = "ts", band: timedelta = BAND,
                width: timedelta | None = None, dedupe: bool = False) -> DataFrame:
    """The ``rows`` that have at least one partner with equal ``keys`` within ``band``.

    Buckets are no wider than the band, so a partner in a row's own bucket is always near. Of
    the partners in earlier buckets only the last can be, of those in later ones only the
    first: one small row per key and bucket decides for all its rows. Returns ``rows``
    unchanged in shape, each at most once per stored row; with ``dedupe``, repeated rows are
    dropped from the result.

    ``rows`` that lie together by keys and bucket already have that bucket, as wide as here, in
    a column ``_bucket``. They stay where they are.
    """
    width = min(width or band, band)
    # Keys and time go through the shuffle once; the result takes them from there.
    shared = {ts: "_t", **{k: f"_k{i}" for i, k in enumerate(keys)}}
    together = "_bucket" in rows.columns
    if together:
        shared["_bucket"] = "_bucket"
    part = [*[f"_k{i}" for i in range(len(keys))], "_bucket"]
    r = rows.select(*[F.col(c).alias(f"_r_{c}") for c in rows.columns if c not in shared],
                    *[F.col(c).alias(a) for c, a in shared.items()])
    if not together:
        r = r.withColumn("_bucket", bucket_of("_t", width))
    p = _bucket_copies(
        partners.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
                        F.col(partner_ts).alias("_pt"), bucket_of(partner_ts, width).alias("_own")),
        "_pt", band, width)
    nearest = p.groupBy(*part).agg(
        F.max(F.when(F.col("_own") < F.col("_bucket"), F.col("_pt"))).alias("_prev"),
        F.max(F.col("_own") == F.col("_bucket")).alias("_beside"),
        F.min(F.when(F.col("_own") > F.col("_bucket"), F.col("_pt"))).alias("_next"))
    if together:
        nearest = nearest.hint("shuffle_hash")  # spares sorting the rows; they need no other shuffle
    delta = F.expr(f"INTERVAL {micros(band)} MICROSECONDS")
    near = r.join(nearest, part).where(
        F.col("_beside") | (F.col("_prev") >= F.col("_t") - delta) | (F.col("_next") <= F.col("_t") + delta)) \
        .select(*r.columns)
    if dedupe:
        near = near.distinct()
    return near.select(*[F.col(shared.get(c, f"_r_{c}")).alias(c) for c in rows.columns])


def band_stats(values: DataFrame, probes: DataFrame, keys: Sequence[str], value: str,
               ts: str = "ts", probe_ts: str = "ts", band: timedelta = BAND,
               value_id: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Each probe row with n, sum, min and max of ``value`` over rows of equal ``keys``
    whose ``ts`` lies within ``band`` of the probe's time, both bounds inclusive.

    Returns the probe's columns plus ``_n``, ``_sum``, ``_min`` and ``_max``
    (n = 0 and null statistics when no row is in the band). Every probe is
    stacked three times with the values, into the bucket of its band's head,
    its own bucket and the bucket of its band's tail; one shuffle on (key,
    bucket) serves all three and also drops repeated rows (values are told
    apart by ``value_id``), and one aggregate per probe combines them.
    """
    k = [f"_k{i}" for i in range(len(keys))]
    carried = [c for c in probes.columns]
    delta = F.expr(f"INTERVAL {micros(band)} MICROSECONDS")
    v = values.select(*[F.col(c).alias(a) for c, a in zip(keys, k)], F.col(ts).alias("_t"),
                      F.col(value).cast("double").alias("_v"),
                      F.struct(*[F.col(c) for c in value_id]).alias("_vid")) \
        .where(_and([F.col(a).isNotNull() for a in k]))
    probe = F.struct(*[F.col(c) for c in carried]).alias("_probe")
    base = probes.select(*[F.col(c).alias(a) for c, a in zip(keys, k)], F.col(probe_ts).alias("_pt"),
                         probe)
    edges = base.select(*k, "_probe", F.explode(F.array(
        F.struct(F.lit("head").alias("edge"), (F.col("_pt") + delta).alias("t")),
        F.struct(F.lit("mid").alias("edge"), F.col("_pt").alias("t")),
        F.struct(F.lit("tail").alias("edge"), (F.col("_pt") - delta).alias("t")))).alias("_e"))
    edges = edges.select(*k, "_probe", F.col("_e.edge").alias("_edge"), F.col("_e.t").alias("_t"),
                         F.lit(None).cast("double").alias("_v"),
                         F.lit(None).cast(v.schema["_vid"].dataType).alias("_vid"))
    stacked = v.select(*k, F.lit(None).cast(base.schema["_probe"].dataType).alias("_probe"),
                       F.lit(None).cast("string").alias("_edge"), "_t", "_v", "_vid") \
        .unionByName(edges).withColumn("_bucket", bucket_of("_t", band))
    part = [*k, "_bucket"]
    stacked = stacked.repartition(*part).distinct()
    # Values sort before probes at an equal time, so both bounds are inclusive.
    side = F.when(F.col("_edge").isNull(), F.lit(0)).otherwise(F.lit(1))
    up = Window.partitionBy(*part).orderBy(F.col("_t").asc(), side.asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*part).orderBy(F.col("_t").desc(), side.asc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*part)

    def pick(agg):
        return F.when(F.col("_edge") == "head", agg("_v").over(up)) \
            .when(F.col("_edge") == "tail", agg("_v").over(down)) \
            .otherwise(agg("_v").over(whole))

    run = stacked.select("_probe", "_edge", pick(F.count).alias("_en"), pick(F.sum).alias("_es"),
                         pick(F.min).alias("_emin"), pick(F.max).alias("_emax")) \
        .where(F.col("_edge").isNotNull())
    per_probe = run.groupBy("_probe").agg(
        F.sum("_en").alias("_n"), F.sum("_es").alias("_sum"),
        F.min("_emin").alias("_min"), F.max("_emax").alias("_max"))
    return per_probe.select(*[F.col(f"_probe.{c}").alias(c) for c in carried],
                            "_n", F.when(F.col("_n") > 0, F.col("_sum")).alias("_sum"),
                            "_min", "_max")
