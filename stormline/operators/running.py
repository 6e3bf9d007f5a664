"""Running aggregates in record order, cut into time buckets.

A running count, sum or extreme per key over the key's whole history is a
window ordered by time. Partitioned by key alone, a hot key would put all of
its history into one task. Here the window runs within (key, bucket), and the
totals of all earlier buckets of the key are added from a small table of
per-bucket totals (one row per key and bucket), whose own running window is
short: a key has at most one row per bucket of its history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from stormline.functions.timecols import HOUR, bucket_of


_COMBINE = {
    "count": lambda a, b: a + F.coalesce(b, F.lit(0)),
    "sum": lambda a, b: F.when(b.isNull(), a).when(a.isNull(), b).otherwise(a + b),
    "max": lambda a, b: F.greatest(a, b),
    "min": lambda a, b: F.least(a, b),
}

_AGG = {
    "count": F.count,
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
}

_PREFIX = {
    "count": F.sum,
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
}


@dataclass(frozen=True)
class Measure:
    """A running aggregate: ``kind`` in count, sum, max, min over ``column``."""
    name: str
    kind: str
    column: str


def running(frame: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str],
            measures: Sequence[Measure], emit: Column | None = None,
            bucket: Column | str | None = None, width: timedelta = HOUR,
            include_current: bool = True, history: DataFrame | None = None) -> DataFrame:
    """Add running ``measures`` per ``keys`` over rows up to and including each row.

    With ``include_current=False`` each row sees only the rows before it.

    Rows are ordered by ``order``, whose first column must be ``ts`` (or any
    column that never decreases with ``bucket``). ``bucket`` defaults to the
    epoch-aligned bucket of ``width`` holding ``ts``. Only rows where ``emit``
    holds are returned; all rows contribute. A null measure column adds
    nothing, so marker rows (such as alerts among readings) carry nulls.
    ``bucket`` may name an existing column (see ``distinct_by_bucket``), so a
    partitioning already made on (keys, bucket) is reused.

    When few buckets hold rows to emit, ``frame`` may hold the rows of these buckets only. The
    rows of all buckets are then given as ``history``, with the same bucket column; they are
    summed up per bucket and never put in order.
    """
    existing = bucket if isinstance(bucket, str) else None
    if existing:
        staged = frame.withColumnRenamed(existing, "_bucket") if existing != "_bucket" else frame
    else:
        staged = frame.withColumn("_bucket", bucket if bucket is not None else bucket_of(ts, width))
    part = [*keys, "_bucket"]
    inner = Window.partitionBy(*part).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow if include_current else -1)
    whole = Window.partitionBy(*part)
    within = staged.select(
        "*", *[_AGG[m.kind](m.column).over(inner).alias(f"_in_{m.name}") for m in measures])
    if existing:
        # The rows lie together by bucket already: totals need neither a shuffle nor the windows.
        totals = (staged if history is None else history).groupBy(*part).agg(
            *[_AGG[m.kind](m.column).alias(f"_bt_{m.name}") for m in measures])
    else:
        # Bucket totals come from the same partitioned pass as the running values,
        # so the inputs are read and shuffled once.
        within = within.select(
            "*", *[_AGG[m.kind](m.column).over(whole).alias(f"_all_{m.name}") for m in measures])
        totals = within.groupBy(*part).agg(
            *[F.max(f"_all_{m.name}").alias(f"_bt_{m.name}") for m in measures])
    earlier = Window.partitionBy(*keys).orderBy("_bucket")
    if history is None:
        earlier = earlier.rowsBetween(Window.unboundedPreceding, -1)
    else:
        # The emitted rows ask for the totals before their buckets, which need not have rows in the history.
        asked = (staged if emit is None else staged.where(emit)).select(*part, F.lit(True).alias("_asked")).distinct()
        totals = totals.unionByName(asked, allowMissingColumns=True)
        earlier = earlier.rangeBetween(Window.unboundedPreceding, -1)
    prefix = totals.select(
        *[c for c in totals.columns if c in (*part, "_asked")],
        *[_PREFIX[m.kind](f"_bt_{m.name}").over(earlier).alias(f"_pre_{m.name}") for m in measures])
    if history is not None:
        prefix = prefix.where("_asked").drop("_asked")
    rows = within if emit is None else within.where(emit)
    joined = rows.join(prefix, part, "left")
    return joined.select(
        *[c for c in frame.columns if c != existing],
        *[_COMBINE[m.kind](F.col(f"_in_{m.name}"), F.col(f"_pre_{m.name}")).alias(m.name)
          for m in measures])


def previous_row(frame: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str],
                 values: Sequence[str], width: timedelta = HOUR,
                 bucket: str | None = None) -> DataFrame:
    """Add ``_prev``: the ``values`` (and ``order``) of the row before each row, per ``keys``.

    The latest earlier row is the maximum of the packed (order, values) over
    the rows before; ``order`` must start with ``ts``. Null for a key's first row.
    """
    packed = F.struct(*[F.col(c).alias(c) for c in order],
                      *[F.col(v).alias(v) for v in values if v not in order])
    staged = frame.withColumn("_packed", packed)
    out = running(staged, keys, ts, order, [Measure("_prev", "max", "_packed")], width=width,
                  bucket=bucket, include_current=False)
    return out.drop("_packed")


def distinct_by_bucket(frame: DataFrame, keys: Sequence[str], ts: str,
                       width: timedelta = HOUR) -> DataFrame:
    """One row per distinct row, shuffled once on (keys, time bucket).

    Copies of a record share its key and bucket, so the de-duplication needs
    no shuffle of its own, and a following ``running(..., bucket="_bucket")``
    reuses the same partitioning. Rows that have a ``_bucket`` lie together by it already.
    """
    if "_bucket" in frame.columns:
        return frame.distinct()
    return frame.withColumn("_bucket", bucket_of(ts, width)) \
        .repartition(*keys, "_bucket").distinct()
