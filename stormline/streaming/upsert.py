"""Keyed tables merged batch by batch, rewriting only what a batch touches.

A table is cut into buckets by a hash of its keys. Merging a batch reads the buckets that
its keys fall into and writes these anew; the other buckets stay as they are. Each bucket
has two slots: the merge reads the newer one and replaces the older one, so a table never
takes more than twice its size. A batch that is replayed, even after it was cut short, finds
what was there before it in the slot it did not write, and comes to the same rows again.
Readers take each bucket's newest slot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from stormline.sources.sinks import write_partitioned

BUCKETS = 16


def _slots(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField("version", T.LongType()),
                         T.StructField("bucket", T.IntegerType()), T.StructField("slot", T.IntegerType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:  # nothing has been merged yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)


def _newest(rows: DataFrame, before: int | None) -> dict[int, int]:
    """The slot of each bucket that was written last (by a batch older than ``before`` when given)."""
    if before is not None:
        rows = rows.where(F.col("version") < F.lit(before))
    written = rows.groupBy("bucket", "slot").agg(F.max("version").alias("version")).collect()
    return {r["bucket"]: r["slot"] for r in sorted(written, key=lambda r: r["version"])}


def _in_slot(slots: dict[int, int], slot: int) -> Column:
    return F.col("bucket").isin([bucket for bucket, newest in slots.items() if newest == slot])


def _only_newest(rows: DataFrame, slots: dict[int, int], schema: T.StructType) -> DataFrame:
    # Both columns are folders, so other slots are not read.
    held = (F.col("slot") == 0) & _in_slot(slots, 0) | (F.col("slot") == 1) & _in_slot(slots, 1)
    return rows.where(held).select(*schema.fieldNames())


def read_version(spark: SparkSession, path: str, schema: T.StructType,
                 before: int | None = None) -> DataFrame:
    """The table as last merged, or as it was before batch ``before``, the last one; empty before the first."""
    rows = _slots(spark, path, schema)
    return _only_newest(rows, _newest(rows, before), schema)


def merge_batch(spark: SparkSession, path: str, updates: DataFrame, batch_id: int,
                keys: Sequence[str],
                combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
                buckets: int = BUCKETS) -> None:
    """Merge ``updates`` into the table by ``keys``; only the last batch may be merged again.

    By default an update replaces the stored row with its key and new keys are
    inserted; ``combine(previous, updates)`` can merge values instead. ``buckets`` must stay
    the same for the life of a table; more of them make small batches cheaper.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    updates = updates.persist()
    try:
        touched = [r["bucket"] for r in updates.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        rows = _slots(spark, path, updates.schema).where(F.col("bucket").isin(touched))
        slots = _newest(rows, batch_id)
        previous = _only_newest(rows, slots, updates.schema)
        merged = combine(previous, updates) if combine else _replace(previous, updates, keys)
        placed = merged.withColumn("version", F.lit(batch_id).cast("long")).withColumn("bucket", bucket) \
            .withColumn("slot", F.when(_in_slot(slots, 0), 1).otherwise(0))
        write_partitioned(placed.repartition("bucket"), path, ["bucket", "slot"])
    finally:
        updates.unpersist()


def _replace(previous: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    p = previous.alias("p")
    u = updates.select(*keys).distinct().alias("u")
    cond = None
    for k in keys:
        c = F.col(f"p.{k}").eqNullSafe(F.col(f"u.{k}"))
        cond = c if cond is None else cond & c
    return p.join(u, cond, "left_anti").select(*previous.columns).unionByName(updates)
