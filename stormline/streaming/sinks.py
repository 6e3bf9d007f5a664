"""Micro-batch sinks that survive replays, and readers of their latest rows.

``batch_folders`` writes each micro-batch's rows to ``<path>/batch_id=<id>``
with overwrite, so a batch replayed after a failure replaces its own output
and nothing is published twice. Readers take, per key, the row of the
greatest batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from stormline.operators.aggregates import latest_by


def write_batch(frame: DataFrame, path: str, batch_id: int,
                partition_by: Sequence[str] = ()) -> None:
    writer = frame.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def batch_folders(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing each batch's rows under its batch id."""
    def publish(frame: DataFrame, batch_id: int) -> None:
        write_batch(frame, path, batch_id)
    return publish


def read_batches(spark: SparkSession, path: str, schema: T.StructType,
                 up_to: int | None = None) -> DataFrame:
    """All published rows with their ``batch_id``; empty when nothing was published."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        rows = spark.read.schema(full).parquet(path)
    except Exception as err:  # the folder does not exist before the first batch
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], full)
    return rows if up_to is None else rows.where(F.col("batch_id") <= F.lit(up_to))


def read_latest(spark: SparkSession, path: str, schema: T.StructType,
                keys: Sequence[str]) -> DataFrame:
    """Per key, the row published by the latest batch."""
    rows = read_batches(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    return latest_by(rows, list(keys), values, order=("batch_id",)).select(*schema.fieldNames())


def run_until_caught_up(frame_writer, checkpoint: str) -> StreamingQuery:
    """Start a query that processes everything available now, in batches, and wait for it."""
    query = frame_writer.option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    return query
