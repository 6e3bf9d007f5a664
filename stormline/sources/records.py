"""Message-log records in Kafka's row shape, read from stored tables or streams.

A record is named by (topic, partition, offset). A replayed file can repeat a
record's row exactly; ``distinct_records`` keeps one row per record. Because
the copies are equal in every column, de-duplicating on a narrow projection
that keeps (partition, offset) is exact and shuffles only the columns a job
needs.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from stormline.session import bound_shuffled_tasks

# Default topic names of the two record streams.
READINGS_TOPIC = "wx.station-readings"
ALERTS_TOPIC = "wx.station-alerts"

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

STATION_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("station", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("celsius", T.IntegerType()),
    T.StructField("alert_type", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

CONSUMER_OFFSETS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """The stored table's path for a stream.

    It is a pattern that only the table matches: a file stream takes a plain path for a
    folder, but a pattern for single files too, in any store.
    """
    return table_path(tables_dir, f"[{name[0]}]{name[1:]}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Stored envelope records, with the envelope schema declared, not inferred.

    Decoding JSON is the costliest step of most jobs. When the stored table is
    so small that its scan yields fewer tasks than ``min_partitions`` (by
    default the session's parallelism), for example one file with one
    row group, the rows are spread round-robin first so every core decodes. A
    larger table scans into a split for every core and is left as it is: spreading it
    would send all its payloads through a shuffle.
    """
    records = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    splits = records.rdd.getNumPartitions()
    bound_shuffled_tasks(spark, splits)
    if splits < (min_partitions or cores):
        records = records.repartition(min_partitions or 2 * cores)
    return records


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope records arriving as Parquet files in ``path``, as a stream."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def arrival_disorder(spark: SparkSession, path: str, ts: str = "timestamp") -> timedelta:
    """The most by which a stored record can trail the newest one when its file is streamed.

    File streams take files by modification time. Each record is held against the
    newest timestamp of its own and all earlier files, so a watermark with this delay
    drops none of them, however the files are grouped into batches. Only one row per
    modification time is put in order.
    """
    files = spark.read.schema(T.StructType([T.StructField(ts, T.TimestampType())])).parquet(path) \
        .groupBy(F.col("_metadata.file_modification_time").alias("written")) \
        .agg(F.unix_micros(F.min(ts)).alias("oldest"),
             F.unix_micros(F.max(ts)).alias("newest"))
    trail = F.max("newest").over(Window.orderBy("written")) - F.col("oldest")
    widest = files.select(trail.alias("trail")).agg(F.max("trail")).first()[0]
    return timedelta(microseconds=widest or 0)


def distinct_records(frame: DataFrame, *columns: str) -> DataFrame:
    """One row per record: keep ``columns`` plus the record's (partition, offset), once."""
    keep = list(dict.fromkeys([*columns, "partition", "offset"]))
    return frame.select(*keep).distinct()
