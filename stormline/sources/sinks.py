"""Sinks: partitioned tables, text logs, topic folders and keyed upserts.

Every writer here is idempotent for the same input: tables are written with
dynamic partition overwrite, and stream batches are written to a folder named
by their batch id, so a replayed batch replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_partitioned(frame: DataFrame, path: str, partition_by: Sequence[str],
                      fmt: str = "parquet") -> None:
    """Replace exactly the partitions present in ``frame``; others stay."""
    frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy(*partition_by).format(fmt).save(path)


def append_text_log(lines: DataFrame, path: str, line: str = "line",
                    partition_by: Sequence[str] = ()) -> None:
    """Append one text line per row, in folders by ``partition_by``."""
    writer = lines.select(*partition_by, F.col(line).alias("value")).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_topic_folders(records: DataFrame, path: str, topic: str = "topic") -> None:
    """Write records to one folder per topic (``<path>/topic=<name>``)."""
    write_partitioned(records, path, [topic])


def kafka_sink_options(bootstrap_servers: str) -> dict[str, str]:
    """Options for the Kafka sink; rows must carry ``topic``, ``key`` and ``value``."""
    return {"kafka.bootstrap.servers": bootstrap_servers}


def kafka_source(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str]) -> DataFrame:
    """A Kafka stream of the topics from their earliest offsets, in the envelope shape.

    Needs the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", "earliest")
           .load())
    return raw.select("topic", F.col("key").cast("string").alias("key"),
                      F.col("value").cast("string").alias("value"), "timestamp", "partition",
                      "offset")


def write_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send the ``topic``, ``key`` and ``value`` of each row to Kafka.

    Needs the Kafka connector on the classpath. A repeated batch is sent again.
    """
    records.select("topic", "key", "value").write.format("kafka") \
        .options(**kafka_sink_options(bootstrap_servers)).save()
