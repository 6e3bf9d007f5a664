"""Record-level jobs: landing, audit, delivery checks and consumer positions.

These read the raw envelopes of both topics. A record is named by (topic,
partition, offset); replayed copies of a row are kept once, while records
sent again under a new offset are records of their own.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from stormline.functions.arithmetic import celsius_to_fahrenheit
from stormline.functions.payload import encode_json
from stormline.functions.text import audit_line
from stormline.operators import decode
from stormline.operators.running import Measure, running
from stormline.sources.records import ALERTS_TOPIC, READINGS_TOPIC
from stormline.sources.sinks import append_text_log, write_partitioned, write_topic_folders

RECORD_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp")

# Offsets per bucket when scanning a topic partition in offset order.
OFFSET_BUCKET = 1 << 16


def both_topics(reading_records: DataFrame, alert_records: DataFrame) -> DataFrame:
    return reading_records.select(*RECORD_COLUMNS).unionByName(
        alert_records.select(*RECORD_COLUMNS))


def utc_day(ts: str):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def land_records(reading_records: DataFrame, alert_records: DataFrame, path: str,
                 rows_per_task: int = 250_000) -> DataFrame:
    """Store both topics, one row per record, partitioned by topic and UTC day.

    The records are cut into even ranges of topic, day and offset, so a task holds about
    ``rows_per_task`` rows however busy a day is, and writes few files. Copies of a record
    share its range, so the same shuffle serves to remove them. Rewriting the same input
    replaces the same partitions with the same rows. Returns the stored table.
    """
    rows = both_topics(reading_records, alert_records)
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / rows_per_task))
    unique = rows.withColumn("day", utc_day("timestamp")) \
        .repartitionByRange(tasks, "topic", "day", "partition", "offset").distinct()
    write_partitioned(unique, path, ["topic", "day"])
    return spark.read.parquet(path).select(*RECORD_COLUMNS, "day")


def audit_lines(reading_records: DataFrame, alert_records: DataFrame,
                readings_topic: str = READINGS_TOPIC) -> DataFrame:
    """One ``[stream] key: K value: V`` line per record, decodable or not."""
    stream = F.when(F.col("topic") == F.lit(readings_topic), F.lit("readings")) \
        .otherwise(F.lit("alerts"))
    rows = both_topics(reading_records, alert_records).distinct()
    return rows.select("topic", "partition", "offset",
                       audit_line(stream, F.col("key"), F.col("value")).alias("line"))


def audit_input_log(reading_records: DataFrame, alert_records: DataFrame, path: str) -> DataFrame:
    """Append the audit lines to a text log by topic; the inputs are left as they are.

    The lines are made once and stored with their records' ids, which the text does not hold.
    """
    lines = audit_lines(reading_records, alert_records)
    lines.write.parquet(f"{path}_lines")
    stored = lines.sparkSession.read.schema(lines.schema).parquet(f"{path}_lines")
    append_text_log(stored, path, partition_by=["topic"])
    return stored


def sent_again(rows: DataFrame) -> DataFrame:
    """Records equal in key, value and timestamp to an earlier one of their topic, with ``original``, the first."""
    # Copies of a row fall in the same window group and do not change its
    # earliest record, so only the (small) result needs de-duplication.
    same = Window.partitionBy("topic", "key", "value", "timestamp")
    first = F.min(F.struct("partition", "offset")).over(same)
    return rows.select("topic", "partition", "offset", "timestamp", first.alias("original")) \
        .where(F.struct("partition", "offset") != F.col("original")).distinct()


def resent_records(reading_records: DataFrame, alert_records: DataFrame) -> DataFrame:
    """Records equal in key, value and timestamp to an earlier record of their topic."""
    return sent_again(both_topics(reading_records, alert_records)).select(
        "topic", "partition", "offset", F.col("original.partition").alias("original_partition"),
        F.col("original.offset").alias("original_offset"))


def replayed_rows_per_partition(reading_records: DataFrame,
                                alert_records: DataFrame) -> DataFrame:
    """Per topic partition: stored rows, distinct records, and extra copies from file replays.

    Copies are rows repeating a record's (topic, partition, offset); counting
    them per record first keeps the shuffle on record ids, which never skew.
    Few rows are copies, so they are shuffled before they are counted: a scanned split
    holds far more record ids than a shuffled task.
    """
    record = ["topic", "partition", "offset"]
    per_record = both_topics(reading_records, alert_records).select(*record).repartition(*record) \
        .groupBy(*record).agg(F.count(F.lit(1)).alias("_rows"))
    return per_record.groupBy("topic", "partition").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_records"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("n_copies"))


def late_records_per_partition(reading_records: DataFrame, alert_records: DataFrame,
                               offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic partition: records, records older than one before them, greatest shortfall.

    A running maximum of timestamps in offset order, cut into offset buckets
    so a large partition is scanned by many tasks.
    """
    # Copies share their offset bucket, so one shuffle on (topic, partition,
    # bucket) serves both the de-duplication and the running maximum.
    rows = both_topics(reading_records, alert_records) \
        .select("topic", "partition", "offset", "timestamp") \
        .withColumn("_bucket", F.floor(F.col("offset") / F.lit(offset_bucket))) \
        .repartition("topic", "partition", "_bucket").distinct()
    marked = running(rows, ["topic", "partition"], "timestamp", ["offset"],
                     [Measure("_seen", "max", "timestamp")], bucket="_bucket")
    lateness = F.floor((F.unix_micros("_seen") - F.unix_micros("timestamp")) / F.lit(1000)) \
        .cast("long")
    return marked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("timestamp") < F.col("_seen"), F.lit(1))).alias("n_late"),
        F.coalesce(F.max(F.when(F.col("timestamp") < F.col("_seen"), lateness)),
                   F.lit(0).cast("long")).alias("max_lateness_ms"))


def key_payload_mismatch(reading_records: DataFrame, alert_records: DataFrame) -> DataFrame:
    """Decoded records whose key is null or differs from the payload's station."""
    decoded = decode.classify_readings(reading_records).unionByName(
        decode.classify_alerts(alert_records), allowMissingColumns=True)
    rows = decoded.where(F.col("reason").isNull()) \
        .select("topic", "partition", "offset", "key", "payload_station").distinct()
    return rows.where(F.col("key").isNull() | F.col("payload_station").isNull()
                      | (F.col("key") != F.col("payload_station")))


def consumer_positions(consumer_offsets: DataFrame) -> DataFrame:
    """Each group's position per topic partition: its newest commit."""
    newest = F.max(F.struct("committed_at", "committed_offset")).alias("_pos")
    return consumer_offsets.groupBy("group_id", "topic", "partition").agg(newest).select(
        "group_id", "topic", "partition", F.col("_pos.committed_offset").alias("committed_offset"),
        F.col("_pos.committed_at").alias("committed_at"))


def consumer_lag(consumer_offsets: DataFrame, reading_records: DataFrame,
                 alert_records: DataFrame) -> DataFrame:
    """Committed position, log end and lag per consumer group and topic partition."""
    ends = both_topics(reading_records, alert_records).groupBy("topic", "partition") \
        .agg((F.max("offset") + 1).alias("end_offset"))
    return consumer_positions(consumer_offsets).join(ends, ["topic", "partition"], "left").select(
        "group_id", "topic", "partition", "committed_offset", "committed_at", "end_offset",
        (F.col("end_offset") - F.col("committed_offset")).alias("lag"))


def records_after_commit(consumer_offsets: DataFrame, reading_records: DataFrame,
                         alert_records: DataFrame, group: str = "wx-stream-app-3") -> DataFrame:
    """Records at or after the group's committed position; all records where it never committed."""
    positions = consumer_positions(consumer_offsets.where(F.col("group_id") == F.lit(group))) \
        .select("topic", "partition", F.col("committed_offset").alias("_from"))
    rows = both_topics(reading_records, alert_records)
    return rows.join(positions, ["topic", "partition"], "left") \
        .where(F.col("_from").isNull() | (F.col("offset") >= F.col("_from"))) \
        .select(*RECORD_COLUMNS).distinct()


def consumer_delay(consumer_offsets: DataFrame, reading_records: DataFrame, alert_records: DataFrame,
                   offset_bucket: int = 256) -> DataFrame:
    """How long records waited until each consumer group committed past them, per topic partition.

    A commit beyond all earlier ones processes the offsets between; later resets change nothing.
    Records meet those offset ranges by small buckets of offsets, and one row per task and group
    leaves the join.
    """
    part = ["topic", "partition"]
    rows = both_topics(reading_records, alert_records).select(*part, "offset", "timestamp") \
        .withColumn("_bucket", F.floor(F.col("offset") / F.lit(offset_bucket))) \
        .repartition(*part, "_bucket").distinct()
    logs = rows.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_low"),
                                   F.max("offset").alias("_high"))
    commits = consumer_offsets.select("group_id", *part, "committed_at", "committed_offset").distinct()
    steps = running(commits, ["group_id", *part], "committed_at", ["committed_at", "committed_offset"],
                    [Measure("_seen", "max", "committed_offset")], width=timedelta(days=1),
                    include_current=False).join(logs, part) \
        .select("group_id", *part, "committed_at", F.greatest("_seen", "_low").alias("_from"),
                F.least("committed_offset", F.col("_high") + 1).alias("_to")) \
        .where(F.col("_from") < F.col("_to"))
    steps = steps.withColumn("_bucket", F.explode(F.sequence(
        F.floor(F.col("_from") / F.lit(offset_bucket)), F.floor((F.col("_to") - 1) / F.lit(offset_bucket)))))
    delay = (F.unix_micros("committed_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    processed = rows.join(steps, [*part, "_bucket"]) \
        .where((F.col("offset") >= F.col("_from")) & (F.col("offset") < F.col("_to"))) \
        .groupBy("group_id", *part).agg(F.count(F.lit(1)).alias("_done"), F.avg(delay).alias("avg_delay_s"),
                                        F.max(delay).alias("max_delay_s"))
    done = F.coalesce("_done", F.lit(0).cast("long"))
    return commits.select("group_id", *part).distinct().join(processed, ["group_id", *part], "left") \
        .join(logs, part, "left").select(
            "group_id", *part, done.alias("n_processed"),
            (F.coalesce("_n", F.lit(0).cast("long")) - done).alias("n_pending"), "avg_delay_s", "max_delay_s")


def station_event_records(events: DataFrame, readings_topic: str = READINGS_TOPIC,
                          alerts_topic: str = ALERTS_TOPIC) -> DataFrame:
    """Producer events, each event once, as keyed JSON records routed to their topics."""
    return route_station_events(events.distinct(), readings_topic, alerts_topic)


def route_station_events(events: DataFrame, readings_topic: str = READINGS_TOPIC,
                         alerts_topic: str = ALERTS_TOPIC) -> DataFrame:
    """Producer events as keyed JSON records routed to their topics.

    Readings carry location, weatherStation and the temperature in °F;
    alerts carry location, type and weatherStation. A null location is left
    out of the object. Other kinds, and readings or alerts missing their
    measurement, are not published.
    """
    is_reading = (F.col("kind") == F.lit("reading")) & F.col("celsius").isNotNull()
    is_alert = (F.col("kind") == F.lit("alert")) & F.col("alert_type").isNotNull()
    reading_value = encode_json(F.col("location"), F.col("station").alias("weatherStation"),
                                celsius_to_fahrenheit(F.col("celsius")).alias("temperature"))
    alert_value = encode_json(F.col("location"), F.col("alert_type").alias("type"),
                              F.col("station").alias("weatherStation"))
    return events.where(is_reading | is_alert).select(
        "event_id",
        F.when(is_reading, F.lit(readings_topic)).otherwise(F.lit(alerts_topic)).alias("topic"),
        F.col("station").alias("key"),
        F.when(is_reading, reading_value).otherwise(alert_value).alias("value"),
        F.col("created_at").alias("timestamp"))


def publish_station_events(events: DataFrame, path: str, readings_topic: str = READINGS_TOPIC,
                           alerts_topic: str = ALERTS_TOPIC) -> DataFrame:
    """Write the routed records to one folder per topic and return what was stored."""
    records = station_event_records(events, readings_topic, alerts_topic)
    write_topic_folders(records, path)
    return events.sparkSession.read.parquet(path) \
        .select("event_id", "topic", "key", "value", "timestamp")


def approx_distinct_stations_per_location(readings: DataFrame,
                                          relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stations per location, merged from per-task sketches."""
    return readings.where(F.col("station").isNotNull()).groupBy("location").agg(
        F.approx_count_distinct("station", relative_error).alias("stations_estimate"))


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50, p90 and p99 per station from mergeable quantile sketches (rank error 1/accuracy)."""
    rows = readings.where(F.col("station").isNotNull()) \
        .select("station", "temperature", "partition", "offset").distinct()
    q = F.percentile_approx("temperature", [0.5, 0.9, 0.99], accuracy).alias("_q")
    return rows.groupBy("station").agg(q).select(
        "station", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))
