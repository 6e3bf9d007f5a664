"""The continuous job: exact results under any disorder, with bounded work per batch.

Each micro-batch of new records (copies already dropped by the stream) is
decoded and staged under its batch id and the UTC day of its rows;
undecodable records go to the quarantine folder. Outputs are then brought up
to date without re-reading history:

* counts, extremes and truncated sums per station, location and alert type
  are typed state tables, merged with the batch's own aggregates;
* the coldest and latest readings near alerts change only through new rows,
  so the new readings are checked against staged alerts, and staged readings
  against new alerts, on the days the band around the new rows reaches, and
  the result is merged with the previous best;
* the hourly as-of averages of a station change only from the hour of its
  earliest new row on; they are recomputed from that hour with the staged
  rows of those days, and the station's earlier hours enter as totals kept
  per batch and hour.

Results follow record order (ts, partition, offset), not arrival. Everything a
batch writes is keyed by its batch id (or is a version named by it) and is
overwritten on a replay, and the stream's checkpoint records progress, so a
stop anywhere, even between writing output and recording progress, loses and
duplicates nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from stormline.functions.arithmetic import floor_to_long
from stormline.functions.text import audit_line
from stormline.functions.timecols import micros, window_start
from stormline.operators import decode
from stormline.operators.aggregates import coldest
from stormline.operators.bands import BAND
from stormline.plans import envelope, station
from stormline.sources.records import ALERTS_TOPIC, READINGS_TOPIC, distinct_records
from stormline.sources.sinks import kafka_source, write_to_kafka
from stormline.streaming.state import each_once
from stormline.streaming.sinks import read_batches, write_batch
from stormline.streaming.upsert import merge_batch, read_version

READING_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
ALERT_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("type", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("query", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("value", T.StringType())])
COLDEST_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("station", T.StringType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())])
_DAY = T.StructField("day", T.DateType())


@dataclass(frozen=True)
class JobFolders:
    """Where one continuous job keeps its stage, state and outputs."""
    root: str

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    @property
    def stage_readings(self) -> str:
        return f"{self.root}/stage/readings"

    @property
    def stage_alerts(self) -> str:
        return f"{self.root}/stage/alerts"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def audit_log(self) -> str:
        return f"{self.root}/audit_log"

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def result_log(self) -> str:
        return f"{self.root}/result_log"

    @property
    def results_table(self) -> str:
        return f"{self.root}/results_table"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"


def _utc_day(ts: str = "ts"):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _keys(frame: DataFrame, column: str) -> DataFrame:
    return frame.where(F.col(column).isNotNull()).select(column).distinct()


def _only(frame: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    return frame.join(keys, column, "left_semi")


def stage_batch(records: DataFrame, batch_id: int, folders: JobFolders,
                readings_topic: str, alerts_topic: str) -> tuple[DataFrame, DataFrame]:
    """Decode one batch, stage its readings and alerts by day, quarantine the rest.

    Returns the batch's new readings and alerts as staged.
    """
    reading_rows = decode.classify_readings(records.where(F.col("topic") == readings_topic))
    alert_rows = decode.classify_alerts(records.where(F.col("topic") == alerts_topic))
    write_batch(reading_rows.where(F.col("reason").isNull()).select(*decode.READING_COLUMNS)
                .withColumn("day", _utc_day()), folders.stage_readings, batch_id, ["day"])
    write_batch(alert_rows.where(F.col("reason").isNull()).select(*decode.ALERT_COLUMNS)
                .withColumn("day", _utc_day()), folders.stage_alerts, batch_id, ["day"])
    rejected = [f.where(F.col("reason").isNotNull()).select(*decode.QUARANTINE_COLUMNS)
                for f in (reading_rows, alert_rows)]
    write_batch(rejected[0].unionByName(rejected[1]), folders.quarantine, batch_id)
    spark = records.sparkSession
    new_r = staged(spark, folders.stage_readings, READING_SCHEMA, batch_id) \
        .where(F.col("batch_id") == batch_id).drop("batch_id", "day")
    new_a = staged(spark, folders.stage_alerts, ALERT_SCHEMA, batch_id) \
        .where(F.col("batch_id") == batch_id).drop("batch_id", "day")
    return new_r, new_a


def staged(spark: SparkSession, path: str, schema: T.StructType, batch_id: int,
           days: tuple | None = None) -> DataFrame:
    """Staged rows of batches up to ``batch_id``, optionally only of days in ``days`` (lo, hi)."""
    rows = read_batches(spark, path, T.StructType(list(schema.fields) + [_DAY]), up_to=batch_id)
    if days is not None:
        rows = rows.where(F.col("day").between(F.lit(days[0]), F.lit(days[1])))
    return rows


def _day_span(frames: list[DataFrame], band: timedelta):
    """The UTC days reached by the band around the rows of ``frames`` (None when empty)."""
    delta = F.expr(f"INTERVAL {micros(band)} MICROSECONDS")
    spans = [f.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")) for f in frames]
    span = spans[0]
    for other in spans[1:]:
        span = span.unionByName(other)
    row = span.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")) \
        .select(F.to_date(F.col("lo") - delta).alias("lo"), F.to_date(F.col("hi") + delta)
                .alias("hi")).first()
    if row["lo"] is None:
        return None
    # A day either side covers any difference between session and UTC dates.
    return (row["lo"] - dt.timedelta(days=1), row["hi"] + dt.timedelta(days=1))


# ---------------------------------------------------------------- typed state merges

def _add(a: str, b: str):
    return F.coalesce(F.col(f"p.{a}"), F.lit(0)) + F.coalesce(F.col(f"b.{b}"), F.lit(0))


def _merge_stats(key: str, sums: list[str], maxes: list[str], mins: list[str]):
    def combine(previous: DataFrame, batch: DataFrame) -> DataFrame:
        joined = previous.alias("p").join(batch.alias("b"),
                                          F.col(f"p.{key}") == F.col(f"b.{key}"), "full")
        return joined.select(
            F.coalesce(f"p.{key}", f"b.{key}").alias(key),
            *[_add(c, c).alias(c) for c in sums],
            *[F.greatest(f"p.{c}", f"b.{c}").alias(c) for c in maxes],
            *[F.least(f"p.{c}", f"b.{c}").alias(c) for c in mins])
    return combine


def _merged_state(spark: SparkSession, folders: JobFolders, name: str, delta: DataFrame,
                  batch_id: int, key: str, sums=(), maxes=(), mins=()) -> DataFrame:
    """Merge the batch's aggregates into state ``name``; return the new rows of touched keys."""
    path = folders.state(name)
    merge_batch(spark, path, delta, batch_id, [key],
                combine=_merge_stats(key, list(sums), list(maxes), list(mins)))
    current = read_version(spark, path, delta.schema, before=batch_id + 1)
    return _only(current, delta.select(key), key)


def coldest_update(spark: SparkSession, near_new: DataFrame, folders: JobFolders,
                   batch_id: int) -> DataFrame:
    """The global coldest near-red-alert reading, merging new candidates with the previous best."""
    candidates = near_new.select(F.lit("1").alias("key"), "station", "temperature", "ts",
                                 "partition", "offset")
    path = folders.state("coldest")
    previous = read_batches(spark, path, COLDEST_SCHEMA, up_to=batch_id - 1).drop("batch_id")
    best = coldest(candidates.unionByName(previous), ["key"],
                   ["station", "temperature", "ts", "partition", "offset"])
    write_batch(best, path, batch_id)
    return read_batches(spark, path, COLDEST_SCHEMA) \
        .where(F.col("batch_id") == batch_id).select("key", "station", "temperature")


LATEST_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("latest", T.StructType([
        T.StructField("ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("temperature", T.DoubleType())]))])


def latest_update(spark: SparkSession, near_new: DataFrame, folders: JobFolders,
                  batch_id: int) -> DataFrame:
    """Per location with new candidates, the latest near-alert reading after this batch."""
    delta = near_new.groupBy("location").agg(
        F.max(F.struct("ts", "partition", "offset", "temperature")).alias("latest"))
    path = folders.state("latest_near_alert")

    def combine(previous: DataFrame, batch: DataFrame) -> DataFrame:
        joined = previous.alias("p").join(batch.alias("b"),
                                          F.col("p.location") == F.col("b.location"), "full")
        return joined.select(F.coalesce("p.location", "b.location").alias("location"),
                             F.greatest("p.latest", "b.latest").alias("latest"))

    merge_batch(spark, path, delta.select("location", "latest"), batch_id, ["location"],
                combine=combine)
    current = read_version(spark, path, LATEST_SCHEMA, before=batch_id + 1)
    return _only(current, delta.select("location"), "location") \
        .select("location", F.col("latest.temperature").alias("temperature"))


HOUR_TOTALS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n", T.LongType()), T.StructField("total", T.LongType())])


def hourly_avg_update(spark: SparkSession, new_r: DataFrame, new_a: DataFrame,
                      folders: JobFolders, batch_id: int) -> DataFrame:
    """Hourly as-of averages of the stations this batch touched, from their earliest new hour.

    Earlier hours of a station enter as per-hour totals recorded batch by
    batch; the hours from the earliest new row on are recomputed from the
    staged rows of those days.
    """
    readings_new = new_r.where(F.col("station").isNotNull())
    reds_new = station.red_alerts(new_a).where(F.col("station").isNotNull())
    hour_path = folders.state("hour_totals")
    write_batch(distinct_records(readings_new, "station", "temperature", "ts")
                .groupBy("station", window_start("ts").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(floor_to_long(F.col("temperature"))).alias("total")),
                hour_path, batch_id)
    starts = readings_new.select("station", "ts").unionByName(reds_new.select("station", "ts")) \
        .groupBy("station").agg(window_start(F.min("ts")).alias("_from"))
    bound = starts.agg(F.min("_from")).first()[0]
    if bound is None:
        return spark.createDataFrame([], "station string, window_start timestamp, "
                                         "average double, type string")
    days = (bound.date() - dt.timedelta(days=1), dt.date(9999, 12, 31))
    recent_r = staged(spark, folders.stage_readings, READING_SCHEMA, batch_id, days) \
        .join(starts, "station").where(F.col("ts") >= F.col("_from")) \
        .select(*READING_SCHEMA.fieldNames())
    recent_a = staged(spark, folders.stage_alerts, ALERT_SCHEMA, batch_id, days) \
        .join(starts, "station").where(F.col("ts") >= F.col("_from")) \
        .select(*ALERT_SCHEMA.fieldNames())
    before = read_batches(spark, hour_path, HOUR_TOTALS_SCHEMA, up_to=batch_id) \
        .join(starts, "station").where(F.col("window_start") < F.col("_from")) \
        .groupBy("station").agg(F.sum("n").alias("_pn"), F.sum("total").alias("_pt"))
    totals = station.asof_running_totals(recent_r, recent_a).join(before, "station", "left") \
        .select("alert_partition", "alert_offset", "station", "ts",
                (F.col("n") + F.coalesce("_pn", F.lit(0))).alias("n"),
                (F.col("total") + F.coalesce("_pt", F.lit(0))).alias("total"))
    return station.hourly_latest_average(station.with_float32_average(totals))


def output_updates(spark: SparkSession, new_r: DataFrame, new_a: DataFrame,
                   folders: JobFolders, batch_id: int) -> dict[str, DataFrame]:
    """The rows of the thirteen outputs that this batch changed."""
    readings_new = distinct_records(new_r, "station", "location", "temperature", "ts")
    alerts_new = distinct_records(new_a, "station", "location", "type", "ts")
    by_station = _merged_state(
        spark, folders, "by_station",
        readings_new.where(F.col("station").isNotNull()).groupBy("station").agg(
            F.count(F.lit(1)).alias("n"), F.max("temperature").alias("max_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.sum(floor_to_long(F.col("temperature"))).alias("total")),
        batch_id, "station", sums=["n", "total"], maxes=["max_temperature"],
        mins=["min_temperature"])
    by_location = _merged_state(
        spark, folders, "by_location",
        readings_new.groupBy("location").agg(
            F.count(F.when(F.col("station").isNotNull(), F.lit(1))).alias("n"),
            F.max("temperature").alias("max_temperature"),
            F.min("temperature").alias("min_temperature")),
        batch_id, "location", sums=["n"], maxes=["max_temperature"], mins=["min_temperature"])
    alerts_with_station = alerts_new.where(F.col("station").isNotNull())
    per_alert_station = _merged_state(
        spark, folders, "alerts_by_station",
        alerts_with_station.groupBy("station").agg(F.count(F.lit(1)).alias("n")),
        batch_id, "station", sums=["n"])
    per_type = _merged_state(
        spark, folders, "alerts_by_type",
        alerts_with_station.groupBy("type").agg(F.count(F.lit(1)).alias("n")),
        batch_id, "type", sums=["n"])

    days = _day_span([new_r, new_a], BAND)
    if days is None:
        near_red = near_any = new_r.limit(0)
    else:
        around_r = staged(spark, folders.stage_readings, READING_SCHEMA, batch_id, days) \
            .drop("batch_id", "day")
        around_a = staged(spark, folders.stage_alerts, ALERT_SCHEMA, batch_id, days) \
            .drop("batch_id", "day")
        near_red = station.red_station_readings(new_r, around_a).unionByName(
            station.red_station_readings(around_r, new_a))
        near_any = station.alert_location_readings(new_r, around_a).unionByName(
            station.alert_location_readings(around_r, new_a))
    coldest_row = coldest_update(spark, near_red, folders, batch_id)
    return {
        "q01_readings_per_station": by_station.select("station", "n"),
        "q02_readings_per_location": by_location.where(F.col("n") > 0).select("location", "n"),
        "q03_max_per_station": by_station.select("station", "max_temperature"),
        "q03_min_per_station": by_station.select("station", "min_temperature"),
        "q04_max_per_location": by_location.select("location", "max_temperature"),
        "q04_min_per_location": by_location.select("location", "min_temperature"),
        "q05_alerts_per_station": per_alert_station.select("station", "n"),
        "q06_alerts_per_type": per_type.select("type", "n"),
        "q07_coldest_red_alert": coldest_row,
        "q08_latest_alert_temperature": latest_update(spark, near_any, folders, batch_id),
        "q09_coldest_red_alert": coldest_row,
        "q10_avg_per_station": by_station.select(
            "station", "n", "total", (F.col("total") / F.col("n")).alias("average")),
        "q11_red_alert_hourly_avg": hourly_avg_update(spark, new_r, new_a, folders, batch_id),
    }


def weather_batch(folders: JobFolders, readings_topic: str = READINGS_TOPIC,
                  alerts_topic: str = ALERTS_TOPIC, publish: Callable[[DataFrame], None] | None = None):
    """The ``foreachBatch`` function of the continuous job.

    ``publish`` is given each batch's updates, in the results envelope, once they are stored.
    """
    def process(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        records = records.persist()
        try:
            stream = F.when(F.col("topic") == F.lit(readings_topic), F.lit("readings")) \
                .otherwise(F.lit("alerts"))
            records.select("topic", audit_line(stream, F.col("key"), F.col("value")).alias("value")) \
                .write.mode("overwrite").partitionBy("topic") \
                .text(f"{folders.audit_log}/batch_id={batch_id}")
            new_r, new_a = stage_batch(records, batch_id, folders, readings_topic, alerts_topic)
            outputs = output_updates(spark, new_r, new_a, folders, batch_id)
            frames = [envelope.to_envelope(name, df) for name, df in outputs.items()]
            updates = frames[0]
            for frame in frames[1:]:
                updates = updates.unionByName(frame)
            write_batch(updates, folders.results, batch_id)
            published = read_batches(spark, folders.results, ENVELOPE_SCHEMA) \
                .where(F.col("batch_id") == batch_id).drop("batch_id")
            lines = envelope.result_log_lines(published)
            lines.select("query", "line").write.mode("overwrite").partitionBy("query") \
                .text(f"{folders.result_log}/batch_id={batch_id}")
            merge_batch(spark, folders.results_table, published, batch_id,
                        ["query", "key", "window_start"])
            if publish:
                publish(published)
        finally:
            records.unpersist()
    return process


def start_weather_job(reading_records: DataFrame, alert_records: DataFrame, folders: JobFolders,
                      readings_topic: str = READINGS_TOPIC, alerts_topic: str = ALERTS_TOPIC,
                      trigger: dict | None = None, publish: Callable[[DataFrame], None] | None = None):
    """Start the continuous job over two record streams; returns the streaming query.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "1 minute"}``, or ``{"availableNow": True}`` to
    process what is there and stop). ``publish`` also sends each batch's updates elsewhere.
    """
    records = each_once(reading_records.unionByName(alert_records), by=("topic", "partition"))
    return (records.writeStream.foreachBatch(weather_batch(folders, readings_topic, alerts_topic, publish))
            .option("checkpointLocation", folders.checkpoint)
            .trigger(**(trigger or {"availableNow": True}))
            .start())


def start_weather_job_on_kafka(spark: SparkSession, bootstrap_servers: str, readings_topic: str,
                               alerts_topic: str, results_topic: str, folders: JobFolders,
                               trigger: dict | None = None):
    """Start the continuous job from two Kafka topics, read from the start, to a third one.

    All thirteen outputs share the results topic, as keyed records. A batch that is repeated
    after a stop sends its records again. Needs the Kafka connector on the classpath.
    """
    records = kafka_source(spark, bootstrap_servers, [readings_topic, alerts_topic])
    return start_weather_job(records.where(F.col("topic") == readings_topic),
                             records.where(F.col("topic") == alerts_topic), folders,
                             readings_topic, alerts_topic, trigger,
                             lambda updates: write_to_kafka(envelope.topic_records(updates, results_topic),
                                                            bootstrap_servers))


# ---------------------------------------------------------------- station snapshot

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("last_reading", T.StructType([
        T.StructField("ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("temperature", T.DoubleType()),
        T.StructField("location", T.StringType())])),
    T.StructField("last_alert", T.StructType([
        T.StructField("ts", T.TimestampType()), T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()), T.StructField("type", T.StringType())])),
    T.StructField("n_readings", T.LongType()),
    T.StructField("n_alerts", T.LongType()),
])


def snapshot_of_batch(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per station in the batch: its latest reading and alert by order, and counts."""
    r = readings.where(F.col("station").isNotNull()).groupBy("station").agg(
        F.max(F.struct("ts", "partition", "offset", "temperature", "location")).alias("last_reading"),
        F.count(F.lit(1)).alias("n_readings"))
    a = alerts.where(F.col("station").isNotNull()).groupBy("station").agg(
        F.max(F.struct("ts", "partition", "offset", "type")).alias("last_alert"),
        F.count(F.lit(1)).alias("n_alerts"))
    return r.join(a, "station", "full").select(
        "station", "last_reading", "last_alert",
        F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        F.coalesce("n_alerts", F.lit(0)).alias("n_alerts"))


def combine_snapshots(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest values win by (ts, partition, offset); counts add."""
    p, b = previous.alias("p"), batch.alias("b")
    joined = p.join(b, F.col("p.station") == F.col("b.station"), "full")
    return joined.select(
        F.coalesce("p.station", "b.station").alias("station"),
        F.greatest("p.last_reading", "b.last_reading").alias("last_reading"),
        F.greatest("p.last_alert", "b.last_alert").alias("last_alert"),
        (F.coalesce("p.n_readings", F.lit(0)) + F.coalesce("b.n_readings", F.lit(0)))
        .alias("n_readings"),
        (F.coalesce("p.n_alerts", F.lit(0)) + F.coalesce("b.n_alerts", F.lit(0)))
        .alias("n_alerts"))


def snapshot_batch(path: str, readings_topic: str = READINGS_TOPIC,
                   alerts_topic: str = ALERTS_TOPIC):
    """``foreachBatch`` function merging each batch into the stored per-station snapshot."""
    def process(records: DataFrame, batch_id: int) -> None:
        readings = decode.readings(records.where(F.col("topic") == readings_topic))
        alerts = decode.alerts(records.where(F.col("topic") == alerts_topic))
        merge_batch(records.sparkSession, path, snapshot_of_batch(readings, alerts), batch_id,
                    ["station"], combine=combine_snapshots)
    return process


def snapshot_columns(snapshot: DataFrame) -> DataFrame:
    """The output columns of a stored snapshot."""
    return snapshot.select(
        "station", F.col("last_reading.ts").alias("last_reading_ts"),
        F.col("last_reading.temperature").alias("last_temperature"),
        F.col("last_reading.location").alias("last_location"),
        F.col("last_alert.ts").alias("last_alert_ts"),
        F.col("last_alert.type").alias("last_alert_type"), "n_readings", "n_alerts")
