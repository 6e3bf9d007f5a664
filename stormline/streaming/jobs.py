"""Streaming jobs over a folder of stored tables, run until they have caught up.

Each job reads its topic tables from ``tables_dir`` as file streams, runs
with an ``availableNow`` trigger into a fresh folder under the session's
shared work folder (outputs, stage tables and checkpoints), and returns its
final rows as a batch DataFrame: per key, the latest published row.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from stormline.functions.timecols import HOUR, window_start
from stormline.operators import decode
from stormline.plans import records as record_plans
from stormline.plans import tables
from stormline.session import run_folder
from stormline.sources.records import (
    ALERTS_TOPIC,
    READINGS_TOPIC,
    STATION_EVENTS_SCHEMA,
    arrival_disorder,
    read_records,
    stream_path,
    stream_records,
    table_path,
)
from stormline.sources.replay import replay
from stormline.streaming import aggregates, bands
from stormline.streaming.incremental import (
    ENVELOPE_SCHEMA,
    SNAPSHOT_SCHEMA,
    JobFolders,
    snapshot_batch,
    snapshot_columns,
    start_weather_job,
)
from stormline.streaming.lateness import (
    HOUR_COUNTS_SCHEMA,
    after,
    count_hours,
    hour_end,
    in_time,
    merge_by_key,
    slowest_clock,
)
from stormline.streaming.state import each_once
from stormline.streaming.sinks import batch_folders, read_latest, run_until_caught_up
from stormline.streaming.upsert import read_version

def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored record table, a folder of Parquet files or a single one, read as a stream of its files."""
    return stream_records(spark, stream_path(tables_dir, name), max_files_per_trigger)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _updates_job(spark: SparkSession, frame: DataFrame, name: str, keys: list[str]) -> DataFrame:
    root = run_folder(spark, name)
    run_until_caught_up(frame.writeStream.outputMode("update")
                        .foreachBatch(batch_folders(f"{root}/out")), f"{root}/checkpoint")
    return read_latest(spark, f"{root}/out", frame.schema, keys)


def stream_readings_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = table_stream(spark, tables_dir, tables.READING_RECORDS)
    return _updates_job(spark, aggregates.readings_per_station(records),
                        "stream_readings_per_station", ["station"])


def stream_extremes_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = table_stream(spark, tables_dir, tables.READING_RECORDS)
    return _updates_job(spark, aggregates.extremes_per_location(records),
                        "stream_extremes_per_location", ["location"])


def stream_alerts_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = table_stream(spark, tables_dir, tables.ALERT_RECORDS)
    return _updates_job(spark, aggregates.alerts_per_station_and_type(records),
                        "stream_alerts_per_type", ["dimension", "value"])


def stream_avg_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = table_stream(spark, tables_dir, tables.READING_RECORDS)
    return _updates_job(spark, aggregates.truncated_avg_per_station(records),
                        "stream_avg_per_station", ["station"])


def restart_from_checkpoint(spark: SparkSession, tables_dir: str, files: int = 6,
                            stop_after: int = 3) -> DataFrame:
    """Count readings per station from a replay, stopping after part of it and resuming.

    The first run sees the first ``stop_after`` arrival slices of the table
    and stops; the rest arrive while it is stopped; the second run resumes
    from the same checkpoint and output folder.
    """
    root = run_folder(spark, "restart_from_checkpoint")
    inbox = f"{root}/inbox"
    counts_schema = None
    for arrived in replay(read_records(spark, table_path(tables_dir, tables.READING_RECORDS)), inbox, files):
        if arrived + 1 not in (stop_after, files):
            continue
        counts = aggregates.readings_per_station(stream_records(spark, inbox))
        counts_schema = counts.schema
        run_until_caught_up(counts.writeStream.outputMode("update")
                            .foreachBatch(batch_folders(f"{root}/out")), f"{root}/checkpoint")
    return read_latest(spark, f"{root}/out", counts_schema, ["station"])


def _disorder(spark: SparkSession, tables_dir: str) -> timedelta:
    """The delay that loses no record of either topic's stored table."""
    return max(arrival_disorder(spark, table_path(tables_dir, name))
               for name in (tables.READING_RECORDS, tables.ALERT_RECORDS))


def _stage_pairs(pairs: DataFrame, root: str) -> None:
    run_until_caught_up(pairs.writeStream.outputMode("append").format("parquet")
                        .option("path", f"{root}/pairs"), f"{root}/pairs_checkpoint")


def stream_interval_join_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs appended once each to a stage table; returns the stage."""
    root = run_folder(spark, "stream_interval_join_station")
    pairs = bands.station_pairs(table_stream(spark, tables_dir, tables.READING_RECORDS),
                                table_stream(spark, tables_dir, tables.ALERT_RECORDS),
                                max_disorder=_disorder(spark, tables_dir))
    _stage_pairs(pairs, root)
    return spark.read.schema(pairs.schema).parquet(f"{root}/pairs")


def stream_coldest_red_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    coldest = bands.coldest_near_red_alert(table_stream(spark, tables_dir, tables.READING_RECORDS),
                                           table_stream(spark, tables_dir, tables.ALERT_RECORDS),
                                           max_disorder=_disorder(spark, tables_dir))
    return _updates_job(spark, coldest, "stream_coldest_red_alert", ["key"])


def stream_latest_alert_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = bands.latest_near_alert(table_stream(spark, tables_dir, tables.READING_RECORDS),
                                     table_stream(spark, tables_dir, tables.ALERT_RECORDS),
                                     max_disorder=_disorder(spark, tables_dir))
    return _updates_job(spark, latest, "stream_latest_alert_temperature", ["location"])


def _replay_in_time(spark: SparkSession, tables_dir: str, name: str, decoder: Callable[[DataFrame], DataFrame],
                    closes: Column, root: str, files: int,
                    then: Callable[[DataFrame, int], None] | None = None) -> DataFrame | None:
    """Replay a topic, and stage its decoded rows that arrive before they close, or hand them to ``then``."""
    staged = f"{root}/{name}"
    for _ in replay(read_records(spark, table_path(tables_dir, name)), f"{staged}/inbox", files):
        rows = each_once(decoder(stream_records(spark, f"{staged}/inbox")))
        run_until_caught_up(rows.writeStream.foreachBatch(
            in_time(f"{staged}/clocks", closes, then or batch_folders(f"{staged}/rows"))), f"{staged}/checkpoint")
    return None if then else spark.readStream.schema(rows.schema).parquet(f"{staged}/rows")


def _staged_disorder(spark: SparkSession, root: str) -> timedelta:
    return max(arrival_disorder(spark, f"{root}/{name}/rows", "ts")
               for name in (tables.READING_RECORDS, tables.ALERT_RECORDS))


def stream_hourly_max_alert_location(spark: SparkSession, tables_dir: str, files: int = 2) -> DataFrame:
    """Hourly near-alert maxima per location, of the hours that have closed for good.

    Readings and alerts that arrive after their hour has closed are dropped. An hour's maximum
    is final, and returned, once every partition of both topics is a band past its end.
    """
    root = run_folder(spark, "stream_hourly_max_alert_location")
    readings = _replay_in_time(spark, tables_dir, tables.READING_RECORDS, decode.readings, hour_end(), root, files)
    alerts = _replay_in_time(spark, tables_dir, tables.ALERT_RECORDS, decode.alerts, hour_end(), root, files)
    hourly = bands.decoded_location_pairs(readings, alerts, max_disorder=_staged_disorder(spark, root)) \
        .select("location", window_start("reading_ts").alias("window_start"),
                F.col("temperature").alias("max_temperature"))
    keys = ["location", "window_start"]
    fold = merge_by_key(f"{root}/maxima", keys, "max_temperature", F.max)
    run_until_caught_up(hourly.writeStream.foreachBatch(
        lambda pairs, batch_id: fold(pairs.groupBy(*keys).agg(F.max("max_temperature").alias("max_temperature")),
                                     batch_id)), f"{root}/checkpoint")
    reached = slowest_clock(spark, *(f"{root}/{name}/clocks" for name in (tables.READING_RECORDS, tables.ALERT_RECORDS)))
    closed = after("window_start", HOUR + bands.BAND) <= F.lit(reached.first()["reached"])
    return read_version(spark, f"{root}/maxima", hourly.schema).where(closed)


def stream_join_state_expiry(spark: SparkSession, tables_dir: str, files: int = 2) -> DataFrame:
    """Station pairs without the records that arrive more than the band late.

    Such a record's partners have left the join state of a stream without a grace period, so
    it forms no pair; that bounds the state. All other records within the band meet.
    """
    root = run_folder(spark, "stream_join_state_expiry")
    expires = after("ts", bands.BAND + timedelta(microseconds=1))
    readings = _replay_in_time(spark, tables_dir, tables.READING_RECORDS, decode.readings, expires, root, files)
    alerts = _replay_in_time(spark, tables_dir, tables.ALERT_RECORDS, decode.alerts, expires, root, files)
    pairs = bands.decoded_station_pairs(readings, alerts, max_disorder=_staged_disorder(spark, root))
    _stage_pairs(pairs, root)
    return spark.read.schema(pairs.schema).parquet(f"{root}/pairs")


def hourly_count_late_drop(spark: SparkSession, tables_dir: str, files: int = 2) -> DataFrame:
    """Readings per station and hour, without those whose hour had closed when they arrived."""
    root = run_folder(spark, "hourly_count_late_drop")
    _replay_in_time(spark, tables_dir, tables.READING_RECORDS, decode.readings, hour_end(), root, files,
                    count_hours(f"{root}/counts"))
    return read_version(spark, f"{root}/counts", HOUR_COUNTS_SCHEMA)


def stream_publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish producer events as they arrive, each event once, to one folder per topic."""
    root = run_folder(spark, "stream_publish_events")
    events = spark.readStream.schema(STATION_EVENTS_SCHEMA).parquet(stream_path(tables_dir, tables.STATION_EVENTS))
    routed = record_plans.route_station_events(each_once(events, "event_id", by=()))
    run_until_caught_up(routed.writeStream.outputMode("append").format("parquet")
                        .partitionBy("topic").option("path", f"{root}/topics"),
                        f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/topics") \
        .select("event_id", "topic", "key", "value", "timestamp")


def _weather_job(spark: SparkSession, tables_dir: str, readings_topic: str = READINGS_TOPIC,
                 alerts_topic: str = ALERTS_TOPIC) -> JobFolders:
    folders = JobFolders(run_folder(spark, "weather_stream_job"))
    query = start_weather_job(table_stream(spark, tables_dir, tables.READING_RECORDS),
                              table_stream(spark, tables_dir, tables.ALERT_RECORDS), folders,
                              readings_topic, alerts_topic)
    query.awaitTermination()
    return folders


def weather_stream_job(spark: SparkSession, tables_dir: str, readings_topic: str = READINGS_TOPIC,
                       alerts_topic: str = ALERTS_TOPIC) -> DataFrame:
    """The whole continuous job over two topics; returns the last published row per (query, key, window)."""
    folders = _weather_job(spark, tables_dir, readings_topic, alerts_topic)
    return read_latest(spark, folders.results, ENVELOPE_SCHEMA, ["query", "key", "window_start"])


def results_upsert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored results table the continuous job merges every batch into."""
    folders = _weather_job(spark, tables_dir)
    return read_version(spark, folders.results_table, ENVELOPE_SCHEMA)


def stream_red_alert_hourly_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and hour with a red alert, the as-of average, kept by the continuous job."""
    latest = weather_stream_job(spark, tables_dir) \
        .where(F.col("query") == "q11_red_alert_hourly_avg")
    return latest.select(
        F.col("key").alias("station"), "window_start",
        F.get_json_object("value", "$.average").cast("double").alias("average"),
        F.get_json_object("value", "$.type").alias("type"))


def station_snapshot_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "station_snapshot_upsert")
    records = table_stream(spark, tables_dir, tables.READING_RECORDS).unionByName(
        table_stream(spark, tables_dir, tables.ALERT_RECORDS))
    run_until_caught_up(each_once(records, by=("topic", "partition")).writeStream.foreachBatch(snapshot_batch(f"{root}/snapshot")),
                        f"{root}/checkpoint")
    return snapshot_columns(read_version(spark, f"{root}/snapshot", SNAPSHOT_SCHEMA))
