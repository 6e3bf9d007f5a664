"""Batch jobs over a folder of stored tables.

Each job takes a session and the folder holding the record tables
(``reading_records.parquet``, ``alert_records.parquet`` and, for some,
``station_events.parquet`` and ``consumer_offsets.parquet``) and returns its
result as a DataFrame. Jobs that also write (landing table, logs, results)
write under the session's shared work folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from stormline.operators import decode
from stormline.plans import curation, envelope, feed_health, fold, gaps, incidents, records, station, tables
from stormline.plans.staging import stage_decoded
from stormline.session import run_folder
from stormline.sources.records import ALERTS_TOPIC, READINGS_TOPIC, distinct_records
from stormline.sources.sinks import append_text_log, write_topic_folders


def _r(spark: SparkSession, d: str) -> DataFrame:
    return tables.readings(spark, d)


def _a(spark: SparkSession, d: str) -> DataFrame:
    return tables.alerts(spark, d)


def _stored(frame: DataFrame, path: str) -> DataFrame:
    """Write a result and return the stored rows."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _decoded(classified: DataFrame, columns: tuple[str, ...], path: str) -> DataFrame:
    """Parse every payload once: store the typed rows, and the rejected records as they came."""
    rejected = F.col("reason").isNotNull()
    # Each part of a record is stored once: its key is the station, its timestamp the time, and
    # the payload, which the typed columns repeat, is only kept for the quarantine.
    same = {"partition": "partition", "offset": "offset", "station": "key", "ts": "timestamp"}
    rows = _stored(classified.select(
        "topic", "partition", "offset", "key", "timestamp", F.when(rejected, F.col("value")).alias("value"), "reason",
        *(column for column in columns if column not in same)), f"{path}/classified")
    _stored(decode.rejected(rows), f"{path}/quarantine")
    return distinct_records(rows.where(~rejected).select(
        *(F.col(same.get(column, column)).alias(column) for column in columns)), *columns).select(*columns)


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings; rejected records go to the run's quarantine folder."""
    return _decoded(decode.classify_readings(tables.reading_records(spark, tables_dir)), decode.READING_COLUMNS,
                    run_folder(spark, "decoded_readings"))


def decode_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed alerts; rejected records go to the run's quarantine folder."""
    return _decoded(decode.classify_alerts(tables.alert_records(spark, tables_dir)), decode.ALERT_COLUMNS,
                    run_folder(spark, "decoded_alerts"))


def quarantine_bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all records of both topics that cannot be decoded; returns the stored rows."""
    return _stored(decode.quarantine(tables.reading_records(spark, tables_dir),
                                     tables.alert_records(spark, tables_dir)),
                   run_folder(spark, "quarantine/all"))


def q01_readings_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.readings_per_station(_r(spark, tables_dir))


def q02_readings_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.readings_per_location(_r(spark, tables_dir))


def q03_max_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.max_per_station(_r(spark, tables_dir))


def q03_min_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.min_per_station(_r(spark, tables_dir))


def q04_max_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.max_per_location(_r(spark, tables_dir))


def q04_min_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.min_per_location(_r(spark, tables_dir))


def q05_alerts_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.alerts_per_station(_a(spark, tables_dir))


def q06_alerts_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.alerts_per_type(_a(spark, tables_dir))


def q07_coldest_red_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.coldest_red_alert(_r(spark, tables_dir), _a(spark, tables_dir))


def q08_latest_alert_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.latest_alert_temperature(_r(spark, tables_dir), _a(spark, tables_dir))


def q09_coldest_red_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows as ``q07_coldest_red_alert`` under their own name."""
    return station.coldest_red_alert(_r(spark, tables_dir), _a(spark, tables_dir))


def q10_avg_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.truncated_avg_per_station(_r(spark, tables_dir))


def q11_red_alert_hourly_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.red_alert_hourly_avg(_r(spark, tables_dir), _a(spark, tables_dir))


def v08_hourly_max_alert_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.hourly_max_alert_location(_r(spark, tables_dir), _a(spark, tables_dir))


def v09_min_per_station_red_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.min_per_station_red_zone(_r(spark, tables_dir), _a(spark, tables_dir))


def v10_exact_avg_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.exact_avg_per_station(_r(spark, tables_dir))


def v11_hourly_avg_red_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.hourly_avg_red_station(_r(spark, tables_dir), _a(spark, tables_dir))


def interval_join_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.interval_join_station(_r(spark, tables_dir), _a(spark, tables_dir))


def interval_join_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.interval_join_location(_r(spark, tables_dir), _a(spark, tables_dir))


def asof_join_running_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.asof_running_avg(_r(spark, tables_dir), _a(spark, tables_dir))


def alerts_before_first_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.alerts_before_first_reading(_r(spark, tables_dir), _a(spark, tables_dir))


def alert_context_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.alert_context_stats(_r(spark, tables_dir), _a(spark, tables_dir))


def red_zone_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.red_zone_readings(_r(spark, tables_dir), _a(spark, tables_dir))


def station_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.station_daily_summary(_r(spark, tables_dir), _a(spark, tables_dir))


def hourly_station_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.hourly_station_stats(_r(spark, tables_dir))


def hourly_readings_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.hourly_readings_per_location(_r(spark, tables_dir))


def window_latest_per_station_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.window_latest_per_station_hour(_r(spark, tables_dir))


def hourly_alerts_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.hourly_alerts_per_type(_a(spark, tables_dir))


def latest_reading_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.latest_reading_per_station(_r(spark, tables_dir))


def changelog_readings_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.changelog_readings_per_station(_r(spark, tables_dir))


def changelog_max_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.changelog_max_per_station(_r(spark, tables_dir))


def changelog_avg_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station.changelog_avg_per_station(_r(spark, tables_dir))


# ---------------------------------------------------------------- record-level jobs

def land_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both topics into a table partitioned by topic and UTC day; returns the stored rows."""
    path = run_folder(spark, "landed_records")
    return records.land_records(tables.reading_records(spark, tables_dir),
                                tables.alert_records(spark, tables_dir), path)


def audit_input_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_folder(spark, "audit_log")
    return records.audit_input_log(tables.reading_records(spark, tables_dir),
                                   tables.alert_records(spark, tables_dir), path)


def resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.resent_records(tables.reading_records(spark, tables_dir),
                                  tables.alert_records(spark, tables_dir))


def replayed_rows_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.replayed_rows_per_partition(tables.reading_records(spark, tables_dir),
                                               tables.alert_records(spark, tables_dir))


def late_records_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.late_records_per_partition(tables.reading_records(spark, tables_dir),
                                              tables.alert_records(spark, tables_dir))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.key_payload_mismatch(tables.reading_records(spark, tables_dir),
                                        tables.alert_records(spark, tables_dir))


def consumer_lag_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.consumer_lag(tables.consumer_offsets(spark, tables_dir),
                                tables.reading_records(spark, tables_dir),
                                tables.alert_records(spark, tables_dir))


def records_after_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.records_after_commit(tables.consumer_offsets(spark, tables_dir),
                                        tables.reading_records(spark, tables_dir),
                                        tables.alert_records(spark, tables_dir))


def publish_station_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_folder(spark, "published_events")
    return records.publish_station_events(tables.station_events(spark, tables_dir), path)


def approx_distinct_stations_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.approx_distinct_stations_per_location(_r(spark, tables_dir))


def approx_temperature_quantiles_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.approx_temperature_quantiles(_r(spark, tables_dir))


# ---------------------------------------------------------------- published results

def _staged(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return stage_decoded(tables.reading_records(spark, tables_dir),
                         tables.alert_records(spark, tables_dir),
                         run_folder(spark, "decoded_stage"))


def results_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the thirteen outputs to one results folder as an envelope; returns the stored rows."""
    return _stored(envelope.results_envelope(*_staged(spark, tables_dir)), run_folder(spark, "results"))


def publish_results_topic(spark: SparkSession, tables_dir: str, topic: str = "topicResults") -> DataFrame:
    """Write the thirteen outputs as keyed records of one topic's folder; returns the stored records."""
    path = run_folder(spark, "published_results")
    published = envelope.topic_records(envelope.results_envelope(*_staged(spark, tables_dir)), topic)
    write_topic_folders(published, path)
    return spark.read.schema(published.schema).parquet(path).select(*published.columns)


def events_to_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the producer's events, decode what was published and write the thirteen outputs.

    Published records have no position yet; the event id takes the place of the offset. Events
    without a location cannot be decoded and go to quarantine.
    """
    path = run_folder(spark, "events_to_results")
    published = records.publish_station_events(tables.station_events(spark, tables_dir), f"{path}/topics") \
        .withColumn("partition", F.lit(0)).withColumnRenamed("event_id", "offset")
    sent_readings = published.where(F.col("topic") == READINGS_TOPIC)
    sent_alerts = published.where(F.col("topic") == ALERTS_TOPIC)
    _stored(decode.quarantine(sent_readings, sent_alerts), f"{path}/quarantine")
    decoded = stage_decoded(sent_readings, sent_alerts, f"{path}/decoded")
    return _stored(envelope.results_envelope(*decoded), f"{path}/results")


def result_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one log line per published result, in folders by query; returns the lines.

    The results are computed once and stored; the log and the returned lines both come from there.
    """
    path = run_folder(spark, "result_log")
    lines = envelope.result_log_lines(_stored(envelope.results_envelope(*_staged(spark, tables_dir)), f"{path}/results"))
    append_text_log(lines, f"{path}/log", partition_by=["query"])
    return lines


def exact_fold_avg_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The truncating fold per station, exact in record order."""
    return fold.exact_fold_avg(_r(spark, tables_dir), run_folder(spark, "exact_fold"))


# ---------------------------------------------------------------- gaps and resets

def station_reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.station_reporting_gaps(_r(spark, tables_dir))


def consumer_offset_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.consumer_offset_resets(tables.consumer_offsets(spark, tables_dir))


def consumer_commit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gaps.consumer_commit_gaps(tables.consumer_offsets(spark, tables_dir))


def consumer_delay_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.consumer_delay(tables.consumer_offsets(spark, tables_dir),
                                  tables.reading_records(spark, tables_dir),
                                  tables.alert_records(spark, tables_dir))


def topic_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_health.topic_health_report(tables.reading_records(spark, tables_dir),
                                           tables.alert_records(spark, tables_dir),
                                           f"{run_folder(spark, 'topic_health')}/checked")


def grace_period_losses(spark: SparkSession, tables_dir: str,
                        graces: Sequence[timedelta] = feed_health.GRACES) -> DataFrame:
    return feed_health.grace_period_losses(tables.reading_records(spark, tables_dir),
                                           tables.alert_records(spark, tables_dir), graces)


# ---------------------------------------------------------------- curation and incidents

def curate_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write readings and alerts as one clean table; returns the stored rows."""
    path = run_folder(spark, "clean_telemetry")
    rows = _stored(curation.cleaned_rows(tables.reading_records(spark, tables_dir),
                                         tables.alert_records(spark, tables_dir)), f"{path}/cleaned")
    return _stored(curation.with_one_spelling(rows), f"{path}/table")


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curation.payload_field_profile(tables.reading_records(spark, tables_dir),
                                          tables.alert_records(spark, tables_dir))


def red_zone_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.red_zone_episodes(_r(spark, tables_dir), _a(spark, tables_dir))


def sensor_fault_readings(spark: SparkSession, tables_dir: str, k: float = 3.0) -> DataFrame:
    return incidents.sensor_fault_readings(_r(spark, tables_dir), k)


def hourly_series_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incidents.hourly_series_filled(_r(spark, tables_dir))


def rolling_hour_red_station_avg(spark: SparkSession, tables_dir: str, size: timedelta = timedelta(hours=1),
                                 slide: timedelta = timedelta(minutes=10)) -> DataFrame:
    return incidents.rolling_red_station_avg(_r(spark, tables_dir), _a(spark, tables_dir), size, slide)
