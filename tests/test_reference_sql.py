"""Every job with reference SQL agrees with it on the smallest tables and the odd ones."""

import pytest

from oracle import compare
from stormline.plans import curation_sql, feed_health_sql, gaps_sql, incidents_sql, jobs, records_sql, station_sql
from stormline.streaming import jobs as stream_jobs
from stormline.streaming import streaming_sql

CASES = [
    (jobs.decode_readings, station_sql.DECODE_READINGS_SQL),
    (jobs.decode_alerts, station_sql.DECODE_ALERTS_SQL),
    (jobs.quarantine_bad_records, records_sql.QUARANTINE_SQL),
    (jobs.q01_readings_per_station, station_sql.READINGS_PER_STATION_SQL),
    (jobs.q02_readings_per_location, station_sql.READINGS_PER_LOCATION_SQL),
    (jobs.q03_max_per_station, station_sql.MAX_PER_STATION_SQL),
    (jobs.q03_min_per_station, station_sql.MIN_PER_STATION_SQL),
    (jobs.q04_max_per_location, station_sql.MAX_PER_LOCATION_SQL),
    (jobs.q04_min_per_location, station_sql.MIN_PER_LOCATION_SQL),
    (jobs.q05_alerts_per_station, station_sql.ALERTS_PER_STATION_SQL),
    (jobs.q06_alerts_per_type, station_sql.ALERTS_PER_TYPE_SQL),
    (jobs.q07_coldest_red_alert, station_sql.COLDEST_RED_ALERT_SQL),
    (jobs.q08_latest_alert_temperature, station_sql.LATEST_ALERT_TEMPERATURE_SQL),
    (jobs.q09_coldest_red_alert, station_sql.COLDEST_RED_ALERT_SQL),
    (jobs.q10_avg_per_station, station_sql.TRUNCATED_AVG_PER_STATION_SQL),
    (jobs.q11_red_alert_hourly_avg, station_sql.RED_ALERT_HOURLY_AVG_SQL),
    (jobs.v08_hourly_max_alert_location, station_sql.HOURLY_MAX_ALERT_LOCATION_SQL),
    (jobs.v09_min_per_station_red_zone, station_sql.MIN_PER_STATION_RED_ZONE_SQL),
    (jobs.v10_exact_avg_per_station, station_sql.EXACT_AVG_PER_STATION_SQL),
    (jobs.v11_hourly_avg_red_station, station_sql.HOURLY_AVG_RED_STATION_SQL),
    (jobs.interval_join_station, station_sql.INTERVAL_JOIN_STATION_SQL),
    (jobs.interval_join_location, station_sql.INTERVAL_JOIN_LOCATION_SQL),
    (jobs.asof_join_running_avg, station_sql.ASOF_RUNNING_AVG_SQL),
    (jobs.alerts_before_first_reading, station_sql.ALERTS_BEFORE_FIRST_READING_SQL),
    (jobs.alert_context_stats, station_sql.ALERT_CONTEXT_STATS_SQL),
    (jobs.red_zone_readings, station_sql.RED_ZONE_READINGS_SQL),
    (jobs.station_daily_summary, station_sql.STATION_DAILY_SUMMARY_SQL),
    (jobs.hourly_station_stats, station_sql.HOURLY_STATION_STATS_SQL),
    (jobs.hourly_readings_per_location, station_sql.HOURLY_READINGS_PER_LOCATION_SQL),
    (jobs.window_latest_per_station_hour, station_sql.WINDOW_LATEST_PER_STATION_HOUR_SQL),
    (jobs.hourly_alerts_per_type, station_sql.HOURLY_ALERTS_PER_TYPE_SQL),
    (jobs.latest_reading_per_station, station_sql.LATEST_READING_PER_STATION_SQL),
    (jobs.changelog_readings_per_station, station_sql.CHANGELOG_READINGS_PER_STATION_SQL),
    (jobs.changelog_max_per_station, station_sql.CHANGELOG_MAX_PER_STATION_SQL),
    (jobs.changelog_avg_per_station, station_sql.CHANGELOG_AVG_PER_STATION_SQL),
    (jobs.land_records_table, records_sql.LANDED_RECORDS_SQL),
    (jobs.audit_input_log, records_sql.AUDIT_LINES_SQL),
    (jobs.resent_records, records_sql.RESENT_RECORDS_SQL),
    (jobs.late_records_per_partition, records_sql.LATE_RECORDS_PER_PARTITION_SQL),
    (jobs.key_payload_mismatch, records_sql.KEY_PAYLOAD_MISMATCH_SQL),
    (jobs.consumer_lag_per_partition, records_sql.CONSUMER_LAG_SQL),
    (jobs.records_after_commit, records_sql.RECORDS_AFTER_COMMIT_SQL),
    (jobs.replayed_rows_per_partition, records_sql.REPLAYED_ROWS_PER_PARTITION_SQL),
    (jobs.station_reporting_gaps, gaps_sql.STATION_REPORTING_GAPS_SQL),
    (jobs.consumer_offset_resets, gaps_sql.CONSUMER_OFFSET_RESETS_SQL),
    (jobs.consumer_commit_gaps, gaps_sql.CONSUMER_COMMIT_GAPS_SQL),
    (jobs.consumer_delay_per_partition, records_sql.CONSUMER_DELAY_SQL),
    (jobs.topic_health_report, feed_health_sql.TOPIC_HEALTH_REPORT_SQL),
    (jobs.grace_period_losses, feed_health_sql.GRACE_PERIOD_LOSSES_SQL),
    (jobs.curate_telemetry, curation_sql.CLEAN_TELEMETRY_SQL),
    (jobs.payload_field_profile, curation_sql.PAYLOAD_FIELD_PROFILE_SQL),
    (jobs.red_zone_episodes, incidents_sql.RED_ZONE_EPISODES_SQL),
    (jobs.sensor_fault_readings, incidents_sql.SENSOR_FAULT_READINGS_SQL),
    (jobs.hourly_series_filled, incidents_sql.HOURLY_SERIES_FILLED_SQL),
    (jobs.rolling_hour_red_station_avg, incidents_sql.ROLLING_RED_STATION_AVG_SQL),
    (stream_jobs.stream_readings_per_station, streaming_sql.STREAM_READINGS_PER_STATION_SQL),
    (stream_jobs.stream_extremes_per_location, streaming_sql.STREAM_EXTREMES_PER_LOCATION_SQL),
    (stream_jobs.stream_alerts_per_type, streaming_sql.STREAM_ALERTS_PER_STATION_AND_TYPE_SQL),
    (stream_jobs.stream_avg_per_station, streaming_sql.STREAM_AVG_PER_STATION_SQL),
    (stream_jobs.restart_from_checkpoint, streaming_sql.RESTARTED_READINGS_PER_STATION_SQL),
    (stream_jobs.stream_interval_join_station, streaming_sql.STREAM_INTERVAL_JOIN_STATION_SQL),
    (stream_jobs.stream_coldest_red_alert, streaming_sql.STREAM_COLDEST_RED_ALERT_SQL),
    (stream_jobs.stream_latest_alert_temperature,
     streaming_sql.STREAM_LATEST_ALERT_TEMPERATURE_SQL),
    (stream_jobs.stream_red_alert_hourly_avg, streaming_sql.STREAM_RED_ALERT_HOURLY_AVG_SQL),
    (stream_jobs.hourly_count_late_drop, streaming_sql.HOURLY_COUNT_LATE_DROP_SQL),
    (stream_jobs.stream_hourly_max_alert_location, streaming_sql.STREAM_HOURLY_MAX_ALERT_LOCATION_SQL),
    (stream_jobs.stream_join_state_expiry, streaming_sql.STREAM_JOIN_STATE_EXPIRY_SQL),
    (stream_jobs.station_snapshot_upsert, streaming_sql.STATION_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_dir, folder, job, sql):
    tables_dir = f"{data_dir}/{folder}"
    assert compare(job(spark, tables_dir), tables_dir, sql) is None
