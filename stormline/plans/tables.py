"""Load the stored tables a job reads, by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormline.operators import decode
from stormline.sources.records import (
    CONSUMER_OFFSETS_SCHEMA,
    STATION_EVENTS_SCHEMA,
    read_records,
    table_path,
)

READING_RECORDS = "reading_records"
ALERT_RECORDS = "alert_records"
STATION_EVENTS = "station_events"
CONSUMER_OFFSETS = "consumer_offsets"


def reading_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, READING_RECORDS))


def alert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, ALERT_RECORDS))


def station_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(STATION_EVENTS_SCHEMA).parquet(table_path(tables_dir, STATION_EVENTS))


def consumer_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(CONSUMER_OFFSETS_SCHEMA) \
        .parquet(table_path(tables_dir, CONSUMER_OFFSETS))


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings, one row per stored row."""
    return decode.readings(reading_records(spark, tables_dir))


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded alerts, one row per stored row."""
    return decode.alerts(alert_records(spark, tables_dir))
