"""Decode the two topics into typed readings and alerts, with a quarantine.

One ``from_json`` pass per record gives both the decoded row and, when the
record cannot be decoded, the reason; decoded rows and quarantined rows
partition the records, so nothing stops the job and nothing is lost.

Decoded frames keep the record key as ``station`` exactly as stored (null,
case, spaces and Unicode form are all kept).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stormline.functions.payload import (
    alert_payload,
    is_single_object,
    json_number,
    number_as_sent,
    only_value,
    reading_payload,
)
from stormline.sources.records import distinct_records

READING_COLUMNS = ("station", "location", "temperature", "ts", "partition", "offset")
ALERT_COLUMNS = ("station", "location", "type", "ts", "partition", "offset")
QUARANTINE_COLUMNS = ("topic", "partition", "offset", "key", "value", "timestamp", "reason")

# Reject reasons.
NULL_VALUE = "null value"
NOT_AN_OBJECT = "not a single JSON object"
NO_LOCATION = "location missing or null"
NO_TEMPERATURE = "temperature missing or null"
BAD_TEMPERATURE = "temperature not a finite number"
NO_TYPE = "type missing or null"


def _once(expr: Column) -> Column:
    """Evaluate ``expr`` exactly once per row.

    A one-element ``explode`` is a generator, which filters cannot be pushed
    below; without it the optimizer would inline the expression into every
    predicate that reads one of its fields and evaluate it many times.
    """
    return F.explode(F.array(expr))


def _classified(records: DataFrame, payload: Column, checks: list[tuple[Column, str]],
                fields: dict[str, Column], number: str | None = None) -> DataFrame:
    """Records with decoded fields and a reject ``reason`` (null when decoded)."""
    parsed = records.select("*", _once(payload).alias("_values")) \
        .withColumn("_p", only_value(F.col("_values")))
    if number is not None:
        parsed = parsed.select("*", _once(json_number(F.col(f"_p.{number}"))).alias("_num"))
    is_object = is_single_object(F.col("value"), F.col("_p"))
    reason = F.when(F.col("value").isNull(), F.lit(NULL_VALUE)) \
        .when(~is_object, F.lit(NOT_AN_OBJECT))
    for failed, label in checks:
        reason = reason.when(failed, F.lit(label))
    return parsed.select(
        "topic", "key", "value", "timestamp", "partition", "offset",
        F.col("key").alias("station"),
        F.col("timestamp").alias("ts"),
        *[expr.alias(name) for name, expr in fields.items()],
        F.col("_p.weatherStation").alias("payload_station"),
        reason.alias("reason"))


def classify_readings(records: DataFrame) -> DataFrame:
    """Reading records with decoded columns, ``payload_station`` and a reject ``reason``."""
    return _classified(
        records, reading_payload("value"),
        [(F.col("_p.location").isNull(), NO_LOCATION),
         (F.col("_p.temperature").isNull(), NO_TEMPERATURE),
         (F.col("_num").isNull(), BAD_TEMPERATURE)],
        {"location": number_as_sent("value", "location", F.col("_p.location")), "temperature": F.col("_num")}, number="temperature")


def classify_alerts(records: DataFrame) -> DataFrame:
    """Alert records with decoded columns, ``payload_station`` and a reject ``reason``."""
    return _classified(
        records, alert_payload("value"),
        [(F.col("_p.location").isNull(), NO_LOCATION),
         (F.col("_p.type").isNull(), NO_TYPE)],
        {name: number_as_sent("value", name, F.col(f"_p.{name}")) for name in ("location", "type")})


def readings(records: DataFrame) -> DataFrame:
    """Decoded readings, one row per stored row (replayed copies not yet removed).

    Jobs whose result does not depend on copies (extremes, existence, latest
    value) use this directly; counting jobs pass it through ``distinct_records``
    on the columns they need.
    """
    return classify_readings(records).where(F.col("reason").isNull()).select(*READING_COLUMNS)


def alerts(records: DataFrame) -> DataFrame:
    """Decoded alerts, one row per stored row (replayed copies not yet removed)."""
    return classify_alerts(records).where(F.col("reason").isNull()).select(*ALERT_COLUMNS)


def decode_readings(records: DataFrame) -> DataFrame:
    """Typed readings, one row per record (partition, offset)."""
    return distinct_records(readings(records), *READING_COLUMNS)


def decode_alerts(records: DataFrame) -> DataFrame:
    """Typed alerts, one row per record (partition, offset)."""
    return distinct_records(alerts(records), *ALERT_COLUMNS)


def rejected(classified: DataFrame) -> DataFrame:
    """The classified records that cannot be decoded, with raw content and reason, once each."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).distinct()


def quarantine(reading_records: DataFrame, alert_records: DataFrame) -> DataFrame:
    """Every record of either topic that cannot be decoded, with its raw content and reason."""
    return rejected(classify_readings(reading_records)) \
        .unionByName(rejected(classify_alerts(alert_records)))
