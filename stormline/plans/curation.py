"""Clean and profile the raw topics: one spelling per name, one row per sent record, field types."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from stormline.functions.payload import PARSE_OPTIONS, is_closed_early
from stormline.operators import decode
from stormline.plans.records import both_topics


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def clean(text: Column | str) -> Column:
    """The text in composed Unicode (NFC) without spaces at its ends."""
    return F.trim(_composed(text))


def first_sent(records: DataFrame) -> DataFrame:
    """Each record once, without those that repeat an earlier one's key, value and time."""
    first = F.min(F.struct("partition", "offset")).alias("_first")
    return records.groupBy("topic", "key", "value", "timestamp").agg(first) \
        .select("topic", "key", "value", "timestamp", "_first.partition", "_first.offset")


def cleaned_rows(reading_records: DataFrame, alert_records: DataFrame) -> DataFrame:
    """Decoded readings and alerts together, names cleaned; places keep their own spellings."""
    readings = decode.classify_readings(first_sent(reading_records))
    alerts = decode.classify_alerts(first_sent(alert_records))
    rows = readings.unionByName(alerts, allowMissingColumns=True).where(F.col("reason").isNull())
    return rows.select("topic", "partition", "offset", F.upper(clean("station")).alias("station"),
                       clean("location").alias("location"), F.lower(clean("type")).alias("type"),
                       "temperature", "ts")


def with_one_spelling(rows: DataFrame) -> DataFrame:
    """Give each place its most frequent spelling; case alone makes no other place.

    On a tie the spelling that sorts first wins. ``rows`` is read twice, so pass a stored table.
    """
    place = F.lower("location").alias("_place")
    spellings = rows.groupBy(place, "location").agg(F.count(F.lit(1)).alias("_n"))
    chosen = spellings.groupBy("_place").agg(
        F.min(F.struct((-F.col("_n")).alias("rank"), F.col("location").alias("text"))).alias("_best"))
    return rows.withColumn("_place", place).join(chosen, "_place") \
        .withColumn("location", F.col("_best.text")).select(*rows.columns)


def _json_type(kind: Column) -> Column:
    """The JSON name of a variant's type."""
    return F.when(kind.isNull() | (kind == "VOID"), "null").when(kind == "STRING", "string") \
        .when(kind == "BOOLEAN", "boolean").when(kind.startswith("OBJECT"), "object") \
        .when(kind.startswith("ARRAY"), "array").otherwise("number")


def payload_field_profile(reading_records: DataFrame, alert_records: DataFrame) -> DataFrame:
    """How many JSON objects of each topic carry a field, by the type its value is written in.

    Objects without a field that others of their topic have count as ``missing``. Values that
    are not a single JSON object are left out. The last value of a repeated name counts.
    """
    values = F.from_json(F.concat(F.lit("["), F.col("value"), F.lit("]")), "array<map<string,variant>>", PARSE_OPTIONS)
    parsed = both_topics(reading_records, alert_records) \
        .select("topic", "partition", "offset", "value", F.explode(F.array(values)).alias("_values")) \
        .where((F.size("_values") == 1) & F.trim("value", F.lit("\t\n\r ")).startswith("{")
               & ~is_closed_early("value")) \
        .select("topic", "partition", "offset", F.map_entries(F.get("_values", F.lit(0))).alias("_fields"))
    names = F.transform("_fields", lambda f: f["key"])
    last = F.filter("_fields", lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["key"]))
    kinds = F.transform(last, lambda f: F.struct(f["key"].alias("field"), F.schema_of_variant(f["value"]).alias("kind")))
    typed = F.transform(kinds, lambda f: F.struct(f["field"], _json_type(f["kind"]).alias("json_type")))
    objects = parsed.select("topic", "partition", "offset", typed.alias("_fields")).distinct()
    # An object without fields still counts as one: its row has no field.
    counts = objects.select("topic", F.inline(F.concat("_fields", F.array(F.struct(
        F.lit(None).cast("string").alias("field"), F.lit("object").alias("json_type")))))) \
        .groupBy("topic", "field", "json_type").agg(F.count(F.lit(1)).alias("n"))
    # Only counts are left here, so a topic's window holds one row per field and type.
    by_topic, by_field = Window.partitionBy("topic"), Window.partitionBy("topic", "field")
    counts = counts.select(
        "*", F.max(F.when(F.col("field").isNull(), F.col("n"))).over(by_topic).alias("_total"),
        F.sum("n").over(by_field).alias("_present"),
        F.row_number().over(by_field.orderBy("json_type")).alias("_place")).where(F.col("field").isNotNull())
    found = F.struct("json_type", "n")
    missing = F.struct(F.lit("missing").alias("json_type"), (F.col("_total") - F.col("_present")).alias("n"))
    incomplete = (F.col("_place") == 1) & (F.col("_total") > F.col("_present"))
    return counts.select("topic", "field", F.inline(
        F.when(incomplete, F.array(found, missing)).otherwise(F.array(found))))
