"""Continuously maintained aggregates of one topic, published in update mode.

Each takes a stream of envelope records. Replayed copies of a record are
dropped by its offset, so a record is counted once wherever its copies fall,
also across a restart; offsets are remembered as ranges, so that state does
not grow with every record. No watermark is set, so no record is ever dropped
as late. Every aggregate here is order-independent, so the final rows equal
the batch queries over the same records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stormline.functions.arithmetic import floor_to_long
from stormline.operators import decode
from stormline.streaming.state import each_once


def _decoded_once(classified: DataFrame, *columns: str) -> DataFrame:
    """The decoded records, each once. Rejected ones are told apart only afterwards: they fill their ranges too."""
    rows = classified.select(*columns, "partition", "offset", F.col("reason").isNull().alias("decoded"))
    return each_once(rows).where("decoded")


def _unique_readings(records: DataFrame) -> DataFrame:
    return _decoded_once(decode.classify_readings(records), "station", "temperature")


def _unique_alerts(records: DataFrame) -> DataFrame:
    return _decoded_once(decode.classify_alerts(records), "station", "type")


def readings_per_station(records: DataFrame) -> DataFrame:
    return _unique_readings(records).where(F.col("station").isNotNull()) \
        .groupBy("station").agg(F.count(F.lit(1)).alias("n"))


def extremes_per_location(records: DataFrame) -> DataFrame:
    """Lowest and highest temperature per location, null stations included.

    Extremes do not depend on copies, so no de-duplication state is kept.
    """
    return decode.readings(records).groupBy("location").agg(
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"))


def alerts_per_station_and_type(records: DataFrame) -> DataFrame:
    """Alert counts per station and per type, stacked as (dimension, value, n)."""
    alerts = _unique_alerts(records).where(F.col("station").isNotNull())
    dims = F.explode(F.array(
        F.struct(F.lit("station").alias("dimension"), F.col("station").alias("value")),
        F.struct(F.lit("type").alias("dimension"), F.col("type").alias("value"))))
    return alerts.select(dims.alias("d")).groupBy("d.dimension", "d.value") \
        .agg(F.count(F.lit(1)).alias("n"))


def truncated_avg_per_station(records: DataFrame) -> DataFrame:
    """Count, sum of floor(temperature) and their quotient per station."""
    return _unique_readings(records).where(F.col("station").isNotNull()) \
        .groupBy("station").agg(F.count(F.lit(1)).alias("n"),
                                F.sum(floor_to_long(F.col("temperature"))).alias("total")) \
        .select("station", "n", "total", (F.col("total") / F.col("n")).alias("average"))
