"""Station analytics over decoded readings and alerts.

Every function takes decoded frames as ``readings(records)`` and
``alerts(records)`` give them, one row per stored row. Counting and ranking
queries keep one row per record with ``distinct_records`` on the columns they
need; extremes, existence and latest-value queries do not depend on copies
and skip that shuffle. Stations, locations and types compare as exact text.

Each query's reference SQL, in ``station_sql.py``, states the same result
over the raw tables for an in-process SQL engine.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, functions as F

from stormline.functions.arithmetic import float32_average, floor_to_long
from stormline.functions.timecols import HOUR, bucket_of, window_start
from stormline.operators.aggregates import coldest, latest_by
from stormline.operators.bands import BAND, band_exists, band_pairs, band_stats
from stormline.operators.running import Measure, distinct_by_bucket, running
from stormline.sources.records import distinct_records

RED = "red"


def _station_rows(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("station").isNotNull())


def red_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts whose type is exactly ``red`` (case and spaces matter)."""
    return alerts.where(F.col("type") == F.lit(RED))


def _utc_day(ts: str = "ts"):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------- counts and extremes

def readings_per_station(readings: DataFrame) -> DataFrame:
    """Readings per non-null station over all history."""
    rows = distinct_records(_station_rows(readings), "station")
    return rows.groupBy("station").agg(F.count(F.lit(1)).alias("n"))


def readings_per_location(readings: DataFrame) -> DataFrame:
    """Readings per location, counting readings with a non-null station."""
    rows = distinct_records(_station_rows(readings), "location")
    return rows.groupBy("location").agg(F.count(F.lit(1)).alias("n"))


def max_per_station(readings: DataFrame) -> DataFrame:
    return _station_rows(readings).groupBy("station") \
        .agg(F.max("temperature").alias("max_temperature"))


def min_per_station(readings: DataFrame) -> DataFrame:
    return _station_rows(readings).groupBy("station") \
        .agg(F.min("temperature").alias("min_temperature"))


def max_per_location(readings: DataFrame) -> DataFrame:
    """Highest °F per location over all readings, null stations included."""
    return readings.groupBy("location").agg(F.max("temperature").alias("max_temperature"))


def min_per_location(readings: DataFrame) -> DataFrame:
    return readings.groupBy("location").agg(F.min("temperature").alias("min_temperature"))


def extremes_per_location(readings: DataFrame) -> DataFrame:
    return readings.groupBy("location").agg(F.min("temperature").alias("min_temperature"),
                                            F.max("temperature").alias("max_temperature"))


def alerts_per_station(alerts: DataFrame) -> DataFrame:
    """Alerts of any type per non-null station."""
    rows = distinct_records(_station_rows(alerts), "station")
    return rows.groupBy("station").agg(F.count(F.lit(1)).alias("n"))


def alerts_per_type(alerts: DataFrame) -> DataFrame:
    """Alerts per exact type text, counting alerts with a non-null station."""
    rows = distinct_records(_station_rows(alerts), "type")
    return rows.groupBy("type").agg(F.count(F.lit(1)).alias("n"))


def truncated_avg_per_station(readings: DataFrame) -> DataFrame:
    """Count, sum of floor(temperature) in 64 bits, and their quotient, per station.

    Dropping each reading's fraction before summing loses fractions the way
    an integer accumulator does, while staying independent of record order.
    """
    rows = distinct_records(_station_rows(readings), "station", "temperature")
    return rows.groupBy("station").agg(
        F.count(F.lit(1)).alias("n"), F.sum(floor_to_long(F.col("temperature"))).alias("total")
    ).select("station", "n", "total", (F.col("total") / F.col("n")).alias("average"))


def exact_avg_per_station(readings: DataFrame) -> DataFrame:
    rows = distinct_records(_station_rows(readings), "station", "temperature")
    return rows.groupBy("station").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg("temperature").alias("average"))


# ---------------------------------------------------------------- time-band joins

def _reading_side(readings: DataFrame) -> DataFrame:
    return readings.select(
        F.col("partition").alias("reading_partition"), F.col("offset").alias("reading_offset"),
        "station", "location", "temperature", F.col("ts").alias("reading_ts"))


def _alert_side(alerts: DataFrame) -> DataFrame:
    return alerts.select(
        F.col("partition").alias("alert_partition"), F.col("offset").alias("alert_offset"),
        "station", "location", "type", F.col("ts").alias("alert_ts"))


def interval_join_station(readings: DataFrame, alerts: DataFrame,
                          band: timedelta = BAND) -> DataFrame:
    """Every (red alert, reading) pair of one non-null station within ``band`` either way."""
    r = _station_rows(readings)
    a = _station_rows(red_alerts(alerts))
    pairs = band_pairs(
        r.select(F.col("partition").alias("reading_partition"),
                 F.col("offset").alias("reading_offset"), "station", "temperature",
                 F.col("ts").alias("reading_ts")),
        a.select(F.col("partition").alias("alert_partition"),
                 F.col("offset").alias("alert_offset"), "station", F.col("ts").alias("alert_ts")),
        ["station"], "reading_ts", "alert_ts", band, dedupe=True)
    return pairs.select("alert_partition", "alert_offset", "reading_partition", "reading_offset",
                        "station", "temperature", "alert_ts", "reading_ts",
                        F.greatest("alert_ts", "reading_ts").alias("pair_ts"))


def interval_join_location(readings: DataFrame, alerts: DataFrame,
                           band: timedelta = BAND) -> DataFrame:
    """Every (alert of any type, reading) pair at one location within ``band`` either way."""
    r, a = readings, alerts
    pairs = band_pairs(
        r.select(F.col("partition").alias("reading_partition"),
                 F.col("offset").alias("reading_offset"), "location",
                 F.col("station").alias("reading_station"), "temperature",
                 F.col("ts").alias("reading_ts")),
        a.select(F.col("partition").alias("alert_partition"),
                 F.col("offset").alias("alert_offset"), "location", "type",
                 F.col("station").alias("alert_station"), F.col("ts").alias("alert_ts")),
        ["location"], "reading_ts", "alert_ts", band, dedupe=True)
    return pairs.select("alert_partition", "alert_offset", "reading_partition", "reading_offset",
                        "location", "type", "alert_station", "reading_station", "temperature",
                        "alert_ts", "reading_ts")


def red_station_readings(readings: DataFrame, alerts: DataFrame,
                         band: timedelta = BAND) -> DataFrame:
    """Readings within ``band`` of a red alert of their own non-null station."""
    return band_exists(_station_rows(readings), red_alerts(alerts), ["station"], band=band)


def alert_location_readings(readings: DataFrame, alerts: DataFrame,
                            band: timedelta = BAND) -> DataFrame:
    """Readings within ``band`` of an alert of any type at their location."""
    return band_exists(readings, alerts, ["location"], band=band)


def red_location_readings(readings: DataFrame, alerts: DataFrame,
                          band: timedelta = BAND) -> DataFrame:
    """Readings within ``band`` of a red alert at their location, whatever its station."""
    return band_exists(readings, red_alerts(alerts), ["location"], band=band)


def coldest_red_alert(readings: DataFrame, alerts: DataFrame,
                      band: timedelta = BAND) -> DataFrame:
    """At most one row, key ``1``: the coldest reading near a red alert of its station.

    Grouping on the constant key gives no row, not a row of nulls, when no
    reading qualifies. Ties go to the later reading by (ts, partition, offset).
    """
    near = red_station_readings(readings, alerts, band).withColumn("key", F.lit("1"))
    return coldest(near, ["key"], ["station", "temperature"])


def latest_alert_temperature(readings: DataFrame, alerts: DataFrame,
                             band: timedelta = BAND) -> DataFrame:
    """Per location, the temperature of the latest reading near any alert there."""
    return latest_by(alert_location_readings(readings, alerts, band), ["location"],
                     ["temperature"])


def hourly_max_alert_location(readings: DataFrame, alerts: DataFrame,
                              band: timedelta = BAND, width: timedelta = HOUR) -> DataFrame:
    """Per location and hour of the reading, the highest temperature near any alert there."""
    near = alert_location_readings(readings, alerts, band)
    return near.groupBy("location", window_start("ts", width).alias("window_start")) \
        .agg(F.max("temperature").alias("max_temperature"))


def min_per_station_red_zone(readings: DataFrame, alerts: DataFrame,
                             band: timedelta = BAND) -> DataFrame:
    """Per non-null station, the lowest reading near a red alert at the reading's location."""
    near = red_location_readings(_station_rows(readings), alerts, band)
    return near.groupBy("station").agg(F.min("temperature").alias("min_temperature"))


def red_zone_readings(readings: DataFrame, alerts: DataFrame,
                      band: timedelta = BAND) -> DataFrame:
    """Each reading near a red alert at its location, once."""
    rows = readings.select("partition", "offset", "station", "location", "temperature", "ts")
    return band_exists(rows, red_alerts(alerts), ["location"], band=band, dedupe=True)


def alert_context_stats(readings: DataFrame, alerts: DataFrame,
                        band: timedelta = BAND) -> DataFrame:
    """For every alert of a non-null station, statistics of the station's readings in its band.

    Computed from running aggregates at the band's two edges plus per-hour
    totals, so no (alert, reading) pairs are formed.
    """
    a = _station_rows(alerts).select("partition", "offset", "station", "type", "ts")
    stats = band_stats(_station_rows(readings), a, ["station"], "temperature", band=band)
    return stats.select(
        "partition", "offset", "station", "type", "ts",
        F.coalesce("_n", F.lit(0)).alias("n"), F.col("_min").alias("min_temperature"),
        F.col("_max").alias("max_temperature"),
        (F.col("_sum") / F.col("_n")).alias("avg_temperature"))


# ---------------------------------------------------------------- as-of running average

def by_station_hour(rows: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Readings or alerts of a non-null station with their time bucket, shuffled once on (station, bucket)."""
    timed = _station_rows(rows).withColumn("_bucket", bucket_of("ts", width))
    return timed.where(F.col("_bucket").isNotNull()).repartition("station", "_bucket")


def asof_running_totals(readings: DataFrame, alerts: DataFrame,
                        width: timedelta = HOUR) -> DataFrame:
    """Each red alert of a non-null station with the count and floor-sum of its
    station's readings at or before it (a reading at the same instant counts).

    A running count and sum are taken in (ts, side, partition, offset) order, cut into
    time buckets. Only readings in a bucket with a red alert are put in order; those of
    all other buckets count with their bucket's totals. Alerts before the first reading
    have n = 0.
    """
    columns = ["station", "_bucket", "ts", "partition", "offset"]
    r = by_station_hour(readings, width).select(
        *columns, F.lit(0).alias("_side"), floor_to_long(F.col("temperature")).alias("_v"))
    a = by_station_hour(red_alerts(alerts), width).select(
        *columns, F.lit(1).alias("_side"), F.lit(None).cast("long").alias("_v"))
    # The readings lie together by bucket already, so the few buckets with alerts are looked up
    # in a hash table instead of sorting all readings for the join.
    alerted = a.select("station", "_bucket").distinct().hint("shuffle_hash")
    beside = r.join(alerted, ["station", "_bucket"])
    totals = running(distinct_by_bucket(beside.unionByName(a), ["station"], "ts", width),
                     ["station"], "ts", ["ts", "_side", "partition", "offset"],
                     [Measure("n", "count", "_v"), Measure("total", "sum", "_v")],
                     emit=F.col("_side") == 1, bucket="_bucket",
                     history=distinct_by_bucket(r, ["station"], "ts", width))
    return totals.select(
        F.col("partition").alias("alert_partition"), F.col("offset").alias("alert_offset"),
        "station", "ts", "n", F.coalesce("total", F.lit(0).cast("long")).alias("total"))


def with_float32_average(totals: DataFrame) -> DataFrame:
    """Keep alerts with at least one reading and add their 32-bit average."""
    return totals.where(F.col("n") > 0).select(
        "alert_partition", "alert_offset", "station", "ts", "n", "total",
        float32_average(F.col("total"), F.col("n")).alias("average"))


def asof_running_avg(readings: DataFrame, alerts: DataFrame,
                     width: timedelta = HOUR) -> DataFrame:
    """Each red alert of a non-null station with its station's running truncated average.

    Alerts before the station's first reading give no row; later readings
    never change an alert's row.
    """
    return with_float32_average(asof_running_totals(readings, alerts, width))


def hourly_latest_average(asof: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Per station and hour, the average of the hour's latest alert by (ts, partition, offset)."""
    rows = asof.withColumn("window_start", window_start("ts", width)) \
        .withColumnRenamed("alert_partition", "partition") \
        .withColumnRenamed("alert_offset", "offset")
    return latest_by(rows, ["station", "window_start"], ["average"]) \
        .withColumn("type", F.lit(RED))


def red_alert_hourly_avg(readings: DataFrame, alerts: DataFrame,
                         width: timedelta = HOUR) -> DataFrame:
    """Per station and hour holding a red alert, the as-of average of its latest red alert."""
    return hourly_latest_average(asof_running_avg(readings, alerts), width)


def alerts_before_first_reading(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Red alerts of a non-null station raised before the station's first reading."""
    first = _station_rows(readings).groupBy("station").agg(F.min("ts").alias("_first"))
    a = distinct_records(_station_rows(red_alerts(alerts)), "station", "ts")
    return a.join(first, "station", "left") \
        .where(F.col("_first").isNull() | (F.col("_first") > F.col("ts"))) \
        .select("partition", "offset", "station", "ts")


def hourly_avg_red_station(readings: DataFrame, alerts: DataFrame,
                           width: timedelta = HOUR) -> DataFrame:
    """Exact mean of a station's readings in each hour in which it raised a red alert."""
    # Copies share station and hour: one shuffle on (station, hour) serves the
    # de-duplication, the semi join and the aggregate.
    r = _station_rows(readings).select("station", "temperature", "ts", "partition", "offset") \
        .withColumn("window_start", window_start("ts", width)) \
        .repartition("station", "window_start").distinct()
    hours = _station_rows(red_alerts(alerts)) \
        .select("station", window_start("ts", width).alias("window_start")).distinct()
    return r.join(hours, ["station", "window_start"], "left_semi") \
        .groupBy("station", "window_start") \
        .agg(F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("average"))


# ---------------------------------------------------------------- windows and changelogs

def hourly_station_stats(readings: DataFrame, width: timedelta = HOUR) -> DataFrame:
    rows = distinct_records(_station_rows(readings), "station", "temperature", "ts")
    return rows.groupBy("station", window_start("ts", width).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("average"))


def hourly_readings_per_location(readings: DataFrame, width: timedelta = HOUR) -> DataFrame:
    rows = distinct_records(readings, "location", "temperature", "ts")
    return rows.groupBy("location", window_start("ts", width).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"), F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"))


def hourly_alerts_per_type(alerts: DataFrame, width: timedelta = HOUR) -> DataFrame:
    rows = distinct_records(_station_rows(alerts), "type", "ts")
    return rows.groupBy("type", window_start("ts", width).alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("n"))


def window_latest_per_station_hour(readings: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """The newest reading per station and tumbling hour."""
    rows = _station_rows(readings).withColumn("window_start", window_start("ts", width)) \
        .withColumn("_ts", F.col("ts")).withColumn("_partition", F.col("partition")) \
        .withColumn("_offset", F.col("offset"))
    return latest_by(rows, ["station", "window_start"],
                     ["temperature", "location", "_ts", "_partition", "_offset"],
                     order=("_ts", "_partition", "_offset")) \
        .select("station", "window_start", "temperature", "location",
                F.col("_ts").alias("ts"), F.col("_partition").alias("partition"),
                F.col("_offset").alias("offset"))


def latest_reading_per_station(readings: DataFrame) -> DataFrame:
    """Each station's newest reading by (ts, partition, offset); late records never replace it."""
    rows = _station_rows(readings).withColumn("_ts", F.col("ts")) \
        .withColumn("_partition", F.col("partition")).withColumn("_offset", F.col("offset"))
    return latest_by(rows, ["station"], ["_ts", "location", "temperature", "_partition", "_offset"],
                     order=("_ts", "_partition", "_offset")) \
        .select("station", F.col("_ts").alias("ts"), "location", "temperature",
                F.col("_partition").alias("partition"), F.col("_offset").alias("offset"))


def _changelog(readings: DataFrame, measures: list[Measure], value) -> DataFrame:
    rows = distinct_by_bucket(
        _station_rows(readings).select("station", "temperature", "ts", "partition", "offset"),
        ["station"], "ts") \
        .withColumn("_one", F.lit(1)).withColumn("_v", value)
    return running(rows, ["station"], "ts", ["ts", "partition", "offset"], measures,
                   bucket="_bucket")


def changelog_readings_per_station(readings: DataFrame) -> DataFrame:
    """After every reading, its station's running count in (ts, partition, offset) order."""
    out = _changelog(readings, [Measure("n", "count", "_one")], F.lit(None))
    return out.select("partition", "offset", "station", "ts", "n")


def changelog_max_per_station(readings: DataFrame) -> DataFrame:
    out = _changelog(readings, [Measure("max_temperature", "max", "temperature")], F.lit(None))
    return out.select("partition", "offset", "station", "ts", "max_temperature")


def changelog_avg_per_station(readings: DataFrame) -> DataFrame:
    out = _changelog(readings, [Measure("n", "count", "_one"), Measure("total", "sum", "_v")],
                     floor_to_long(F.col("temperature")))
    return out.select("partition", "offset", "station", "ts", "n", "total",
                      (F.col("total") / F.col("n")).alias("average"))


def station_daily_summary(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per station and UTC day: reading statistics and alert counts."""
    r = distinct_records(_station_rows(readings), "station", "temperature", "ts") \
        .groupBy("station", _utc_day().alias("day")).agg(
            F.count(F.lit(1)).alias("n_readings"), F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            F.avg("temperature").alias("avg_temperature"))
    a = distinct_records(_station_rows(alerts), "station", "type", "ts") \
        .groupBy("station", _utc_day().alias("day")).agg(
            F.count(F.lit(1)).alias("n_alerts"),
            F.count(F.when(F.col("type") == F.lit(RED), F.lit(1))).alias("n_red_alerts"))
    return r.join(a, ["station", "day"], "full").select(
        "station", "day", F.coalesce("n_readings", F.lit(0)).alias("n_readings"),
        "min_temperature", "max_temperature", "avg_temperature",
        F.coalesce("n_alerts", F.lit(0)).alias("n_alerts"),
        F.coalesce("n_red_alerts", F.lit(0)).alias("n_red_alerts"))
