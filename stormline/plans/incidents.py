"""Reports and series an operations team reads: red-zone incidents, sensor faults, hourly series.

All take decoded readings and alerts, one row per stored row, and count each record once.
Long histories of one busy station or location are cut into time or value buckets, so no
task holds a whole history.
"""

from __future__ import annotations

from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, Window, functions as F

from stormline.functions.timecols import HOUR, micros, window_start
from stormline.operators.bands import BAND
from stormline.operators.running import Measure, distinct_by_bucket, previous_row, running
from stormline.plans.station import hourly_station_stats, red_alerts
from stormline.sources.records import distinct_records

DAY = timedelta(days=1)


def _shifted(ts: str, by: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros(by)))


def _episodes(alerts: DataFrame, band: timedelta) -> DataFrame:
    """Red zones of each location, merged where they overlap or touch."""
    order = ["ts", "partition", "offset"]
    rows = distinct_by_bucket(red_alerts(alerts).select("location", *order), ["location"], "ts", DAY)
    rows = previous_row(rows, ["location"], "ts", order, [], bucket="_bucket")
    apart = F.col("_prev").isNull() | (_shifted("_prev.ts", 2 * band) < F.col("ts"))
    rows = rows.select("location", *order, F.when(apart, F.col("ts")).alias("_opens"))
    rows = running(rows, ["location"], "ts", order, [Measure("_first", "max", "_opens")], width=DAY)
    return rows.groupBy("location", "_first").agg(
        F.max("ts").alias("_last"), F.count(F.lit(1)).alias("n_alerts")).select(
        "location", _shifted("_first", -band).alias("starts_at"),
        _shifted("_last", band).alias("ends_at"), "n_alerts")


def red_zone_episodes(readings: DataFrame, alerts: DataFrame, band: timedelta = BAND) -> DataFrame:
    """One row per unbroken red zone of a location, with its alerts and the readings taken in it.

    A red alert makes its location a red zone for ``band`` before and after it. Episodes and
    readings are stacked in time order, so a reading finds the latest episode begun before it
    without a range join.
    """
    episodes = _episodes(alerts, band)
    starts = episodes.select(
        "location", F.col("starts_at").alias("ts"), F.lit(0).alias("_side"),
        F.struct("starts_at", "ends_at", "n_alerts").alias("_begun"),
        *[F.lit(None).cast(t).alias(c) for c, t in (("partition", "int"), ("offset", "long"),
                                                    ("station", "string"), ("temperature", "double"))])
    taken = readings.select("location", "ts", F.lit(1).alias("_side"),
                            F.lit(None).cast(starts.schema["_begun"].dataType).alias("_begun"),
                            "partition", "offset", "station", "temperature")
    rows = distinct_by_bucket(starts.unionByName(taken), ["location"], "ts")
    rows = running(rows, ["location"], "ts", ["ts", "_side"], [Measure("_episode", "max", "_begun")],
                   bucket="_bucket")
    return rows.where(F.col("ts") <= F.col("_episode.ends_at")) \
        .groupBy("location", F.col("_episode.starts_at").alias("starts_at"),
                 F.col("_episode.ends_at").alias("ends_at"), F.col("_episode.n_alerts").alias("n_alerts")) \
        .agg(F.count("offset").alias("n_readings"), F.count_distinct("station").alias("n_stations"),
             F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"))


def sensor_fault_readings(readings: DataFrame, k: float = 3.0) -> DataFrame:
    """Readings more than ``k`` quartile ranges outside the quartiles of their station.

    Quartiles are exact: ranks are running totals over each station's counts per temperature.
    """
    keyed = readings.where(F.col("station").isNotNull())
    counts = distinct_records(keyed, "station", "temperature") \
        .groupBy("station", "temperature").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running(counts, ["station"], "temperature", ["temperature"], [Measure("_rank", "sum", "_n")],
                     bucket=F.floor("temperature"))
    totals = counts.groupBy("station").agg(F.sum("_n").alias("_total"))
    quartiles = ranked.join(totals, "station").groupBy("station").agg(
        F.min(F.when(4 * F.col("_rank") >= F.col("_total"), F.col("temperature"))).alias("_q1"),
        F.min(F.when(4 * F.col("_rank") >= 3 * F.col("_total"), F.col("temperature"))).alias("_q3"))
    reach = F.lit(float(k)) * (F.col("_q3") - F.col("_q1"))
    fences = quartiles.select("station", (F.col("_q1") - reach).alias("low"),
                              (F.col("_q3") + reach).alias("high"))
    return keyed.join(fences, "station") \
        .where((F.col("temperature") < F.col("low")) | (F.col("temperature") > F.col("high"))) \
        .select("partition", "offset", "station", "location", "temperature", "ts", "low", "high").distinct()


def hourly_series_filled(readings: DataFrame) -> DataFrame:
    """Each station's mean temperature for every hour of its history, gaps filled on a straight line."""
    # One row per station and hour is left here, so a station's window stays short.
    following = Window.partitionBy("station").orderBy("window_start")
    hour = micros(HOUR)
    known = hourly_station_stats(readings).select(
        "station", "n", "average", F.unix_micros("window_start").alias("_from"),
        F.lead(F.unix_micros("window_start")).over(following).alias("_to"),
        F.lead("average").over(following).alias("_next"))
    last = F.coalesce(F.col("_to") - F.lit(hour), F.col("_from"))
    hours = known.select("*", F.explode(F.sequence("_from", last, F.lit(hour))).alias("_at"))
    is_known = F.col("_at") == F.col("_from")
    share = (F.col("_at") - F.col("_from")) / (F.col("_to") - F.col("_from"))
    return hours.select(
        "station", F.timestamp_micros("_at").alias("window_start"),
        F.when(is_known, F.col("n")).otherwise(F.lit(0).cast("long")).alias("n"),
        F.when(is_known, F.col("average"))
        .otherwise(F.col("average") + (F.col("_next") - F.col("average")) * share).alias("average"))


def _windows_over(pane: str, size: int, slide: int) -> Column:
    """Starts of the sliding windows that hold a pane, all in microseconds."""
    newest = F.col(pane) - F.pmod(F.col(pane), F.lit(slide))
    before = F.col(pane) - F.lit(size)
    oldest = before - F.pmod(before, F.lit(slide)) + F.lit(slide)
    return F.explode(F.when(oldest <= newest, F.sequence(oldest, newest, F.lit(slide))))


def rolling_red_station_avg(readings: DataFrame, alerts: DataFrame, size: timedelta = HOUR,
                            slide: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Mean temperature of a station in each sliding window in which it raised a red alert.

    Readings are summed once into panes, the widest slots that never cross a window's edge;
    windows then combine panes, so overlapping windows do not multiply the readings.
    """
    if size <= timedelta(0) or slide <= timedelta(0):
        raise ValueError("size and slide must be positive")
    width, step = micros(size), micros(slide)
    pane = F.unix_micros(window_start("ts", timedelta(microseconds=gcd(width, step)))).alias("_pane")
    summed = distinct_records(readings.where(F.col("station").isNotNull()), "station", "temperature", "ts") \
        .groupBy("station", pane).agg(F.count(F.lit(1)).alias("_n"), F.sum("temperature").alias("_sum"))
    red = red_alerts(alerts).where(F.col("station").isNotNull()).select("station", pane).distinct() \
        .select("station", _windows_over("_pane", width, step).alias("_start")).distinct()
    return summed.select("station", "_n", "_sum", _windows_over("_pane", width, step).alias("_start")) \
        .join(red, ["station", "_start"], "left_semi") \
        .groupBy("station", F.timestamp_micros("_start").alias("window_start")) \
        .agg(F.sum("_n").alias("n"), (F.sum("_sum") / F.sum("_n")).alias("average"))
