"""The order-dependent truncating average: an integer total truncated after every addition.

Per station, readings in (ts, partition, offset) order update a 64-bit total
as ``total = trunc(total + temperature)`` (toward zero). Written as
``total + floor(t)`` plus one whenever t has a fraction and ``total +
floor(t)`` is negative, the fold equals the sum of floors except where the
running total dips below zero.

So each reading turns an entry total into an exit total, and so does any stretch of
readings: it adds a constant, plus one for each of its *steps* that lies above the
entry total. Such functions combine in any grouping, which splits the sequential fold by
hour, so that no task holds a station's readings:

1. Per (station, hour): the sum of floors ``ks``, the number of fractional
   readings ``m``, and two thresholds on the total entering the hour. At or
   above ``hi`` no reading of the hour is corrected (the hour adds ``ks``);
   below ``lo`` every fractional one is (it adds ``ks + m``).
2. Only hours whose entry total can fall between the thresholds, given the
   bounds ``[floors so far, floors so far + fractional readings so far]``,
   have steps; these are found from their readings, all hours at once.
3. Per station, one pass over its hours, a short row each.
"""

from __future__ import annotations

import sys
from bisect import bisect_right, insort
from datetime import timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window, functions as F

from stormline.functions.timecols import HOUR, bucket_of
from stormline.sources.records import distinct_records

# The per-group pandas steps below travel to Python workers by value, so the
# workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _summaries(rows: DataFrame) -> DataFrame:
    """Per (station, hour): floor sum, fractional count and the two entry thresholds."""
    order = Window.partitionBy("station", "chunk").orderBy("ts", "partition", "offset")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    local = rows.select(
        "station", "chunk", "k", "frac",
        F.sum("k").over(upto).alias("_f"),
        F.coalesce(F.sum(F.col("frac").cast("long")).over(before), F.lit(0)).alias("_c"))
    return local.groupBy("station", "chunk").agg(
        F.sum("k").alias("ks"), F.sum(F.col("frac").cast("long")).alias("m"),
        F.min(F.when(F.col("frac"), -F.col("_f") - F.col("_c"))).alias("lo"),
        F.max(F.when(F.col("frac"), -F.col("_f"))).alias("hi"))


def exit_total(entry: int, add: int, steps: list[int]) -> int:
    """The total after a stretch of readings; ``steps`` ascend."""
    return entry + add + len(steps) - bisect_right(steps, entry)


def find_steps(readings: list[tuple[int, bool]], low: int, high: int) -> tuple[int, list[int]]:
    """Constant and steps of a stretch for entry totals from ``low`` to ``high``.

    A reading is its floor and whether it has a fraction.
    """
    add, steps = 0, []
    for floor, fraction in readings:
        if fraction:
            # The least entry total from which this reading no longer meets a negative sum.
            least, most = low, high + 1
            while least < most:
                middle = (least + most) // 2
                if exit_total(middle, add, steps) + floor >= 0:
                    most = middle
                else:
                    least = middle + 1
            if least > high:
                add += 1
            elif least > low:
                insort(steps, least)
        add += floor
    return add, steps


def _fold_hour(rows: pd.DataFrame) -> pd.DataFrame:
    """Constant and steps of one station-hour within the bounds of its entry total."""
    rows = rows.sort_values(["ts", "partition", "offset"])
    first = rows.iloc[0]
    add, steps = find_steps(list(zip(rows["k"].tolist(), rows["frac"].tolist())), int(first["low"]), int(first["high"]))
    return pd.DataFrame({"station": [first["station"]], "chunk": [first["chunk"]], "add": [add], "steps": [steps]})


def _fold_station(hours: pd.DataFrame) -> pd.DataFrame:
    """A station's final total from its hours."""
    total, hours = 0, hours.sort_values("chunk")
    for add, steps in zip(hours["add"].tolist(), hours["steps"]):
        total = exit_total(total, add, list(steps))
    return pd.DataFrame({"station": hours["station"].iloc[:1], "total": [total]})


def exact_fold_avg(readings: DataFrame, work_folder: str, width: timedelta = HOUR) -> DataFrame:
    """Per station: n, the truncating fold's final total, and total / n."""
    spark = readings.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.mode("overwrite").parquet(f"{work_folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work_folder}/{name}")

    rows = distinct_records(readings.where(F.col("station").isNotNull()), "station", "temperature", "ts") \
        .withColumn("chunk", bucket_of("ts", width)) \
        .withColumn("k", F.floor("temperature").cast("long")) \
        .withColumn("frac", F.col("temperature") != F.floor("temperature"))
    rows = stored(rows, "rows")  # narrow; every later step reads them
    earlier = Window.partitionBy("station").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    low = F.coalesce(F.sum("ks").over(earlier), F.lit(0))
    bounded = stored(_summaries(rows).select(
        "*", low.alias("low"), (low + F.coalesce(F.sum("m").over(earlier), F.lit(0))).alias("high")), "hours")
    stepped = F.col("hi").isNotNull() & (F.col("low") < F.col("hi")) & (F.col("high") >= F.col("lo"))
    # Without steps, either no reading of the hour is corrected or every fractional one.
    add = F.col("ks") + F.when(F.col("high") < F.col("lo"), F.col("m")).otherwise(0)
    plain = bounded.where(~stepped).select("station", "chunk", add.alias("add"),
                                           F.array().cast("array<long>").alias("steps"))
    folded = rows.join(bounded.where(stepped).select("station", "chunk", "low", "high"), ["station", "chunk"]) \
        .groupBy("station", "chunk").applyInPandas(_fold_hour, "station string, chunk long, add long, steps array<long>")
    hours = stored(plain.unionByName(folded), "functions")
    sums = hours.groupBy("station").agg(F.sum("add").alias("total"), F.max(F.size("steps")).alias("_steps"))
    followed = hours.join(sums.where("_steps > 0").select("station"), "station", "left_semi") \
        .groupBy("station").applyInPandas(_fold_station, "station string, total long")
    totals = sums.where("_steps = 0").select("station", "total").unionByName(followed)
    counts = rows.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(totals, "station").select(
        "station", "n", "total", (F.col("total") / F.col("n")).alias("average"))
