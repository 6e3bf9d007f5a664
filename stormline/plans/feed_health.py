"""How well the two topics arrive: a daily report of broken records, and what late ones would cost.

``topic_health_report`` counts, per topic and day, the records that are undecodable, sent again,
late, mislabelled or faulty, to see when and where the feed broke. ``grace_period_losses`` shows
how many records and hourly results an hourly job would lose at each grace period, to choose one
before the job goes live. Copies of a stored row count once in both.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from stormline.functions.timecols import HOUR, bucket_of, micros
from stormline.operators import decode
from stormline.operators.running import Measure, running
from stormline.plans.incidents import sensor_fault_readings
from stormline.plans.records import OFFSET_BUCKET, both_topics, sent_again, utc_day
from stormline.sources.records import READINGS_TOPIC

PROBLEMS = ("n_quarantined", "n_resent", "n_late", "n_key_mismatch", "n_faults")
GRACES = tuple(timedelta(minutes=m) for m in (0, 5, 15, 60, 360))


def _with_stream_time(rows: DataFrame, ts: str, offset_bucket: int) -> DataFrame:
    """Each record once, with ``_seen``: the greatest time up to it in its topic partition."""
    once = rows.withColumn("_bucket", F.floor(F.col("offset") / F.lit(offset_bucket))) \
        .repartition("topic", "partition", "_bucket").distinct()
    return running(once, ["topic", "partition"], ts, ["offset"], [Measure("_seen", "max", ts)], bucket="_bucket")


def _checked_records(reading_records: DataFrame, alert_records: DataFrame, path: str) -> DataFrame:
    """Parse every payload once: store what each record holds and which checks it fails."""
    classified = decode.classify_readings(reading_records).withColumn("is_reading", F.lit(True)).unionByName(
        decode.classify_alerts(alert_records).withColumn("is_reading", F.lit(False)), allowMissingColumns=True)
    rejected = F.col("reason").isNotNull()
    checked = classified.select(
        "is_reading", "topic", "partition", "offset", "timestamp", "station", "location", "temperature",
        rejected.alias("n_quarantined"),
        (~rejected & ~F.coalesce(F.col("key") == F.col("payload_station"), F.lit(False))).alias("n_key_mismatch"))
    checked.write.parquet(path)
    return checked.sparkSession.read.schema(checked.schema).parquet(path)


def topic_health_report(reading_records: DataFrame, alert_records: DataFrame, path: str, k: float = 3.0,
                        readings_topic: str = READINGS_TOPIC, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic and UTC day, from its first record to its last: records, and those with each problem.

    The decoded records are stored under ``path``; all checks but the one for resent records read them there.
    """
    checked = _checked_records(reading_records, alert_records, path)
    records = _with_stream_time(
        checked.select("topic", "partition", "offset", "timestamp", "n_quarantined", "n_key_mismatch"),
        "timestamp", offset_bucket).withColumn("n_late", F.col("timestamp") < F.col("_seen"))
    resent = sent_again(both_topics(reading_records, alert_records))
    readings = checked.where(F.col("is_reading") & ~F.col("n_quarantined")).withColumnRenamed("timestamp", "ts")
    faults = sensor_fault_readings(readings, k) \
        .select(F.lit(readings_topic).alias("topic"), F.col("ts").alias("timestamp"))

    def per_day(rows: DataFrame, *counted: str) -> DataFrame:
        return rows.groupBy("topic", utc_day("timestamp").alias("day")).agg(
            *[F.count_if(name).alias(name) for name in counted])

    lists = per_day(records.withColumn("n_records", F.lit(True)), "n_records", "n_quarantined", "n_late", "n_key_mismatch") \
        .unionByName(per_day(resent.withColumn("n_resent", F.lit(True)), "n_resent"), allowMissingColumns=True) \
        .unionByName(per_day(faults.withColumn("n_faults", F.lit(True)), "n_faults"), allowMissingColumns=True)
    counts = ("n_records", *PROBLEMS)
    daily = lists.groupBy("topic", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    # One row per topic and day is left; each also stands for the empty days that follow it.
    following = F.lead("day").over(Window.partitionBy("topic").orderBy("day"))
    spread = daily.withColumn("_last", F.coalesce(F.date_sub(following, 1), F.col("day"))) \
        .withColumn("_day", F.explode(F.sequence("day", "_last")))
    return spread.select("topic", F.col("_day").alias("day"),
                         *[F.when(F.col("_day") == F.col("day"), F.col(c)).otherwise(0).alias(c) for c in counts])


def grace_period_losses(reading_records: DataFrame, alert_records: DataFrame, graces: Sequence[timedelta] = GRACES,
                        offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic and grace period: records and station hours, and those an hourly job would lose or cut short.

    A record is lost when its partition had already reached the end of its hour plus the grace.
    ``graces`` are whole minutes.
    """
    decoded = [classified.where(F.col("reason").isNull()).select("topic", "station", "ts", "partition", "offset")
               for classified in (decode.classify_readings(reading_records), decode.classify_alerts(alert_records))]
    rows = _with_stream_time(decoded[0].unionByName(decoded[1]), "ts", offset_bucket) \
        .withColumn("_hour", bucket_of("ts", HOUR))
    overdue = F.unix_micros("_seen") - (F.col("_hour") + 1) * F.lit(micros(HOUR))
    lost = [F.count_if(overdue >= F.lit(micros(grace))).alias(f"_lost_{i}") for i, grace in enumerate(graces)]
    hours = rows.groupBy("topic", "station", "_hour").agg(F.count(F.lit(1)).alias("_n"), *lost)
    named = F.col("station").isNotNull()
    topics = hours.groupBy("topic").agg(
        F.sum("_n").alias("n"), F.count_if(named).alias("n_hours"),
        F.array(*[F.struct(F.lit(int(grace / timedelta(minutes=1))).alias("grace_minutes"),
                           F.sum(f"_lost_{i}").alias("n_lost"),
                           F.count_if(named & (F.col(f"_lost_{i}") > 0)).alias("n_hours_short"))
                  for i, grace in enumerate(graces)]).alias("_graces"))
    return topics.select("topic", "n", "n_hours", F.inline("_graces")) \
        .select("topic", "grace_minutes", "n", "n_lost", "n_hours", "n_hours_short")
