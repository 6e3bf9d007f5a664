"""Gaps and resets in ordered logs: silent stations and consumer groups.

Each compares a row with the row before it in its key's order, found by a
running maximum cut into time buckets (``previous_row``), so a key with a
long, dense history is still spread over many tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, functions as F

from stormline.functions.timecols import micros
from stormline.operators.running import distinct_by_bucket, previous_row

STATION_SILENCE = timedelta(hours=6)
COMMIT_SILENCE = timedelta(hours=24)


def _gap_ms(earlier: str, later: str):
    return ((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000)).cast("long")


def station_reporting_gaps(readings: DataFrame, min_gap: timedelta = STATION_SILENCE) -> DataFrame:
    """Silences longer than ``min_gap`` between consecutive readings of a station.

    One row per reading whose predecessor of the same non-null station (by
    ts, partition, offset) is more than ``min_gap`` earlier.
    """
    rows = distinct_by_bucket(
        readings.where(F.col("station").isNotNull()).select("station", "ts", "partition", "offset"),
        ["station"], "ts", timedelta(days=1))
    prev = previous_row(rows, ["station"], "ts", ["ts", "partition", "offset"], [],
                        bucket="_bucket")
    limit = micros(min_gap) // 1000
    return prev.where(F.col("_prev").isNotNull()).select(
        "station", F.col("_prev.ts").alias("silent_from"), F.col("ts").alias("silent_until"),
        _gap_ms("_prev.ts", "ts").alias("gap_ms")) \
        .where(F.col("gap_ms") > F.lit(limit))


def _commits(consumer_offsets: DataFrame) -> DataFrame:
    return consumer_offsets.select("group_id", "topic", "partition", "committed_at",
                                   "committed_offset").distinct()


def consumer_offset_resets(consumer_offsets: DataFrame) -> DataFrame:
    """Commits that move a group's position on a topic partition backwards."""
    prev = previous_row(_commits(consumer_offsets), ["group_id", "topic", "partition"],
                        "committed_at", ["committed_at", "committed_offset"], [],
                        width=timedelta(days=1))
    return prev.where(F.col("committed_offset") < F.col("_prev.committed_offset")).select(
        "group_id", "topic", "partition", "committed_at", "committed_offset",
        F.col("_prev.committed_offset").alias("previous_offset"))


def consumer_commit_gaps(consumer_offsets: DataFrame,
                         min_gap: timedelta = COMMIT_SILENCE) -> DataFrame:
    """Stretches longer than ``min_gap`` in which a group made no commit on a topic partition."""
    prev = previous_row(_commits(consumer_offsets), ["group_id", "topic", "partition"],
                        "committed_at", ["committed_at", "committed_offset"], [],
                        width=timedelta(days=1))
    limit = micros(min_gap) // 1000
    return prev.where(F.col("_prev").isNotNull()).select(
        "group_id", "topic", "partition", F.col("_prev.committed_at").alias("silent_from"),
        F.col("committed_at").alias("silent_until"),
        _gap_ms("_prev.committed_at", "committed_at").alias("gap_ms")) \
        .where(F.col("gap_ms") > F.lit(limit))
