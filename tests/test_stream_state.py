"""State kept as ranges and nearest alerts, against plain sets and loops on made-up records."""

import random
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fixtures import at
from stormline.operators import decode
from stormline.plans import station
from stormline.sources.records import ENVELOPE_SCHEMA, READINGS_TOPIC, stream_records
from stormline.streaming import aggregates
from stormline.streaming.sinks import batch_folders, read_latest, run_until_caught_up


def _records(spark, draw, count, topic, first):
    """Made-up records of three stations and places over four days; some are copies of others."""
    rows = []
    for offset in range(first, first + count):
        place, time = draw.choice("LMN"), at(draw.randint(0, 95), draw.randint(0, 59), draw.randint(0, 59))
        field = f'"temperature": {draw.randint(-9, 40)}' if topic == READINGS_TOPIC else f'"type": "{draw.choice(["red", "green"])}"'
        rows.append((topic, draw.choice(["A", "B", None]), f'{{"location": "{place}", {field}}}', time, 0, offset))
    return spark.createDataFrame(rows + rows[:3], ENVELOPE_SCHEMA)


def test_copies_count_once_across_a_restart_and_leave_one_range(spark, scratch):
    draw, counts = random.Random(3), None
    records = _records(spark, draw, 300, READINGS_TOPIC, 0)
    bad = spark.createDataFrame([(READINGS_TOPIC, "A", "made up, not JSON", at(1, 0), 0, 300)], ENVELOPE_SCHEMA)
    for part in (records.where("offset >= 100"), records.where("offset < 250").unionAll(bad)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        counts = aggregates.readings_per_station(stream_records(spark, f"{scratch}/in", 1))
        run_until_caught_up(counts.writeStream.outputMode("update")
                            .foreachBatch(batch_folders(f"{scratch}/out")), f"{scratch}/checkpoint")
    expected = station.readings_per_station(decode.readings(records).distinct())
    assert sorted(map(tuple, read_latest(spark, f"{scratch}/out", counts.schema, ["station"]).collect())) == \
        sorted(map(tuple, expected.collect()))
    state = spark.read.format("statestore").option("operatorId", 1).option("stateVarName", "ranges") \
        .load(f"{scratch}/checkpoint")
    assert [r[0] for r in state.select(F.col("value.bounds")).collect()] == [[0, 300]]
