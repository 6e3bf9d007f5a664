"""Hard negatives against a full sort of all scores, on made-up vectors."""

import math
import random

from pyspark.sql import functions as F

from stormline.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank string"


def plain_negatives(rows, anchors, positives=5, negatives=5, percent=80):
    found = []
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in rows:
        if anchor % anchors:
            continue
        ranked = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
        for high, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            high = -high
            near = [r for r in ranked if r[2] != label and percent * high <= -100 * r[0] <= 100 * high][:negatives]
            found += [(anchor, positive, place, i, high, -s) for place, (s, i, _) in enumerate(near, 1)]
    return sorted(found)


def test_negatives_equal_a_full_sort(spark, scratch, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 60)
    monkeypatch.setattr(mining, "LOT", 10)
    draw = random.Random(6)
    rows = []
    for i in range(400):
        vector = [draw.choice([-0.5, 0.0, 0.25, 0.5, draw.gauss(0.2, 0.3)]) for _ in range(6)]
        rows.append((i, vector, draw.choice([0, 0, 0, 1, 2]), "x", "x"))
    odd = [(400, None, 1), (405, [0.5, None], 1), (410, [math.nan] * 6, 1), (415, [math.inf] * 6, 0), (420, [0.5] * 6, None),
           (425, [0.5] * 3, 0), (430, [], 0), (435, [0.5] * 6, 9)]
    table = spark.createDataFrame(rows + [(*r, None, None) for r in odd] + rows[:20], SCHEMA).repartition(4)
    got = mining.hard_negatives(table, F.col("id") % 5 == 0, f"{scratch}/all")
    sound = rows + [(*r, None, None) for r in odd if r[0] in (425, 430, 435)]
    single = spark.createDataFrame([r[:1] + (r[1],) for r in sound], "i long, v array<float>").collect()
    whole = [(i, label, [math.floor(256 * x) for x in v]) for (i, v), (_, _, label, *_) in zip(single, sound)]
    assert sorted(tuple(r) for r in got.collect()) == plain_negatives(whole, 5)


def test_no_rows_give_no_negatives(spark, scratch):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("id") % 5 == 0, f"{scratch}/none").count() == 0
