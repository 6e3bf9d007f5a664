"""Runs of repeated words against a plain search of all lags, on made-up words."""

import random

import numpy as np
import pyarrow as pa

from stormline.llm.periodic import collapse_runs, run_report, runs_of, segments


def plain_runs(words, least):
    """Every maximal stretch of one period, by comparing all words at every lag."""
    found = {}
    for lag in range(1, len(words) // 3 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            if at > start and at + lag - start >= max(least, 3 * lag):
                found.setdefault((start, at + lag), lag)
            at += 1
    return sorted((start, end - start, lag) for (start, end), lag in found.items())


def made_up_words(draw):
    words = [draw.randrange(draw.choice([1, 2, 3, 30])) for _ in range(draw.randint(0, 100))]
    for _ in range(draw.randint(0, 3)):
        if len(words) > 10:
            start, period = draw.randrange(len(words)), draw.randint(1, 12)
            for i in range(start + period, min(len(words), start + period * draw.randint(2, 9) + 3)):
                words[i] = words[i - period]
    return words


def test_runs_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(1500):
        words, least = made_up_words(draw), draw.choice([4, 7, 24])
        assert runs_of(np.array(words, np.int64), least) == plain_runs(words, least)


def test_splitting_keeps_every_run_whole():
    draw = random.Random(4)
    for _ in range(500):
        words = made_up_words(draw)
        kept = segments(np.array(words, np.int64), np.zeros(len(words), np.int64), 6)
        for start, length, _ in plain_runs(words, 6):
            assert any(low <= start and start + length <= high for low, high in kept)


def test_texts_keep_the_first_period(spark):
    draw = random.Random(5)
    texts = [None, "", " \n ", "word", "é\u00a0x " * 40, "a " * 200_000]
    texts += [" ".join(f"w{x}" for x in made_up_words(draw)) for _ in range(80)]
    rows = [(i, text, "clash", i) for i, text in enumerate(texts)] + [(4, texts[4], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int").repartition(3)
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").split(" ") if w]
        runs = [(0, len(words), 1)] if i == 5 else plain_runs(words, 24)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(run) for run in got[i]["runs"]] == runs
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
    report = run_report(docs).collect()
    assert len(report) == len(rows) and all(r["runs_sha256"] and r["collapsed_sha256"] for r in report)
    assert {(r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"])
            for r in report if r["doc_id"] == 4} == {(1, 0, 40, 1, 40_000)}
    assert run_report(docs.limit(0)).count() == 0


def test_most_periods_win(spark):
    text = " ".join([*"abcde" * 5, "x", *"fgh" * 9, "y", *"kl" * 20])
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (3, 54, 40, 2, 20_000)
