"""Runs of words that repeat with a fixed period, such as a phrase pasted over and over.

A run is a stretch of words in which words one period apart are equal, at least
``least_words`` long and three periods, that no neighbouring word extends. Every word
of a run therefore stands in it three times or more. So words that are rarer than that
within their segment of a text split it, again and again until no segment changes;
running text soon falls apart into segments too short for a run.

The segments that survive are scanned lag by lag. A run of period q holds three
multiples of q in a row, so only those places are compared for each lag, which keeps
the scan near linear in the segment, and matches are then extended word by word. Words
are compared as Arrow dictionary numbers, never by hash.

Defined cases: null and empty texts have no words and no runs. Repeated rows each get
their row. Other columns are not touched. One text is handled in one piece.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.llm.words import text_buffer, text_chunks, windows, words_of

LEAST_WORDS = 24
PERIODS = 3
SPLITS = 64  # rounds of splitting; segments that still change then are scanned as they are
PROBES = 1 << 20  # places compared at once
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def segments(words: np.ndarray, texts: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int]]:
    """Start and end of the stretches that may hold a run; ``texts`` is the text number of each word."""
    places, stable = np.arange(len(words)), []
    part = texts.astype(np.int64)
    kinds = int(words.max()) + 1 if len(words) else 1
    for _ in range(SPLITS):
        _, which, counts = np.unique(part * kinds + words[places], return_inverse=True, return_counts=True)
        common = counts[which] >= PERIODS
        edge = np.ones(len(part) + 1, bool)
        edge[1:-1] = part[1:] != part[:-1]
        whole = np.logical_and.reduceat(common, np.flatnonzero(edge)[:-1]) if len(part) else common
        whole = np.repeat(whole, np.diff(np.flatnonzero(edge)))
        stable.append(places[whole])
        places, part = places[common & ~whole], part[common & ~whole]
        if not len(places):
            break
        # A gap in the places is where a rare word stood.
        part = np.cumsum(np.append(False, (np.diff(places) > 1) | (np.diff(part) != 0)))
        long = np.bincount(part)[part] >= least
        places, part = places[long], part[long]
    places = np.sort(np.concatenate([*stable, places]))
    if not len(places):
        return []
    cut = np.flatnonzero((np.diff(places) > 1) | (np.diff(texts[places]) != 0)) + 1
    bounds = zip(places[np.append(0, cut)].tolist(), (places[np.append(cut, len(places)) - 1] + 1).tolist())
    return [(start, end) for start, end in bounds if end - start >= least]


def _first_difference(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements agree, looking only a little further than that."""
    at, size, limit = 0, 64, min(len(left), len(right))
    while at < limit:
        differs = left[at:min(at + size, limit)] != right[at:min(at + size, limit)]
        if differs.any():
            return at + int(differs.argmax())
        at, size = at + size, 2 * size
    return limit


def _probes(words: np.ndarray, low: int):
    """Lags from ``low`` to twice that, each with the multiples where a run of that period may lie."""
    grams = windows(words.astype(np.uint64), min(low, 8))
    lag, last = low, min(2 * low - 1, len(words) // PERIODS)
    while lag <= last:
        lags = np.arange(lag, min(last, lag + max(0, PROBES * lag // len(words))) + 1)
        counts = (len(words) - 1) // lags - 1
        step = np.repeat(lags, counts)
        at = step * (np.arange(len(step)) - np.repeat(np.cumsum(counts) - counts, counts))
        hits = np.flatnonzero(words[at] == words[at + 2 * step])
        at, step = at[hits], step[hits]
        hits = grams[at] == grams[at + step]
        yield at[hits], step[hits]
        lag = int(lags[-1]) + 1


def runs_of(words: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all runs, by start, then period."""
    found: dict[tuple[int, int], int] = {}
    end_at, period_at = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    low = 1
    while PERIODS * low <= len(words):
        for places, lags in _probes(words, low):
            # Multiples of a known run's period give that run again.
            known = (end_at[places] > places + 2 * lags) & (lags % period_at[places] == 0)
            for at, lag in zip(places[~known].tolist(), lags[~known].tolist()):
                if end_at[at] > at + 2 * lag and lag % period_at[at] == 0:
                    continue
                end = at + lag + _first_difference(words[at:], words[at + lag:])
                start = at - _first_difference(words[:at][::-1], words[lag:at + lag][::-1])
                end_at[start:end], period_at[start:end] = end, lag
                if end - start >= max(least, PERIODS * lag):
                    found.setdefault((start, end), lag)
        low *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _measure(column: pa.Array, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and the texts without the repeats."""
    words, first = words_of(*text_buffer(column))
    numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    texts = np.repeat(np.arange(len(column)), np.diff(first))
    keep, rows, owners = np.ones(len(numbers), bool), [], []
    for begin, end in segments(numbers, texts, least):
        owner = int(texts[begin])
        for start, length, period in runs_of(numbers[begin:end], least):
            keep[begin + start + period:begin + start + length] = False
            rows.append((begin + start - int(first[owner]), length, period))
            owners.append(owner)
    bounds = np.searchsorted(np.array(owners, np.int64), np.arange(len(column) + 1)).astype(np.int32)
    parts = np.array(rows, np.int64).reshape(-1, 3)
    runs = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(
        [pa.array(part) for part in parts.T], fields=list(RUN)))
    left = np.append(0, np.cumsum(keep))[first]
    kept = pa.LargeListArray.from_arrays(pa.array(left), words.filter(pa.array(keep)).cast(pa.large_string()))
    return runs, pc.binary_join(kept, pa.scalar(" ", pa.large_string())).cast(pa.string())


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Each row's id, its ``runs`` (start, length, period; in words) and the ``collapsed`` text.

    The collapsed text keeps the first period of every run; its words are joined by one space.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches):
        for part in text_chunks(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column("id"), *_measure(part.column("text"), least_words)],
                                             [id_column, "runs", "collapsed"])

    return rows.mapInArrow(run, f"`{id_column}` {id_type}, runs array<struct<start:long,length:long,period:long>>, "
                                "collapsed string")


def run_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``n_runs``, its most repetitive run, and SHA-256 of all runs and of the collapsed text.

    The most repetitive run has the most periods; on a tie the one that starts first, then the
    one of the shorter period. Its four columns are null where there is no run.
    """
    found = collapse_runs(docs, id_column=id_column, text_column=text_column)
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", *(run[name].cast("string") for name in ("start", "length", "period"))),
                                F.lit("\n"))
    return found.withColumn("best", best).select(
        id_column, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
