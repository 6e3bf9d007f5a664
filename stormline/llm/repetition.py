"""Quality rules for documents, with in-document repetition found by suffix arrays.

Per document: basic word, symbol and line counts, then the repeated passages.
Documents in which some eight words occur twice get a suffix array over their
words (prefix doubling, many documents at once). Neighbouring suffixes' longest
common prefixes give the LCP intervals; the deepest interval that holds a suffix
is the longest repeated passage starting at that word. The union of those spans
and the longest single passage decide.

Defined cases: a null or empty text has no words, fails the basic rules and is
not kept. Equal documents get equal results. Extra columns are not touched.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.llm.words import (IS_WHITE, line_hashes, mix, text_buffer, text_chunks, text_sums,
                                 windows, word_hashes)

SYMBOLS = "#*$%&|<>"
WINDOW = 8
_IS_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "covered_words long, longest_repeat long, base_failed boolean, kept boolean")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; fractions are of a document's words."""

    min_words: int = 20
    max_repeat_percent: int = 30
    passage_words: int = 16
    max_covered: float = 0.25
    max_longest: float = 0.2


def suffix_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Length of the longest passage that starts at each word and occurs again in the same text.

    ``texts`` is the text number of each word, ascending. Occurrences may overlap.
    """
    size = len(words)
    if not size:
        return np.zeros(0, np.int64)
    _, first = np.unique(mix(words ^ mix(texts.astype(np.uint64))), return_inverse=True)
    ranks, span = [first.astype(np.int64)], 1
    while True:
        rank = ranks[-1]
        after = np.zeros(size, np.int64)
        if span < size:
            same = texts[span:] == texts[:-span]
            after[:-span] = np.where(same, rank[span:] + 1, 0)
        key = rank * (size + 1) + after
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        span *= 2
        if rank[order[-1]] == size - 1:
            break
        ranks.append(rank)
    left, right = order[:-1], order[1:]
    common = np.zeros(size - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < size) & (b < size)
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        equal = inside & (texts[a] == texts[left]) & (texts[b] == texts[right])
        equal &= ranks[level][a] == ranks[level][b]
        common += np.where(equal, 1 << level, 0)
    longest = np.zeros(size, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Mark the positions inside the union of spans."""
    ends = np.zeros(size, np.int64)
    ends[starts] = starts + lengths
    return np.maximum.accumulate(ends) > np.arange(size) if size else np.zeros(0, bool)


def measure(column: pa.Array, rules: QualityRules) -> dict[str, np.ndarray]:
    """All rule columns for a column of texts."""
    data, offsets = text_buffer(column)
    hashes, first = word_hashes(data, offsets)
    count = np.diff(first)
    texts = np.repeat(np.arange(len(column)), count)
    white, lead = IS_WHITE[data], (data & 0xC0) != 0x80
    lines, first_line = line_hashes(data, offsets)
    line_text = np.repeat(np.arange(len(column)), np.diff(first_line))
    unique_lines = np.unique(mix(lines ^ mix(line_text.astype(np.uint64))), return_index=True)[1]
    distinct = np.bincount(line_text[unique_lines], minlength=len(column))

    joined = windows(hashes, WINDOW)
    whole = texts[:len(joined)] == texts[WINDOW - 1:] if len(joined) else np.zeros(0, bool)
    keys = mix(joined ^ mix(texts[:len(joined)].astype(np.uint64)))[whole]
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.flatnonzero(whole)[np.isin(keys, twice)] if len(twice) else np.zeros(0, np.int64)
    repeat_words = text_sums(covered(repeated, WINDOW, len(hashes)), first)

    passages, longest = np.zeros(len(column), np.int64), np.zeros(len(column), np.int64)
    if len(repeated):
        suspects = np.isin(texts, texts[repeated])
        lengths = np.zeros(len(hashes), np.int64)
        lengths[suspects] = suffix_repeats(hashes[suspects], texts[suspects])
        np.maximum.at(longest, texts[repeated], lengths[repeated])
        long = np.flatnonzero(lengths >= rules.passage_words)
        passages = text_sums(covered(long, lengths[long], len(hashes)), first)
    failed = (count < rules.min_words) | (100 * repeat_words > rules.max_repeat_percent * count)
    kept = ~failed & (passages <= rules.max_covered * count) & (longest <= rules.max_longest * count)
    return {"n_words": count, "word_chars": text_sums(lead & ~white, offsets),
            "n_symbols": text_sums(_IS_SYMBOL[data], offsets),
            "n_dup_lines": np.diff(first_line) - distinct, "n_repeat_words": repeat_words,
            "covered_words": passages, "longest_repeat": longest, "base_failed": failed, "kept": kept}


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: its id, the counts, ``base_failed`` and ``kept``."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches):
        for part in text_chunks(batches, "text"):
            columns = measure(part.column("text"), rules)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), *map(pa.array, columns.values())], [id_column, *columns])

    return rows.mapInArrow(run, f"`{id_column}` {id_type}, {RESULT}")


def keep_good(docs: DataFrame, text_column: str = "text", rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows that the rules keep, with all their columns."""
    def run(batches):
        for part in text_chunks(batches, text_column):
            yield part.filter(pa.array(measure(part.column(text_column), rules)["kept"]))

    return docs.mapInArrow(run, docs.schema)
