"""Find documents that hold benchmark passages, by latent semantic retrieval.

Benchmark items are cut into passages. TF-IDF weights, with document frequencies
from the whole corpus, turn each passage into a sparse row. A randomised SVD,
distributed over the passages, finds a latent space with far fewer directions than
passages, in which words that keep the same company lie together. In one scan, every
stretch of every document is projected into it; stretches near a passage by cosine
are candidates, though they may share none of its rare words. So that no copy is
lost to the small space, stretches that share enough weight with a passage word for
word are candidates too. A candidate counts when the longest common subsequence
of words covers nearly all of the passage, or, for a paraphrase, a good part of it
together with most of the passage's closing words, where an item's answer stands.

The benchmark is the query set and is handled in blocks of bounded size, each
against the whole corpus. Texts are never shuffled.

Defined cases: null and empty texts and items match nothing; items shorter than
``MIN_WORDS`` words are too short to tell and are left out. Repeated documents are
each reported. Case and ASCII punctuation don't matter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.llm.words import BARE_WORDS, text_buffer, text_chunks, word_hashes

PASSAGES = 5000  # searched for in one scan of the corpus
PASSAGE = 64  # words of a passage, and of a stretch of a document
STRIDE = 16
SEARCH_BYTES = 1 << 18  # of text searched at once
MIN_WORDS = 8
GROUP = 128  # passages multiplied at once
RANK = 64  # directions of the latent space, at most a quarter of the passages
SPARE = 8  # further directions while the space is sought
ROUNDS = 3
LATENT_NEAR = 0.8
NEAR = 0.4
HELD = 0.49  # of two neighbouring stretches that a copy lies in, one has half its weight
COPIED, PARAPHRASED, ANSWERED = 0.8, 0.5, 0.6


def common_subsequence(left: list[int], right: list[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    places: dict[int, int] = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    row = full
    for word in right:
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return len(left) - row.bit_count()


def cut_passages(items: list[tuple[int, str]]) -> tuple[list[int], list[np.ndarray]]:
    """Item id and words of each passage; long items give several of nearly equal length."""
    hashes, first = word_hashes(*text_buffer(pa.array([text for _, text in items], pa.large_string())), BARE_WORDS)
    owners, passages = [], []
    for (item, _), start, end in zip(items, first, first[1:]):
        if end - start >= MIN_WORDS:
            for words in np.array_split(hashes[start:end], -(-(end - start) // PASSAGE)):
                owners.append(item)
                passages.append(words)
    return owners, passages


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the hashes that are in the sorted vocabulary, and their places in it."""
    places = np.searchsorted(vocabulary, hashes)
    places[places == len(vocabulary)] = 0
    found = np.flatnonzero(vocabulary[places] == hashes)
    return found, places[found]


def word_rarity(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequency of each vocabulary word over all documents."""
    def count(batches):
        held, docs = np.zeros(len(vocabulary), np.int64), 0
        for part in text_chunks(batches, "text"):
            hashes, first = word_hashes(*text_buffer(part.column("text")), BARE_WORDS)
            found, features = _known(hashes, vocabulary)
            owner = np.searchsorted(first, found, side="right") - 1
            pairs = np.sort(owner * len(vocabulary) + features)
            distinct = pairs[np.append(True, pairs[1:] != pairs[:-1])] if len(pairs) else pairs
            held += np.bincount(distinct % len(vocabulary), minlength=len(vocabulary))
            docs += len(part)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(np.flatnonzero(held), -1)),
                                          pa.array(np.append(held[held > 0], docs))], ["feature", "docs"])

    rows = texts.select("text").mapInArrow(count, "feature long, docs long").groupBy("feature") \
        .agg(F.sum("docs").alias("docs")).toPandas()
    total = max(1, int(rows.loc[rows["feature"] < 0, "docs"].sum()))
    rarity = np.full(len(vocabulary), np.log(total + 1.0))
    rows = rows[rows["feature"] >= 0]
    rarity[rows["feature"]] = np.log((total + 1.0) / rows["docs"])
    return rarity


def latent_basis(passages: DataFrame, rarity: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors (words by rank) of the passages' TF-IDF rows, by a randomised SVD.

    ``passages`` has the columns ``group`` and the array ``features``. Rows have length 1, so a
    long passage counts no more than a short one. Each round multiplies random directions by the
    rows and back, group by group, and adds the products up by word.
    """
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(rarity), rank + SPARE)))[0]
    names = [f"along_{i}" for i in range(basis.shape[1])]
    schema = "feature int, " + ", ".join(f"{name} double" for name in names)

    def through(directions: np.ndarray):
        def multiply(rows: pd.DataFrame) -> pd.DataFrame:
            words, places = np.unique(np.concatenate(rows["features"].tolist()), return_inverse=True)
            matrix = np.zeros((len(rows), len(words)))
            np.add.at(matrix, (np.repeat(np.arange(len(rows)), rows["features"].map(len)), places), rarity[words[places]])
            matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
            product = pd.DataFrame(matrix.T @ (matrix @ directions[words]), columns=names)
            product.insert(0, "feature", words)
            return product
        return multiply

    for _ in range(ROUNDS):
        sums = passages.groupBy("group").applyInPandas(through(basis), schema) \
            .groupBy("feature").agg(*[F.sum(name).alias(name) for name in names]).toPandas()
        product = np.zeros_like(basis)
        product[sums["feature"]] = sums[names]
        strength, turn = np.linalg.eigh(basis.T @ product)
        found, basis = basis @ turn[:, ::-1][:, :rank], np.linalg.qr(product)[0]
    return found[:, strength[::-1][:rank] > 1e-9 * strength[-1]]


def _stretch_sums(values: np.ndarray, block: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Sum of the words' values over each stretch; ``block`` has each word's block, ``owner`` each block's text."""
    sums = np.zeros((len(owner), *values.shape[1:]), np.float32)
    if len(block):
        edge = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        sums[block[edge]] = np.add.reduceat(values, edge, axis=0)
    total = sums.copy()
    for shift in range(1, min(PASSAGE // STRIDE, len(owner))):
        same = np.flatnonzero(owner[shift:] == owner[:-shift])
        total[same] += sums[same + shift]
    return total


class PassageIndex:
    """Passages in their latent space and word by word, ready to search documents for."""

    def __init__(self, owners: list[int], passages: list[np.ndarray], vocabulary: np.ndarray,
                 rarity: np.ndarray, basis: np.ndarray):
        self.owners, self.passages, self.vocabulary = owners, [p.tolist() for p in passages], vocabulary
        self.counts = [Counter(p) for p in self.passages]
        self.weights = (rarity ** 2).astype(np.float32)
        self.basis = (rarity[:, None] * basis).astype(np.float32)
        self.groups = []
        for start in range(0, len(passages), GROUP):
            features = [np.searchsorted(vocabulary, p) for p in passages[start:start + GROUP]]
            words, places = np.unique(np.concatenate(features), return_inverse=True)
            rows = np.zeros((len(words), len(features)), np.float32)
            np.add.at(rows, (places, np.repeat(np.arange(len(features)), [len(f) for f in features])), 1)
            length = np.maximum(np.sqrt(self.weights[words] @ rows ** 2), 1e-9)
            latent = np.stack([self.basis[f].sum(axis=0) for f in features])
            latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
            self.groups.append((start, words, self.weights[words, None] * rows / length, length, latent))

    def candidates(self, hashes: np.ndarray, first: np.ndarray):
        """(start word, text, passage) of all stretches near a passage or holding much of it."""
        blocks = -(-np.diff(first) // STRIDE)
        owner = np.repeat(np.arange(len(blocks)), blocks)
        offset = np.cumsum(blocks) - blocks
        found, features = _known(hashes, self.vocabulary)
        text = np.searchsorted(first, found, side="right") - 1
        block = offset[text] + (found - first[text]) // STRIDE
        near = NEAR * np.sqrt(_stretch_sums(self.weights[features], block, owner))
        meaning = _stretch_sums(self.basis[features], block, owner)
        meaning /= np.maximum(np.linalg.norm(meaning, axis=1, keepdims=True), 1e-9)
        for start, words, rows, length, latent in self.groups:
            places = np.full(len(self.vocabulary), -1)
            places[words] = np.arange(len(words))
            places = places[features]
            shared = places >= 0
            along = _stretch_sums(rows[places[shared]], block[shared], owner)
            held = (along > 0) & (along >= np.minimum(near[:, None], HELD * length))
            for place, column in np.argwhere(held | (meaning @ latent.T >= LATENT_NEAR)).tolist():
                word = first[owner[place]] + (place - offset[owner[place]]) * STRIDE
                yield int(word), int(owner[place]), start + column

    def matches(self, hashes: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """For each (text, item) that holds a passage: the share of it in common, and the stretch's first word."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for start, text, number in self.candidates(hashes, first):
            words, key = self.passages[number], (text, self.owners[number])
            low, high = max(first[text], start - STRIDE), min(first[text + 1], start + PASSAGE + STRIDE)
            seen = hashes[low:high].tolist()
            # Words that the stretch lacks can't be in common, in whatever order the others stand.
            counts = self.counts[number]
            if len(words) - sum(map(counts.__getitem__, counts.keys() - seen)) < PARAPHRASED * len(words):
                continue
            share = common_subsequence(words, seen) / len(words)
            closing = words[-max(3, len(words) // 4):]
            answered = common_subsequence(closing, seen) >= ANSWERED * len(closing)
            if (share >= COPIED or share >= PARAPHRASED and answered) and share > best.get(key, (0, 0))[0]:
                best[key] = (share, int(start - first[text]))
        return best


def passage_indexes(texts: DataFrame, benchmark: DataFrame, item_column: str = "item_id") -> Iterator[PassageIndex]:
    """An index for each block of benchmark items; ``texts`` has the corpus in the column ``text``."""
    spark = texts.sparkSession
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col("text").cast("string").alias("text")) \
        .where("text is not null")
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    size = items.agg(F.sum(F.ceil(words / PASSAGE))).first()[0] or 0
    blocks = -(-size // PASSAGES)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).orderBy("item", "text")
        owners, passages = cut_passages([(r["item"], r["text"]) for r in part.collect()])
        if not passages:
            continue
        vocabulary = np.unique(np.concatenate(passages))
        rarity = word_rarity(texts, vocabulary)
        features = spark.createDataFrame([(n // GROUP, np.searchsorted(vocabulary, p).tolist())
                                          for n, p in enumerate(passages)], "group int, features array<int>")
        basis = latent_basis(features, rarity, min(RANK, -(-len(passages) // 4)))
        yield PassageIndex(owners, passages, vocabulary, rarity, basis)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id") -> DataFrame:
    """One row per document and benchmark item it holds: ids, ``overlap`` (0 to 1) and ``word`` where it begins."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    result = f"`{id_column}` long, `{item_column}` long, overlap double, word long"
    found = docs.sparkSession.createDataFrame([], result)
    for index in passage_indexes(texts, benchmark, item_column):
        found = found.unionAll(texts.mapInArrow(_searcher(index, id_column, item_column), result))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The rows whose text holds no benchmark item, with all their columns."""
    def without(index: PassageIndex):
        def clean(batches):
            for part in text_chunks(batches, text_column, SEARCH_BYTES):
                keep = np.ones(len(part), bool)
                keep[[text for text, _ in index.matches(*word_hashes(*text_buffer(part.column(text_column)), BARE_WORDS))]] = False
                yield part.filter(pa.array(keep))
        return clean

    kept = docs
    for index in passage_indexes(docs.select(F.col(text_column).cast("string").alias("text")), benchmark, item_column):
        kept = kept.mapInArrow(without(index), docs.schema)
    return kept


def _searcher(index: PassageIndex, id_column: str, item_column: str):
    def search(batches):
        for part in text_chunks(batches, "text", SEARCH_BYTES):
            best = index.matches(*word_hashes(*text_buffer(part.column("text")), BARE_WORDS))
            ids = part.column("id").to_pylist()
            rows = [(ids[text], item, share, word) for (text, item), (share, word) in sorted(best.items())]
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                [id_column, item_column, "overlap", "word"])
    return search
