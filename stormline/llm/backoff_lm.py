"""Stupid-backoff language-model scores of documents against the whole corpus.

Documents are hashed into blocks of bounded size. A block explodes its n-grams and asks
for the count of each distinct one once; the requests are partitioned by hash into
buckets, where the blocks' counts add up to the corpus' n-gram table; each block's
n-grams join it there and take the totals home, where every document sums its scores.
Packed arrays keep a row for each block and bucket that share n-grams, never more rows
than n-grams.

An n-gram counts as seen from ``least`` occurrences on. It can't occur more often than
the two shorter ones it is made of, so three words and more are only asked for where
both are seen already: most long n-grams of a corpus are unique and never travel. A word
is scored by its longest seen n-gram, as count over the context's count, times
``BACKOFF`` for each order given up; below bigrams, by its share of all words.

N-grams are told apart by 64 bits of hash. A frequent n-gram is one entry per block, so
it makes no hot key.

Defined cases: null and empty texts have no words and a null score. Repeated rows
are counted and scored each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.llm.words import FOLDED_WORDS, text_buffer, text_chunks, windows, word_hashes

ORDER = 3
BACKOFF = 0.4
LEAST = 2
BLOCK_BYTES = 6 << 20
BUCKETS_PER_BLOCK = 3
ANSWERS = pa.schema([("block", pa.int64()), ("size", pa.int64()), ("bucket", pa.int64()), ("totals", pa.binary())])


def pack_numbers(values: np.ndarray) -> bytes:
    """Unsigned numbers as compressed byte planes; common high bytes take next to no room."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes, asbytes=True)


def unpack_numbers(raw: bytes) -> np.ndarray:
    size = int.from_bytes(raw[:8], "little")
    planes = pa.Codec("zstd").decompress(raw[8:], 8 * size, asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, size).T.copy().view("<u8").ravel()


class Block:
    """The words of a block's documents and what is known about their n-grams."""

    def __init__(self, table: pa.Table, least: int):
        hashes, first = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for part in text_chunks(table.to_batches(), "text"):
            found, places = word_hashes(*text_buffer(part.column("text")), FOLDED_WORDS)
            first.append(places[1:] + first[-1][-1])
            hashes.append(found)
        self.words, self.first, self.least = np.concatenate(hashes), np.concatenate(first), least
        #: How many words of its text stand before each word.
        self.before = np.arange(len(self.words)) - np.repeat(self.first[:-1], np.diff(self.first))
        self.counts: list[np.ndarray] = []  # for each size, how often the n-gram that ends at each word occurs

    def ask(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Words that end an n-gram of ``size`` which may be seen, and its hash."""
        ends = self.before >= size - 1
        if size > 2:
            seen = self.counts[size - 2] >= self.least
            ends &= seen
            ends[1:] &= seen[:-1]
        ends = np.flatnonzero(ends)
        return ends, windows(self.words, size)[ends - size + 1]

    def learn(self, answers: pa.Table, sizes: range) -> None:
        """Take in the totals of all n-grams asked for."""
        for size in sizes:
            ends, grams = self.ask(size)
            own = answers.filter(pc.equal(answers.column("size"), size)).sort_by("bucket").column("totals")
            totals = np.concatenate([np.zeros(0, np.uint64), *(unpack_numbers(x.as_py()) for x in own)])
            counts = np.zeros(len(self.words))
            counts[ends] = totals[np.unique(grams, return_inverse=True)[1]]
            self.counts.append(counts)

    def scores(self) -> tuple[np.ndarray, np.ndarray]:
        """Base-10 logarithm of each word's score, and whether it was scored without context.

        Such a word still lacks the division by the number of all words.
        """
        order = len(self.counts)
        longest = np.minimum(self.before + 1, order)
        log = np.log10(np.maximum(self.counts[0], 1)) + (longest - 1) * np.log10(BACKOFF)
        alone = np.ones(len(log), bool)
        for size in range(2, order + 1):
            seen = np.flatnonzero(self.counts[size - 1] >= self.least)
            log[seen] = np.log10(self.counts[size - 1][seen] / self.counts[size - 2][seen - 1]) \
                + (longest[seen] - size) * np.log10(BACKOFF)
            alone[seen] = False
        return log, alone


def _asker(sizes: range, bits: int, least: int):
    """Requests of one block for its n-grams of the given sizes, a row for each bucket."""
    def ask(table: pa.Table, answers: pa.Table | None = None) -> pa.Table:
        columns: list[list] = [[], [], [], []]
        if len(table):
            block = Block(table, least)
            if answers is not None:
                block.learn(answers, range(1, sizes.start))
            for size in sizes:
                distinct, counts = np.unique(block.ask(size)[1], return_counts=True)
                bucket = distinct >> np.uint64(64 - bits)
                edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(distinct) else []
                steps = np.diff(distinct, prepend=np.uint64(0))
                steps[edges] = distinct[edges]
                for start, end in zip(edges, [*edges[1:], len(distinct)]):
                    for column, value in zip(columns, (size, int(bucket[start]), pack_numbers(steps[start:end]),
                                                       pack_numbers(counts[start:end]))):
                        column.append(value)
        number = table.column("block")[0].as_py() if len(table) else None
        return pa.table([pa.array([number] * len(columns[0]), pa.int64()), pa.array(columns[0], pa.int64()),
                         pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()),
                         pa.array(columns[3], pa.binary())], ["block", "size", "bucket", "grams", "counts"])
    # Spark tells the two forms of grouped functions apart by their arguments.
    return ask if sizes.start > 1 else lambda table: ask(table)


def _count(table: pa.Table) -> pa.Table:
    """Totals of one bucket's n-grams over all blocks, in the order each block asked."""
    asked = [np.cumsum(unpack_numbers(x.as_py()), dtype=np.uint64) for x in table.column("grams")]
    counts = [unpack_numbers(x.as_py()) for x in table.column("counts")]
    grams = np.concatenate(asked)
    order = np.argsort(grams)
    edges = np.flatnonzero(np.append(True, np.diff(grams[order]) > 0))
    totals = np.empty(len(grams), np.uint64)
    sums = np.add.reduceat(np.concatenate(counts)[order], edges)
    totals[order] = np.repeat(sums, np.diff(np.append(edges, len(grams))))
    ends = np.cumsum([len(x) for x in asked])
    return pa.table([table.column("block"), table.column("size"), table.column("bucket"),
                     pa.array([pack_numbers(x) for x in np.split(totals, ends[:-1])], pa.binary())], schema=ANSWERS)


def _scorer(order: int, least: int):
    def score(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs, least)
        block.learn(answers, range(1, order + 1))
        log, alone = (np.concatenate([[0], np.cumsum(x)])[block.first] for x in block.scores())
        return pa.table({"id": docs.column("id"), "n_words": pa.array(np.diff(block.first)),
                         "log": pa.array(np.diff(log)), "n_unigrams": pa.array(np.diff(alone).astype(np.int64))})
    return score


def backoff_scores(docs: DataFrame, folder: str, order: int = ORDER, least: int = LEAST, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each row's id, ``n_words``, ``n_unigrams`` (words scored without context) and ``score``.

    ``score`` is the mean base-10 logarithm of the words' scores. ``least`` is how often an
    n-gram of two words or more must occur to be used. ``folder`` is a new one in shared storage.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    bits = max(1, (blocks * BUCKETS_PER_BLOCK - 1).bit_length())
    parted = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks))).repartition("block").groupBy("block")
    request = "block long, size long, bucket long, grams binary, counts binary"
    # Answers are dealt by block once and serve both the next request and the scores.
    count = lambda asked: asked.groupBy("size", "bucket").applyInArrow(
        _count, "block long, size long, bucket long, totals binary").repartition("block")
    answers = count(parted.applyInArrow(_asker(range(1, min(order, 2) + 1), bits, least), request))
    for longer in range(3, order + 1):
        answers = answers.unionAll(count(parted.cogroup(answers.groupBy("block")).applyInArrow(
            _asker(range(longer, longer + 1), bits, least), request)))
    parted.cogroup(answers.groupBy("block")) \
        .applyInArrow(_scorer(order, least), "id long, n_words long, log double, n_unigrams long").write.parquet(f"{folder}/scores")
    scores = spark.read.schema("id long, n_words long, log double, n_unigrams long").parquet(f"{folder}/scores")
    words = max(1, scores.agg(F.sum("n_words")).first()[0] or 0)
    whole = F.col("log") - F.col("n_unigrams") * F.log10(F.lit(float(words)))
    return scores.select(F.col("id").alias(id_column), "n_words", "n_unigrams",
                         F.when(F.col("n_words") > 0, whole / F.col("n_words")).alias("score"))
