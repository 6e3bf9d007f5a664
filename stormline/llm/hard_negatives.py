"""Hard negatives for embedding training, by Fagin's threshold algorithm.

For each anchor row, its best rows of the same label are positives, and the rows of
other labels that score nearly as high as a positive are that positive's hard negatives.
Scores are exact integer inner products.

Rows are dealt into blocks and anchors into lots, both of bounded size, and every lot
meets every block once. A block keeps its rows sorted along each dimension. For an
anchor, all lists are read from the end that its component's sign makes best; a row seen
for the first time is scored in full. No unseen row can score above the threshold, the
anchor's product with the values last read, so reading stops as soon as the threshold is
strictly below what every open question of the anchor still needs: the k-th best score
found for it, or the least score it allows. The blocks' best rows are then merged.

Defined cases: rows with a null label, a null vector, or a null or non-finite component
take no part. Rows that share an id count as one, the one that sorts first by label and
vector. Vectors of different length are compared on the dimensions they share. An anchor
without other rows of its label has no positives and no result. Scores must fit 53 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096  # rows sorted together
LOT = 4096  # anchors that meet a block in one call
FIRST_READ = 16  # entries read from each list before the first look at the threshold
SCALE = 256


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """``id``, ``label`` and ``vector`` (components times SCALE, rounded down) of the rows that take part."""
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & finite) \
        .select(F.col(id_column).cast("long").alias("id"), F.struct(
            F.col(label_column).cast("string").alias("label"),
            F.transform(vector, lambda x: F.floor(F.lit(SCALE) * x)).alias("vector")).alias("row")) \
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; floats hold the integers exactly."""
    lists = vectors.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place < width
    matrix[row[inside], place[inside]] = lists.flatten().to_numpy(zero_copy_only=False)[inside]
    return matrix


class SortedRows:
    """Rows with one list per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0).astype(np.int32)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray,
             count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores from ``low`` to ``high``: ids and scores of its ``count`` best allowed rows.

        Higher scores come first, ties by smaller id.
        """
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        size, depth, step = len(self.ids), 0, FIRST_READ
        unseen, scores = np.ones(size, bool), np.full(size, -np.inf)
        open_ranges = np.arange(len(low))
        found: list = [(self.ids[:0], scores[:0])] * len(low)
        while len(open_ranges):
            end = min(size, depth + step)
            from_top, from_bottom = self.lists[size - end:size - depth, up], self.lists[depth:end, down]
            fresh = np.zeros(size, bool)
            fresh[from_top.ravel()] = fresh[from_bottom.ravel()] = True
            fresh = np.flatnonzero((fresh | (end == size)) & unseen)
            unseen[fresh] = False
            scores[fresh] = np.where(allowed[fresh], self.vectors[fresh] @ anchor, -np.inf)
            threshold = -np.inf if end == size else (
                anchor[up] @ self.vectors[from_top[0], up] + anchor[down] @ self.vectors[from_bottom[-1], down])
            still = []
            for number in open_ranges:
                inside = np.flatnonzero((scores >= low[number]) & (scores <= high[number]) & (scores > -np.inf))
                if len(inside) > count:
                    kth = -np.partition(-scores[inside], count - 1)[count - 1]
                    inside = inside[scores[inside] >= kth]
                needed = scores[inside].min() if len(inside) >= count else low[number]
                if threshold < needed or end == size:
                    inside = inside[np.argsort(-scores[inside], kind="stable")][:count]
                    found[number] = self.ids[inside], scores[inside]
                else:
                    still.append(number)
            open_ranges, depth, step = np.array(still, np.int64), end, 2 * step
        return found


def _columns(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (table.column("id").to_numpy(), np.array(table.column("label").to_pylist(), object),
            _matrix(table.column("vector"), width))


def _width(*tables: pa.Table) -> int:
    """Dimensions that any row of each table has; further ones are missing on one side."""
    return min(max((len(v) for v in table.column("vector")), default=0) for table in tables)


def _find_positives(count: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        width, found = _width(rows, anchors), []
        (ids, labels, vectors), (names, wanted, heads) = _columns(rows, width), _columns(anchors, width)
        for label in set(labels) & set(wanted):
            own = np.flatnonzero(labels == label)
            block = SortedRows(ids[own], vectors[own])
            for anchor in np.flatnonzero(wanted == label):
                (best, scores), = block.best(heads[anchor], block.ids != names[anchor], np.array([-np.inf]),
                                             np.array([np.inf]), count)
                found += zip([names[anchor]] * len(best), best, scores.astype(np.int64))
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * 3)],
                        ["anchor_id", "positive_id", "positive_score"])
    return search


def _find_negatives(count: int, percent: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        width, found = _width(rows, anchors), []
        (ids, labels, vectors), (names, wanted, heads) = _columns(rows, width), _columns(anchors, width)
        block = SortedRows(ids, vectors)
        labels = labels[np.argsort(ids)]
        for anchor, positives in enumerate(anchors.column("positives").to_pylist()):
            high = np.array([p["positive_score"] for p in positives])
            low = -(-percent * high // 100)
            for positive, (best, scores) in zip(positives, block.best(
                    heads[anchor], labels != wanted[anchor], low, high, count)):
                found += [(names[anchor], positive["positive_id"], positive["positive_score"], row, int(score))
                          for row, score in zip(best, scores)]
        return pa.table([pa.array(x, pa.int64()) for x in (zip(*found) if found else [[]] * 5)],
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return search


def hard_negatives(rows: DataFrame, is_anchor: Column, folder: str, positives: int = 5, negatives: int = 5,
                   percent: int = 80, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """The hard negatives of each anchor and positive, ranked from 1, with both scores.

    A negative has another label and scores from ``percent`` % of the positive's score up to
    that score. ``is_anchor`` picks the anchors by the column ``id``. ``folder`` is a new one
    in shared storage.
    """
    spark = rows.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    def first(frame: DataFrame, keys: list[str], score: str, tie: str, count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
        return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    vectors = stored(whole_vectors(rows, id_column, vector_column, label_column), "vectors")
    anchors = vectors.where(is_anchor)
    blocks, lots = 1 + vectors.count() // BLOCK, 1 + anchors.count() // LOT
    part, every = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = vectors.withColumn("block", part(blocks).cast("int")).withColumn("lot", every(lots)).groupBy("block", "lot")

    def met(heads: DataFrame, search, result: str) -> DataFrame:
        spread = heads.withColumn("lot", part(lots).cast("int")).withColumn("block", every(blocks))
        return dealt.cogroup(spread.groupBy("block", "lot")).applyInArrow(search, result)

    best = first(met(anchors, _find_positives(positives), "anchor_id long, positive_id long, positive_score long"),
                 ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = met(stored(anchors.join(wanted, "id"), "anchors"), _find_negatives(negatives, percent),
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives) \
        .select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id",
                "positive_score", "negative_score")
