"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a share of a token budget by weight. A document of a source
whose target is r times its size is taken floor(r) times, and once more with
probability r - floor(r). The cube method makes those draws: it moves the
fractional probabilities of three documents at a time along the direction that
changes neither the number of documents nor the number of words taken, until one
of them is 0 or 1. Sources are cut into blocks of bounded size; each block leaves
at most two open documents, which form the blocks of the next level together with a
few settled ones of every size. Where a source has one block, its last two open
documents are rounded to whichever outcome comes nearest to its target; the settled
ones may change for that.

Defined cases: null sources form one source, last in order. Null texts have size
0; they are drawn like others and add nothing. Repeated rows are drawn each, and so
are rows without an id and different texts under one id. An empty table gives an empty result. The same input gives the same draws.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 4096
HANDED_ON = 66  # rows at most that a block leaves to the next level: two open ones, and 32 sizes taken and not
WORD = "[^\\x20\\x09-\\x0D]+"
_DRAWN = "id long, digest long, source_no int, size long, source_size long, target double, whole long, chance double"
_SETTLED = f"{_DRAWN}, later boolean"


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float = 1.5,
                   most: float = 2.0) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times its size.

    What a capped source can't take is shared again among the others by weight.
    """
    targets, open_sources, budget = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        over = {i for i in open_sources if budget * weights[i] / total > most * sizes[i]}
        for i in over or open_sources:
            targets[i] = most * sizes[i] if over else budget * weights[i] / total
        if not over:
            break
        budget -= sum(targets[i] for i in over)
        open_sources -= over
    return targets


def fly(sizes: list[int], chances: list[float], seed: str) -> list[float]:
    """Move chances to 0 or 1, keeping their sum and their size-weighted sum; at most two stay open."""
    draw, chances = random.Random(seed), list(chances)
    hand: list[int] = []
    for new in range(len(chances)):
        if 0 < chances[new] < 1:
            hand.append(new)
        while len(hand) == 3:
            a, b, c = hand
            way = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if not any(way):
                way = (1, -1, 0)
            up = min((1 - chances[i]) / w if w > 0 else chances[i] / -w for i, w in zip(hand, way) if w)
            down = min(chances[i] / w if w > 0 else (1 - chances[i]) / -w for i, w in zip(hand, way) if w)
            step = up if draw.random() * (up + down) < down else -down
            for i, w in zip(hand, way):
                moved = chances[i] + step * w
                chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
            hand = [i for i in hand if 0 < chances[i] < 1]
    return chances


def land(sizes: list[int], chances: list[float], steps: int = 5) -> list[float]:
    """Round the open chances to the outcome nearest to the expected size.

    Two documents alone can miss it by half their size. A few settled ones, taken and
    not, of half that size, a quarter and so on may change too to land nearer. What is
    still missing or too much is made up by others, the longest that fit first.
    """
    left = [i for i, chance in enumerate(chances) if 0 < chance < 1]
    if not left:
        return chances
    largest = max(sizes[i] for i in left)
    for state in (0, 1):
        settled = [i for i, chance in enumerate(chances) if chance == state]
        near = {min(settled, key=lambda i: abs(sizes[i] - largest / 2 ** step)) for step in range(1, steps + 1)} \
            if settled else set()
        left += sorted(near)
    wanted = sum(sizes[i] * chances[i] for i in left)

    def miss(outcome: tuple[int, ...]) -> tuple[float, float]:
        return (abs(sum(sizes[i] * taken for i, taken in zip(left, outcome)) - wanted),
                sum(abs(chances[i] - taken) for i, taken in zip(left, outcome)))

    settled = list(chances)
    for i, taken in zip(left, min(product((0, 1), repeat=len(left)), key=miss)):
        settled[i] = float(taken)
    gap = wanted - sum(sizes[i] * settled[i] for i in left)
    for i in sorted(set(range(len(sizes))) - set(left), key=lambda i: (-sizes[i], i)):
        if 0 < sizes[i] <= abs(gap) and settled[i] == (gap < 0):
            settled[i] = 1 - settled[i]
            gap -= math.copysign(sizes[i], gap)
    return settled


def handed_on(sizes: list[int], chances: list[float]) -> list[bool]:
    """Which documents go on to the next level: open ones, and a taken and an untaken one of each power of two in size."""
    spare = {(chance, size.bit_length()): i for i, (size, chance) in enumerate(zip(sizes, chances)) if chance in (0, 1)}
    kept = set(spare.values())
    return [0 < chance < 1 or i in kept for i, chance in enumerate(chances)]


def _settler(depth: int):
    """Function that settles the chances of one block, all of them if it is its source's only one."""
    def settle(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("digest", "ascending"), ("size", "ascending")])
        sizes, chances = rows["size"].to_pylist(), rows["chance"].to_pylist()
        chances = fly(sizes, chances, f"{depth}/{rows['source_no'][0]}/{rows['block'][0]}")
        last = rows["blocks"][0].as_py() == 1
        later = [False] * len(sizes) if last else handed_on(sizes, chances)
        settled = pa.array(land(sizes, chances) if last else chances, pa.float64())
        return rows.drop_columns(["blocks", "block", "chance"]).append_column("chance", settled) \
            .append_column("later", pa.array(later, pa.bool_()))

    return settle


def _digest(id_column: str, text_column: str, source_column: str) -> Column:
    """Hash that tells rows of one id, or of none, apart by text and source; never null."""
    return F.xxhash64(F.col(id_column).isNull(), F.col(source_column).isNull(),
                      F.col(source_column).cast("string"), F.col(text_column).cast("string"))


def draw_copies(docs: DataFrame, folder: str, id_column: str = "doc_id", **options) -> DataFrame:
    """How often the mix takes each row: ``id_column``, size, source_size, target, copies.

    ``weights`` repeat over the sources in code point order. ``folder`` is a new
    one in shared storage for the narrow tables between levels. Only one row per
    source reaches the driver.
    """
    return _draws(docs, folder, id_column=id_column, **options) \
        .select(F.col("id").alias(id_column), "size", "source_size", "target", "copies")


def _draws(docs: DataFrame, folder: str, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
           most: float = 2.0, id_column: str = "doc_id", text_column: str = "text",
           source_column: str = "source") -> DataFrame:
    spark = docs.sparkSession
    docs.select(F.col(id_column).cast("long").alias("id"),
                _digest(id_column, text_column, source_column).alias("digest"), F.col(source_column).cast("string").alias("source"),
                F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0))
                .cast("long").alias("size")).write.parquet(f"{folder}/sizes")
    sized = spark.read.schema("id long, digest long, source string, size long").parquet(f"{folder}/sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sources.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["size"] for r in sources],
                             [weights[i % len(weights)] for i in range(len(sources))], share, most)
    plan = []
    for number, (row, target) in enumerate(zip(sources, targets)):
        ratio = target / row["size"] if row["size"] else 0.0
        plan.append((row["source"], number, row["size"], target, math.floor(ratio), ratio - math.floor(ratio)))
    known = spark.createDataFrame(plan, "name string, source_no int, source_size long, target double, "
                                        "whole long, chance double")
    level = sized.join(known, F.col("source").eqNullSafe(F.col("name"))) \
        .select("id", "digest", "source_no", "size", "source_size", "target", "whole", "chance")
    done, depth = [], 0
    counts = {i: r["rows"] for i, r in enumerate(sources)}
    while True:
        # Blocks of a source grow with its rows; a source with one block is settled on this level.
        blocks = {i: -(-rows // BLOCK) for i, rows in counts.items()}
        per_source = spark.createDataFrame(list(blocks.items()) or [(0, 1)], "no int, blocks int")
        cut = level.join(per_source, F.col("source_no") == F.col("no")) \
            .withColumn("block", F.pmod(F.xxhash64("id", "digest", F.lit(depth)), F.col("blocks")))
        cut.drop("no").groupBy("source_no", "block").applyInArrow(_settler(depth), _SETTLED) \
            .write.parquet(f"{folder}/level-{depth}")
        settled = spark.read.schema(_SETTLED).parquet(f"{folder}/level-{depth}")
        done.append(settled.where("not later"))
        counts = {i: HANDED_ON * n for i, n in blocks.items() if n > 1}
        if not counts:
            break
        level, depth = settled.where("later").drop("later"), depth + 1
    drawn = done[0]
    for more in done[1:]:
        drawn = drawn.unionAll(more)
    return drawn.select("id", "digest", "size", "source_size", "target",
                        (F.col("whole") + F.col("chance").cast("long")).alias("copies"))


def mix_documents(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source", **options) -> DataFrame:
    """The documents as often as the mix takes them; rows of one id, text and source count as one document."""
    columns = {"id_column": id_column, "text_column": text_column, "source_column": source_column}
    copies = _draws(docs, folder, **columns, **options) \
        .groupBy(F.coalesce("id", F.lit(0)).alias("_id"), F.col("digest").alias("_digest")) \
        .agg(F.sum("copies").cast("int").alias("_copies")).where("_copies > 0")
    return docs.withColumn("_id", F.coalesce(F.col(id_column).cast("long"), F.lit(0))) \
        .withColumn("_digest", _digest(**columns)).dropDuplicates(["_id", "_digest"]).join(copies, ["_id", "_digest"]) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))) \
        .select(*[F.col(f"`{c}`") for c in docs.columns])
