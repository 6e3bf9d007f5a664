"""Reshard documents so that shards get near equal bytes while the fewest bytes move.

The old shards' sizes and the new shards' capacities form a transport problem: bytes
that stay cost nothing, bytes that move cost one each (or what ``cost`` says). A
minimum-cost flow gives how much each old shard hands to each new one. Old shards
are cut into blocks by the hash of the text, so equal texts stay together; whole
blocks then fill the flows, largest first. Only shards whose content changes are
written.

A text whose copies alone exceed a new shard's capacity is spread over blocks by
document id. The driver sees block sizes only: at most ``BLOCKS`` plus ``SPREAD``
for each of the few texts that hold over 1/``LARGE`` of all bytes.

Defined cases: a null text has size 1 and goes with other null texts. Repeated rows
are placed each. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 4096
LARGE = 128
SPREAD = 512
UNIT_BYTES = 128 << 20


def cheapest_flow(supply: Sequence[int], capacity: Sequence[int],
                  cost: Callable[[int, int], int] = lambda old, new: int(old != new)) -> list[list[int]]:
    """Bytes to send from each old to each new shard at the least total cost.

    Successive shortest paths over the bipartite graph of shards; capacities must
    sum to the supply at least.
    """
    rows, columns = len(supply), len(capacity)
    flow = [[0] * columns for _ in supply]
    left, room = list(supply), list(capacity)
    while any(left):
        far = [0 if x else None for x in left]  # cheapest way to each old shard, then to each new one
        reach: list[int | None] = [None] * columns
        came: list[int | None] = [None] * columns
        back: list[int | None] = [None] * rows
        changed = True
        while changed:
            changed = False
            for i in range(rows):
                for j in range(columns):
                    if far[i] is not None and (reach[j] is None or far[i] + cost(i, j) < reach[j]):
                        reach[j], came[j], changed = far[i] + cost(i, j), i, True
                    if flow[i][j] and reach[j] is not None and (far[i] is None or reach[j] - cost(i, j) < far[i]):
                        far[i], back[i], changed = reach[j] - cost(i, j), j, True
        end = min((j for j in range(columns) if room[j] and reach[j] is not None), key=lambda j: reach[j])
        path, j = [], end
        while True:
            i = came[j]
            path.append((i, j, back[i]))
            if back[i] is None:
                break
            j = back[i]
        amount = min([room[end], left[i], *(flow[i][b] for i, _, b in path if b is not None)])
        for i, j, b in path:
            flow[i][j] += amount
            if b is not None:
                flow[i][b] -= amount
        left[path[-1][0]] -= amount
        room[end] -= amount
    return flow


def place_blocks(blocks: Sequence[tuple[int, int]], flow: list[list[int]]) -> list[int]:
    """New shard of each (old shard, size) block, so that whole blocks follow the flow."""
    left = [list(row) for row in flow]
    need = [sum(column) for column in zip(*flow)]
    placed = [0] * len(blocks)
    for number in sorted(range(len(blocks)), key=lambda n: (-blocks[n][1], n)):
        old, size = blocks[number]
        open_ways = [j for j, amount in enumerate(left[old]) if amount > 0] or range(len(need))
        best = max(open_ways, key=lambda j: (min(left[old][j], need[j]) >= size, need[j], j == old))
        left[old][best] -= size
        need[best] -= size
        placed[number] = best
    return placed


def _looked_up(values: Sequence[int], place: Column) -> Column:
    """``values[place]`` for values below 65536, held in one binary constant."""
    table = b"".join(value.to_bytes(2, "big") for value in values)
    return F.conv(F.hex(F.substring(F.lit(bytearray(table)), place * 2 + 1, F.lit(2))), 16, 10).cast("int")


def reshard(docs: DataFrame, folder: str, old_shard: Column, n_old: int, n_new: int,
            id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place ``docs`` into ``n_new`` shards and write the shards that change under ``folder``/shards.

    Returns every row with its columns and ``size`` (UTF-8 bytes plus 1),
    ``old_shard``, ``shard`` and ``slot``, its gapless position in the shard; columns of
    ``docs`` with these names are replaced. Equal texts should share their old shard.
    """
    text = F.col(text_column).cast("string")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("size", "old_shard", "shard", "slot")]
    rows = docs.select(*kept, old_shard.cast("int").alias("_old"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("_size"),
                       F.xxhash64(text, F.lit(0)).alias("_group"))
    small = rows.select("_old", "_size", "_group", F.xxhash64(F.col(id_column)).alias("_row"))
    small.write.parquet(f"{folder}/sizes")
    small = docs.sparkSession.read.schema(small.schema).parquet(f"{folder}/sizes")
    total = small.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]
    # At most LARGE texts can hold over 1 / LARGE of all bytes.
    large = small.groupBy("_group").agg(F.sum("_size").alias("size")).where(F.col("size") > total / LARGE) \
        .orderBy(F.desc("size"), "_group").collect()
    per_shard = BLOCKS // n_old
    number = F.array_position(F.lit([r["_group"] for r in large]).cast("array<bigint>"), F.col("_group"))

    def block(row_hash: Column) -> Column:
        usual = F.col("_old") * per_shard + F.pmod(F.shiftright("_group", 20), F.lit(per_shard))
        spread = BLOCKS + (number - 1) * SPREAD + F.pmod(row_hash, F.lit(SPREAD))
        return (F.when(number > 0, spread).otherwise(usual) if large else usual).cast("int")

    sizes = small.groupBy("_old", block(F.col("_row")).alias("block")) \
        .agg(F.sum("_size").alias("size")).orderBy("_old", "block").collect()
    supply = [sum(r["size"] for r in sizes if r["_old"] == i) for i in range(n_old)]
    capacity = [total // n_new + (j < total % n_new) for j in range(n_new)]
    whole = {k for k, r in enumerate(large) if r["size"] <= max(capacity)}
    units: dict[tuple, int] = {}
    for r in sizes:
        k = (r["block"] - BLOCKS) // SPREAD
        unit = (r["_old"], "text", k) if k in whole else (r["_old"], "block", r["block"])
        units[unit] = units.get(unit, 0) + r["size"]
    placed = dict(zip(units, place_blocks([(u[0], size) for u, size in units.items()],
                                          cheapest_flow(supply, capacity))))
    shard_of = [0] * (BLOCKS + SPREAD * len(large))
    for (_, kind, k), shard in placed.items():
        places = range(BLOCKS + k * SPREAD, BLOCKS + (k + 1) * SPREAD) if kind == "text" else (k,)
        for place in places:
            shard_of[place] = shard

    # A shard is numbered in slices that each fit a task; their counts give the first slots.
    slices = max(4, -(-total // n_new // UNIT_BYTES))
    cut = F.pmod(F.col("_row"), F.lit(slices)).cast("int")
    counts = small.select(_looked_up(shard_of, block(F.col("_row"))).alias("shard"), cut.alias("slice")) \
        .groupBy("shard", "slice").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(F.col("shard").alias("_s"), F.col("slice").alias("_c"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("shard", "_slice").orderBy("_row", id_column)
    out = rows.withColumn("_row", F.xxhash64(F.col(id_column))) \
        .withColumn("shard", _looked_up(shard_of, block(F.col("_row")))).withColumn("_slice", cut) \
        .withColumn("_n", F.row_number().over(order)) \
        .join(first, (F.col("shard") == F.col("_s")) & (F.col("_slice") == F.col("_c"))) \
        .select(*kept, F.col("_size").alias("size"),
                F.col("_old").alias("old_shard"), "shard", (F.col("_first") + F.col("_n") - 1).alias("slot"))
    moved = {placed[u] for u in placed if placed[u] != u[0]} | {u[0] for u in placed if placed[u] != u[0]}
    out.where(F.col("shard").isin(sorted(moved))).write.partitionBy("shard").parquet(f"{folder}/shards")
    written = docs.sparkSession.read.schema(out.schema).parquet(f"{folder}/shards").select(*out.columns)
    return written if moved >= set(placed.values()) else written.unionAll(out.where(~F.col("shard").isin(sorted(moved))))
