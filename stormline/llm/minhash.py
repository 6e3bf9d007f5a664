"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard checks.

A document's set is its distinct word shingles. One permutation scatters the
shingles over a circle, a second one gives the circle's values; signature
coordinate k reads the second permutation shifted by k places, so two permutations
make all coordinates. Documents that agree on one band of coordinates are
candidates, and every link is confirmed on the full sets.

Candidates of large groups stay linear in the group: documents with equal sets, told by
a cryptographic digest of the whole set, are first folded into one; each bucket is then compared with its hub, the member that
shares most buckets with others; only buckets that still hold several components
go through a pairwise look at signatures, in parts of bounded size. Likely links are
confirmed there too, and one leaves for each two components it joins.

Defined cases: texts without words are linked with nothing. Texts with fewer words
than a shingle count as one shingle. Rows of one id count as one document.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormline.llm.components import components
from stormline.llm.words import FOLDED_WORDS, mix, text_buffer, text_chunks, windows, word_hashes

CIRCLE = 1 << 20
BANDS, BAND_ROWS = 24, 6
SIGNATURE = BANDS * BAND_ROWS
PART = 512  # members of a bucket compared pairwise with as many others
LOT = 4096  # rows of such parts that go to one call
LOT_SHINGLES = 1 << 20  # shingles of such rows' texts that go to one call
SLACK = 0.15  # a signature's agreement may fall short of the true similarity by this much (5 sigma)


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the circle's values as one row per starting place."""
    draw = np.random.default_rng(11)
    scatter, values = draw.permutation(CIRCLE), draw.permutation(CIRCLE).astype(np.uint32)
    circle = np.concatenate([values, values[:SIGNATURE - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(circle, SIGNATURE)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a non-empty shingle set."""
    scatter, shifted = _permutations()
    places = scatter[(shingles & np.uint64(CIRCLE - 1)).astype(np.int64)]
    least = shifted[places[:1024]].min(axis=0)
    for start in range(1024, len(places), 1024):
        np.minimum(least, shifted[places[start:start + 1024]].min(axis=0), out=least)
    return least


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; A-Z count as a-z."""
    hashes, first = word_hashes(*text_buffer(column), FOLDED_WORDS)
    joined, bounds, sets = windows(hashes, size), first.tolist(), []
    for start, end in zip(bounds, bounds[1:]):
        count = end - start
        found = joined[start:end - size + 1] if count >= size else windows(hashes[start:end], max(count, 1))
        found = np.sort(found)
        sets.append(found[np.append(True, found[1:] != found[:-1])] if len(found) else found)
    return sets


def _sign(batches, size: int):
    for part in text_chunks(batches, "text"):
        sets = shingle_sets(part.column("text"), size)
        signs = np.zeros((len(sets), SIGNATURE), np.uint32)
        for row, shingles in enumerate(sets):
            if len(shingles):
                signs[row] = signature(shingles)
        keys = np.zeros((len(sets), BANDS), np.uint64)
        for place in range(BAND_ROWS):
            keys = mix(keys + signs[:, place::BAND_ROWS] + np.arange(BANDS, dtype=np.uint64))
        whole = [blake2b(shingles.tobytes(), digest_size=16).digest() for shingles in sets]
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.binary()),
             pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS),
                                      pa.array(keys.ravel().view(np.int64))),
             pa.array([row.tobytes() for row in signs], pa.binary())],
            ["id", "n_shingles", "whole", "bands", "signs"])


def similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share ``percent`` of their union at least."""
    both = np.sort(np.concatenate([one, two]))
    common = int((both[1:] == both[:-1]).sum())
    return common > 0 and 100 * common >= percent * (len(both) - common)


def _confirm(batches, size: int, percent: int):
    """Keep the pairs whose full sets reach the similarity."""
    for batch in batches:
        for part in text_chunks([batch], "text_a"):
            left = shingle_sets(part.column("text_a"), size)
            number = part.column("b").to_pylist()
            sets: dict[int, np.ndarray] = {}
            linked = []
            for row, own in enumerate(left):
                other = sets.get(number[row])
                if other is None:
                    other = sets[number[row]] = shingle_sets(part.column("text_b").slice(row, 1), size)[0]
                linked.append(similar(own, other, percent))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _near_pairs(rows: pd.DataFrame, least: float):
    """Within each part of a bucket, each row and the later ones that may be linked to it.

    Rows of one component are left out, and so are pairs that an earlier band has
    already brought together.
    """
    signs = np.frombuffer(b"".join(rows["signs"]), np.uint32).reshape(-1, SIGNATURE)
    labels, counts, bands = (rows[c].to_numpy() for c in ("component", "n_shingles", "band"))
    parts = rows[["key", "i", "j"]].to_numpy()
    edges = np.flatnonzero(np.append(True, (parts[1:] != parts[:-1]).any(axis=1))).tolist() + [len(rows)]
    for start, end in zip(edges, edges[1:]):
        for row in range(start, end - 1):
            later = slice(row + 1, end)
            fitting = np.minimum(counts[later], counts[row]) >= least * np.maximum(counts[later], counts[row])
            near = np.flatnonzero(fitting & (labels[later] != labels[row])) + row + 1
            if len(near):
                equal = signs[near] == signs[row]
                first = equal.reshape(len(near), BANDS, BAND_ROWS).all(axis=2).argmax(axis=1)
                near = near[(equal.mean(axis=1) >= least - SLACK) & (first == bands[row])]
            if len(near):
                yield row, near


def _suspects(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """The rows that may be linked to another one of their part."""
    rows = rows.sort_values(["key", "i", "j", "id"], ignore_index=True)
    found = np.zeros(len(rows), bool)
    for row, near in _near_pairs(rows, least):
        found[row] = found[near] = True
    return rows.loc[found, ["key", "band", "i", "j", "id", "component", "n_shingles"]]


def _missing_links(rows: pd.DataFrame, size: int, percent: int) -> pd.DataFrame:
    """Pairs of components joined by a link that full sets confirm; one link suffices for two components."""
    rows = rows.sort_values(["key", "i", "j", "id"], ignore_index=True)
    texts = pa.record_batch([pa.array(rows.pop("text"), pa.large_string())], ["text"])
    sets = [found for part in text_chunks([texts], "text") for found in shingle_sets(part.column("text"), size)]
    labels = rows["component"].tolist()
    joined: dict[int, int] = {}

    def top(label: int) -> int:
        while label in joined:
            label = joined[label]
        return label

    links = []
    for row, near in _near_pairs(rows, percent / 100):
        for other in near.tolist():
            one, two = top(labels[row]), top(labels[other])
            if one != two and similar(sets[row], sets[other], percent):
                joined[max(one, two)] = min(one, two)
                links.append((one, two))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the smallest id among its near-duplicates.

    Documents are linked when 100 * shared shingles >= ``percent`` * shingles of
    either. ``folder`` is a new one in shared storage for the tables between steps.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    signed = stored(texts.mapInArrow(lambda batches: _sign(batches, shingle_words),
                                     "id long, n_shingles long, whole binary, bands array<long>, signs binary"),
                    "signatures")
    filled = signed.where("n_shingles > 0")
    equal = stored(filled.groupBy("whole", "n_shingles").agg(F.min("id").alias("first")), "sets")
    firsts = equal.select(F.col("first").alias("id"))

    entries = filled.select("id", "bands").join(firsts, "id", "left_semi") \
        .select("id", F.posexplode("bands").alias("band", "key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    entries = stored(entries.join(shared, "key"), "buckets")
    weight = entries.groupBy("id").agg(F.sum("members").alias("weight"))
    hubs = entries.join(weight, "id").groupBy("key") \
        .agg(F.max(F.struct("weight", (-F.col("id")).alias("least"))).alias("hub")) \
        .select("key", (-F.col("hub.least")).alias("b"))
    spokes = stored(entries.join(hubs, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct(), "spokes")
    members = stored(texts.join(weight.select("id"), "id", "left_semi").dropDuplicates(["id"]), "texts")

    left = members.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = members.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    links = stored(spokes.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
                   .mapInArrow(lambda batches: _confirm(batches, shingle_words, percent), "a long, b long"), "links")
    labels = components(links, f"{folder}/first")
    labelled = entries.join(labels.withColumnRenamed("node", "id"), "id", "left") \
        .select("key", "band", "id", "members", F.coalesce("component", "id").alias("component"))
    open_keys = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("key")
    parts = F.ceil(F.col("members") / PART).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    spread = stored(labelled.join(open_keys, "key").withColumn("parts", parts).withColumn("own", own)
                    .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                    .select("key", "band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                            "id", "component"), "open-buckets")

    def in_lots(rows: DataFrame, lots: int):
        """Whole parts of buckets, many small ones together."""
        lot = F.pmod(F.xxhash64("key", "i", "j"), F.lit(lots))
        return rows.withColumn("lot", lot).repartition(lots, "lot").groupBy("lot")

    signs = filled.select("id", "n_shingles", "signs").dropDuplicates(["id"])
    part = "key long, band int, i int, j int, id long, component long, n_shingles long"
    suspects = stored(in_lots(spread.join(signs, "id"), 1 + spread.count() // LOT)
                      .applyInPandas(lambda rows: _suspects(rows, percent / 100), part), "suspects")
    rows, shingles = suspects.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    missing = stored(in_lots(suspects.join(signs.drop("n_shingles"), "id").join(members, "id"),
                             1 + max(rows // LOT, shingles // LOT_SHINGLES))
                     .applyInPandas(lambda rows: _missing_links(rows, shingle_words, percent), "a long, b long"),
                     "missing-links")
    merged = components(missing, f"{folder}/second").select(F.col("node").alias("part"), F.col("component").alias("top"))

    grouped = equal.join(labels, F.col("first") == F.col("node"), "left") \
        .select("whole", "n_shingles", F.coalesce("component", "first").alias("part")).join(merged, "part", "left") \
        .select("whole", "n_shingles", F.coalesce("top", "part").alias("component_id"))
    return signed.select("id", "whole", "n_shingles").join(grouped, ["whole", "n_shingles"], "left") \
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
