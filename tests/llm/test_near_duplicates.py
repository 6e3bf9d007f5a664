"""Near-duplicate groups against comparing all pairs of small made-up texts."""

import random
import re

from stormline.llm.components import components
from stormline.llm.minhash import near_duplicates


def _brute_force(rows, size, percent):
    sets = {}
    for doc, text in rows:
        folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", folded)
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) \
                        and group[a] < group[b]:
                    group[b], changed = group[a], True
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_groups_equal_all_pairs(spark, scratch):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "one"), (4, "ONE"), (5, "one two"), (6, "one two three")]
    passage = draw.choices(words, k=60)
    for start in range(10, 130, 12):
        base = draw.choices(words, k=draw.randint(30, 150))
        for copy in range(12):  # copies with more and more changed words, in chains
            text = " ".join(base)
            rows.append((start + copy, text.upper() if copy % 5 == 4 else text))
            if copy % 3:
                base = list(base)
                base[draw.randrange(len(base))] = draw.choice(words)
    for doc in range(200, 240):  # different texts around one long shared passage
        rows.append((doc, " ".join(draw.choices(words, k=25) + passage)))
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, id string, key int")
    for size, percent in ((3, 85), (5, 80)):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(
            docs, f"{scratch}/{size}", size, percent).collect()}
        assert found == _brute_force(rows, size, percent)


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(docs, scratch).count() == 0


def test_components_of_chain_and_star(spark, scratch):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 40)] + [(7, 7), (3, 5), (5, 3)]
    found = {r["node"]: r["component"] for r in components(
        spark.createDataFrame(links, "a long, b long"), scratch).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 3 for i in [3, 5, *range(6, 40)]}
