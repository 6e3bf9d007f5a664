"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stormline.llm import backoff_lm, decontaminate, language_id, line_frequency
from stormline.llm.backoff_lm import BACKOFF, backoff_scores
from stormline.llm.decontaminate import common_subsequence, find_leaks
from stormline.llm.mixing import draw_copies, mix_documents, source_targets
from stormline.llm.pieces import default_tokenizer
from stormline.llm.repetition import quality_rules
from stormline.llm.reshard import cheapest_flow, reshard
from stormline.llm.token_counts import count_tokens
from stormline.llm.token_store import open_tokens, stored_documents, write_tokens
from stormline.llm.words import BARE_WORDS, text_buffer, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, id int, size string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(2)
    parts = ["the", "é", "word", " ", "  ", "\n", "\t", " ", "　", "'s", "12", "...", "<|endoftext|>", "\0", "中文", "🙂"]
    texts = [None, "", " ", "a", "x" * 5000, "same text", "same text"]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(60)]
    words = [f"w{i}" for i in range(50)]
    for _ in range(40):
        line = " ".join(draw.choices(words, k=draw.randint(3, 30)))
        texts.append("\n".join([line] * draw.randint(1, 3) + [" ".join(draw.choices(words, k=40))]))
    return [(i, text, "en", draw.choice([None, "a", "b"]), 1, "x") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_tokens_equal_the_library(spark, docs, rows, tmp_path_factory):
    library = Tokenizer.from_file(default_tokenizer())
    ids = [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    counted = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in count_tokens(docs).collect()}
    assert counted == {i: (len((r[1] or "").encode()), len(x), len(x) > 1024) for i, (r, x) in enumerate(zip(rows, ids))}
    folder = f"file://{tmp_path_factory.mktemp('tokens')}/run"
    manifest = write_tokens(docs, folder, end_id=2)
    start, expected = 0, []
    for i, x in enumerate(ids):
        raw = b"".join(n.to_bytes(4, "little") for n in [*x, 2])
        expected.append((i, start, len(x) + 1, zlib.crc32(raw)))
        start += len(x) + 1
    assert sorted(tuple(r) for r in stored_documents(manifest).collect()) == expected
    for row in manifest.collect():
        file = open_tokens(row["path"])
        for number, doc in enumerate(file.doc_ids.tolist()):
            assert file.document(number).tolist() == [*ids[doc], 2]
            assert file.ids(int(file.starts[number + 1]) - 1, int(file.starts[number + 1])).tolist() == [2]


def test_long_words_of_one_letter_are_told_apart(spark, tmp_path_factory):
    library = Tokenizer.from_file(default_tokenizer())
    texts = [letter * size for size in (64, 1024, 4096) for letter in "abcdefghijkl"]  # made up
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    ids = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [r["n_tokens"] for r in count_tokens(docs).orderBy("doc_id").collect()] == list(map(len, ids))
    manifest = write_tokens(docs, f"file://{tmp_path_factory.mktemp('letters')}/run", end_id=2)
    checks = [zlib.crc32(b"".join(n.to_bytes(4, "little") for n in [*x, 2])) for x in ids]
    assert [r["ids_crc32"] for r in stored_documents(manifest).orderBy("doc_id").collect()] == checks


def _longest_repeats(words):
    best = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            size = 0
            while i != j and max(i, j) + size < len(words) and words[i + size] == words[j + size]:
                size += 1
            best[i] = max(best[i], size)
    return best


def test_quality_rules_equal_plain_counts(docs, rows):
    found = {r["doc_id"]: r for r in quality_rules(docs).collect()}
    for i, text, *_ in rows:
        words, repeats = WORD.findall(text or ""), _longest_repeats(WORD.findall(text or ""))

        def covered(least):
            return len({k for p, n in enumerate(repeats) if n >= least for k in range(p, p + n)})

        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), covered(8)), i
        assert row["covered_words"] == covered(16)
        assert row["longest_repeat"] == max([n for n in repeats if n >= 8], default=0)
        assert row["base_failed"] == (len(words) < 20 or 100 * covered(8) > 30 * len(words))


@pytest.mark.parametrize("order, least", [(3, 2), (4, 3), (1, 2), (2, 1)])
def test_backoff_scores_equal_plain_counts(docs, rows, scratch, monkeypatch, order, least):
    monkeypatch.setattr(backoff_lm, "BLOCK_BYTES", 4000)
    texts = [WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r[1] or "")) for r in rows]
    counts = Counter(tuple(t[i:i + n]) for t in texts for n in range(1, order + 1) for i in range(len(t) - n + 1))
    total = sum(map(len, texts))

    def score(words, size):
        if size == 1:
            return math.log10(counts[words[-1:]] / total)
        if counts[words[-size:]] >= least:
            return math.log10(counts[words[-size:]] / counts[words[-size:-1]])
        return math.log10(BACKOFF) + score(words, size - 1)

    for row in backoff_scores(docs, scratch, order, least).collect():
        words = texts[row["doc_id"]]
        assert row["n_words"] == len(words)
        if words:
            mean = sum(score(tuple(words[:i + 1]), min(i + 1, order)) for i in range(len(words))) / len(words)
            assert row["score"] == pytest.approx(mean, abs=1e-9)
        else:
            assert row["score"] is None


def test_paraphrase_without_a_rare_word_in_common(spark, monkeypatch):
    # Made-up words: 20 topics of 16 rare words, of which an item uses 8, among common words.
    rng = random.Random(3)
    common = [f"common{i}" for i in range(60)]
    plain = {(topic, turn): rng.sample(common, 12) for topic in range(20) for turn in range(4)}

    def item(topic, turn, rare):
        frame = plain[topic, turn]
        return " ".join([w for i, place in enumerate(rare) for w in (f"t{topic}w{place % 16}", frame[i])] + frame[8:])

    items = [(4 * topic + turn, item(topic, turn, range(4 * turn, 4 * turn + 8))) for topic, turn in plain]
    docs = [(i, " ".join(rng.sample(common, 60))) for i in range(40)]
    docs.append((100, item(5, 0, range(15, 7, -1))))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert (100, 20) in {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, benchmark).collect()}

    index = next(decontaminate.passage_indexes(docs, benchmark))
    assert index.basis.shape[1] == 20
    words = word_hashes(*text_buffer(pa.array([item(5, 0, range(15, 7, -1))], pa.large_string())), BARE_WORDS)
    owner = {number for number, item_id in enumerate(index.owners) if item_id == 20}
    assert owner <= {number for _, _, number in index.candidates(*words)}
    monkeypatch.setattr(decontaminate, "LATENT_NEAR", 2)
    assert not owner & {number for _, _, number in index.candidates(*words)}


def test_leaks_copied_and_paraphrased(spark):
    draw = random.Random(8)
    words = [f"t{i}" for i in range(3000)]
    items = [(i, " ".join(draw.choices(words, k=40))) for i in range(30)] + [(90, None), (91, "too short")]
    texts = []
    for doc in range(120):
        body = draw.choices(words, k=draw.randint(0, 300))
        if doc < 30:
            item = items[doc][1].split()
            if doc % 2:  # a paraphrase: every sixth word changed
                item = [draw.choice(words) if k % 6 == 0 else w for k, w in enumerate(item)]
            cut = draw.randint(0, len(body))
            body[cut:cut] = [w.upper() + "," for w in item]
        texts.append((doc, " ".join(body), 0))
    found = find_leaks(spark.createDataFrame([*texts, (500, None, 0), (501, "", 0)], "doc_id long, text string, item_id int"),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(30)]
    assert common_subsequence([1, 2, 3, 4, 2], [2, 9, 4, 3, 2]) == 3


def test_every_copy_of_many_items_is_found(spark):
    draw = random.Random(5)
    words = [f"t{i}" for i in range(4000)]
    often = [1 / (i + 10) for i in range(4000)]
    items = [(i, " ".join(draw.choices(words, often, k=15 + i % 46))) for i in range(300)]
    items += [(i, " ".join(draw.choices(words, k=8))) for i in range(300, 320)]
    texts = []
    for i, item in items:  # made-up documents, one copy in each
        body = draw.choices(words, k=200)
        body.insert(draw.randint(0, 200), item)
        texts.append((i, " ".join(body)))
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string").repartition(4),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i, _ in items} <= {(r["doc_id"], r["item_id"]) for r in found.where("overlap = 1").collect()}


def test_site_lines(spark, scratch):
    rows = [(i, "h", f"menu\nbody {i}\nbody {i}\n \nshared" if i < 3 else f"menu\nown {i}") for i in range(10)]
    rows += [(20, "small", "menu"), (21, None, None), (22, "other", "")]
    rows += [(30 + i, "pair", f"menu\nown {i}") for i in range(2)] + [(40 + i, "four", f"own {i}\nfooter") for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, host string, text string")
    found = {r["page_id"]: (r["text"], r["n_dropped"]) for r in
             line_frequency.drop_site_boilerplate(pages, scratch, ratio=0.3).collect()}
    assert found[0] == ("body 0\nbody 0\nshared", 1) and found[5] == ("own 5", 1)
    assert found[20] == ("menu", 0) and found[21] == ("", 0) and found[22] == ("", 0) and len(found) == 19
    assert found[30] == ("own 0", 1) and found[43] == ("own 3", 1)


def test_shards_are_even_and_gapless(spark, docs, rows, scratch):
    old = F.pmod(F.xxhash64("text", F.lit(0)), F.lit(3))
    many = docs.unionAll(spark.range(1000, 4000).selectExpr(  # one text holds most bytes
        "id", "IF(id < 3000, repeat('hot ', 50), concat('t', id))", "'en'", "'a'", "1", "'x'"))
    placed = reshard(many, f"{scratch}/run", old, 3, 4).collect()  # the table's own size column gives way
    assert len(placed) == len(rows) + 3000
    sizes = [sum(r["size"] for r in placed if r["shard"] == s) for s in range(4)]
    assert max(sizes) < 1.03 * min(sizes)
    for shard in range(4):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    flow = cheapest_flow([100, 200, 300], [150] * 4)
    assert [sum(x) for x in flow] == [100, 200, 300] and sum(flow[i][i] for i in range(3)) == 400


def test_mix_meets_targets_and_repeats(spark, scratch):
    draw = random.Random(1)
    docs = spark.createDataFrame([(i, "w " * draw.randint(0, 60), draw.choice(["a", "b", "c", None]), 0) for i in range(9000)],
                                 "doc_id long, text string, source string, target int")
    first = sorted(map(tuple, draw_copies(docs, f"{scratch}/1").collect()))
    assert first == sorted(map(tuple, draw_copies(docs.repartition(7), f"{scratch}/2").collect()))
    taken: Counter = Counter()
    for _, size, source_size, target, copies in first:
        taken[source_size, target] += size * copies
        assert 0 <= copies <= 2
    assert len(taken) == 4 and all(abs(words - target) < 0.005 * target for (_, target), words in taken.items())
    assert mix_documents(docs, f"{scratch}/3").count() == sum(r[4] for r in first)
    assert source_targets([100, 10, 50], [3, 1, 2]) == [132.0, 20.0, 88.0]
    assert draw_copies(docs.limit(0), f"{scratch}/4").count() == 0


def test_long_documents_do_not_move_a_source_off_its_target(spark, scratch):
    draw = random.Random(4)
    sizes = [("large", min(20000, int(20 * draw.paretovariate(1)))) for _ in range(6000)]
    sizes += [("small", draw.randint(1, 60)) for _ in range(300)] + [("small", 5000)]
    docs = spark.createDataFrame([(i, "w " * size, source) for i, (source, size) in enumerate(sizes)],
                                 "doc_id long, text string, source string")
    missed = draw_copies(docs, f"{scratch}/run", weights=(75, 1)).groupBy("source_size") \
        .agg(F.abs(F.sum(F.col("size") * F.col("copies")) - F.first("target")).alias("words")).collect()
    assert len(missed) == 2 and max(r["words"] for r in missed) < 60, missed


def test_mix_keeps_rows_without_an_id_and_all_texts_of_one(spark, scratch):
    rows = [(None, "a b", "s"), (None, "c", "s"), (None, None, "s"), (2**60 + 1, "d e", "s"), (2**60 + 1, "f", "s"),
            (0, "a b", "s"), (7, "g", "s"), (7, "g", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert Counter(map(tuple, mix_documents(docs, f"{scratch}/run", share=1.0).collect())) == Counter(rows)


def test_language_of_held_out_texts(spark):
    docs = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(*zip(*language_id.labelled_sample(docs.where(~held_out), texts=100)))
    right = language_id.identify(docs.where(held_out), model).join(docs, "doc_id") \
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language_id.identify(odd, model).collect()} == {"und"}
