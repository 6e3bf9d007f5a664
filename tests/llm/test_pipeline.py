"""What the corpus pipeline keeps, also of documents without an id or with a repeated one. All texts are made up."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_decide_by_row(spark, scratch):
    draw = random.Random(9)
    text = lambda words=60: " ".join(f"w{draw.randrange(5000)}" for _ in range(words))
    item, other, twin = text(40), text(), text()
    clean = [text() for _ in range(5)]
    rows = [(None, f"{text()} {item}", "en", "a", 1), (1, f"{item} {text()}", "en", "a", 1), (1, clean[0], "en", "a", 1),
            (None, clean[1], "en", "b", None), (None, clean[2], None, None, 1), (7, twin, "en", "a", 1), (7, twin, "en", "a", 1),
            (None, twin, "en", "a", 1), (8, f"{other} end", "en", "b", 1), (8, f"{other} fin", "en", "b", 1),
            (9, None, "en", "a", 1), (10, "", "en", "a", 1), (11, clean[3], "en", "a", 1), (12, clean[4], "en", "b", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    good = corpus_pipeline.drop_poor_documents(spark, docs, scratch)
    assert good.count() == 12  # all but the two without words
    single = corpus_pipeline.drop_near_duplicates(spark, good, scratch)
    left = sorted(r["text"] for r in single.collect())
    assert len(left) == 9 and left.count(twin) == 1 and sum(x.startswith(other) for x in left) == 1
    safe = corpus_pipeline.drop_benchmark_leaks(spark, single, scratch)
    kept = {r["text"] for r in safe.collect()}
    assert set(clean) <= kept and len(kept) == 7 and not any(item in x for x in kept)
    assert safe.columns == docs.columns
    mixed = corpus_pipeline.run(spark, scratch)
    assert {r["text"] for r in mixed.select("text").collect()} <= kept | {f"{other} end", f"{other} fin"}
    assert mixed.where(F.col("shard").isNull()).count() == 0
