"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)``.

Tables read: ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url,
html) and ``benchmark`` (item_id, text). Jobs that write keep their files under
the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm import language_id, line_frequency
from stormline.llm.backoff_lm import backoff_scores
from stormline.llm.decontaminate import find_leaks
from stormline.llm.minhash import near_duplicates
from stormline.llm.mixing import draw_copies
from stormline.llm.repetition import quality_rules
from stormline.llm.reshard import reshard
from stormline.llm.token_counts import count_tokens
from stormline.llm.token_store import stored_documents, write_tokens
from stormline.session import run_folder

END_ID = 2
OLD_SHARDS, NEW_SHARDS = 12, 16


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_shard(docs: DataFrame, shards: int) -> Column:
    """The shard that a layout by text hash gives each document."""
    return F.pmod(F.xxhash64(docs["text"].cast("string"), F.lit(0)), F.lit(shards))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"))


def document_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trigram score of each document's words against the whole corpus."""
    return backoff_scores(_table(spark, tables_dir, "documents"), run_folder(spark, "language-model"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, copied or paraphrased, and which."""
    return find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def site_text_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of each web page without the lines that its site repeats on many pages."""
    pages = _table(spark, tables_dir, "pages").select(
        "page_id", line_frequency.page_host(F.col("url")).alias("host"),
        line_frequency.page_text(F.col("html")).alias("text"))
    return line_frequency.drop_site_boilerplate(pages, run_folder(spark, "site-lines"))


def documents_in_even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grow the corpus from 12 shards, laid out by text hash, to 16 of near equal bytes."""
    docs = _table(spark, tables_dir, "documents")
    placed = reshard(docs, run_folder(spark, "reshard"), text_shard(docs, OLD_SHARDS), OLD_SHARDS, NEW_SHARDS)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document by a network trained on two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    sample = language_id.labelled_sample(docs.where(~held_out))
    model = language_id.train(*zip(*sample)) if sample else None
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_as_stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as directly addressable token files and list what they hold."""
    folder = run_folder(spark, "tokens")
    return stored_documents(write_tokens(_table(spark, tables_dir, "documents"), folder, END_ID))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, repeated passages and verdict of the quality rules for each document."""
    return quality_rules(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of 150 % of the corpus takes from each document."""
    drawn = draw_copies(_table(spark, tables_dir, "documents"), run_folder(spark, "mix"))
    return drawn.withColumn("taken", F.col("size") * F.col("copies"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of each document, by three-word shingles at a similarity of 0.85."""
    found = near_duplicates(_table(spark, tables_dir, "documents"), run_folder(spark, "near-duplicates"),
                            shingle_words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
