"""Turn raw documents into a clean, mixed and evenly sharded training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. ``sf_dir`` is the folder of
tables; it holds ``documents`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.decontaminate import drop_leaks
from stormline.llm.jobs import NEW_SHARDS, OLD_SHARDS, text_shard
from stormline.llm.minhash import near_duplicates
from stormline.llm.mixing import mix_documents
from stormline.llm.repetition import keep_good
from stormline.llm.reshard import reshard
from stormline.session import run_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def with_rows_numbered(docs: DataFrame, folder: str) -> DataFrame:
    """The documents with a number of their own, ``_row``; ids may be missing or repeated.

    They are stored with it, so that each later read sees the same numbers.
    """
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    folder = run_folder(spark, "near-duplicates")
    rows = with_rows_numbered(docs, f"{folder}/documents")
    groups = near_duplicates(rows, f"{folder}/groups", id_column="_row")
    extra = groups.where(F.col("_row") != F.col("component_id")).select("_row")
    return rows.join(extra, "_row", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; some occur twice, some not at all."""
    return mix_documents(docs, run_folder(spark, "mix"))


def spread_over_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their shard and position in it; shards have near equal bytes."""
    return reshard(docs, run_folder(spark, "reshard"), text_shard(docs, OLD_SHARDS), OLD_SHARDS, NEW_SHARDS)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("sharding", spread_over_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is kept in shared storage."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
