"""Connected components of a distributed set of links, by alternating star contractions.

Every round points the neighbours of a node at their smallest one, first the larger
neighbours, then the smaller. Stars collapse at once, long chains in a few rounds.
Each round is written to shared storage, so lineage stays short and a lost executor
costs one round at most. No link or label is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For links (a, b): each a with the least of itself and its b."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _all_stars(links: DataFrame) -> bool:
    """Whether each node is either the smallest of its neighbourhood or has one neighbour, a smaller one."""
    ends = _both_ways(links).groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
    return ends.where("least < a and least <> most").isEmpty()


def components(links: DataFrame, folder: str) -> DataFrame:
    """Label each linked node: columns ``node`` and ``component``, the smallest node it reaches.

    ``links`` is a stored table with long columns ``a`` and ``b`` in any direction;
    repeated links and links to oneself change nothing. ``folder`` is a new one in
    shared storage.
    """
    spark = links.sparkSession
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    turn = 0
    while not _all_stars(current):
        both = _both_ways(current)
        larger = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"),
                                                                             F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = _least_neighbour(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")) \
            .unionAll(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        smaller.write.parquet(f"{folder}/round-{turn}")
        current = spark.read.schema("a long, b long").parquet(f"{folder}/round-{turn}")
        turn += 1
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionAll(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
