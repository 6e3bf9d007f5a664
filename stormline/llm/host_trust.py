"""Judge URLs by host rules, and hosts without a rule by what they link to and who links to them.

Trust starts at hosts whose pages the rules allow and follows links: whom a trusted
host recommends is worth trusting. Distrust starts at hosts whose pages the rules block
and runs against the links: who recommends a blocked host is suspect. Both are
personalised PageRanks over the links between hosts; a host with more distrust than
trust is blocked.

Links between the same two hosts are added up before anything else, both ranks move in
one pass, and every few steps the ranks are written to shared storage, so lineage stays
short. No host, link or rank is collected. A busy host's pages are counted before they
are shuffled.

Defined cases: a null URL, or one without ``://``, has an empty host and path, and fits
no rule. Such URLs together form the host with the empty name, which has no links.
A host that neither rank reaches is allowed. Repeated pages each get their row.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLLOW = 0.85  # share of a rank that moves on along the links
STEPS = 20  # what is left unmoved after them is below 4 %
STEPS_A_WRITE = 5
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict on the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL."""
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def page_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``source`` and ``target`` URL of every absolute link in the pages' HTML."""
    links = F.regexp_extract_all(F.col(html_column), F.lit(r"(?i)<a\s[^>]*?href\s*=\s*[\"']?\s*(https?://[^\"'\s>]+)"), F.lit(1))
    return pages.select(F.col(url_column).alias("source"), F.explode(links).alias("target"))


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``host`` and the array ``rules`` of those that fit it or a domain above it.

    ``hosts`` has each host once; ``rules`` has the columns of :class:`Rule` and may be long.
    """
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return hosts.select("host", F.explode(above).alias("domain")) \
        .join(rules.withColumnRenamed("host", "domain"), "domain") \
        .groupBy("host").agg(F.collect_list(F.struct(
            (F.length("domain") + F.length("path")).alias("length"), "verdict", "domain", "path")).alias("rules"))


def host_links(links: DataFrame) -> DataFrame:
    """Number of links from host ``a`` to another host ``b``."""
    a, b = url_parts(F.col("source"))[0], url_parts(F.col("target"))[0]
    return links.select(a.alias("a"), b.alias("b")).where("a <> b and a <> '' and b <> ''") \
        .groupBy("a", "b").agg(F.count("*").alias("links"))


def spread_ranks(links: DataFrame, seeds: DataFrame, folder: str) -> DataFrame:
    """``trust`` and ``distrust`` of each host that either reaches; each adds up to 1.

    ``links`` comes from :func:`host_links`; ``seeds`` has ``host``, ``trust`` and ``distrust``
    weights. Ranks that a host without links can't pass on return to the seeds.
    """
    spark = links.sparkSession
    forth = links.select(F.lit("trust").alias("kind"), "a", "b", "links")
    back = links.select(F.lit("distrust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b"), "links")
    both = forth.unionAll(back)
    total = both.groupBy("kind", "a").agg(F.sum("links").alias("total"))
    both.join(total, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", (F.col("links") / F.col("total"))
                                           .alias("share")).write.parquet(f"{folder}/links")
    shares = spark.read.schema("kind string, host string, b string, share double").parquet(f"{folder}/links")

    weights = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trust"), F.lit("distrust"), F.col("distrust"))).alias("kind", "weight")).where("weight > 0")
    sums = weights.groupBy("kind").agg(F.sum("weight").alias("all"))
    weights.join(sums, "kind").select("kind", "host", (F.col("weight") / F.col("all")).alias("rank")) \
        .write.parquet(f"{folder}/ranks-0")
    ranks = start = spark.read.schema("kind string, host string, rank double").parquet(f"{folder}/ranks-0")
    restart = start.withColumn("rank", (1 - FOLLOW) * F.col("rank"))
    for step in range(1, STEPS + 1):
        moved = ranks.join(shares, ["kind", "host"]) \
            .select("kind", F.col("b").alias("host"), (FOLLOW * F.col("rank") * F.col("share")).alias("rank"))
        ranks = moved.unionAll(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STEPS_A_WRITE == 0 or step == STEPS:
            ranks.write.parquet(f"{folder}/ranks-{step}")
            ranks = spark.read.schema(start.schema).parquet(f"{folder}/ranks-{step}")
    sums = ranks.groupBy("kind").agg(F.sum("rank").alias("all"))
    part = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank") / F.col("all"))), F.lit(0.0)).alias(kind)
    return ranks.join(sums, "kind").groupBy("host").agg(part("trust"), part("distrust"))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] | DataFrame, folder: str,
               most_distrust: float = 0.5, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Each page's id, ``host``, ``path``, ``rule``, ``verdict``, and its host's ``trust`` and ``distrust``.

    The longest fitting rule decides; of two of one length, the one that blocks. Where none
    fits, the host is blocked if distrust is more than ``most_distrust`` of its trust and
    distrust together. ``links`` has ``source`` and ``target`` URLs; ``folder`` is a new one
    in shared storage.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "host string, path string, verdict string")
    host, path = url_parts(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    fitting = F.filter("rules", lambda rule: F.startswith(F.col("path"), rule["path"]))
    longest = F.array_max(fitting)
    urls.join(rules_of_hosts(urls.select("host").distinct(), rules), "host", "left") \
        .select("id", "host", "path", longest.alias("rule")) \
        .select("id", "host", "path", F.concat("rule.domain", "rule.path").alias("rule"), "rule.verdict") \
        .write.parquet(f"{folder}/ruled")
    ruled = spark.read.schema(f"id {pages.schema[id_column].dataType.simpleString()}, host string, path string, "
                              "rule string, verdict string").parquet(f"{folder}/ruled")
    seeds = ruled.where("verdict is not null").groupBy("host").agg(
        F.count(F.when(F.col("verdict") == ALLOW, 1)).alias("trust"),
        F.count(F.when(F.col("verdict") == BLOCK, 1)).alias("distrust"))
    ranks = spread_ranks(host_links(links), seeds, folder)
    # Sums of fractions differ in their last digits between runs.
    suspect = F.round(F.col("distrust") - most_distrust * (F.col("trust") + F.col("distrust")), 12) > 0
    return ruled.join(ranks, "host", "left").select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.coalesce("verdict", F.when(suspect, BLOCK).otherwise(ALLOW)).alias("verdict"), "trust", "distrust")
