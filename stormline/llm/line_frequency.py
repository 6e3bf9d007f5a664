"""Drop boilerplate lines by how many of a site's pages carry them.

For each host, a line's frequency is the share of the host's pages that hold it.
Lines above a ratio are boilerplate there and go; the same line elsewhere stays.
Everything is DataFrame functions. A page stays one row: only line hashes are
exploded, counted map-side first, and a host's boilerplate comes back as one array.
That array is small for any number of pages: at most (mean lines per page) / ratio
lines can exceed the ratio.

Defined cases: a page without a host forms the host null with its like. Null or
empty pages have no lines. A line repeated within a page counts once. A line that
only one page of its host holds stays, whatever its share, so single pages keep all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def page_text(html: Column) -> Column:
    """Readable text of an HTML page, one block element a line."""
    text = F.regexp_replace(html, "(?is)<(script|style|head)\\b.*?</\\1\\s*>|<!--.*?-->", " ")
    text = F.regexp_replace(text, "\\s+", " ")
    text = F.regexp_replace(text, "(?i)</?(p|div|br|li|ul|ol|h[1-6]|tr|table|nav|article|footer|header|"
                                  "section|aside|body|html)\\b[^>]*>", "\n")
    text = F.regexp_replace(text, "<[^>]*>", "")
    for entity, sign in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return text


def page_host(url: Column) -> Column:
    """Lower-case host of a URL; null when it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_site_boilerplate(pages: DataFrame, folder: str, ratio: float = 0.3, id_column: str = "page_id",
                          host_column: str = "host", text_column: str = "text") -> DataFrame:
    """Each page's id, host, remaining ``text``, ``n_lines`` and ``n_dropped``.

    ``folder`` is a new one in shared storage; the pages' lines are kept there, so
    that the text is prepared once.
    """
    trimmed = F.transform(F.split(F.coalesce(F.col(text_column), F.lit("")), "\n"),
                          lambda line: F.trim(line, F.lit(" \t\r\u00a0")))
    pages.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"),
                 F.filter(trimmed, lambda line: line != "").alias("lines")).write.parquet(f"{folder}/lines")
    lines = pages.sparkSession.read.parquet(f"{folder}/lines")
    per_host = lines.groupBy("host").agg(F.count("*").alias("pages")).where("pages > 1")
    counts = lines.select("host", F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line")) \
        .groupBy("host", "line").agg(F.count("*").alias("holding")).where("holding > 1")
    common = counts.join(per_host.withColumnRenamed("host", "site"), F.col("host").eqNullSafe(F.col("site"))) \
        .where(F.col("holding") > ratio * F.col("pages")) \
        .groupBy("site").agg(F.collect_list("line").alias("common"))
    kept = F.filter("lines", lambda line: ~F.array_contains(F.col("common"), F.xxhash64(line)))
    return lines.join(common, F.col("host").eqNullSafe(F.col("site")), "left") \
        .withColumn("kept", F.when(F.col("common").isNull(), F.col("lines")).otherwise(kept)) \
        .select(F.col("id").alias(id_column), F.col("host").alias(host_column),
                F.array_join("kept", "\n").alias(text_column), F.size("lines").alias("n_lines"),
                (F.size("lines") - F.size("kept")).alias("n_dropped"))
