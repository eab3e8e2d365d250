"""Dropping boilerplate lines by how common they are on their site.

A line's ratio is the number of the site's pages that contain it, divided by the
number of the site's pages. Lines above a ratio are navigation, notices and other
boilerplate, and are removed from every page of the site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafebooks.llm.common import freeze, small_side


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_key(line: Column) -> Column:
    """Lines are compared without surrounding white space; blank ones never count."""
    line = F.trim(F.regexp_replace(line, "[\\t\\r]", " "))
    return F.when(line != "", F.xxhash64(line))


def site_boilerplate(docs: DataFrame, site: Column, max_ratio: float, min_pages: int) -> DataFrame:
    """(site, lines): the keys of each site's boilerplate lines.

    A site has at most (lines per page) / ``max_ratio`` of them, however large.
    """
    pages = docs.select(site.alias("site"), F.array_compact(F.array_distinct(
        F.transform(_lines(F.col("text")), _line_key))).alias("keys"))
    counts = freeze(pages.select("site", F.explode(F.concat(F.array(F.lit(None).cast("long")), "keys")).alias("key"))
                    .groupBy("site", "key").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("key").isNull() | (F.col("n") >= min_pages)))
    totals = counts.where("key is null").select("site", F.col("n").alias("pages"))
    return (counts.where("key is not null").join(totals, "site").where(F.col("n") > max_ratio * F.col("pages"))
            .groupBy("site").agg(F.collect_set("key").alias("lines")))


def drop_boilerplate(docs: DataFrame, site: Column | None = None, max_ratio: float = 0.02,
                     min_pages: int = 5) -> DataFrame:
    """``docs`` without their sites' boilerplate lines.

    ``site`` is the page's host, the ``source`` column unless given. A line goes
    if over ``max_ratio`` of its site's pages have it, and ``min_pages`` at least.
    Adds lines_dropped (replaced if present); other columns and the order of lines
    are unchanged. Null texts stay null; null sites form one site.
    """
    site = F.coalesce(F.concat(F.lit("="), F.col("source") if site is None else site), F.lit(""))
    common = freeze(site_boilerplate(docs, site, max_ratio, min_pages))
    width = 16 + 8 * (common.agg(F.max(F.size("lines"))).first()[0] or 0)
    lines = _lines(F.col("text"))
    left = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_lines", _line_key(line)), F.lit(False)))
    joined = docs.withColumn("_site", site).join(small_side(common.toDF("_site", "_lines"), width), "_site", "left")
    return (joined.withColumn("_left", left)
            .withColumns({"lines_dropped": F.size(lines) - F.size("_left"),
                          "text": F.when(F.col("text").isNotNull(), F.array_join("_left", "\n"))})
            .drop("_site", "_lines", "_left"))
