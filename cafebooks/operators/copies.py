"""Workbooks uploaded again under another name or for another store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.functions.text import strip_ws
from cafebooks.session import checkpointed


def copied_workbooks(e: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of files that share a large part of their contents.

    A file's contents are its different combinations of date, item and amount. The
    similarity of two files is the number of those that both have, divided by the number
    that either has, and is at least ``least``.

    Files that are so similar share a combination among the rarest of each: those that
    remain when the most are left out which may all be missing in the other. Ordinary
    files have enough combinations of their own there and drop out at once.
    """
    day, item = F.col("ts").cast("date"), F.lower(strip_ws("item"))
    values = [x for c in (day, item, F.col("amount")) for x in (c.isNull(), c)]  # nulls equal each other only
    contents = e.select("source_file", F.xxhash64(*values).alias("content")).distinct()
    sizes = contents.groupBy("source_file").agg(F.count(F.lit(1)).alias("size"))
    # One row per file that holds a combination, so even a common one fits a task.
    files = F.count(F.lit(1)).over(Window.partitionBy("content"))
    shared = checkpointed(contents.withColumn("files", files).where("files > 1").join(sizes, "source_file"))

    in_file = Window.partitionBy("source_file")
    own = F.col("size") - F.count(F.lit(1)).over(in_file)
    place = own + F.row_number().over(in_file.orderBy("files", "content"))
    rare = shared.withColumn("place", place).where(
        F.col("place") <= F.col("size") - F.ceil(F.col("size") * least) + 1).select("source_file", "size", "content")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumnsRenamed({"source_file": f"file_{name}", "size": f"size_{name}"})

    def likeness(common: Column) -> Column:
        return common / (F.col("size_a") + F.col("size_b") - common)

    pairs = (side(rare, "a").join(side(rare, "b"), "content").where("file_a < file_b")
             .where(likeness(F.least("size_a", "size_b")) >= least).drop("content").distinct())
    both = pairs.join(side(shared.select("source_file", "content"), "a"), "file_a").join(
        side(shared.select("source_file", "content"), "b"), ["file_b", "content"])
    return (both.groupBy("file_a", "file_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("shared"))
            .withColumn("similarity", likeness(F.col("shared"))).where(F.col("similarity") >= least)
            .select("file_a", "file_b", "shared", "similarity"))
