"""The distributed ranking equals a window row_number, even with a tie group
holding a third of the rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from cafebooks.operators.ranking import positions


def test_positions_match_row_number(spark):
    # Made-up balances: a third of the rows tie at zero, groups of uneven size.
    df = spark.range(3000).select(
        (F.col("id") % 3 + 2023).cast("int").alias("year"),
        F.col("id").alias("store_id"),
        F.when(F.col("id") % 3 == 0, F.lit(0))
        .otherwise((F.col("id") * 7919) % 1000 - 500).cast("decimal(28,2)").alias("balance"))
    df = df.where(~((F.col("year") == 2025) & (F.col("store_id") > 300)))
    order = [F.col("balance").desc(), F.col("store_id").asc()]
    got = positions(df, ["year"], order, slices=7)
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("year").orderBy(*order)))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
