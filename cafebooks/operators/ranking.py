"""Exact row numbers within groups that may be arbitrarily large.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sorts a whole group
in one task. When a group can hold a large share of all rows (every store of
a year, for instance), :func:`positions` numbers rows without that bound:

1. range-partition the rows by (group, order) so each group is cut into
   consecutive, evenly sized slices across partitions;
2. freeze the slice number (the partition id) with a reliable checkpoint in
   the shared checkpoint folder;
3. count rows per (group, slice) -- a small table -- and turn the counts into
   starting offsets with a window over those counts;
4. number rows within each slice and add the slice's offset.

The order must be total (end it with a unique key) for exact positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.session import checkpointed


def positions(df: DataFrame, group: list[str], order: list[Column], name: str = "position",
              slices: int | None = None, kind: str = "int") -> DataFrame:
    """Adds ``name``: 1, 2, ... within each group in the given total order."""
    spark = df.sparkSession
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = checkpointed(df.repartitionByRange(n, *[F.col(g) for g in group], *order)
                          .withColumn("_slice", F.spark_partition_id()))
    counts = sliced.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # A slice continues one group at most, so there are no more offsets than slices.
    offsets = offsets.where("_offset > 0").select(*group, "_slice", "_offset")
    local = F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order))
    return (sliced.withColumn("_local", local)
            .join(F.broadcast(offsets), [*group, "_slice"], "left")
            .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast(kind))
            .drop("_slice", "_local", "_offset"))
