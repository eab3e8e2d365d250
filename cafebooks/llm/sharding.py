"""Cutting a corpus into shards of nearly equal bytes.

Documents are ordered by a checksum of their text, so that equal texts stay
together. The order is divided into a fixed number of atomic groups, whatever
the size of the corpus. The smallest capacity with which the groups fit into the
shards is found by binary search, and the order is cut there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.llm.common import freeze, row_key, small_side

# Atomic groups: the leading bits of the 32-bit checksum.
_GROUP_BITS = 16
# Rows are numbered in slices of about this many.
_SLICE_ROWS = 100_000


def shards_needed(ends: np.ndarray, capacity: int, start: int = 0) -> int:
    """Shards that a greedy pass fills; ``ends`` are running sums of group sizes."""
    total, used = int(ends[-1]), 0
    while start < total:
        start, used = int(ends[np.searchsorted(ends, start + capacity, "right") - 1]), used + 1
    return used


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """For each shard but the last, the number of leading groups before its end.

    The largest shard is as small as contiguous groups allow. Where one heavy
    group sets that size, the other shards are still filled evenly.
    """
    if not len(sizes):
        return [0] * (shards - 1)
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if shards_needed(ends, middle) <= shards else (middle + 1, high)
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        even = start + -(-(int(ends[-1]) - start) // (left + 1))
        cut = int(np.searchsorted(ends, even))  # the group that reaches an even share: before or after it
        options = [c for c in (cut + 1, cut) if c <= len(ends) and start < (end := int(ends[c - 1]) if c else 0)
                   and end - start <= low and shards_needed(ends, low, end) <= left]
        options = options or [int(np.searchsorted(ends, start + low, "right"))]
        best = min(options, key=lambda c: abs(int(ends[c - 1]) - even))
        cuts.append(best)
        start = int(ends[best - 1])
    return cuts


def text_size() -> Column:
    """UTF-8 bytes of the text plus one for its separator; null has none."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def text_crc32() -> Column:
    return F.crc32(F.coalesce("text", F.lit("")))


def into_shards(docs: DataFrame, shards: int = 8, scattered: bool = False) -> DataFrame:
    """``docs`` with ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``
    (gapless from 0 in each shard); columns of these names are replaced.

    Equal texts share a shard, null and empty texts too. A text so frequent that
    its copies outweigh an even share fills a shard of its own. Documents stand there
    by id; ``scattered`` keeps repeated rows apart instead, by an order that is random
    but the same for the same files. An empty table gives an empty result.
    """
    order = [F.xxhash64("_key", F.monotonically_increasing_id())] if scattered else []
    return _placed(docs.withColumns({"size": text_size(), "text_crc32": text_crc32(), "_key": row_key()})
                   .withColumn("_order", F.array(*order).cast("array<long>")), shards)


def _placed(docs: DataFrame, shards: int) -> DataFrame:
    """Rows with size, text_crc32, _key and _order get their shard and slot."""
    group = F.shiftright("text_crc32", 32 - _GROUP_BITS)
    slices = docs.count() // _SLICE_ROWS + 1
    slice_ = F.pmod("_key", F.lit(slices))
    counted = freeze(docs.groupBy(group.alias("g"), slice_.alias("slice"))
                     .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    sizes = np.zeros(1 << _GROUP_BITS, np.int64)
    for g, size in counted.groupBy("g").agg(F.sum("size")).collect():  # 65,536 rows at most
        sizes[g] = size
    cuts = cut_points(sizes, shards)

    def shard(g: Column) -> Column:
        return sum(((g >= cut).cast("int") for cut in cuts), F.lit(0))

    before = Window.partitionBy("_shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = freeze(counted.groupBy(shard(F.col("g")).alias("_shard"), F.col("slice").alias("_slice"))
                     .agg(F.sum("n").alias("_n"))
                     .select("_shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    at = F.row_number().over(Window.partitionBy("_shard", "_slice").orderBy("_order", "doc_id", "_key")) - 1
    return (docs.withColumns({"_shard": shard(group), "_slice": slice_}).withColumn("_at", at)
            .join(small_side(offsets, 24), ["_shard", "_slice"])
            .withColumns({"shard": F.col("_shard"), "slot": F.col("_offset") + F.col("_at")})
            .drop("_shard", "_slice", "_at", "_offset", "_key", "_order"))


def shard_listing(docs: DataFrame) -> DataFrame:
    """The shard and slot of every document under the ``bytes`` law: shards of
    nearly equal size. That law has no grown layout, so grown_shard is null. Texts are
    measured where they are read and don't travel."""
    measured = docs.select("doc_id", text_size().alias("size"), text_crc32().alias("text_crc32"), row_key().alias("_key"),
                           F.array().cast("array<long>").alias("_order"))
    return _placed(measured, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
