"""Exact duplicates found with a two-pass Bloom filter.

The first pass sets bits for the hash of every text and notes which bits are set
more than once. In the second pass a text with any bit set only once is known to
be unique and passes straight through; only the others are shuffled and compared
by their full digests. A crowded filter sends more rows to the comparison and
never changes the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from cafebooks.llm.common import freeze, small_side

# Bits of the filter for each row, and at most (32 MB, the size that is broadcast).
BITS_PER_ROW, MOST_BITS = 16, 1 << 28
# The filter is merged in blocks of this many bytes, from at most so many partial filters.
_BLOCK, _BUILDERS = 1 << 17, 64


def _places(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two bit positions for each hash; ``bits`` is a power of two."""
    h = hashes.view(np.uint64)
    return (h & np.uint64(bits - 1)).astype(np.int64), (h >> np.uint64(32) & np.uint64(bits - 1)).astype(np.int64)


def _twice_set(rows: DataFrame, bits: int) -> np.ndarray:
    """Which bits the hashes in column ``h`` set more than once."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in batches:
            for place in _places(batch.column("h").to_numpy(), bits):
                place, n = np.unique(place, return_counts=True)
                twice[place[(n > 1) | once[place]]] = True
                once[place] = True
        packed = np.packbits(once), np.packbits(twice)
        for at in range(0, bits // 8, _BLOCK):
            a, b = (p[at:at + _BLOCK].tobytes() for p in packed)
            if any(a):
                yield pa.RecordBatch.from_pylist([{"block": at // _BLOCK, "once": a, "twice": b}])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        once = twice = np.zeros(1, np.uint8)
        for a, b in zip(frame["once"], frame["twice"]):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            once, twice = once | a, twice | b | once & a
        return pd.DataFrame({"block": frame["block"][:1], "twice": [twice.tobytes()]})

    merged = (rows.select("h").coalesce(_BUILDERS)
              .mapInArrow(build, "block long, once binary, twice binary")
              .groupBy("block").applyInPandas(merge, "block long, twice binary").collect())
    out = np.zeros(bits // 8, np.uint8)
    for r in merged:
        out[r.block * _BLOCK:r.block * _BLOCK + len(r.twice)] = np.frombuffer(r.twice, np.uint8)
    return out


def possibly_repeated(rows: DataFrame) -> DataFrame:
    """Adds ``again`` to frozen ``rows``: false only where the hash in the long
    column ``h`` occurs once."""
    bits = 1 << min(MOST_BITS.bit_length() - 1, max(16, (BITS_PER_ROW * rows.count()).bit_length()))
    shared = rows.sparkSession.sparkContext.broadcast(_twice_set(rows, bits))

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            again = np.ones(batch.num_rows, bool)
            for place in _places(batch.column("h").to_numpy(), bits):
                again &= shared.value[place >> 3] >> (7 - (place & 7)) & 1 > 0
            yield batch.append_column("again", pa.array(again))

    return rows.mapInArrow(test, StructType([*rows.schema, StructField("again", BooleanType())]))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of documents with equal text, white space runs counting as one space.

    Returns one row per row of ``docs``: doc_id, keep_id (the smallest doc_id of
    the group), group_size, kept and text_sha256. Null texts count as empty. Null
    ids rank last. Exactly one row of a group is kept, also where several share
    the smallest id. Other columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"),
                       F.unhex(F.sha2(text, 256)).alias("sha"))
    flagged = freeze(possibly_repeated(freeze(rows.withColumn("h", F.xxhash64("sha")))))
    me = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = freeze(flagged.where("again").groupBy("sha")
                    .agg(F.min(me).alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1"))
    compared = flagged.where("again").join(small_side(groups, 80), "sha", "left")
    alone = flagged.where("not again").withColumns(
        {"head": F.lit(None).cast(groups.schema["head"].dataType), "n": F.lit(None).cast("long")})
    return compared.unionByName(alone).select(
        "doc_id",
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("head.row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))
