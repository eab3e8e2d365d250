"""Drawing documents that resemble a target text collection.

Words and n-grams of both sides are counted in hash buckets. A bucket's gain is the
logarithm of how much more often the target uses it, a document's weight the sum of
its gains. Documents are drawn without replacement, likelier the higher their weight:
each gets its weight plus fixed random noise as a score, and the highest scores win.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafebooks.llm.common import freeze, in_slices
from cafebooks.llm.terms import terms
from cafebooks.operators.ranking import positions

# Rows that are ranked in one task.
_SLICE_ROWS = 1_000_000


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words, the text and the bucket of each run.

    Words become dictionary indices. A run is the pair of a shorter run and the next
    word, and only distinct pairs are hashed.
    """
    words, bounds = terms(texts)
    coded = pc.dictionary_encode(words)
    index, names = coded.indices.to_numpy().astype(np.int64), [w.encode() for w in coded.dictionary.to_pylist()]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    at, run, crc = np.arange(len(index)), index, np.array([zlib.crc32(w) for w in names], np.int64)
    for more in range(longest):
        if more:
            inside = at + more < len(index)
            inside[inside] = text[at[inside] + more] == text[at[inside]]
            at = at[inside]
            pairs, run = np.unique(run[inside] * len(names) + index[at + more], return_inverse=True)
            crc = np.array([zlib.crc32(b" " + names[p % len(names)], crc[p // len(names)]) for p in pairs.tolist()],
                           np.int64)
        yield text[at], crc[run] % buckets


def _texts(docs: DataFrame) -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often the texts use each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in in_slices(batches, "text"):
            for _, bucket in features(batch.column("text"), longest, buckets):
                total += np.bincount(bucket, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    counted = docs.select(_texts(docs)).mapInArrow(count, "bucket long, n long")
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[r.bucket] = r.n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the target's share of a bucket to the source's,
    each bucket counted once more than it occurs."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each row of ``docs``."""
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            sums = []
            for text, bucket in features(batch.column("text"), longest, buckets):
                n = np.bincount(text, minlength=batch.num_rows)
                sums.append((n, np.bincount(text, gains.value[bucket], batch.num_rows).astype(np.int64)))
            columns = sums[0][0], sum(n for n, _ in sums), sum(w for _, w in sums)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _texts(docs))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` percent of the documents with ``least_words`` words or more.

    ``docs`` has doc_id and text, ``target`` a text; other columns are ignored. Returns
    one row per row of ``docs``: doc_id, n_words, n_features, weight, score and rank,
    1 for the highest score and null for documents that are not drawn. The noise comes
    from ``seed`` and the id alone, so that a document's luck does not depend on others.
    Equal scores rank by id, null ids last. Null texts have no words. Repeated rows
    count and are ranked each. Empty tables are allowed on both sides.
    """
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                         .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_by + 0.5) / float(1 << 32))))
    scored = freeze(weighted(docs, target, longest, buckets).withColumn("score", F.col("weight") + noise)
                    .withColumn("short", F.col("n_words") < least_words))
    rows, long_enough = scored.agg(F.count(F.lit(1)), F.count_if(~F.col("short"))).first()
    ranked = positions(scored, [], [F.col("short"), F.desc("score"), F.asc_nulls_last("doc_id")], "rank",
                       slices=rows // _SLICE_ROWS + 1, kind="long")
    drawn = ~F.col("short") & (F.col("rank") <= percent * long_enough // 100)
    return ranked.withColumn("rank", F.when(drawn, F.col("rank"))).drop("short")
