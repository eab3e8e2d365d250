"""Words of many texts as numbers, and rows of numbers dealt to partitions.

Corpus-wide counting looks at every word several times. Here a slice of documents
becomes one array of word hashes, and what a partition has to compare travels as
packed arrays: one Spark row per slice and partition instead of one per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafebooks.llm.common import in_slices, raw_text, row_key

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Odd multipliers of the two polynomial hashes and their inverses modulo 2**64.
_BYTE, _WORD = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_powers: dict[int, np.ndarray] = {}
_SLICE = 4 << 20


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _spans(items: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of each ``items[start:end]`` from running sums."""
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _power(base, len(items)), out=sums[1:])
    inverse = _power(pow(base, -1, 1 << 64), len(items) + 1)
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def windows(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on, as far as they reach."""
    starts = np.arange(max(0, len(words) - length + 1))
    return _spans(words, starts, starts + length, _WORD)


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a binary column, where its words start and end in them, and the
    bounds of each text in the words. Words are runs of bytes other than ASCII white space."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if bounds[0] == bounds[-1]:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SPACE[data]
    first, last = np.ones(len(data), bool), np.ones(len(data), bool)
    first[1:], last[:-1] = ~inside[:-1], ~inside[1:]
    first[bounds[bounds < len(data)]] = True
    last[bounds[bounds > 0] - 1] = True
    starts, ends = np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1
    return data, starts, ends, np.searchsorted(starts, bounds)


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word."""
    hashes = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), 1 << 16):
        a, b = starts[at:at + (1 << 16)], ends[at:at + (1 << 16)]
        part = data[a[0]:b[-1]].astype(np.uint64) + np.uint64(1)
        hashes[at:at + len(a)] = _spans(part, a - a[0], b - a[0], _BYTE)
    return hashes


def raw_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, row_key, raw): null ids get the largest long, so that they rank last."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"),
                       row_key().alias("row_key"), raw_text().alias("raw"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Documents in slices of at most 65,536: their (doc_id, row_key) pairs, their
    word hashes, the bounds of each document, and their rows. They are ordered by id,
    with rows alike in id and text once each."""
    for batch in in_slices(batches, "raw", _SLICE):
        ids = np.stack([batch.column("doc_id").to_numpy(), batch.column("row_key").to_numpy()], axis=1)
        ids, rows = np.unique(ids, axis=0, return_index=True)
        batch = batch.take(pa.array(rows))
        data, starts, ends, bounds = word_spans(batch.column("raw"))
        yield ids, hashed(data, starts, ends), bounds, batch


def deal(ids: np.ndarray, part: np.ndarray, doc: np.ndarray, parts: int, settled: np.ndarray,
         **arrays: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pack the entries of a slice by partition number. ``doc`` has the row of
    each entry's document in ``ids``; ``arrays`` have one row per entry. What is
    ``settled`` already travels along with the first partition's entries."""
    order = np.argsort(part, kind="stable")
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    columns = {k: [] for k in ("part", "ids", "doc", *arrays, "settled")}
    for p in np.flatnonzero(np.diff(bounds)) if len(order) else [0]:
        own = order[bounds[p]:bounds[p + 1]]
        docs, index = np.unique(doc[own], return_inverse=True)
        for name, value in (("part", p), ("ids", ids[docs].tobytes()), ("doc", index.astype(np.uint16).tobytes()),
                            *((k, a[own].tobytes()) for k, a in arrays.items()), ("settled", settled.tobytes())):
            columns[name].append(value)
        settled = settled[:0]
    yield pa.RecordBatch.from_arrays(
        [pa.array(v, pa.int32() if k == "part" else pa.binary()) for k, v in columns.items()], [*columns])


def gather(batches: Iterator[pa.RecordBatch], **kinds: tuple) -> tuple[np.ndarray, ...]:
    """Undo :func:`deal` for one partition: its documents' ids, the document of
    each entry, and the arrays; ``kinds`` has their (dtype, columns)."""
    ids, doc, found, n = [], [], {k: [] for k in kinds}, 0
    for batch in batches:
        for i in range(batch.num_rows):
            own = np.frombuffer(batch.column("ids")[i].as_py(), np.int64).reshape(-1, 2)
            ids.append(own)
            doc.append(np.frombuffer(batch.column("doc")[i].as_py(), np.uint16).astype(np.int64) + n)
            n += len(own)
            for k, (dtype, width) in kinds.items():
                values = np.frombuffer(batch.column(k)[i].as_py(), dtype)
                found[k].append(values.reshape(-1, width) if width > 1 else values)
    if not ids:
        return np.empty((0, 2), np.int64), np.empty(0, np.int64), *(
            np.empty((0, w) if w > 1 else 0, d) for d, w in kinds.values())
    ids, index = np.unique(np.concatenate(ids), axis=0, return_inverse=True)
    return ids, index.ravel()[np.concatenate(doc)], *(np.concatenate(v) for v in found.values())


def parts_for(spark: SparkSession, total_bytes: int, each: int = 12 << 20) -> int:
    """Partitions that hold the words of about ``each`` bytes of text, so that
    their arrays fit a worker, and one for every core at least."""
    return max(spark.sparkContext.defaultParallelism, total_bytes // each + 1)
