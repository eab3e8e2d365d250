"""Near-duplicate documents by SimHash fingerprints.

Documents whose 64-bit fingerprints differ in few bits are linked. Candidates
share some blocks of bits (any two close fingerprints must); inside such a group
a table of distances to fixed pivot fingerprints discards pairs: by the triangle
inequality, close fingerprints have nearly equal distances to every pivot. The
survivors are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafebooks.llm.common import connected_components, freeze, raw_text, row_key, small_side

SEED = 42
# Reference fingerprints: any fixed, well mixed values do.
PIVOTS = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(16)], dtype=np.uint64)
# Row b holds the eight bits of byte b, lowest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8) * 256
# Groups up to this size are compared in step; larger ones are searched cluster by cluster.
_DENSE = 64
# Groups over this size are split by longer keys, until keys of this many blocks leave few enough values.
_CROWDED, _MOST_BLOCKS = 1 << 15, 12


def fingerprint(text: bytes, words_each: int) -> int:
    """SimHash of a text: each bit is set if it is set in over half the hashes
    of the shingles, repeats included. A text without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    span = min(words_each, len(words)) - 1
    starts, ends = (ends - lengths)[:len(words) - span], ends[span:]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        part = zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in part], np.uint64)
        seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _LANES).ravel(), minlength=2048)
        counts += (seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words_each: int = 4) -> DataFrame:
    """(doc_id, row_key, fingerprint as signed long) of every document.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. Null texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words_each) for t in batch.column("raw")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(prints.view(np.int64))],
                ["doc_id", "row_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), raw_text().alias("raw"))
    return rows.mapInArrow(run, "doc_id long, row_key long, fingerprint long")


def _close(prints: np.ndarray, table: np.ndarray, i: np.ndarray, j: np.ndarray, bits: int) -> np.ndarray:
    """Which pairs (i, j) are within ``bits``: pivot table first, then the bits."""
    near = np.flatnonzero(np.abs(table[i] - table[j]).max(axis=1, initial=0) <= bits)
    return near[np.bitwise_count(prints[i[near]] ^ prints[j[near]]) <= bits]


def _clusters(prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect every cluster of one large group, one per member.

    Members leave the search once they are reached, so a dense cluster takes one
    pass. Sorted by the first pivot, only a band of members is compared.
    """
    prints = prints[np.argsort(np.bitwise_count(prints ^ PIVOTS[0]), kind="stable")]
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    alive = np.ones(len(prints), bool)
    for first in range(len(prints)):
        if not alive[first]:
            continue
        alive[first], queue = False, [first]
        while queue:
            x = queue.pop()
            low, high = np.searchsorted(table[:, 0], [table[x, 0] - bits, table[x, 0] + bits + 1])
            left = low + np.flatnonzero(alive[low:high])
            found = left[_close(prints, table, left, np.full(len(left), x), bits)]
            alive[found] = False
            queue.extend(found.tolist())
            yield prints[found], np.full(len(found), prints[x])


def _links(group: np.ndarray, prints: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within runs of equal ``group`` numbers, enough to connect each cluster."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(starts, append=len(group))
    for start, size in zip(starts[sizes > _DENSE], sizes[sizes > _DENSE]):
        yield from _clusters(prints[start:start + size], bits)
    small = np.repeat((sizes > 1) & (sizes <= _DENSE), sizes)
    group, prints = group[small], prints[small]
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    i, step = np.arange(len(group)), 1
    while len(i := i[i + step < len(group)]) and len(i := i[group[i] == group[i + step]]):
        found = i[_close(prints, table, i, i + step, bits)]
        yield prints[found], prints[found + step]
        step += 1


def linked(prints: DataFrame, max_bits: int, blocks: int = 6, crowded: int = _CROWDED) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits``.

    ``prints`` has one long column of distinct fingerprints. Of ``blocks`` blocks
    of bits two close fingerprints share at least ``blocks - max_bits``; they meet
    under each choice of that many. More blocks give longer, more selective keys
    at the price of more copies of each fingerprint; eight suit billions. Members of
    a group of over ``crowded`` are not compared there but searched again with more blocks.
    """
    edges = np.linspace(0, 64, blocks + 1).astype(int)
    parts = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(sum(chosen)).astype(np.int64))
             for chosen in combinations(parts, blocks - max_bits)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
            for a, b in _links(group, prints.view(np.uint64), max_bits):
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        def put_off(prints: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(prints), pa.nulls(len(prints), pa.int64())], ["a", "b"])

        keys, prints, full = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in batches:
            new, more = batch.column("key").to_numpy(), batch.column("print").to_numpy()
            if full is not None:
                rest = int(np.searchsorted(new, full, "right"))
                yield put_off(more[:rest])
                new, more = new[rest:], more[rest:]
            keys, prints = np.concatenate([keys, new]), np.concatenate([prints, more])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last group may go on
            yield from links(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
            if len(keys) > crowded and blocks < _MOST_BLOCKS:
                yield put_off(prints)
                keys, prints, full = keys[:0], prints[:0], keys[0]
        yield from links(keys, prints)

    keyed = (prints.toDF("print").select("print", F.explode(F.lit(masks)).alias("mask"))
             .select(F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("key"), "print"))
    found = freeze(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long"))
    left = found.where("b is null").select("a").distinct()
    links = found.where("b is not null")
    return links if left.isEmpty() else links.union(linked(freeze(left), max_bits, blocks + 2, crowded))


def near_duplicates(docs: DataFrame, words_each: int = 4, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """Groups of near-duplicate documents.

    Returns one row per row of ``docs``: doc_id, row_key, fingerprint (long),
    component_id (the smallest doc_id reachable over links of at most ``max_bits``
    differing bits) and component_key, which with component_id names the one
    document that stands for the group. Null and empty texts have fingerprint
    zero and are linked like others. Null ids rank after all others; a group with
    null ids only has a null component_id. Other columns are ignored.
    """
    rows = freeze(fingerprints(docs, words_each))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    prints = freeze(rows.groupBy("fingerprint").agg(first.alias("first")))
    roots = connected_components(linked(prints.select("fingerprint"), max_bits, blocks))
    member = prints.join(roots.toDF("fingerprint", "root"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    heads = member.groupBy("root").agg(F.min("first").alias("head"))
    heads = freeze(member.join(heads, "root").select(
        "fingerprint", F.col("head.doc_id").alias("component_id"), F.col("head.row_key").alias("component_key")))
    return rows.join(small_side(heads, 24), "fingerprint").select(
        "doc_id", "row_key", "fingerprint", "component_id", "component_key")


def keep_one_each(docs: DataFrame, words_each: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, columns unchanged.

    The document with the smallest id stays. Of rows alike in id and text, one stays.
    """
    groups = near_duplicates(docs, words_each, max_bits)
    gone = freeze(groups.where("row_key <> component_key").select(F.col("row_key").alias("_gone")).distinct())
    kept = docs.join(small_side(gone, 8), row_key() == F.col("_gone"), "left_anti")
    again = freeze(groups.where("row_key = component_key").groupBy(F.col("row_key").alias("_again"))
                   .agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_again"))
    if again.isEmpty():
        return kept
    repeated = small_side(again, 8)
    return kept.join(repeated, row_key() == F.col("_again"), "left_anti").union(
        kept.join(repeated, row_key() == F.col("_again")).dropDuplicates(["_again"]).drop("_again"))


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Near-duplicate groups of four-word shingles at up to four differing bits,
    with fingerprints as 16 hexadecimal digits."""
    return near_duplicates(docs, 4, 4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
