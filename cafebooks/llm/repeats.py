"""Removing passages that already stand earlier in the corpus.

Passages are found by doubling: only windows that are repeated at one length are
extended to twice that length, and windows that stand alone go no further. At the
first length even fewer windows are compared. Of the short windows inside each long
one, the one with the smallest hash is its anchor. Equal passages have equal anchors,
and neighbours mostly share theirs, so about one short window in six is looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafebooks.llm.common import freeze, raw_text, row_key, small_side
from cafebooks.llm.words import deal, gather, parts_for, raw_rows, slices, windows

_PACKED = dict(window=(np.uint64, 1), start=(np.int32, 1), run=(np.uint8, 1), settled=(np.int64, 3))
# Windows that one partition compares, about, and the bytes of text that have as many anchors.
_COMPARED, _ANCHORED = 2 << 20, 64 << 20

# Windows of a slice: their hashes, documents and first words, and for how many long windows each stands.
Windows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _runs(ids: np.ndarray, doc: np.ndarray, start: np.ndarray, run: np.ndarray) -> np.ndarray:
    """(row_key, start, end) of ``run`` places from each start, put together where they touch."""
    if not len(doc):
        return np.empty((0, 3), np.int64)
    start = doc.astype(np.int64) << 32 | start  # places of all documents in one row of numbers
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + run)[order])
    new = np.flatnonzero(np.append(True, (start[1:] > end[:-1]) | (start[1:] >> 32 != start[:-1] >> 32)))
    low = (1 << 32) - 1
    return np.stack([ids[start[new] >> 32, 1], start[new] & low, end[np.append(new[1:], len(end)) - 1] & low], axis=1)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's runs put together: those found in different partitions mostly touch."""
    for batch in batches:
        keys, (starts, ends) = batch.column("row_key").to_numpy(), (batch.column(c) for c in ("starts", "ends"))
        place = np.arange(len(keys))
        doc, start, end = np.repeat(place, starts.value_lengths()), starts.flatten().to_numpy(), ends.flatten().to_numpy()
        runs = _runs(np.stack([keys, place], axis=1), doc, start, end - start)
        bounds = pa.array(np.searchsorted(runs[:, 0], np.arange(len(keys) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(bounds, pa.array(runs[:, i].astype(np.int32))) for i in (1, 2)]
        size = np.bincount(runs[:, 0], runs[:, 2] - runs[:, 1], len(keys)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), *lists, pa.array(size)],
                                         ["row_key", "starts", "ends", "places"])


def _anchors(words: np.ndarray, bounds: np.ndarray, length: int) -> Windows:
    """The anchors of all windows of ``length`` words."""
    half = max(1, length // 2)
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(np.arange(len(words)) + length <= bounds[doc + 1])
    if not len(at):
        return np.empty(0, np.uint64), at, at, at
    short = windows(words, half)
    anchor = at + np.lib.stride_tricks.sliding_window_view(short, length - half + 1).argmin(axis=1)[at]
    new = np.flatnonzero(np.diff(anchor, prepend=-1))  # windows with the same anchor stand in a row
    return short[anchor[new]], doc[at[new]], at[new] - bounds[doc[at[new]]], np.diff(new, append=len(at))


def _extended(words: np.ndarray, bounds: np.ndarray, batch: pa.RecordBatch, length: int, gap: int) -> Windows:
    """Windows of ``length`` words that start where the rows' ``starts`` and ``ends``
    say, and ``gap`` words further on as well."""
    depth = np.zeros(len(words) + 1, np.int64)
    for name, step in (("starts", 1), ("ends", -1)):
        lists = batch.column(name)
        np.add.at(depth, lists.flatten().to_numpy() + np.repeat(bounds[:-1], lists.value_lengths().to_numpy()), step)
    found = np.cumsum(depth) > 0
    at = np.flatnonzero(found[:len(words) - length + 1] & found[gap:gap + max(0, len(words) - length + 1)])
    doc = np.searchsorted(bounds, at, "right") - 1
    inside = at + length <= bounds[doc + 1]
    at, doc = at[inside], doc[inside]
    return windows(words, length)[at], doc, at - bounds[doc], np.ones(len(at), np.int64)


def _repeated(rows: DataFrame, find: Callable[..., Windows], parts: int, later: bool) -> DataFrame:
    """Where the windows that ``find`` takes from each slice are repeated, per document:
    (row_key, starts, ends, places). With ``later``, the first of equal windows is left out."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words, bounds, batch in slices(batches):
            window, doc, start, run = find(words, bounds, batch)
            if not len(window):
                continue
            # Repeats inside the slice are settled here; only the first of each window goes on.
            _, first, kind, times = np.unique(window, return_index=True, return_inverse=True, return_counts=True)
            again = times[kind] > 1
            if later:
                again[first] = False
            first.sort()
            yield from deal(
                ids, (window[first] % np.uint64(parts)).astype(np.int64), doc[first], parts,
                window=window[first], start=start[first].astype(np.int32), run=run[first].astype(np.uint8),
                settled=_runs(ids, doc[again], start[again], run[again]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, doc, window, start, run, settled = gather(batches, **_PACKED)
        order = np.lexsort((start, doc, window))
        window, doc, start, run = window[order], doc[order], start[order], run[order]
        group = np.flatnonzero(np.diff(window, prepend=window[:1] + np.uint64(1)) != 0)
        first = np.repeat(group, np.diff(group, append=len(window)))
        again = (doc != doc[first]) | (start != start[first])
        if not later:
            again[first[again]] = True
        for runs in (settled, _runs(ids, doc[again], start[again], run[again])):
            yield pa.RecordBatch.from_arrays(
                [pa.array(runs[:, 0]), pa.array(runs[:, 1].astype(np.int32)), pa.array(runs[:, 2].astype(np.int32))],
                ["row_key", "start", "end"])

    columns = ", ".join(f"{name} binary" for name in ("ids", "doc", *_PACKED))
    found = (rows.mapInArrow(search, f"part int, {columns}")
             .repartitionById(parts, "part").mapInArrow(compare, "row_key long, start int, end int"))
    return freeze(found.groupBy("row_key").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
                  .mapInArrow(_joined, "row_key long, starts array<int>, ends array<int>, places long"))


def _beside(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``rows`` with their lists of ``found`` places."""
    width = 40 + 8 * int(found.agg(F.avg(F.size("starts"))).first()[0] or 0)
    return rows.join(small_side(found.drop("places"), width), "row_key", how)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """(row_key, starts, ends, places): where windows of ``length`` words start that
    occur earlier, in a document with a smaller id or further up in the same one."""
    lengths = [length]
    while lengths[0] >= 40:
        lengths.insert(0, (lengths[0] + 1) // 2)
    spark, rows = docs.sparkSession, raw_rows(docs)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = _repeated(rows, lambda words, bounds, batch: _anchors(words, bounds, lengths[0]),
                      parts_for(spark, size, _ANCHORED), later=False)
    for before, now in zip([lengths[0], *lengths], lengths):
        places = found.agg(F.sum("places")).first()[0] or 0
        found = _repeated(_beside(rows, found, "inner"),
                          lambda words, bounds, batch, now=now, gap=now - before: _extended(words, bounds, batch, now, gap),
                          parts_for(spark, places, _COMPARED), later=now == length)
    return found


def without_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """Documents without the passages that already stand earlier in the corpus.

    A word goes if a window of ``length`` words covers it whose words also start
    earlier: in a document with a smaller id, or further up in the same one.
    Windows are judged on the input. Returns one row per row of ``docs``: doc_id,
    n_words, n_removed and text, the words that stay joined by single spaces.
    Words are runs of characters other than ASCII white space. Null texts have no
    words. Null ids rank last. Rows alike in id and text are one document and no
    repeats of each other. Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for raw, starts, ends in zip(*(batch.column(c) for c in ("raw", "starts", "ends"))):
                words = raw.as_py().split()
                counts.append(len(words))
                if starts.is_valid:
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, starts.values.to_numpy(), 1)
                    np.add.at(depth, ends.values.to_numpy() + (length - 1), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                gone.append(counts[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    rows = docs.select("doc_id", row_key().alias("row_key"), raw_text().alias("raw"))
    return (_beside(rows, repeated_windows(docs, length), "left").drop("row_key")
            .mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                             "n_words long, n_removed long, text string"))


def repeat_listing(docs: DataFrame) -> DataFrame:
    """Per document, its words, those under repeated windows of 20 words, and a
    digest of the text that stays."""
    return without_repeats(docs, 20).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
