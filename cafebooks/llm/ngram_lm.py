"""Scoring documents with an n-gram language model of the whole corpus.

The score is a stupid backoff: a word scores the count of the longest known n-gram that
ends with it over the count of that n-gram without the word, times a fixed factor
for every word of context that had to be given up.

Documents are taken in slices. Each slice lists its different n-grams with their numbers of
occurrences. The count tables, partitioned by ranges of n-gram hashes, add these up; joined to
the lists they give every slice its n-grams' counts in the corpus, and each document the sum
of its scores. An n-gram found everywhere thus costs one entry a slice, however often it occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafebooks.llm.common import in_blocks, in_slices, raw_text
from cafebooks.llm.words import hashed, parts_for, windows, word_spans

BACKOFF = 0.4
# Bytes of text in a slice. Larger ones list fewer n-grams in all and take more memory.
SLICE = 12 << 20
# A slice's list for one count table, the table's answer, or (without a table) the slice's documents.
_ENTRIES = pa.schema([("part", pa.int32()), ("slice", pa.int64()), ("table", pa.int32()), ("size", pa.int32()),
                      ("grams", pa.binary()), ("counts", pa.binary()), ("docs", pa.binary())])
_ENTRIES_SQL = "part int, slice long, table int, size int, grams binary, counts binary, docs binary"


def _entry(**values: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([values], _ENTRIES)


def _pack(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte: the high bytes are mostly alike."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64)[:, 0]


def ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 1, 2, ... ``order`` words that end at each word of a binary column,
    one row per length and 0 where the text starts later; and the bounds of each text.

    Hashes have 56 bits: of a hundred billion n-grams, about one in a million shares its hash."""
    data, starts, ends, bounds = word_spans(texts)
    words = hashed(data, starts, ends)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = np.zeros((order, len(words)), np.int64)
    for n in range(min(order, len(words))):
        grams[n, n:] = windows(words, n + 1) >> np.uint64(8)
        grams[n, place < n] = 0
    return grams, bounds


def log_scores(counts: np.ndarray, grams: np.ndarray, total: int, least: int) -> np.ndarray:
    """The log score of each word from the corpus counts of the n-grams that end there."""
    score = np.log(np.where(counts[0] >= least, counts[0], 1) / total)
    for n in range(1, len(counts)):
        score[grams[n] != 0] += np.log(BACKOFF)
        known = np.flatnonzero((counts[n] >= least) & (grams[n] != 0))
        score[known] = np.log(counts[n, known] / counts[n - 1, known - 1])
    return score


def corpus_scores(docs: DataFrame, order: int = 3, least: int = 2) -> DataFrame:
    """Each document's likelihood under a model of all ``docs``.

    Returns one row per row of ``docs``: doc_id, n_words, log_score (the sum of the words'
    log scores, natural) and mean_log_score. N-grams have up to ``order`` words. Those that
    occur fewer than ``least`` times are not in the tables, so that a text does not vouch for
    itself; a word outside the tables counts as one occurrence. The first words of a text
    have less context and give up none. Texts without words, null included, score 0 and have
    a null mean. Repeated rows are all counted and scored. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), raw_text().alias("raw"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "raw", SLICE):
            data, starts, _, _ = word_spans(batch.column("raw"))
            yield pa.RecordBatch.from_pydict({"bytes": [len(data)], "words": [len(starts)]})

    size, total = rows.mapInArrow(measure, "bytes long, words long").agg(F.sum("bytes"), F.sum("words")).first()
    parts = parts_for(docs.sparkSession, size or 0)
    ranges = np.arange(1, parts) * ((1 << 56) // parts)

    def list_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in zip(count(TaskContext.get().partitionId() << 32), in_blocks(batches, "raw", SLICE)):
            packed, smaller = pa.BufferOutputStream(), pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 6))
            with pa.ipc.new_stream(packed, batch.schema, options=smaller) as stream:
                stream.write_batch(batch)
            yield _entry(part=number % parts, slice=number, docs=packed.getvalue().to_pybytes())
            kinds, times = np.unique(ngrams(batch.column("raw"), order)[0], return_counts=True)
            cuts = [0, *np.searchsorted(kinds, ranges), len(kinds)]
            for table, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if a < b:
                    yield _entry(part=table, slice=number, table=table, size=b - a,
                                 grams=_pack(np.diff(kinds[a:b], prepend=0)), counts=_pack(times[a:b]))

    def count_and_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, grams, times = [], [], []
        for batch in batches:
            for entry in batch.to_pylist():
                if entry["table"] is None:
                    yield _entry(**entry)
                else:
                    lists.append((entry["slice"], entry["table"]))
                    grams.append(np.cumsum(_unpack(entry["grams"], entry["size"])))
                    times.append(_unpack(entry["counts"], entry["size"]))
        if lists:
            _, gram = np.unique(np.concatenate(grams), return_inverse=True)
            counts = np.bincount(gram, np.concatenate(times)).astype(np.int64)[gram]
            for (number, table), own in zip(lists, np.split(counts, np.cumsum([len(g) for g in grams])[:-1])):
                yield _entry(slice=number, table=table, size=len(own), counts=_pack(own))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, counts = {}, defaultdict(dict)
        for batch in batches:
            for entry in batch.to_pylist():
                if entry["table"] is None:
                    texts[entry["slice"]] = entry["docs"]
                else:
                    counts[entry["slice"]][entry["table"]] = entry["counts"], entry["size"]
        for number, packed in texts.items():
            batch = pa.ipc.open_stream(packed).read_next_batch()
            grams, bounds = ngrams(batch.column("raw"), order)
            own, n_words = counts.pop(number, {}), np.diff(bounds)
            found = np.concatenate([np.empty(0, np.int64), *(_unpack(*own[table]) for table in sorted(own))])
            score = np.zeros(len(n_words))
            if len(found):
                found = found[np.unique(grams, return_inverse=True)[1].reshape(grams.shape)]
                score = np.bincount(np.repeat(np.arange(len(n_words)), n_words), log_scores(found, grams, total, least), len(n_words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(score)],
                                             ["doc_id", "n_words", "log_score"])

    return (rows.mapInArrow(list_ngrams, _ENTRIES_SQL).repartitionById(parts, "part")
            .mapInArrow(count_and_join, _ENTRIES_SQL).repartition(parts, "slice")
            .mapInArrow(add_up, "doc_id long, n_words long, log_score double")
            .withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))
