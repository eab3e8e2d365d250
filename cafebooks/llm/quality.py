"""A quality classifier that weighs the passages of a document.

Attention-based multiple-instance learning: labels belong to documents, yet a few
passages often decide. Every passage is encoded, a gated attention network learned
from the document labels gives each passage a weight, and the weighted sum of the
encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafebooks.llm.common import freeze, in_slices, raw_text
from cafebooks.llm.words import hashed, word_spans

PASSAGE_WORDS = 64
# The model is fitted on this many labelled documents at most, and on fewer if they have
# more passages together than fit the memory.
SAMPLE_DOCUMENTS, MOST_PASSAGES = 3000, 1 << 17
THRESHOLD = 0.7

# Kinds of characters whose shares describe a passage.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n\v\f",
          b".,;:'\"()-", b"!?"]
_KIND = np.full(256, len(_KINDS))
_KIND[128:] += 1
for _i, _characters in enumerate(_KINDS):
    _KIND[[*_characters]] = _i
_N_KINDS = len(_KINDS) + 2
# Words, and pairs of neighbouring characters, are told apart by this many buckets each.
_BUCKETS = 64
_N_SHAPES = _N_KINDS + 5
_N_FEATURES = _N_SHAPES + 2 * _BUCKETS
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int64)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of a binary column, and each text's bounds in them:
    its kinds of characters, word lengths and repetition, which words it has, and which
    characters follow each other there.

    A text is cut into passages of nearly equal length; one without words has a
    single passage of zeros.
    """
    data, starts, ends, bounds = word_spans(texts)
    n = np.diff(bounds)
    number = np.maximum(1, -(-n // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(number)])
    features = np.zeros((first[-1], _N_FEATURES))
    if not len(starts):
        return features, first
    doc = np.repeat(np.arange(len(n)), n)
    passage = first[doc] + (np.arange(len(doc)) - bounds[doc]) * number[doc] // n[doc]
    words = np.bincount(passage, minlength=len(features))
    head = np.flatnonzero(np.diff(passage, prepend=-1))
    used, tail = passage[head], np.append(head[1:], len(passage)) - 1
    length = ends[tail] - starts[head]
    # Characters from a passage's first word to its last; what lies between passages is left out.
    inside = np.repeat(starts[head] - np.cumsum(length) + length, length) + np.arange(length.sum())
    own, text = np.repeat(used, length), data[inside]
    kinds = np.bincount(own * _N_KINDS + _KIND[text], minlength=len(features) * _N_KINDS)
    features[used, :_N_KINDS] = kinds.reshape(-1, _N_KINDS)[used] / length[:, None]
    text, within = _LOWER[text], own[1:] == own[:-1]
    pair = ((text[:-1] << 8 | text[1:]) * 40503 & 0xFFFF) * _BUCKETS >> 16
    word = hashed(data, starts, ends)
    for at, owner, bucket, n in ((_N_SHAPES, own[1:][within], pair[within], length),
                                 (_N_SHAPES + _BUCKETS, passage, (word % np.uint64(_BUCKETS)).astype(np.int64), words[used])):
        found = np.bincount(owner * _BUCKETS + bucket, minlength=len(features) * _BUCKETS)
        features[used, at:at + _BUCKETS] = found.reshape(-1, _BUCKETS)[used] / n[:, None]
    order = np.lexsort((word, passage))
    new = (np.diff(word[order], prepend=~word[order[:1]]) != 0) | (np.diff(passage[order], prepend=-1) != 0)
    runs = np.flatnonzero(new)
    most = np.zeros(len(features))
    np.maximum.at(most, passage[order][runs], np.diff(runs, append=len(order)))
    again = np.zeros(len(passage), bool)
    again[1:] = (word[1:] == word[:-1]) & (passage[1:] == passage[:-1])
    share = np.maximum(words, 1)
    features[:, _N_KINDS:_N_SHAPES] = np.stack([
        np.bincount(passage, ends - starts, len(features)) / share / 10,
        np.bincount(passage[order], new, len(features)) / share, most / share,
        np.bincount(passage, again, len(features)) / share, words / PASSAGE_WORDS], axis=1)
    return features, first


class AttentionModel:
    """Passage encoder, gated attention and document score, fitted by gradient descent."""

    def __init__(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 200):
        self.mean, self.scale = features.mean(axis=0, dtype=float), features.std(axis=0, dtype=float) + 1e-3
        self.scale[_N_SHAPES:] *= _BUCKETS ** 0.5  # all buckets of a kind vary as much as one other feature
        draw = np.random.default_rng(0).normal
        shapes = {"encode": (features.shape[1] + 1, 16), "look": (16, 8), "gate": (16, 8), "weigh": (8,), "score": (17,)}
        self.weights = {k: draw(size=s) / np.sqrt(s[0]) for k, s in shapes.items()}
        moments = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
        x = self._standard(features)
        for step in range(1, steps + 1):
            for k, slope in self._slopes(x, bounds, labels).items():
                slope = slope + 1e-4 * self.weights[k]
                m, v = (0.9 * moments[k][0] + 0.1 * slope, 0.999 * moments[k][1] + 0.001 * slope ** 2)
                moments[k] = m, v
                self.weights[k] = self.weights[k] - 0.02 * (m / (1 - 0.9 ** step)) / (
                    np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def _standard(self, features: np.ndarray) -> np.ndarray:
        x = np.ones((len(features), features.shape[1] + 1), np.float32)
        x[:, :-1] = np.clip((features - self.mean) / self.scale, -8, 8)
        return x

    def _forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple:
        w, doc = self.weights, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        encoded = np.tanh(x @ w["encode"].astype(np.float32)).astype(float)
        look, gate = np.tanh(encoded @ w["look"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        weight = (look * gate) @ w["weigh"]
        weight = np.exp(weight - np.maximum.reduceat(weight, bounds[:-1])[doc])
        weight /= np.add.reduceat(weight, bounds[:-1])[doc]
        pooled = np.add.reduceat(weight[:, None] * encoded, bounds[:-1])
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"][:-1] + w["score"][-1], -30, 30)))
        return doc, encoded, look, gate, weight, pooled, score

    def _slopes(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        doc, encoded, look, gate, weight, pooled, score = self._forward(x, bounds)
        error = (score - labels) / len(labels)
        to_pooled = (error[:, None] * w["score"][:-1])[doc]
        pull = weight * ((encoded - pooled[doc]) * to_pooled).sum(axis=1)
        to_look = pull[:, None] * w["weigh"] * gate * (1 - look ** 2)
        to_gate = pull[:, None] * w["weigh"] * look * gate * (1 - gate)
        to_encoded = weight[:, None] * to_pooled + to_look @ w["look"].T + to_gate @ w["gate"].T
        return {"score": np.append(error @ pooled, error.sum()), "weigh": pull @ (look * gate),
                "look": encoded.T @ to_look, "gate": encoded.T @ to_gate,
                "encode": x.T @ (to_encoded * (1 - encoded ** 2)).astype(np.float32)}

    def scores(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each document; every document has passages."""
        return self._forward(self._standard(features), bounds)[-1]


def held_out() -> Column:
    """Documents whose labels are never learned from: a quarter, by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Fit on at most SAMPLE_DOCUMENTS labelled documents that are not held out,
    drawn by a hash of their ids, each with all its passages. Where these are more than
    MOST_PASSAGES, fewer documents are drawn. None if there is nothing to learn from."""
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").where(~held_out())
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "raw"):
            features, bounds = passages(batch.column("raw"))
            rows = [features[a:b].astype(np.float32).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(rows, pa.binary())],
                                             ["doc_id", "quality", "features"])

    drawn = (docs.select(F.col("doc_id").cast("long"), raw_text().alias("raw"))
             .join(F.broadcast(chosen.select(F.col("doc_id").cast("long"), F.col("quality").cast("long"))), "doc_id")
             .mapInArrow(encode, "doc_id long, quality long, features binary")
             .groupBy("doc_id", "quality").agg(F.min("features").alias("features"))  # one row per label
             .withColumn("turn", F.xxhash64("doc_id")))
    drawn = freeze(drawn)
    sizes = sorted(drawn.select("turn", F.octet_length("features")).collect())
    if not sizes:
        return None
    fit_in = np.cumsum([size for _, size in sizes]) <= MOST_PASSAGES * _N_FEATURES * 4
    found = drawn.where(F.col("turn") <= sizes[max(1, fit_in.sum()) - 1][0]).collect()
    found.sort(key=lambda r: (r.doc_id, r.features))
    features = [np.frombuffer(r.features, np.float32).reshape(-1, _N_FEATURES) for r in found]
    bounds = np.concatenate([[0], np.cumsum([len(f) for f in features])])
    return AttentionModel(np.concatenate(features), bounds, np.array([r.quality for r in found], float))


def score(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: how likely the text has label 1.

    Only the text counts. Null and empty texts are scored like any other, as one
    empty passage. Without a model every score is 1. A column score is replaced.
    """
    if model is None:
        return docs.withColumn("score", F.lit(1.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(raw: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in raw:
            batch = pa.RecordBatch.from_arrays([texts], ["raw"])
            parts = [shared.value.scores(*passages(b.column("raw"))) for b in in_slices(iter([batch]), "raw")]
            yield pa.array(np.concatenate([np.empty(0), *parts]))

    return docs.withColumn("score", scored(raw_text()))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score THRESHOLD or more, columns unchanged."""
    kept = score(docs.select(F.struct(*docs.columns).alias("_in"), "text"), fit(docs, labels)).where(F.col("score") >= THRESHOLD)
    return kept.select(*[F.col(f"_in.`{c}`").alias(c) for c in docs.columns])


def quality_listing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document, its score, the label predicted, and whether it was held out."""
    return score(docs.select("doc_id", "text"), fit(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
