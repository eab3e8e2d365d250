"""Exact ranked search: the best documents for each item of a query table.

A document is a sparse vector with a weight for each term, and its score for an item
is their inner product. Every slice of documents gets a ball tree: nodes of similar
documents with a centroid and a radius, which bound the score of all documents below.
Nodes are visited by falling bound until none can beat the best documents found. What
is reached is scored with integers, so pruning never changes a result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.llm.common import in_slices
from cafebooks.llm.terms import terms

# Items are searched in blocks of about so many different terms, two passes each.
BLOCK_TERMS = 1 << 15
# Documents in a leaf, at most.
_LEAF = 32
_NO_ID = (1 << 63) - 1


@dataclass
class Vectors:
    """Sparse rows: entries of row i are at ``starts[i]`` to ``starts[i + 1]``."""
    starts: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def rows(self, order: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[order]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[order] - starts[:-1], sizes)
        return Vectors(starts, self.term[at], self.value[at])


def term_uses(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, Vectors]:
    """The number of terms of each text, and how often it uses those of ``vocabulary``."""
    words, bounds = terms(texts)
    index = pc.index_in(words, value_set=vocabulary)
    found = index.is_valid().to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[found]
    keys, uses = np.unique(text * len(vocabulary) + index.drop_null().to_numpy(), return_counts=True)
    row = keys // max(1, len(vocabulary))
    return np.diff(bounds), Vectors(np.searchsorted(row, np.arange(len(texts) + 1)), keys % max(1, len(vocabulary)), uses)


class BallTree:
    """A binary tree over rows, built level by level; node i has children 2i+1 and 2i+2.

    ``stretch`` scales the coordinates. It changes how tight the bounds are, not
    whether they hold.
    """

    def __init__(self, vectors: Vectors, stretch: np.ndarray):
        n, width = len(vectors.starts) - 1, len(stretch)
        self.order, self.depth = np.arange(n), max(0, math.ceil(math.log2(max(1, n) / _LEAF)))
        centroids, radii, self.bounds = [], [], []
        for level in range(self.depth + 1):
            nodes = 1 << level
            edges = np.arange(nodes + 1) * n // nodes
            node = np.repeat(np.arange(nodes), np.diff(edges))
            self.vectors = vectors.rows(self.order)
            value = self.vectors.value * stretch[self.vectors.term]
            owner = np.repeat(node, np.diff(self.vectors.starts))
            square = np.add.reduceat(value * value, self.vectors.starts[:-1])

            def distance(centre: np.ndarray) -> np.ndarray:
                """Squared distance of each row to its node's centre."""
                inner = np.add.reduceat(value * centre[owner, self.vectors.term], self.vectors.starts[:-1])
                return square - 2 * inner + (centre * centre).sum(axis=1)[node]

            def farthest(distances: np.ndarray) -> np.ndarray:
                """The row farthest away in each node, as a dense centre."""
                last = np.lexsort((distances, node))[edges[1:] - 1]
                centre, own = np.zeros((nodes, width)), self.vectors.rows(last)
                at = np.repeat(np.arange(nodes), np.diff(own.starts))
                centre[at, own.term] = own.value * stretch[own.term]
                return centre

            middle = np.bincount(owner * width + self.vectors.term, value, nodes * width).reshape(nodes, width)
            middle /= np.diff(edges)[:, None]
            away = distance(middle)
            # Rounding errors are far below a billionth of the squares that were subtracted.
            radii.append(np.sqrt(np.maximum.reduceat(np.maximum(away, 0) + 1e-9 * square, edges[:-1])))
            centroids.append(middle)
            if level < self.depth:
                one = distance(farthest(away))
                self.order = self.order[np.lexsort((one - distance(farthest(one)), node))]
            else:
                self.bounds = edges
        self.centroids, self.radii = np.concatenate(centroids).T.copy(), np.concatenate(radii)

    def search(self, term: np.ndarray, weight: np.ndarray, near: np.ndarray, dense: np.ndarray, best: list,
               ids: np.ndarray, most: int) -> None:
        """Add this tree's best rows for one item to ``best``, a heap of (score, -id).

        ``near`` is the item's ``weight`` over the stretch, ``dense`` an array of zeros.
        """
        bound = near @ self.centroids[term] + math.sqrt(near @ near) * self.radii
        bound = bound * (1 + 1e-9) + 1
        dense[term] = weight
        leaves, queue = (1 << self.depth) - 1, [(-bound[0], 0)]
        while queue and (len(best) < most or -queue[0][0] >= best[0][0]):
            _, node = heapq.heappop(queue)
            if node < leaves:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(queue, (-bound[child], child))
                continue
            first, last = self.bounds[node - leaves:node - leaves + 2]
            starts = self.vectors.starts[first:last]
            span = slice(starts[0], self.vectors.starts[last])
            scores = np.add.reduceat(dense[self.vectors.term[span]] * self.vectors.value[span], starts - starts[0])
            for row in np.flatnonzero(scores >= (best[0][0] if len(best) == most else 1)):
                entry = int(scores[row]), -int(ids[self.order[first + row]])
                if len(best) < most:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        dense[term] = 0


def _best_of(found: DataFrame, group: list, most: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search(rows: DataFrame, items: list[tuple[int, list[str]]], most: int) -> DataFrame:
    """The best documents for a block of items, each a number and its different terms."""
    context = rows.sparkSession.sparkContext
    names = sorted({t for _, own in items for t in own})
    number = {t: i for i, t in enumerate(names)}
    vocabulary = context.broadcast(names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = pa.array(vocabulary.value, pa.string()), np.zeros(len(vocabulary.value) + 2, np.int64)
        for batch in in_slices(batches, "text", 4 << 20):
            lengths, uses = term_uses(batch.column("text"), known)
            total += np.concatenate([np.bincount(uses.term, minlength=len(known)), [np.count_nonzero(lengths), lengths.sum()]])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    counts = rows.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = dict(counts)
    documents, length = total.get(len(names), 0), total.get(len(names) + 1, 0)
    holding = np.array([total.get(i, 0) for i in range(len(names))], float)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holding], np.int64)
    # The bound is a product of two lengths. This stretch makes it smallest on average.
    asked = np.bincount([number[t] for _, own in items for t in own], minlength=len(names))
    stretch = (np.maximum(weights, 1.0) ** 2 * asked / np.maximum(holding, 1)) ** 0.25
    wanted = context.broadcast((weights, stretch, [(i, np.array([number[t] for t in own])) for i, own in items]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (weights, stretch, items), known = wanted.value, pa.array(vocabulary.value, pa.string())
        best, dense = {i: [] for i, _ in items}, np.zeros(len(known), np.int64)
        for batch in in_slices(batches, "text", 4 << 20):
            lengths, uses = term_uses(batch.column("text"), known)
            some = np.flatnonzero(np.diff(uses.starts))
            if not len(some):
                continue
            uses, own, back = uses.rows(some), *np.unique(lengths[some], return_inverse=True)
            norm = np.array([10 + 90 * n * documents // length for n in own.tolist()], np.int64)[back]
            uses.value = 1_000_000_000 * uses.value // (1000 * uses.value + 8 * np.repeat(norm, np.diff(uses.starts)))
            tree, ids = BallTree(uses, stretch), batch.column("doc_id").to_numpy()[some]
            for i, term in items:
                tree.search(term, weights[term], weights[term] / stretch[term], dense, best[i], ids, most)
        found = [(i, -doc, score) for i, own in best.items() for score, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))],
                                         ["item", "doc_id", "score"])

    return rows.mapInArrow(find, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` highest-scoring rows of ``docs`` for each item, by falling score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased. A term
    counts more the fewer documents hold it, and the more often a document uses it for
    its length. Returns item_id, rank (from 1), doc_id and score; scores of 0 are left
    out, equal ones rank by doc_id, null ids last. Repeated rows of ``docs`` are ranked
    each, repeated rows of ``items`` searched once. Null texts have no terms, and empty
    tables give no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    found, block, size = [], [], 0

    def search() -> None:
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        hits = _search(rows, [(i, own) for i, (_, own) in enumerate(block)], most)
        # A task finds few documents for an item, but there may be many tasks.
        hits = _best_of(hits, ["item", F.pmod(F.xxhash64("doc_id"), F.lit(64))], most).drop("rank")
        found.append(_best_of(hits, ["item"], most).join(F.broadcast(names), "item"))

    for item in items.select("item_id", "text").where("text is not null").distinct().toLocalIterator():
        own = sorted(set(terms(pa.array([item.text]))[0].to_pylist()))
        if own:
            block.append((item.item_id, own))
            size += len(own)
        if size >= BLOCK_TERMS:
            search()
            block, size = [], 0
    if block or not found:
        search()
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result.select("item_id", F.col("rank").cast("int").alias("rank"),
                         F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
