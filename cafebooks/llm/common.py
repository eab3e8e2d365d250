"""What the corpus operators share: frozen intermediate tables, joins with a
side of checked size, row identity and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cafebooks.session import shared_dir

# A join side is broadcast up to this size; beyond it Spark shuffles both sides.
BROADCAST_BYTES = 64 << 20


def freeze(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and go on from
    there; the files survive the loss of executors."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def small_side(side: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a frozen join side for broadcast if it is small enough.

    ``row_bytes`` is the width of a row. A larger side is returned as it is, so
    that Spark joins by shuffling, with skewed partitions split.
    """
    return F.broadcast(side) if side.count() * row_bytes <= BROADCAST_BYTES else side


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Identity of a document row, defined for null ids and repeated ids too.

    Rows alike in id and text share a key and are treated as one document.
    """
    return F.xxhash64(F.col(doc_id), F.col(text))


def raw_text(text: str = "text") -> Column:
    """The text's UTF-8 bytes, empty for null."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A fixed-width column without nulls as a numpy array."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the graph with ``edges`` (a, b), both long.

    Returns (node, root): one row per node that has an edge to another, with the
    same root for all nodes of a component. Each round every node moves to its
    neighbour of lowest random priority and edges between merged nodes vanish,
    so rounds grow with the logarithm of a component's size, chains included.
    """
    edges = freeze(edges.toDF("a", "b").where("a <> b").distinct())
    labels, turn = None, 0
    while not edges.isEmpty():
        def ranked(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("root"))

        moves = freeze(edges.union(edges.select("b", "a"))
                       .groupBy("a").agg(F.min(ranked("b")).alias("best"))
                       .select(F.col("a").alias("node"),
                               F.least("best", ranked("a")).getField("root").alias("root")))
        edges = freeze(edges.join(moves.toDF("a", "a_root"), "a").join(moves.toDF("b", "b_root"), "b")
                       .where("a_root <> b_root")
                       .select(F.least("a_root", "b_root").alias("a"),
                               F.greatest("a_root", "b_root").alias("b"))
                       .distinct())
        labels = moves if labels is None else (
            labels.join(moves.toDF("root", "later"), "root", "left")
            .select("node", F.coalesce("later", "root").alias("root")))
        turn += 1
    return edges.toDF("node", "root") if labels is None else freeze(labels)


def in_slices(batches: Iterator[pa.RecordBatch], name: str, most: int = 1 << 20
              ) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``name`` values hold about ``most``
    bytes, one row at least, so that work arrays stay small. Every row counts 64
    bytes more, so a run has at most ``most`` / 64 rows."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch.column(name)).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes.astype(np.int64) + 64) // most
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                yield batch.slice(start, end - start)


def in_blocks(batches: Iterator[pa.RecordBatch], name: str, most: int) -> Iterator[pa.RecordBatch]:
    """Like :func:`in_slices`, with small batches put together up to ``most`` bytes."""
    held, size = [], 0
    for batch in in_slices(batches, name, most):
        own = batch.column(name).nbytes
        if held and size + own > most:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(batch)
        size += own
    if held:
        yield pa.concat_batches(held)
