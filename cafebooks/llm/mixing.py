"""Mixing sources to target weights by temperature.

A source's weight is its token share raised to an exponent between 0 (all alike)
and 1 (as found). The exponent is found by bisection: as even a mix as possible
without repeating any source more often than allowed, or one of a given entropy.
The weights are realised as block permutations: each source is dealt into blocks,
drawn in a random order, whole passes first, then as many blocks as the rest of
its token budget holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.llm.common import freeze, row_key, small_side

# A source is dealt into so many blocks at least, and a block has about so many documents at most.
_BLOCKS, _BLOCK_ROWS = 256, 1 << 16


def tokens() -> Column:
    """Words of the text, at least one, so that empty documents have a place too."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return F.greatest(words, F.lit(1)).cast("long")


def tempered(totals: dict, exponent: float) -> dict:
    """Normalised weights: token shares to the power of ``exponent``."""
    whole = sum(totals.values())
    powers = {s: (n / whole) ** exponent for s, n in totals.items()}
    return {s: p / sum(powers.values()) for s, p in powers.items()}


def repetitions(totals: dict, weights: dict) -> dict:
    """Passes over each source in the smallest mix that holds every document."""
    budget = max((n / weights[s] for s, n in totals.items()), default=0)
    return {s: budget * weights[s] / n for s, n in totals.items()}


def fit_exponent(totals: dict, most_passes: float | None = None, entropy: float | None = None) -> float:
    """The smallest exponent with no source repeated over ``most_passes`` times,
    or the one whose weights have the given ``entropy`` (nats), by bisection."""
    def too_even(exponent: float) -> bool:
        weights = tempered(totals, exponent)
        if entropy is not None:
            return -sum(w * math.log(w) for w in weights.values() if w) > entropy
        return max(repetitions(totals, weights).values()) > most_passes

    low, high = 0.0, 1.0
    if not totals or not too_even(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def draws(docs: DataFrame, most_passes: float = 2.0, entropy: float | None = None) -> DataFrame:
    """The mix as ``docs`` with one row per draw of a document.

    Adds tokens, epoch (the pass over the source, from 0), block (its place in
    the source's permutation for that pass) and mix_order (sort by it to
    interleave the sources); columns of these names are replaced. Every document
    is drawn once at least. In the last, partial pass the documents of the block
    on the budget's edge are drawn up to the budget. Null sources are a source of
    their own. Rows alike in id and text are drawn together.
    """
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    measured = freeze(docs.select(source.alias("_source"), row_key().alias("_row"), tokens().alias("_n")))
    sources = measured.groupBy("_source").agg(F.sum("_n"), F.count("_n")).collect()  # one row per source
    totals = {r[0]: r[1] for r in sources}
    passes = repetitions(totals, tempered(totals, fit_exponent(totals, most_passes, entropy)))
    plan = docs.sparkSession.createDataFrame(
        [(s, int(p + 1e-9), int((p + 1e-9) % 1 * totals[s])) for s, p in passes.items()],
        "_source string, _passes int, _rest long")
    sizes = F.broadcast(docs.sparkSession.createDataFrame(
        [(r[0], max(_BLOCKS, r[2] // _BLOCK_ROWS)) for r in sources], "_source string, _blocks long"))

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.join(sizes, "_source").withColumn("_block", F.pmod("_row", "_blocks").cast("int")).drop("_blocks")

    measured = in_blocks(measured)
    sums = freeze(measured.groupBy("_source", "_block").agg(F.sum("_n").alias("_sum")))

    def place(epoch: Column) -> Column:
        return F.xxhash64("_source", "_block", epoch)

    earlier = Window.partitionBy("_source").orderBy(place(F.col("_passes"))).rowsBetween(Window.unboundedPreceding, -1)
    blocks = freeze(sums.join(F.broadcast(plan), "_source")
                    .withColumn("_left", F.col("_rest") - F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
                    .select("_source", "_block", "_passes", "_left", (F.col("_left") >= F.col("_sum")).alias("_whole")))
    # One block per source lies on the edge of its budget: only its rows are put in order.
    edge = small_side(blocks.where("not _whole and _left > 0"), 64)
    running = Window.partitionBy("_source", "_block").orderBy(F.xxhash64("_row", F.lit(1)), "_row")
    drawn = freeze(measured.join(edge, ["_source", "_block"])
                   .withColumn("_sum", F.sum("_n").over(running)).where("_sum <= _left")
                   .select(F.col("_row").alias("_more")).distinct())
    placed = (in_blocks(docs.withColumns({"_source": source, "_row": row_key()}))
              .join(small_side(blocks, 64), ["_source", "_block"])
              .join(small_side(drawn, 8), F.col("_row") == F.col("_more"), "left"))
    times = F.col("_passes") + (F.col("_whole") | F.col("_more").isNotNull()).cast("int")
    return (placed.withColumn("epoch", F.explode(F.sequence(F.lit(0), times - 1)))
            .withColumns({"tokens": tokens(), "block": place(F.col("epoch")),
                          "mix_order": F.xxhash64("_row", "epoch")})
            .drop("_source", "_block", "_row", "_more", "_passes", "_left", "_whole"))


def mixed(docs: DataFrame, most_passes: float = 2.0) -> DataFrame:
    """The documents of the mix, repeated as drawn, with their columns unchanged."""
    names = [F.col(f"_in.`{c}`").alias(c) for c in docs.columns]
    return draws(docs.select(F.struct(*docs.columns).alias("_in"), "doc_id", "text", "source"),
                 most_passes).select(*names)
