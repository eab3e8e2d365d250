"""Pairing hand-typed purchase notes with the ledger purchases that they record."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.session import checkpointed

_SAME = ["store_id", "amount"]


def pair_days(days: list[tuple[int, int, int]], reach: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pair notes and purchases of one store and amount, closest dates first.

    ``days`` has (day, notes, purchases). All notes of a day are alike but for their
    order, and so are its purchases, so each day is used up from its front and counts
    suffice. Yields (note day, notes before, purchase day, purchases before, pairs).
    """
    notes, purchases = {d: n for d, n, _ in days if n}, {d: n for d, _, n in days if n}
    noted, bought = dict.fromkeys(notes, 0), dict.fromkeys(purchases, 0)
    for gap in range(reach + 1):
        for day in sorted(notes):
            for other in sorted({day - gap, day + gap}):
                pairs = min(notes[day] - noted[day], purchases.get(other, 0) - bought.get(other, 0))
                if pairs > 0:
                    yield day, noted[day], other, bought[other], pairs
                    noted[day] += pairs
                    bought[other] += pairs


def _numbered(e: DataFrame) -> DataFrame:
    """Rows that can pair, numbered from 0 within their store, amount and day."""
    order = Window.partitionBy(*_SAME, "day").orderBy("source_file", "row_num")
    return (e.where("amount is not null and ts is not null")
            .select(*_SAME, F.unix_date(F.col("ts").cast("date")).alias("day"), "source_file", "row_num")
            .withColumn("place", F.row_number().over(order) - 1))


def match_notes(notes: DataFrame, purchases: DataFrame, reach: int = 3) -> DataFrame:
    """Each note with the purchase that it records, if there is one.

    A purchase fits if store and amount are equal and the dates at most ``reach`` days
    apart. Both are used once at most. The closest dates pair first, then the earliest
    note and purchase, files and rows in order.

    Rows are numbered per store, amount and day, and the pairing itself works on counts
    per day, so a group is never larger than the calendar, however busy a store is.
    """
    stores = notes.select("store_id").distinct()
    noted = checkpointed(_numbered(notes))
    bought = checkpointed(_numbered(purchases.join(stores, "store_id", "left_semi")))

    def count(rows: DataFrame, side: str) -> DataFrame:
        none = F.lit(0).cast("long")
        n = F.count(F.lit(1))
        return rows.groupBy(*_SAME, "day").agg((n if side == "notes" else none).alias("notes"),
                                               (n if side == "purchases" else none).alias("purchases"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *p) for i, days in enumerate(batch.column("days").to_pylist())
                     for p in pair_days([(d["day"], d["notes"], d["purchases"]) for d in days], reach)]
            row, *columns = zip(*found) if found else [()] * 6
            same = batch.select(_SAME).take(pa.array(row, pa.int32()))
            yield pa.RecordBatch.from_arrays([*same.columns, *(pa.array(c, pa.int32()) for c in columns)],
                                             [*_SAME, "day", "first", "other_day", "other_first", "pairs"])

    days = (count(noted, "notes").unionByName(count(bought, "purchases")).groupBy(*_SAME)
            .agg(F.collect_list(F.struct("day", "notes", "purchases")).alias("days"),
                 F.sum("notes").alias("_notes"), F.sum("purchases").alias("_purchases"))
            .where("_notes > 0 and _purchases > 0").select(*_SAME, "days"))
    pairs = days.mapInArrow(pair, "store_id bigint, amount decimal(18,2), day int, first int, other_day int, "
                                  "other_first int, pairs int")
    chosen = (noted.join(pairs, [*_SAME, "day"]).where("place >= first and place < first + pairs")
              .select(*_SAME, "source_file", "row_num", F.col("day").alias("_day"), F.col("other_day").alias("day"),
                      (F.col("place") - F.col("first") + F.col("other_first")).alias("place")))
    bought = bought.select(*_SAME, "day", "place", F.col("source_file").alias("purchase_file"),
                           F.col("row_num").alias("purchase_row"))
    matched = chosen.join(bought, [*_SAME, "day", "place"]).select(
        "source_file", "row_num", "purchase_file", "purchase_row", (F.col("day") - F.col("_day")).alias("day_gap"))
    return notes.select("source_file", "row_num", "store_id", "amount").join(matched, ["source_file", "row_num"], "left")
