"""Finding benchmark items in documents, small edits included.

An item that occurs with at most k edits has one of any k + 1 pieces unchanged.
So every item is cut into that many pieces, one pass over a text finds all exact
piece hits, and around each hit the edit distance is verified with Myers' bit-
parallel algorithm.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafebooks.llm.common import freeze, row_key, small_side

# Items are searched in blocks of about this many characters, a pass over the documents each.
BLOCK_CHARS = 16 << 20


def plain(text: str | None) -> str:
    """Lower case, with white space runs as one space."""
    return " ".join((text or "").lower().split())


def within(item: str, masks: dict[str, int], text: str, budget: int) -> bool:
    """Whether ``item`` matches some part of ``text`` with at most ``budget`` edits.

    Bit i of ``up`` and ``down`` says whether the distance rises or falls from
    row i to the next in the current column; ``distance`` is that of the last row.
    """
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, distance = full, 0, len(item)
    for c in text:
        same = masks.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(rise & last) - bool(fall & last)
        if distance <= budget:
            return True
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
    return False


def inside_word(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` begins or ends in the middle of a word."""
    return text[max(0, start - 1):start + 1].isalnum() and start > 0 or text[end - 1:end + 1].isalnum() and end < len(text)


class Finder:
    """Searches texts for a block of items (id, text)."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items, pieces = [], {}
        for item_id, text in items:
            if text := plain(text):
                budget = int(error_rate * len(text))
                number = len(self.items)
                masks: dict[str, int] = {}
                for i, c in enumerate(text):
                    masks[c] = masks.get(c, 0) | 1 << i
                self.items.append((item_id, text, masks, budget))
                cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
                for a, b in zip(cuts, cuts[1:]):
                    pieces.setdefault(text[a:b], []).append((number, a))
        self.search = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.search.add_word(piece, (len(piece), places))
        if pieces:
            self.search.make_automaton()

    def found(self, text: str | None) -> list[int]:
        """Sorted ids of the items that ``text`` contains."""
        text, found, tried = plain(text), set(), set()
        if not self.items:
            return []
        for end, (length, places) in self.search.iter(text):
            for number, offset in places:
                start = end + 1 - length - offset
                item_id, item, masks, budget = self.items[number]
                if not budget and inside_word(text, start, end + 1):
                    continue
                # One window serves all hits that start in the same short stretch.
                stretch = start // (budget + 1)
                if number in found or (number, stretch) in tried:
                    continue
                tried.add((number, stretch))
                start = stretch * (budget + 1)
                window = text[max(0, start - budget):start + len(item) + 3 * budget]
                if within(item, masks, window, budget):
                    found.add(number)
        return sorted({self.items[n][0] for n in found})


def contamination(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Which benchmark items each document contains: (doc_id, row_key, item_ids).

    An item may differ from the passage in up to ``error_rate`` of its characters,
    after lower-casing and with white space runs as one space. Items too short for an
    edit must stand there as whole words. Items without id or
    text match nothing; null and empty texts contain nothing and get an empty list.
    Returns one row per row of ``docs``, whose other columns are ignored. Items are
    searched in blocks of bounded size, each in one pass over the documents.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    out = docs.select("doc_id", row_key().alias("row_key"), "text", F.array().cast("array<long>").alias("item_ids"))
    block, size = [], 0
    for item in items.orderBy("item_id", "text").toLocalIterator():
        block.append((item.item_id, item.text))
        size += len(item.text)
        if size >= BLOCK_CHARS:
            out, block, size = _search(out, block, error_rate), [], 0
    return (_search(out, block, error_rate) if block else out).drop("text")


def _search(rows: DataFrame, items: list[tuple[int, str]], error_rate: float) -> DataFrame:
    """Adds what ``items`` are found in each row's text to its item_ids."""
    shared = rows.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Finder(shared.value, error_rate)
        for batch in batches:
            before = batch.column("item_ids").to_pylist()
            found = [sorted({*b, *finder.found(t.as_py())}) for t, b in zip(batch.column("text"), before)]
            yield batch.set_column(3, "item_ids", pa.array(found, pa.list_(pa.int64())))

    return rows.mapInArrow(run, rows.schema)


def clean_documents(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The documents that contain no benchmark item, columns unchanged."""
    found = contamination(docs, benchmark, error_rate).where(F.size("item_ids") > 0)
    found = freeze(found.select(F.col("row_key").alias("_found")).distinct())
    return docs.join(small_side(found, 8), row_key() == F.col("_found"), "left_anti")


def contamination_listing(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, whether it holds benchmark items, and which."""
    return contamination(docs, benchmark).select(
        "doc_id", (F.size("item_ids") > 0).alias("contaminated"), "item_ids")
