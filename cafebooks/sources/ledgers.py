"""The four workbook ledgers and the typed ``entries`` table built from them.

Raw ledger tables carry one row per sheet row per *load* of a workbook. A
workbook may be loaded again later (the later load repeats, changes and adds
rows), and some rows are stored twice as exact copies. The *current* rows of a
table are the rows of each workbook's latest load in that table, with exact
copies counted once.

``entries`` is the one shape every operator works on::

    store_id BIGINT, kind STRING, source_file STRING, row_num INT,
    loaded_at TIMESTAMP_NTZ, ts TIMESTAMP_NTZ, category STRING, item STRING,
    quantity DECIMAL(18,3), amount DECIMAL(18,2)

``kind`` is purchase, cost, receipt or sale; ``category`` is the purchase or
cost type or the receipt source, exactly as written.

Scale notes. Rows are shuffled once, by workbook load. There a hash distinct over
the row key and the needed columns removes copies, and a hash join with the latest
load per workbook (a partial aggregate over two narrow columns, one row per file)
drops superseded rows; neither sorts. A load's rows lie side by side in that
shuffle, so they compress well, and sums per store and period shrink to a few rows
per workbook before they are shuffled in turn. The shuffle always uses all
``spark.sql.shuffle.partitions``: packed rows take many times their size in memory,
so partitions merged by their packed size would need large tasks. A sheet has room
for about a million rows, which one task can hold. Filters given as ``where``
are applied before the join, so they reach the Parquet scan, while the latest
load is still decided on the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cafebooks.functions.text import (amount_state, parse_stripped_amount, round_quantity,
                                      strip_ws)
from cafebooks.session import checkpointed
from cafebooks.sources.tables import MissingTableError, read_table

LOAD_KEY = ("source_file", "loaded_at", "row_num")
# Lists of stores are broadcast up to this length, 8 MB of numbers.
BROADCAST_STORES = 1_000_000


@dataclass(frozen=True)
class LedgerSpec:
    """Where a ledger lives and which raw columns carry its fields."""
    kind: str
    table: str
    amount: str
    category: str | None = None
    item: str | None = None
    quantity: str | None = None

    @property
    def required(self) -> tuple[str, ...]:
        cols = ["source_file", "row_num", "store_id", "loaded_at", "data", self.amount]
        cols += [c for c in (self.category, self.item, self.quantity) if c]
        return tuple(cols)


# The ledger tables and their columns: purchases (sheet 'compras da semana'),
# costs ('CUSTOS '), receipts ('Recebimentos') and sales ('VENDAS ').
LEDGERS: dict[str, LedgerSpec] = {
    "purchase": LedgerSpec("purchase", "compras", amount="total", category="tipo",
                           item="itens", quantity="quantidade"),
    "cost": LedgerSpec("cost", "custos", amount="valor", category="tipo"),
    "receipt": LedgerSpec("receipt", "recebimentos", amount="valor", category="fonte"),
    "sale": LedgerSpec("sale", "vendas", amount="total"),
}
KINDS = tuple(LEDGERS)
CASH_KINDS = ("purchase", "cost", "receipt")

ENTRY_COLUMNS = ("store_id", "kind", "source_file", "row_num", "loaded_at", "ts",
                 "category", "item", "quantity", "amount")

ENTRY_SCHEMA = ("store_id bigint, kind string, source_file string, row_num int, "
                "loaded_at timestamp_ntz, ts timestamp_ntz, category string, item string, "
                "quantity decimal(18,3), amount decimal(18,2)")


def read_ledger(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    """The raw table of one ledger; fails clearly if it or a needed column is absent."""
    spec = LEDGERS[kind]
    return read_table(spark, tables_dir, spec.table, spec.required)


def latest_loads(raw: DataFrame, file_key: Iterable[str] = ("source_file",)) -> DataFrame:
    """One row per workbook: its latest ``loaded_at`` in this table."""
    keys = list(file_key)
    return raw.groupBy(*keys).agg(F.max("loaded_at").alias("loaded_at"))


def gathered(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` with those of equal ``keys`` in the same partition, over all shuffle partitions."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def by_load(rows: DataFrame, file_key: Iterable[str] = ("source_file",)) -> DataFrame:
    """``rows`` with those of one workbook load in the same partition."""
    return gathered(rows, *file_key, "loaded_at")


def stores_of(rows: DataFrame) -> DataFrame:
    """The different stores of ``rows``, to keep only their entries elsewhere.

    They are written to the shared folder and counted: up to ``BROADCAST_STORES`` are
    marked for broadcast, more are joined as Spark sees fit.
    """
    stores = checkpointed(rows.select("store_id").where("store_id is not null").distinct())
    return F.broadcast(stores) if stores.count() <= BROADCAST_STORES else stores


def current_rows(raw: DataFrame, where: Column | None = None, as_of=None,
                 file_key: Iterable[str] = ("source_file",),
                 row_key: Iterable[str] = LOAD_KEY,
                 columns: Iterable[str] | None = None, copies: bool = False,
                 stores: DataFrame | None = None) -> DataFrame:
    """Rows of each workbook's latest load, exact copies once.

    ``as_of`` (a timestamp literal) keeps only loads that had landed by then,
    giving the table as it was known at that time. ``where`` restricts the
    returned rows (for example to a date range) without changing which load
    is the latest. ``columns`` limits the payload carried along with the row
    key; copies are exact, so a distinct over key and payload removes them
    with a hash aggregate and only the needed columns are shuffled. With
    ``copies`` they stay, which saves that shuffle where they make no difference.
    ``stores`` (see :func:`stores_of`) limits the rows to theirs before that shuffle.
    """
    if as_of is not None:
        raw = raw.where(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    keys = list(file_key)
    loads = latest_loads(raw, keys)
    rows = raw if where is None else raw.where(where)
    if stores is not None:
        rows = rows.join(stores, "store_id", "left_semi")
    key = list(row_key)
    payload = [c for c in (raw.columns if columns is None else columns) if c not in key]
    rows = rows.select(*key, *payload)
    if copies:
        return rows.join(loads, keys + ["loaded_at"], "left_semi")
    return by_load(rows, keys).distinct().join(loads.hint("shuffle_hash"), keys + ["loaded_at"], "left_semi")


def rows_now_and_then(raw: DataFrame, cutoff, columns: Iterable[str]) -> DataFrame:
    """Rows current now or as known at ``cutoff``, flagged ``is_now`` and
    ``is_then``, from one pass: one aggregate gives each workbook's latest load
    overall and its latest load that had landed by the cutoff."""
    c = F.lit(cutoff).cast("timestamp_ntz")
    loads = raw.groupBy("source_file").agg(
        F.max("loaded_at").alias("_now"),
        F.max(F.when(F.col("loaded_at") <= c, F.col("loaded_at"))).alias("_then"))
    key = list(LOAD_KEY)
    rows = raw.select(*key, *[x for x in columns if x not in key]).distinct()
    flagged = (rows.join(loads, "source_file")
               .withColumn("is_now", F.col("loaded_at") == F.col("_now"))
               .withColumn("is_then", F.coalesce(F.col("loaded_at") == F.col("_then"),
                                                 F.lit(False))))
    return flagged.where(F.col("is_now") | F.col("is_then")).drop("_now", "_then")


# Entry column -> raw column of a ledger (None: the ledger has no such field).
def _raw_column(spec: LedgerSpec, entry_col: str) -> str | None:
    return {"store_id": "store_id", "source_file": "source_file", "row_num": "row_num",
            "loaded_at": "loaded_at", "ts": "data", "category": spec.category,
            "item": spec.item, "quantity": spec.quantity, "amount": spec.amount}[entry_col]


def conform_ledger(rows: DataFrame, kind: str,
                   columns: Iterable[str] = ENTRY_COLUMNS, keep: Iterable[str] = ()) -> DataFrame:
    """Raw ledger rows to the ``entries`` shape (no row is dropped).

    ``columns`` picks the entry columns to produce; ``kind`` is always there.
    ``keep`` names extra columns of ``rows`` to carry through unchanged.
    """
    spec = LEDGERS[kind]
    exprs = {
        "store_id": lambda: F.col("store_id").cast("bigint"),
        "kind": lambda: F.lit(kind),
        "source_file": lambda: F.col("source_file"),
        "row_num": lambda: F.col("row_num").cast("int"),
        "loaded_at": lambda: F.col("loaded_at").cast("timestamp_ntz"),
        "ts": lambda: F.col("data").cast("timestamp_ntz"),
        "category": lambda: (F.col(spec.category) if spec.category
                             else F.lit(None).cast("string")),
        "item": lambda: F.col(spec.item) if spec.item else F.lit(None).cast("string"),
        "quantity": lambda: (round_quantity(spec.quantity) if spec.quantity
                             else F.lit(None).cast("decimal(18,3)")),
        "amount": lambda: parse_stripped_amount("_amount_text"),
    }
    wanted = [c for c in ENTRY_COLUMNS if c == "kind" or c in set(columns)]
    if "amount" in wanted:
        # Trim in its own projection so the parse reads the trimmed text once.
        rows = rows.withColumn("_amount_text", strip_ws(spec.amount))
    return rows.select(*[exprs[c]().alias(c) for c in wanted], *keep)


def ledger_entries(spark: SparkSession, tables_dir: str, kinds: Iterable[str] = KINDS,
                   where: Column | None = None, as_of=None,
                   columns: Iterable[str] = ENTRY_COLUMNS,
                   optional: Iterable[str] = (), copies: bool = False,
                   stores: DataFrame | None = None) -> DataFrame:
    """Current rows of the chosen ledgers as one ``entries`` DataFrame.

    ``where`` is a condition on the raw columns shared by all ledgers (such as
    ``data``) and is pushed to the scans. ``columns`` names the entry columns
    the caller uses, so that only those are read and shuffled. An absent table
    fails, unless its ledger is in ``optional``: then it contributes no rows (a
    business without a sales sheet has zero sales). A missing column always fails.
    ``copies`` keeps exact copies, for results that they do not change. ``stores``
    limits the entries to those of some stores.
    """
    cols = list(columns)
    parts = []
    for k in kinds:
        spec = LEDGERS[k]
        raw_cols = [r for r in (_raw_column(spec, c) for c in cols if c != "kind") if r]
        try:
            raw = read_ledger(spark, tables_dir, k)
        except MissingTableError:
            if k not in set(optional):
                raise
            parts.append(optional_ledger(spark, cols))
            continue
        cur = current_rows(raw, where, as_of, columns=raw_cols, copies=copies, stores=stores)
        parts.append(conform_ledger(cur, k, cols))
    return stack_ledgers(*parts)


def saved_entries(spark: SparkSession, path: str) -> DataFrame:
    """The entries table written by :func:`cafebooks.sources.sinks.write_entries`."""
    return spark.read.schema(f"{ENTRY_SCHEMA}, entry_month string").parquet(path)


def optional_ledger(spark: SparkSession, columns: Iterable[str] = ENTRY_COLUMNS) -> DataFrame:
    """An empty ledger in the entries shape, standing in for an absent one."""
    wanted = [c for c in ENTRY_COLUMNS if c == "kind" or c in set(columns)]
    return empty_entries(spark).select(*wanted)


def stack_ledgers(*ledgers: DataFrame) -> DataFrame:
    """Stack conformed ledgers (missing columns become null)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ledgers)


def empty_entries(spark: SparkSession) -> DataFrame:
    """An empty ``entries`` DataFrame, e.g. for a store without a sales ledger."""
    return spark.createDataFrame([], ENTRY_SCHEMA)


def amount_quarantine(spark: SparkSession, tables_dir: str,
                      kinds: Iterable[str] = KINDS) -> DataFrame:
    """Current rows whose amount text is present but not a plain number.

    Returned with their raw text so that a person can fix the sheet: kind,
    store_id, source_file, row_num, loaded_at, data and amount_text.
    """
    parts = []
    for k in kinds:
        spec = LEDGERS[k]
        cur = current_rows(read_ledger(spark, tables_dir, k),
                           columns=["store_id", "data", spec.amount])
        parts.append(cur.where(amount_state(spec.amount) == "bad").select(
            F.lit(k).alias("kind"), "store_id", "source_file", "row_num", "loaded_at",
            F.col("data").alias("ts"), F.col(spec.amount).alias("amount_text")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def trimmed_item(c: Column | str = "item") -> Column:
    """Item name without surrounding Unicode white space (case kept)."""
    return strip_ws(c)
