"""The yearly cash book: a second workbook layout with sheets 'Gastos'
(expenses) and 'Vendas' (sales), dates typed as text.

Its sales are a different ledger from the purchase workbooks' 'VENDAS ' sheet
and are never stacked with it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cafebooks.functions.text import (parse_stripped_amount, parse_stripped_date,
                                      stripped_date_state, strip_ws)
from cafebooks.sources.ledgers import current_rows
from cafebooks.sources.tables import read_table

CASH_TABLE = "caixa"
CASH_REQUIRED = ("source_file", "sheet", "row_num", "store_id", "loaded_at", "data", "valor")
CASH_KEY = ("source_file", "loaded_at", "sheet", "row_num")
# Sheet name -> entry kind.
CASH_SHEETS = {"Gastos": "expense", "Vendas": "sale"}

CASH_ENTRY_SCHEMA = ("store_id bigint, kind string, source_file string, sheet string, "
                     "row_num int, loaded_at timestamp_ntz, ts timestamp_ntz, amount decimal(18,2)")


def read_cash_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CASH_TABLE, CASH_REQUIRED)


def current_cash_rows(raw: DataFrame, where: Column | None = None) -> DataFrame:
    """Rows of each cash book's latest load (both sheets), exact copies once."""
    return current_rows(raw, where=where, row_key=CASH_KEY,
                        columns=["store_id", "data", "valor"])


def _kind() -> Column:
    expr = None
    for sheet, kind in CASH_SHEETS.items():
        cond = F.col("sheet") == sheet
        expr = F.when(cond, F.lit(kind)) if expr is None else expr.when(cond, F.lit(kind))
    return expr


def conform_cash(rows: DataFrame) -> DataFrame:
    """Typed cash entries, keeping the date state for quarantine decisions."""
    trimmed = (rows.withColumn("_d", strip_ws("data"))
               .withColumn("_v", strip_ws("valor")))
    return trimmed.select(
        F.col("store_id").cast("bigint").alias("store_id"), _kind().alias("kind"),
        "source_file", "sheet", F.col("row_num").cast("int").alias("row_num"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        parse_stripped_date("_d").alias("ts"), parse_stripped_amount("_v").alias("amount"),
        stripped_date_state("_d").alias("_date_state"), F.col("data").alias("_data_text"),
        F.col("valor").alias("_amount_text"))


def cash_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cash-book rows whose date is blank or parses, typed.

    Rows with date text that is not a date (``31/04/2025``, ``2025-02-30``,
    ``ontem``) are left out; :func:`cash_date_quarantine` lists them.
    """
    c = conform_cash(current_cash_rows(read_cash_book(spark, tables_dir)))
    return (c.where((F.col("_date_state") != "bad") & F.col("kind").isNotNull())
            .select("store_id", "kind", "source_file", "sheet", "row_num", "loaded_at",
                    "ts", "amount"))


def cash_date_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cash-book rows with unparseable date text, with their raw values."""
    c = conform_cash(current_cash_rows(read_cash_book(spark, tables_dir)))
    return c.where(F.col("_date_state") == "bad").select(
        "store_id", "source_file", "sheet", "row_num", "loaded_at",
        F.col("_data_text").alias("data"), F.col("_amount_text").alias("valor"))


def recovered_dates(spark: SparkSession, tables_dir: str, formats: Iterable[str]) -> DataFrame:
    """Current rows without a valid date, reread with ``formats`` in order.

    The first format that the whole trimmed text fits gives ``ts`` (midnight); it
    stays null where none gives a real date.
    """
    c = conform_cash(current_cash_rows(read_cash_book(spark, tables_dir)))
    text = strip_ws("_data_text")
    return c.where((F.col("_date_state") == "bad") & F.col("kind").isNotNull()).select(
        "source_file", "sheet", "row_num", "store_id", "loaded_at", "kind", F.col("_data_text").alias("date_text"),
        F.coalesce(*[parse_stripped_date(text, f) for f in formats]).alias("ts"), "amount")
