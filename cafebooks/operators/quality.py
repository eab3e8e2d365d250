"""Data-quality views of the raw ledgers: copies, superseded loads, late
entries, reload differences and item spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cafebooks.functions.numeric import count_where
from cafebooks.functions.text import amount_state, strip_ws
from cafebooks.operators.periods import STORE
from cafebooks.sources.ledgers import LEDGERS, LOAD_KEY, latest_loads


def late_entries_by_month(e: DataFrame, late_after_days: int = 31, by=STORE) -> DataFrame:
    """Per ledger and month: current dated rows, how many were loaded more than
    ``late_after_days`` after the month ended, and the worst delay in days."""
    d = e.where(F.col("ts").isNotNull())
    lag = F.datediff(F.col("loaded_at").cast("date"), F.last_day(F.col("ts").cast("date")))
    return (d.withColumn("_lag", lag)
            .groupBy(*by, F.col("kind").alias("ledger"), F.year("ts").alias("year"),
                     F.month("ts").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("_lag") > late_after_days, 1)).alias("late_rows"),
                 F.max("_lag").cast("int").alias("max_lag_days")))


def ledger_quality_counts(raw: DataFrame, kind: str) -> DataFrame:
    """Per store: raw rows, exact copies, superseded rows, and among current
    rows the undated ones and those with blank or unusable amount text."""
    spec = LEDGERS[kind]
    distinct = (raw.groupBy("store_id", *LOAD_KEY, "data",
                            F.col(spec.amount).alias("_amount_text"))
                .agg(F.count(F.lit(1)).alias("_n")))
    latest = latest_loads(raw).withColumnRenamed("loaded_at", "_latest")
    flagged = (distinct.join(latest, "source_file")
               .withColumn("_current", F.col("loaded_at") == F.col("_latest"))
               .withColumn("_state", amount_state("_amount_text")))
    cur = F.col("_current")
    return flagged.groupBy("store_id").agg(
        F.sum("_n").alias("raw_rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("copies"),
        F.count(F.when(~cur, 1)).alias("superseded"),
        F.count(F.when(cur & F.col("data").isNull(), 1)).alias("undated"),
        F.count(F.when(cur & (F.col("_state") == "blank"), 1)).alias("blank_amount"),
        F.count(F.when(cur & (F.col("_state") == "bad"), 1)).alias("bad_amount"),
    ).select("store_id", F.lit(kind).alias("ledger"), "raw_rows", "copies", "superseded",
             "undated", "blank_amount", "bad_amount")


def _row_changes(raw: DataFrame, row: list[str], compared: list[str], by: list[str]) -> DataFrame:
    """Rows added, removed and changed between the last two loads of each file.

    Rows match by ``row`` and are changed if a ``compared`` column differs; the
    counts are per file and ``by``. Only files with two loads are aggregated. They
    are grouped by row, so one very large file is spread over all reducers, and
    minimum and maximum do not change with exact copies.
    """
    newest = F.sort_array(F.collect_list("loaded_at"), asc=False)
    loads = (raw.select("source_file", "loaded_at").distinct().groupBy("source_file").agg(newest.alias("_loads"))
             .where(F.size("_loads") > 1)
             .select("source_file", F.col("_loads")[1].alias("previous_load"), F.col("_loads")[0].alias("new_load")))
    both = raw.join(loads, "source_file").where(F.col("loaded_at").isin(F.col("previous_load"), F.col("new_load")))
    is_new, value = F.col("loaded_at") == F.col("new_load"), F.struct(*compared)
    file = ["source_file", "previous_load", "new_load"]
    rows = both.groupBy(*file, *row).agg(
        F.max(is_new).alias("_new"), F.max(~is_new).alias("_old"), F.max("store_id").alias("store_id"),
        F.min(value).eqNullSafe(F.max(value)).alias("_same"))
    return rows.groupBy(*file, *by).agg(
        F.max("store_id").alias("store_id"), count_where(F.expr("_new and not _old")).alias("added"),
        count_where(F.expr("_old and not _new")).alias("removed"),
        count_where(F.expr("_new and _old and not _same")).alias("changed"))


def reload_diff(raw: DataFrame, kind: str) -> DataFrame:
    """For workbooks loaded at least twice: rows added, removed and changed
    between the last two loads (matched by sheet row)."""
    compared = [c for c in raw.columns if c not in LOAD_KEY]
    return _row_changes(raw, ["row_num"], compared, []).select(
        F.lit(kind).alias("ledger"), "source_file", "store_id", "previous_load", "new_load",
        "added", "removed", "changed")


def cash_book_reload_diff(raw: DataFrame) -> DataFrame:
    """The same for cash books, per sheet; date and amount are compared as text."""
    return _row_changes(raw, ["sheet", "row_num"], ["data", "valor"], ["sheet"]).select(
        "source_file", "sheet", "store_id", "previous_load", "new_load", "added", "removed", "changed")


def suspect_entry_dates(e: DataFrame, stores: DataFrame) -> DataFrame:
    """Entries dated after they were loaded, or in a year before their store's
    opening year. Stores missing from the directory are checked for the first only."""
    opened = stores.groupBy("store_id").agg(F.min(F.year("opened_on")).alias("_opened"))
    reason = (F.when(F.col("ts") > F.col("loaded_at"), F.lit("after_load"))
              .when(F.year("ts") < F.col("_opened"), F.lit("before_opening")))
    return (e.where(F.col("ts").isNotNull()).join(opened, "store_id", "left").withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(F.col("kind").alias("ledger"), "source_file", "row_num", "store_id", "ts", "reason"))


def item_spelling_variants(e: DataFrame, by=STORE) -> DataFrame:
    """Item names that differ only by surrounding white space or case.

    Per normalised name (trimmed, lower-cased), the distinct raw spellings in
    binary order and the number of current rows; only names with at least two
    spellings. The set per name is bounded by its spelling variants.
    """
    p = e.where((F.col("kind") == "purchase") & F.col("item").isNotNull())
    return (p.groupBy(*by, F.lower(strip_ws("item")).alias("norm"))
            .agg(F.sort_array(F.collect_set("item")).alias("spellings"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("spellings") >= 2))
