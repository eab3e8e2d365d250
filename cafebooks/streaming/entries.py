"""Keeping the entries table and the monthly balance current as workbook
loads arrive: in batches of loads, or as Structured Streaming queries.

Streams read raw ledger rows from landing folders of Parquet files (one
stream per ledger, in arrival order) and apply each micro-batch with
``foreachBatch`` through :func:`cafebooks.streaming.upsert.upsert_loads`.
Progress is checkpointed in the shared checkpoint folder, so a stopped query
restarts where it left off; a replayed micro-batch is applied again without
effect, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cafebooks.functions.numeric import MONEY_SUM, total_where
from cafebooks.functions.text import amount_state
from cafebooks.sources.cashbook import CASH_ENTRY_SCHEMA, conform_cash
from cafebooks.sources.ledgers import ENTRY_SCHEMA, LEDGERS, conform_ledger
from cafebooks.streaming.upsert import (LEDGER_UNIT, append_part, latest, read_current, read_loads,
                                        read_parts, upsert_loads)

CASH_COLUMNS = [c.split()[0] for c in CASH_ENTRY_SCHEMA.split(", ")]
CONTRIBUTION_SCHEMA = ("store_id bigint, kind string, source_file string, loaded_at timestamp_ntz, "
                       "year int, month int, amount decimal(28,2), rows bigint")
BALANCE_SCHEMA = ("store_id bigint, year int, month int, purchases decimal(28,2), costs decimal(28,2), "
                  "receipts decimal(28,2), balance decimal(28,2)")


# --- batches of loads -----------------------------------------------------

def typed_rows(raw: DataFrame, kind: str) -> DataFrame:
    """Raw rows of one ledger as entries, with the amount text where it is present but not a number."""
    amount = LEDGERS[kind].amount
    bad = F.when(amount_state(amount) == "bad", F.col(amount))
    return conform_ledger(raw.withColumn("_bad_amount", bad), kind, keep=("_bad_amount",))


def apply_typed_rows(rows: DataFrame, target: str, quarantine: str | None = None,
                     batch_id: int | None = None) -> None:
    """Apply :func:`typed_rows` of any ledgers and loads to the entries table at ``target``.

    Rows whose amount text is present but not a number are also written to
    ``quarantine`` (one partition per batch, replaced if the batch reruns).
    """
    upsert_loads(rows.drop("_bad_amount"), target, batch_id=batch_id)
    if quarantine is not None:
        bad = rows.where("_bad_amount is not null").select(
            "kind", "store_id", "source_file", "row_num", "loaded_at", "ts",
            F.col("_bad_amount").alias("amount_text"))
        append_part(bad.distinct(), quarantine, -1 if batch_id is None else batch_id)


def apply_ledger_batch(raw_by_kind: dict[str, DataFrame], target: str, quarantine: str | None = None,
                       batch_id: int | None = None) -> None:
    """Apply raw ledger rows (any loads), as :func:`apply_typed_rows` does."""
    rows = [typed_rows(raw, kind) for kind, raw in raw_by_kind.items()]
    apply_typed_rows(reduce(DataFrame.unionByName, rows), target, quarantine, batch_id)


def load_batches(spark: SparkSession, raw_by_kind: dict[str, DataFrame], target: str,
                 bounds: list[str]) -> DataFrame:
    """Apply the ledgers as consecutive batches of loads, split at ``bounds``
    (loaded_at values, ascending), and return the resulting entries table."""
    edges = [None, *bounds, None]
    for number, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        batch = {}
        for kind, raw in raw_by_kind.items():
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("loaded_at") >= F.lit(lo).cast("timestamp_ntz"))
            if hi is not None:
                cond = cond & (F.col("loaded_at") < F.lit(hi).cast("timestamp_ntz"))
            batch[kind] = raw.where(cond)
        apply_ledger_batch(batch, target, batch_id=number)
    return read_entries(spark, target)


# --- streams --------------------------------------------------------------

def _stream(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.format("parquet").schema(spark.read.parquet(folder).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(folder)


def _start(stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool):
    """Start ``stream`` with ``apply`` on each micro-batch. Each use reads the landing files
    again: a large batch does not fit in memory, and keeping it would write it to disk."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _ledger_stream(spark: SparkSession, landing: dict[str, str], max_files: int | None) -> DataFrame:
    """The typed rows of several ledgers as one stream."""
    streams = [typed_rows(_stream(spark, folder, max_files), k) for k, folder in landing.items()]
    return reduce(DataFrame.unionByName, streams)


def stream_ledger_entries(spark: SparkSession, landing: dict[str, str], target: str,
                          checkpoint: str, quarantine: str | None = None,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start a stream that keeps the entries table at ``target`` current.

    ``landing`` maps ledger kind (purchase, cost, receipt, sale) to a folder
    where raw rows of that ledger arrive as Parquet files. Returns the
    started query; with ``available_now`` it stops after the files present.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_typed_rows(batch, target, quarantine, batch_id)

    return _start(_ledger_stream(spark, landing, max_files_per_trigger), apply, checkpoint, available_now)


def stream_cash_book_entries(spark: SparkSession, landing: str, target: str, checkpoint: str,
                             quarantine: str | None = None,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Start a stream of raw cash-book rows into typed cash entries.

    A cash book is replaced as a whole by its newer load (both sheets), also
    when no row of that load has a usable date. Rows whose date text does not
    parse are written to ``quarantine`` instead.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        c = conform_cash(batch)
        bad = F.col("_date_state") == "bad"
        upsert_loads(c.select(*CASH_COLUMNS, "_date_state"), target, ("source_file",), batch_id,
                     keep=~bad & F.col("kind").isNotNull())
        if quarantine is not None:
            append_part(c.where(bad).select("store_id", "source_file", "sheet", "row_num", "loaded_at",
                                            F.col("_data_text").alias("data"),
                                            F.col("_amount_text").alias("valor")).distinct(),
                        quarantine, batch_id)

    return _start(_stream(spark, landing, max_files_per_trigger), apply, checkpoint, available_now)


def stream_monthly_balance(spark: SparkSession, landing: dict[str, str], state: str,
                           result: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Start a stream that keeps the monthly balance of every store current.

    ``state`` holds the entries and, for each load of a workbook, its
    *contributions*: the sum of amounts and the row count per month. A
    micro-batch adds its rows to the entries, sums up the loads it brought, and
    writes the balance of the stores it touched, computed from contributions
    only. Late rows and reloads therefore correct months already written, and a
    load that empties months removes them.
    """
    entries, contributions = f"{state}/entries", f"{state}/contributions"

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_typed_rows(batch, entries, batch_id=batch_id)
        add_contributions(batch.sparkSession, entries, contributions, batch_id)
        stores = (read_parts(batch.sparkSession, f"{entries}/rows", "store_id bigint")
                  .where(F.col("batch_id") == batch_id).select("store_id").distinct())
        current = current_contributions(batch.sparkSession, entries, contributions)
        append_part(balance_from_contributions(current.join(stores, "store_id", "left_semi")),
                    f"{result}/rows", batch_id)
        append_part(stores, f"{result}/stores", batch_id)

    return _start(_ledger_stream(spark, landing, max_files_per_trigger), apply, checkpoint, available_now)


def add_contributions(spark: SparkSession, entries: str, contributions: str, batch_id: int) -> None:
    """Sum up the loads of one batch per month. Rows of the same load may have
    arrived in earlier batches; only those batches are read again."""
    loads = read_loads(spark, entries)
    own = loads.where(F.col("batch_id") == batch_id).drop("batch_id")
    key = [*LEDGER_UNIT, "loaded_at"]
    batches = [r[0] for r in loads.join(own, key, "left_semi").select("batch_id").distinct().collect()]
    rows = read_parts(spark, f"{entries}/rows", ENTRY_SCHEMA).where(F.col("batch_id").isin(batches))
    rows = rows.drop("batch_id").join(own, key, "left_semi").distinct().where("ts is not null")
    append_part(rows.groupBy("store_id", *key, F.year("ts").alias("year"), F.month("ts").alias("month"))
                .agg(F.sum("amount").cast(MONEY_SUM).alias("amount"), F.count(F.lit(1)).alias("rows")),
                contributions, batch_id)


def current_contributions(spark: SparkSession, entries: str, contributions: str) -> DataFrame:
    """Contributions of each workbook's latest load, as last summed up."""
    key = [*LEDGER_UNIT, "loaded_at"]
    rows = latest(read_parts(spark, contributions, CONTRIBUTION_SCHEMA), read_loads(spark, entries))
    return rows.join(rows.groupBy(*key).agg(F.max("batch_id").alias("batch_id")), [*key, "batch_id"],
                     "left_semi").drop("batch_id")


def balance_from_contributions(c: DataFrame) -> DataFrame:
    """Monthly balance from per-workbook month sums: months with a purchase,
    cost or receipt row, in years with a purchase row."""
    m = (c.where(F.col("kind").isin("purchase", "cost", "receipt"))
         .groupBy("store_id", "year", "month")
         .agg(total_where(F.col("kind") == "purchase").alias("purchases"),
              total_where(F.col("kind") == "cost").alias("costs"),
              total_where(F.col("kind") == "receipt").alias("receipts"),
              F.sum(F.when(F.col("kind") == "purchase", F.col("rows")).otherwise(0))
              .alias("_purchase_rows")))
    keep = F.max("_purchase_rows").over(Window.partitionBy("store_id", "year")) > 0
    return (m.withColumn("_keep", keep).where("_keep")
            .withColumn("balance", (F.col("receipts") - F.col("purchases") - F.col("costs"))
                        .cast(MONEY_SUM))
            .select("store_id", "year", "month", "purchases", "costs", "receipts", "balance"))


def read_entries(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, ENTRY_SCHEMA)


def read_cash_entries(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, target, CASH_ENTRY_SCHEMA, ("source_file",))


def read_balances(spark: SparkSession, result: str) -> DataFrame:
    """Each store's balances as written by the last batch that touched it."""
    last = (read_parts(spark, f"{result}/stores", "store_id bigint")
            .groupBy("store_id").agg(F.max("batch_id").alias("batch_id")))
    return (read_parts(spark, f"{result}/rows", BALANCE_SCHEMA)
            .join(last, ["store_id", "batch_id"], "left_semi")
            .select(*[c.split()[0] for c in BALANCE_SCHEMA.split(", ")]))
