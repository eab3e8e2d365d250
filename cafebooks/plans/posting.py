"""Posting uploaded workbook files to the ledgers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafebooks.functions.numeric import MONEY_SUM, count_where, total
from cafebooks.operators.periods import dated
from cafebooks.session import checkpointed
from cafebooks.sources.ledgers import CASH_KINDS, LEDGERS, LOAD_KEY, conform_ledger, read_ledger, stores_of
from cafebooks.sources.workbooks import (decode_workbooks, read_uploaded_files, to_raw_ledgers, workbook_problems,
                                         workbook_rows)

def decoded_ledgers(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The uploaded files as raw ledger rows by table, and what is wrong with files:
    those that cannot be read in full, and those whose path names no store. The
    files are decoded once; rows without a store cannot be posted and are left out."""
    files = read_uploaded_files(spark, tables_dir).where("path is not null")
    decoded = checkpointed(decode_workbooks(files))
    ledgers = to_raw_ledgers(workbook_rows(decoded, raw_text=True), files)
    homeless = files.where(~F.col("path").rlike("loja_[0-9]+")).select(
        F.col("path").alias("source_file"), F.lit(None).cast("string").alias("ledger"),
        F.lit("no_store").alias("problem"), F.lit(None).cast("string").alias("detail")).distinct()
    return ({table: rows.where("store_id is not null").distinct() for table, rows in ledgers.items()},
            workbook_problems(decoded).unionByName(homeless))


def unposted(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Rows of loads that the ledger does not hold yet."""
    return rows.join(ledger.select("source_file", "loaded_at").distinct(), ["source_file", "loaded_at"], "left_anti")


def post_pending_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store and month that the uploaded files touch: the rows posted there and
    the balance before and after.

    A file's latest load is found with and without the uploads, and both balances
    come from one aggregate. Only rows of stores with an upload are shuffled for it.
    """
    uploads, _ = decoded_ledgers(spark, tables_dir)
    stores = stores_of(reduce(DataFrame.union, [uploads[LEDGERS[k].table].select("store_id") for k in CASH_KINDS]))
    months = []
    for kind in CASH_KINDS:
        spec = LEDGERS[kind]
        columns = [*LOAD_KEY, "store_id", "data", spec.amount]
        rows = (read_ledger(spark, tables_dir, kind).select(*columns, F.lit(True).alias("_old"), F.lit(False).alias("_new"))
                .unionByName(uploads[spec.table].select(*columns, F.lit(False).alias("_old"), F.lit(True).alias("_new"))))
        loads = rows.groupBy("source_file").agg(
            F.max("loaded_at").alias("_after"), F.max(F.when(F.col("_old"), F.col("loaded_at"))).alias("_before"))
        rows = (rows.join(stores, "store_id", "left_semi")
                .groupBy(*columns).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))  # copies once
                .join(loads, "source_file")
                .withColumn("_before", F.coalesce(F.col("_old") & (F.col("loaded_at") == F.col("_before")), F.lit(False)))
                .withColumn("_after", F.col("loaded_at") == F.col("_after")))
        entries = dated(conform_ledger(rows, kind, ("store_id", "ts", "amount"), keep=("_before", "_after", "_new")))
        sign = 1 if kind == "receipt" else -1
        months.append(entries.groupBy("store_id", "year", "month").agg(
            count_where(F.col("_new")).alias("posted"), count_where(F.col("_before")).alias("rows_before"),
            *[(total(F.when(F.col(f"_{x}"), F.col("amount"))) * sign).alias(x) for x in ("before", "after")]))
    before = F.when(F.sum("rows_before") > 0, F.sum("before"))
    return (reduce(DataFrame.unionByName, months).groupBy("store_id", "year", "month")
            .agg(F.sum("posted").alias("posted_rows"), before.cast(MONEY_SUM).alias("balance_before"),
                 F.sum("after").cast(MONEY_SUM).alias("balance_after"))
            .where("posted_rows > 0"))
