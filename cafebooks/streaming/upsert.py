"""Incremental upkeep of a table of workbook rows: newer loads replace older.

The table is a log. Each batch writes its own rows, and a small list of the loads
that it brought, to a partition of its own; nothing else is rewritten, and a batch
that is applied again replaces its own partition. Reading selects the rows of each
unit's latest load, exact copies once, so older loads drop out as soon as a newer
one is listed, also when the newer one has no rows left. :func:`compact` writes
the current rows to a fresh table when the log has grown.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafebooks.sources.ledgers import by_load

LEDGER_UNIT = ("kind", "source_file")


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Let tasks write a single partition as rows come. By default Spark first sorts a
    task's rows by partition, on disk if they are many, even where all are in the same one.
    It would do so again once as many files are open as are allowed, hence one more."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, "2")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def append_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's partition of a log; the same batch replaces it."""
    with _unsorted_writes(df.sparkSession):
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All partitions of a log; the given schema also serves one without rows."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def read_loads(spark: SparkSession, target: str, unit: Iterable[str] = LEDGER_UNIT,
               part: str = "loads") -> DataFrame:
    columns = ", ".join(f"{c} string" for c in unit)
    return read_parts(spark, f"{target}/{part}", f"{columns}, loaded_at timestamp_ntz")


def upsert_loads(batch: DataFrame, target: str, unit: Iterable[str] = LEDGER_UNIT,
                 batch_id: int | None = None, keep=None) -> None:
    """Add one batch of rows (any number of loads) to the log at ``target``.

    ``keep`` is a condition on the rows to store; all rows count as loads. Where all are
    stored, the loads are read from there, so that the batch is computed only once.
    """
    batch_id = time.time_ns() if batch_id is None else batch_id
    append_part(batch if keep is None else batch.where(keep), f"{target}/rows", batch_id)
    if keep is None:
        batch = read_loads(batch.sparkSession, target, unit, "rows").where(F.col("batch_id") == batch_id)
    append_part(batch.select(*unit, "loaded_at").distinct(), f"{target}/loads", batch_id)


def latest(rows: DataFrame, loads: DataFrame, unit: Iterable[str] = LEDGER_UNIT) -> DataFrame:
    """The rows that belong to each unit's latest load."""
    last = loads.groupBy(*unit).agg(F.max("loaded_at").alias("loaded_at")).hint("shuffle_hash")
    return rows.join(last, [*unit, "loaded_at"], "left_semi").select(*rows.columns)


def read_current(spark: SparkSession, target: str, schema: str,
                 unit: Iterable[str] = LEDGER_UNIT) -> DataFrame:
    """Rows of each unit's latest load, exact copies once."""
    rows = read_parts(spark, f"{target}/rows", schema).drop("batch_id")
    return latest(by_load(rows, unit).distinct(), read_loads(spark, target, unit), unit)


def compact(spark: SparkSession, target: str, out: str, schema: str,
            unit: Iterable[str] = LEDGER_UNIT) -> None:
    """Write the current rows and latest loads to a fresh log at ``out``."""
    append_part(read_current(spark, target, schema, unit), f"{out}/rows", -1)
    loads = read_loads(spark, target, unit)
    append_part(loads.groupBy(*unit).agg(F.max("loaded_at").alias("loaded_at")), f"{out}/loads", -1)
