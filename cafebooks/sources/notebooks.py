"""Purchase notes that stores type by hand as they pay, one notebook per quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafebooks.functions.text import parse_stripped_amount, strip_ws
from cafebooks.sources.ledgers import current_rows
from cafebooks.sources.tables import read_table

NOTE_REQUIRED = ("source_file", "row_num", "store_id", "loaded_at", "data", "item", "valor")


def note_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current notes with the columns of entries that they have; ``kind`` is note."""
    rows = current_rows(read_table(spark, tables_dir, "cadernos", NOTE_REQUIRED),
                        columns=["store_id", "data", "item", "valor"])
    return rows.withColumn("_amount_text", strip_ws("valor")).select(
        F.col("store_id").cast("bigint").alias("store_id"), F.lit("note").alias("kind"), "source_file",
        F.col("row_num").cast("int").alias("row_num"), F.col("data").cast("timestamp_ntz").alias("ts"), "item",
        parse_stripped_amount("_amount_text").alias("amount"))
