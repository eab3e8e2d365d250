"""Reading the raw tables of a tables folder, with a clear error on a missing
table or column.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of parts). The ledger tables are the sheet rows exactly as
decoded from the workbooks (see :mod:`cafebooks.sources.workbooks`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingInputError(ValueError):
    """A required table or column is absent."""


class MissingTableError(MissingInputError):
    """A table is absent altogether."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               required: tuple[str, ...] = ()) -> DataFrame:
    """Read one table and check that ``required`` columns exist (case-sensitive)."""
    path = table_path(tables_dir, name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        raise MissingTableError(f"table {name!r} not found under {tables_dir}: {exc}") from exc
    require_columns(df, required, name)
    return df


def require_columns(df: DataFrame, required: tuple[str, ...] | list[str], what: str) -> None:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingInputError(
            f"{what} lacks required column(s) {missing}; it has {sorted(present)}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is something at ``path``, in any file system that Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
