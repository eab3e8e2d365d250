"""Comparison helpers for tests: DuckDB over the raw tables, order-free equality."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ("compras", "custos", "recebimentos", "vendas", "caixa", "caixa_anteriores", "cadernos", "lojas", "planilhas")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NaT:
        return "None"
    if isinstance(v, (float, np.floating)):
        return "None" if math.isnan(v) else "%.9g" % v
    if isinstance(v, decimal.Decimal):
        return "%.9g" % float(v)
    if isinstance(v, np.integer):
        return str(int(v))
    if isinstance(v, (datetime.date, datetime.datetime, pd.Timestamp)):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_norm_value(x) for x in v])
    return str(v)


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        out[c] = out[c].map(_norm_value)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, what: str = "") -> None:
    assert list(actual.columns) == list(expected.columns), (what, list(actual.columns),
                                                           list(expected.columns))
    a, b = normalized(actual), normalized(expected)
    if len(a) != len(b) or not a.equals(b):
        diff = a.merge(b, how="outer", indicator=True)
        diff = diff[diff["_merge"] != "both"]
        raise AssertionError(f"{what}: {len(a)} vs {len(b)} rows; differing:\n"
                             f"{diff.head(20).to_string()}")
