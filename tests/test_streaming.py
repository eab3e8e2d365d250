"""Streams over made-up landing files: restart from the checkpoint, reloads,
late rows and quarantine."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from cafebooks.streaming import entries as streams

T = dt.datetime
SCHEMA = pa.schema([("source_file", pa.string()), ("row_num", pa.int32()),
                    ("store_id", pa.int64()), ("data", pa.timestamp("us")),
                    ("tipo", pa.string()), ("itens", pa.string()),
                    ("quantidade", pa.float64()), ("total", pa.string()),
                    ("loaded_at", pa.timestamp("us"))])
COST = pa.schema([("source_file", pa.string()), ("row_num", pa.int32()),
                  ("store_id", pa.int64()), ("data", pa.timestamp("us")),
                  ("tipo", pa.string()), ("valor", pa.string()),
                  ("loaded_at", pa.timestamp("us"))])


def _land(folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")


def _p(f, n, d, total, at, store=1):
    return dict(source_file=f, row_num=n, store_id=store, data=d, tipo="t", itens="i",
                quantidade=1.0, total=total, loaded_at=at)


def test_ledger_stream_restarts_and_replaces_reloaded_files(spark, scratch):
    land = {"purchase": f"{scratch}/compras", "cost": f"{scratch}/custos"}
    target, ckpt, bad = f"{scratch}/entries", f"{scratch}/ckpt", f"{scratch}/bad"
    _land(land["purchase"], "a", [_p("f1", 2, T(2025, 1, 3), "10.00", T(2025, 2, 1)),
                                  _p("f1", 3, T(2025, 1, 4), "junk", T(2025, 2, 1))], SCHEMA)
    _land(land["cost"], "a", [dict(source_file="f1", row_num=2, store_id=1,
                                   data=T(2025, 1, 5), tipo="rent", valor="100",
                                   loaded_at=T(2025, 2, 1))], COST)
    streams.stream_ledger_entries(spark, land, target, ckpt, bad).awaitTermination()
    # Stopped; a reload of f1 (row 3 dropped, row 2 changed) and a late row arrive.
    _land(land["purchase"], "b", [_p("f1", 2, T(2025, 1, 3), "12.00", T(2025, 5, 1)),
                                  _p("f2", 2, T(2024, 11, 30), "7.00", T(2025, 5, 2))], SCHEMA)
    streams.stream_ledger_entries(spark, land, target, ckpt, bad).awaitTermination()
    streams.stream_ledger_entries(spark, land, target, ckpt, bad).awaitTermination()
    got = sorted((r["kind"], r["source_file"], r["row_num"], r["amount"])
                 for r in streams.read_entries(spark, target).collect())
    assert got == [("cost", "f1", 2, Decimal("100.00")), ("purchase", "f1", 2, Decimal("12.00")),
                   ("purchase", "f2", 2, Decimal("7.00"))]
    assert [r["amount_text"] for r in spark.read.parquet(bad).collect()] == ["junk"]


def test_balance_stream_updates_months_already_written(spark, scratch):
    land = {"purchase": f"{scratch}/compras"}
    state, result, ckpt = f"{scratch}/state", f"{scratch}/balance", f"{scratch}/ckpt"
    _land(land["purchase"], "a", [_p("f1", 2, T(2025, 1, 3), "10.00", T(2025, 2, 1)),
                                  _p("g1", 2, T(2025, 1, 9), "1.00", T(2025, 2, 1), store=2)],
          SCHEMA)
    streams.stream_monthly_balance(spark, land, state, result, ckpt).awaitTermination()
    first = {(r["store_id"], r["month"]): r["purchases"]
             for r in streams.read_balances(spark, result).collect()}
    assert first == {(1, 1): Decimal("10.00"), (2, 1): Decimal("1.00")}
    # A late row for January in a new file, and a reload of f1.
    _land(land["purchase"], "b", [_p("f2", 2, T(2025, 1, 20), "5.00", T(2025, 6, 1)),
                                  _p("f1", 2, T(2025, 1, 3), "30.00", T(2025, 6, 2))], SCHEMA)
    streams.stream_monthly_balance(spark, land, state, result, ckpt).awaitTermination()
    after = {(r["store_id"], r["month"]): (r["purchases"], r["balance"])
             for r in streams.read_balances(spark, result).collect()}
    assert after == {(1, 1): (Decimal("35.00"), Decimal("-35.00")),
                     (2, 1): (Decimal("1.00"), Decimal("-1.00"))}


def test_reload_that_empties_a_month_removes_its_balance(spark, scratch):
    land = {"purchase": f"{scratch}/compras"}
    args = land, f"{scratch}/state", f"{scratch}/balance", f"{scratch}/ckpt"
    _land(land["purchase"], "a", [_p("f1", 2, T(2025, 1, 3), "10.00", T(2025, 2, 1))], SCHEMA)
    streams.stream_monthly_balance(spark, *args).awaitTermination()
    assert streams.read_balances(spark, args[2]).count() == 1
    # The newer load has only an undated row left.
    _land(land["purchase"], "b", [_p("f1", 2, None, "10.00", T(2025, 3, 1))], SCHEMA)
    streams.stream_monthly_balance(spark, *args).awaitTermination()
    assert streams.read_balances(spark, args[2]).count() == 0


def test_cash_book_whose_latest_load_has_only_bad_dates(spark, scratch):
    schema = pa.schema([("source_file", pa.string()), ("sheet", pa.string()), ("row_num", pa.int32()),
                        ("store_id", pa.int64()), ("data", pa.string()), ("valor", pa.string()),
                        ("loaded_at", pa.timestamp("us"))])
    land, target, ckpt = f"{scratch}/caixa", f"{scratch}/cash", f"{scratch}/ckpt"
    row = dict(source_file="c1", sheet="Gastos", row_num=2, store_id=1, valor="5")
    for name, text, at in (("a", "ontem", T(2025, 1, 1)), ("b", "2025-01-02", T(2025, 2, 1)),
                           ("c", "31/04/2025", T(2025, 3, 1))):
        _land(land, name, [dict(row, data=text, loaded_at=at)], schema)
        streams.stream_cash_book_entries(spark, land, target, ckpt).awaitTermination()
        assert streams.read_cash_entries(spark, target).count() == (name == "b")
