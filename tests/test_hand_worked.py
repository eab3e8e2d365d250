"""Results worked out by hand from the small made-up ledgers in fixtures.py."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cafebooks.functions.text import parse_date_text
from cafebooks.operators.cash import cash_book_reconciliation
from cafebooks.operators.quality import cash_book_reload_diff, suspect_entry_dates
from cafebooks.plans import jobs
from cafebooks.sources.ledgers import ENTRY_SCHEMA
from tests.fixtures import write_fixture


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return write_fixture(str(tmp_path_factory.mktemp("tables")))


def _plain(v):
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    return v


def _rows(df, columns: str) -> list[tuple]:
    rows = [tuple(_plain(v) for v in r) for r in df.select(*columns.split()).collect()]
    return sorted(rows, key=lambda r: [(v is None, "" if v is None else v) for v in r])


CASES = {
    "item_price_changes": ({}, "year month item quantity amount unit_price price_ratio", [
        (2025, 1, "Bread", 15, 150, 10, None), (2025, 1, "Milk", 15, 150, 10, None), (2025, 1, "Napkins", 1, 100, 100, None),
        (2025, 4, "Bread", 2, 200, 100, 10), (2025, 4, "Pão ↪", 1, 40, 40, None),
        (2025, 12, "Bread", 1, 30, 30, 0.3), (2025, 12, "Milk", 1, 10, 10, 1)]),
    "peak_months": ({}, "metric year month value", [
        ("costs", 2025, 1, 600), ("outflow", 2025, 1, 1000), ("profit", 2023, 4, 0), ("sales", 2025, 1, 900)]),
    "monthly_ledger_mix": ({}, "month ledger category amount pct", [
        (1, "cost", "rent", 600, 100), (1, "receipt", "card", 1000, 100), (4, "cost", "power", 60, 100),
        (4, "receipt", "cash", 1534.5, 100), (12, "receipt", "card", 100, 100)]),
    "monthly_balance_as_of": ({"cutoff": "2025-07-01 00:00:00"}, "year month purchases balance", [
        (2023, 4, 0, 0), (2025, 1, 1998, -1998)]),
    "restated_months": ({"cutoff": "2025-07-01 00:00:00"}, "year month balance_then balance_now", [
        (2025, 1, -1998, 0), (2025, 3, None, -500), (2025, 4, None, 1234.5), (2025, 12, None, 60)]),
    "category_share_shift": ({}, "year month category pct change", [
        (2023, 4, "drinks", None, None), (2025, 1, "drinks", 50, None), (2025, 1, "food", 50, None),
        (2025, 4, "food", 100, 50), (2025, 12, "drinks", 25, None), (2025, 12, "food", 75, -25)]),
    "weekly_item_detail": ({}, "year month iso_week item quantity amount", [
        (2023, 4, 15, "Milk", 0, 0), (2025, 1, 2, " Milk ", 5, 50), (2025, 1, 2, "Bread", 15, 150), (2025, 1, 2, "Milk", 10, 100),
        (2025, 1, 3, "Napkins", 1, 100), (2025, 4, 17, "Bread", 2, 200), (2025, 4, 18, "Pão ↪", 1, 40),
        (2025, 12, 1, "Bread", 1, 30), (2025, 12, 49, "Milk", 1, 10)]),
    "state_monthly_balance": ({}, "state year month balance stores", [
        ("SP", 2023, 4, 0, 1), ("SP", 2024, 6, -500, 1), ("SP", 2025, 1, 0, 1), ("SP", 2025, 3, -500, 1),
        ("SP", 2025, 4, 1234.5, 1), ("SP", 2025, 12, 60, 1)]),
    "item_spelling_variants": ({}, "norm spellings rows", [("milk", [" Milk ", "Milk"], 4)]),
}


@pytest.mark.parametrize("name", CASES)
def test_worked_by_hand(spark, tables, name):
    arguments, columns, expected = CASES[name]
    assert _rows(getattr(jobs, name)(spark, tables, **arguments), columns) == expected


def test_missing_purchase_months(spark, tables):
    got = _rows(jobs.missing_purchase_months(spark, tables), "year month")
    assert got == [(2023, m) for m in range(5, 13)] + [(2024, m) for m in range(1, 13)] + [
        (2025, m) for m in (2, 3, 5, 6, 7, 8, 9, 10, 11)]


def test_late_entries(spark, tables):
    got = _rows(jobs.late_entries_by_month(spark, tables).where("ledger = 'purchase'"),
                "year month rows late_rows max_lag_days")
    assert got == [(2023, 4, 1, 1, 62), (2025, 1, 4, 4, 339), (2025, 4, 2, 2, 250), (2025, 12, 2, 0, 5)]


def test_profit_report_sections(spark, tables):
    lines = jobs.profit_report(spark, tables)
    assert _rows(lines.where("section = 'month' and year = 2025 and month = 4"), "label amount") == [
        ("costs", 60), ("profit", -300), ("purchases", 240), ("sales", 0)]
    assert _rows(lines.where("section = 'spend_share'"), "position year month amount pct") == [
        (1, 2023, 4, 0, 0), (2, 2025, 1, 1000, 74.626866), (3, 2025, 4, 300, 22.38806), (4, 2025, 12, 40, 2.985075)]
    assert _rows(lines.where("section = 'closing'"), "position label amount") == [
        (1, "purchases", 680), (2, "sales", 900), (3, "costs", 660), (4, "profit", -440)]


def test_monthly_purchases_report_sections(spark, tables):
    january = jobs.monthly_purchases_report(spark, tables, 2025, 1)
    assert _rows(january, "section position iso_week label quantity amount pct") == sorted([
        ("total", 1, None, None, None, 400, None), ("week_total", 1, 2, None, None, 300, None),
        ("week_total", 2, 3, None, None, 100, None), ("top_item", 1, None, "Bread", 15, None, None),
        ("top_category", 1, None, "drinks", None, 150, None), ("category_mix", 1, None, "drinks", None, 150, 50),
        ("category_mix", 2, None, "food", None, 150, 50), ("item_detail", 1, 2, "Bread", 15, 150, None),
        ("item_detail", 2, 2, "Milk", 10, 100, None), ("item_detail", 3, 2, " Milk ", 5, 50, None),
        ("item_detail", 1, 3, "Napkins", 1, 100, None)], key=lambda r: [(v is None, "" if v is None else v) for v in r])


def test_period_report_sections(spark, tables):
    lines = jobs.period_report(spark, tables, "2025-04-24", "2025-04-30")
    week = dt.date(2025, 4, 21)  # 30 April 15:00 lies after the bare end date
    assert _rows(lines, "section week_start position label amount pct") == sorted([
        ("week_purchases", week, 1, "food", 200, 100), ("week_total", week, 1, None, 200, None),
        ("week_costs", week, 1, "power", 60, None), ("week_receipts", week, 1, "cash", 1534.5, None),
        ("closing", None, 1, "purchases", 200, None), ("closing", None, 2, "costs", 0, None),
        ("closing", None, 3, "receipts", 1534.5, None), ("closing", None, 4, "balance", 1334.5, None)],
        key=lambda r: [(v is None, "" if v is None else v) for v in r])


def test_monthly_mix_that_sums_below_zero_is_ranked_from_its_lowest(spark):
    from cafebooks.plans.reports import monthly_report_lines
    day = dt.datetime(2025, 1, 7)
    rows = [(1, "purchase", day, c, Decimal(a)) for c, a in (("a", 5), ("b", -20), ("c", 5), (None, 90))]
    e = spark.createDataFrame(rows, "store_id bigint, kind string, ts timestamp_ntz, category string, amount decimal(18,2)")
    assert _rows(monthly_report_lines(e).where("section = 'purchases'"), "week position label pct") == [
        (1, 1, "b", 200), (1, 2, "a", -50), (1, 3, "c", -50)]


def test_cash_book_beside_the_ledgers(spark):
    schema = "store_id bigint, kind string, ts timestamp_ntz, amount decimal(18,2)"
    may, june = dt.datetime(2025, 5, 3), dt.datetime(2025, 6, 3)
    cash = spark.createDataFrame([(1, "sale", may, Decimal(50)), (1, "expense", may, None), (2, "sale", None, Decimal(9))], schema)
    e = spark.createDataFrame([(1, "sale", may, Decimal(45)), (1, "cost", may, Decimal(5)), (1, "purchase", june, Decimal(7)),
                               (2, "sale", may, Decimal(9)), (3, "sale", may, Decimal(9))], schema)
    assert _rows(cash_book_reconciliation(cash, e), "store_id month book_sales book_expenses ledger_sales "
                 "ledger_expenses profit_gap") == [(1, 5, 50, 0, 45, 5, 10), (1, 6, None, None, 0, 7, None)]


def test_cash_book_loads_are_compared_per_sheet(spark):
    loads = [dt.datetime(2025, m, 1) for m in (1, 2, 3)]

    def rows(at, *cells):
        return [("f", sheet, n, 1, at, data, valor) for sheet, n, data, valor in cells]
    raw = rows(loads[0], ("Vendas", 9, "x", "1")) + rows(
        loads[1], ("Gastos", 2, None, "1"), ("Gastos", 3, "d", "2"), ("Vendas", 2, "d", "3")) + 2 * rows(
        loads[2], ("Gastos", 2, None, "1"), ("Gastos", 3, "d ", "2"), ("Gastos", 4, "d", "2"))
    raw += [("once", "Gastos", 2, 1, loads[0], "d", "1")]
    df = spark.createDataFrame(raw, "source_file string, sheet string, row_num int, store_id bigint, "
                                    "loaded_at timestamp_ntz, data string, valor string")
    got = _rows(cash_book_reload_diff(df), "source_file sheet previous_load new_load added removed changed")
    assert got == [("f", "Gastos", loads[1], loads[2], 1, 0, 1), ("f", "Vendas", loads[1], loads[2], 0, 1, 0)]


def test_dates_that_cannot_be_right(spark):
    loaded = dt.datetime(2025, 2, 1)
    dates = [dt.datetime(2025, 2, 1), dt.datetime(2025, 2, 1, 0, 1), dt.datetime(2023, 12, 31), dt.datetime(2024, 1, 1), None]
    rows = [(s, "cost", "f", i, loaded, d) for s in (1, 2) for i, d in enumerate(dates)]
    e = spark.createDataFrame(rows, ", ".join(ENTRY_SCHEMA.split(", ")[:6]))
    stores = spark.createDataFrame([(1, dt.date(2024, 6, 1)), (3, None)], "store_id bigint, opened_on date")
    assert _rows(suspect_entry_dates(e, stores), "store_id row_num reason") == [
        (1, 1, "after_load"), (1, 2, "before_opening"), (2, 1, "after_load")]


def test_dates_in_other_formats(spark):
    texts = ["12/03/2024", " 12/03/2024\t", "31/04/2025", "1/3/2024", "12/03/24", "12/03/2024 x", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d for r in df.select("i", parse_date_text(F.col("t"), "dd/MM/yyyy").alias("d")).orderBy("i").collect()]
    assert got == 2 * [dt.datetime(2024, 3, 12)] + 6 * [None]
