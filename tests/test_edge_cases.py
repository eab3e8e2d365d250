"""Hand-worked cases on the made-up edge-case ledger of tests/fixtures.py."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from cafebooks.operators import closings
from cafebooks.plans import jobs
from cafebooks.sources.ledgers import ledger_entries
from tests.fixtures import write_fixture

D = Decimal


@pytest.fixture(scope="module")
def edge(tmp_path_factory):
    return write_fixture(str(tmp_path_factory.mktemp("edge")))


def rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_monthly_balance_and_growth(spark, edge):
    got = rows(jobs.balance_growth(spark, edge), "year", "month")
    keys = [(r["year"], r["month"]) for r in got]
    # 2024 has no purchases and February 2025 only a sale: neither is listed.
    assert keys == [(2023, 4), (2025, 1), (2025, 3), (2025, 4), (2025, 12)]
    by = {(r["year"], r["month"]): r for r in got}
    assert by[(2025, 1)]["purchases"] == D("400.00")  # superseded load and copy not counted
    assert by[(2025, 1)]["balance"] == D("0.00") and by[(2025, 1)]["delta"] is None
    assert by[(2025, 3)]["delta"] == D("-500.00") and by[(2025, 3)]["growth_pct"] == 0.0
    assert by[(2025, 4)]["purchases"] == D("240.00") and by[(2025, 4)]["costs"] == D("60.00")
    assert by[(2025, 4)]["delta"] == D("1734.50")
    assert by[(2025, 4)]["growth_pct"] == pytest.approx(346.9)
    assert by[(2025, 12)]["delta"] == D("-1174.50")
    assert by[(2025, 12)]["growth_pct"] == pytest.approx(-1174.5 / 1234.5 * 100)
    assert by[(2023, 4)]["growth_pct"] is None


def test_annual_closing_and_grand_total(spark, edge):
    y = {r["year"]: r for r in rows(jobs.annual_closing(spark, edge), "year")}
    assert set(y) == {2023, 2025}
    assert (y[2025]["purchases"], y[2025]["costs"], y[2025]["receipts"], y[2025]["balance"]) == (
        D("680.00"), D("1160.00"), D("2634.50"), D("794.50"))
    g = {r["ledger"]: r for r in rows(jobs.ledger_grand_totals(spark, edge), "ledger")}
    assert g["purchase"]["total"] == D("687.00")  # the undated row counts
    assert g["purchase"]["entries"] == 10


def test_closing_profit_and_missing_sales(spark, edge):
    mc = rows(jobs.monthly_closing(spark, edge), "year", "month")
    assert [(r["year"], r["month"]) for r in mc] == [(2023, 4), (2025, 1), (2025, 4), (2025, 12)]
    mp = rows(jobs.monthly_profit(spark, edge), "year", "month")
    assert [r["profit"] for r in mp] == [D("0.00"), D("-100.00"), D("-300.00"), D("-40.00")]
    pc = rows(jobs.profit_closing(spark, edge), "store_id")
    assert pc[0]["profit"] == D("-440.00")
    no_sales = ledger_entries(spark, edge, ("purchase", "cost"))
    jan = [r for r in rows(closings.monthly_profit(no_sales), "year", "month")
           if (r["year"], r["month"]) == (2025, 1)][0]
    assert jan["sales"] == D("0.00") and jan["profit"] == D("-1000.00")


def test_range_ends_at_midnight_and_edge_weeks(spark, edge):
    start, end = "2025-04-24 00:00:00", "2025-04-30 00:00:00"
    pc = rows(jobs.period_closing(spark, edge, start, end), "store_id")
    assert (pc[0]["purchases"], pc[0]["costs"], pc[0]["receipts"], pc[0]["balance"]) == (
        D("200.00"), D("0.00"), D("1534.50"), D("1334.50"))
    wb = rows(jobs.period_week_breakdown(spark, edge, start, end), "ledger", "category")
    assert [(r["week_start"], r["ledger"], r["category"], r["amount"]) for r in wb] == [
        (dt.date(2025, 4, 21), "cost", "power", D("60.00")),
        (dt.date(2025, 4, 21), "receipt", "cash", D("1534.50"))]
    assert wb[0]["week_end"] == dt.date(2025, 4, 27)


def test_shares_and_null_categories(spark, edge):
    m = {(r["year"], r["month"], r["category"]): r["pct"]
         for r in rows(jobs.monthly_category_share(spark, edge), "year", "month")}
    assert m[(2025, 1, "drinks")] == pytest.approx(50.0)
    assert m[(2025, 1, "food")] == pytest.approx(50.0)
    assert m[(2023, 4, "drinks")] is None  # 0 of 0
    w = {(r["week_start"], r["category"]): r["pct"]
         for r in rows(jobs.category_share_of_total(spark, edge), "week_start")}
    # Sunday week of 2025-01-12 holds drinks 50, food 150 and 100 uncategorised.
    assert w[(dt.date(2025, 1, 12), "drinks")] == pytest.approx(50 / 300 * 100)
    assert w[(dt.date(2025, 1, 12), "food")] == pytest.approx(50.0)
    comp = rows(jobs.closing_composition(spark, edge), "year", "label")
    assert {r["year"] for r in comp} == {2025}  # 2023 sums to zero: no rows


def test_week_numbering_ties_and_trimming(spark, edge):
    idx = {(r["year"], r["month"], r["iso_week"]): r["week_index"]
           for r in rows(jobs.week_of_month_index(spark, edge), "year")}
    assert idx[(2025, 12, 1)] == 1 and idx[(2025, 12, 49)] == 2
    top = {(r["year"], r["month"]): r["category"]
           for r in rows(jobs.top_category_by_spend(spark, edge), "year")}
    assert top[(2025, 1)] == "drinks"  # 150 each: the smaller name wins
    items = {r["item"]: r["amount"] for r in rows(jobs.spend_by_item(spark, edge), "item")}
    assert items["Milk"] == D("160.00") and " Milk " not in items
    keys = [r for r in rows(jobs.week_keys(spark, edge), "row_num")
            if r["row_num"] == 3][0]
    assert (keys["iso_week"], keys["monday_week"], keys["sunday_week"],
            keys["prior_sunday_week"]) == (2, dt.date(2025, 1, 6), dt.date(2025, 1, 12),
                                           dt.date(2025, 1, 5))


def test_commentary(spark, edge):
    c = {(r["year"], r["month"]): r for r in rows(jobs.monthly_commentary(spark, edge), "year")}
    assert c[(2025, 4)]["comment"] == "Abril: Saldo positivo de R$ 1.234,50."
    assert c[(2025, 4)]["growth_text"] == "Crescimento mensal: R$ 1.734,50 (346.9%)"
    assert c[(2025, 3)]["status"] == "negativo" and c[(2025, 1)]["growth_text"] is None


def test_cash_book_dates_and_quarantine(spark, edge):
    from cafebooks.sources.cashbook import cash_date_quarantine, cash_entries
    e = rows(cash_entries(spark, edge), "sheet", "row_num")
    assert {(r["sheet"], r["row_num"]) for r in e} == {
        ("Vendas", 2), ("Vendas", 3), ("Vendas", 7), ("Gastos", 2), ("Gastos", 5),
        ("Gastos", 6)}
    v3 = [r for r in e if (r["sheet"], r["row_num"]) == ("Vendas", 3)][0]
    assert v3["ts"] == dt.datetime(2025, 4, 28, 10, 0)
    g6 = [r for r in e if (r["sheet"], r["row_num"]) == ("Gastos", 6)][0]
    assert g6["ts"] is None and g6["amount"] is None
    q = rows(cash_date_quarantine(spark, edge), "row_num")
    assert [r["data"] for r in q] == ["2025-02-30", "31/04/2025"]
    w = {r["week_start"]: r for r in rows(jobs.weekly_sales_vs_expenses(spark, edge),
                                          "week_start")}
    assert w[dt.date(2025, 4, 20)]["expenses"] == D("30.00")
    assert w[dt.date(2025, 4, 20)]["sales"] == D("0.00")
    # 04-27, 04-28 and Friday 05-02 share the Sunday week of 04-27.
    assert w[dt.date(2025, 4, 27)]["sales"] == D("170.00")


def test_amount_quarantine_and_quality(spark, edge):
    from cafebooks.sources.ledgers import amount_quarantine
    q = rows(amount_quarantine(spark, edge), "kind")
    assert [(r["kind"], r["amount_text"]) for r in q] == [("cost", "junk")]
    qc = {r["ledger"]: r for r in rows(jobs.ledger_quality_counts(spark, edge), "ledger")}
    assert qc["purchase"]["raw_rows"] == 13 and qc["purchase"]["copies"] == 1
    assert qc["purchase"]["superseded"] == 2 and qc["purchase"]["undated"] == 1
    assert qc["cost"]["bad_amount"] == 1
    rd = rows(jobs.reload_diff(spark, edge), "ledger")
    assert [(r["ledger"], r["added"], r["removed"], r["changed"]) for r in rd] == [
        ("purchase", 8, 1, 1)]


def test_missing_required_column_fails_clearly(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from cafebooks.sources.tables import MissingInputError
    pq.write_table(pa.table({"source_file": ["f"], "row_num": [1]}),
                   f"{tmp_path}/compras.parquet")
    with pytest.raises(MissingInputError, match="total"):
        jobs.spend_by_category(spark, str(tmp_path))
    from cafebooks.sources.ledgers import read_ledger
    with pytest.raises(MissingInputError, match="custos"):
        read_ledger(spark, str(tmp_path), "cost")


def test_dates_of_undated_rows_form_no_period(spark, edge):
    y = rows(jobs.purchase_years(spark, edge), "year")
    assert [(r["year"], r["is_latest"]) for r in y] == [(2023, False), (2025, True)]
    m = rows(jobs.monthly_totals(spark, edge).where(F.col("ledger") == "purchase"), "year")
    assert all(r["year"] is not None for r in m)
