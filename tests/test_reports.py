"""Report line tables agree with the jobs they are built from."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cafebooks.plans import jobs


def _set(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def annual(spark, small_dir):
    return jobs.annual_report(spark, small_dir).cache()


def test_annual_report_sections(spark, small_dir, annual):
    closing = jobs.closing_to_long(spark, small_dir)
    lines = annual.where("section = 'closing'")
    assert _set(lines, ["store_id", "year", "label", "amount"]) == _set(
        closing, ["store_id", "year", "label", "value"])
    comp = jobs.closing_composition(spark, small_dir)
    assert _set(annual.where("section = 'composition'"), ["store_id", "year", "label", "pct"]) == \
        _set(comp, ["store_id", "year", "label", "pct"])
    growth = jobs.balance_growth(spark, small_dir).where(F.col("delta").isNotNull())
    assert _set(annual.where("section = 'growth'"), ["store_id", "year", "month", "amount"]) == \
        _set(growth, ["store_id", "year", "month", "delta"])


def test_monthly_and_profit_reports(spark, small_dir):
    m = jobs.monthly_report(spark, small_dir)
    mc = jobs.monthly_closing(spark, small_dir).unpivot(
        ["store_id", "year", "month"], ["purchases", "costs", "receipts", "balance"], "label",
        "amount")
    assert _set(m.where("section = 'closing'"), ["store_id", "year", "month", "label", "amount"]) \
        == _set(mc, ["store_id", "year", "month", "label", "amount"])
    p = jobs.profit_report(spark, small_dir)
    assert _set(p.where("section = 'peak'"), ["store_id", "label", "year", "month", "amount"]) == \
        _set(jobs.peak_months(spark, small_dir), ["store_id", "metric", "year", "month", "value"])


def test_purchases_and_period_reports(spark, small_dir):
    r = jobs.monthly_purchases_report(spark, small_dir)
    assert _set(r.where("section = 'top_item'"), ["store_id", "year", "month", "label"]) == _set(
        jobs.top_item_by_quantity(spark, small_dir), ["store_id", "year", "month", "item"])
    pr = jobs.period_report(spark, small_dir)
    pc = jobs.period_closing(spark, small_dir).unpivot(
        ["store_id"], ["purchases", "costs", "receipts", "balance"], "label", "amount")
    assert _set(pr.where("section = 'closing'"), ["store_id", "label", "amount"]) == _set(
        pc, ["store_id", "label", "amount"])


@pytest.mark.parametrize("name,keys,where", [
    ("monthly_report", ["store_id", "year", "month", "iso_week", "section"], "true"),
    ("monthly_purchases_report", ["store_id", "year", "month", "iso_week", "section"],
     "section <> 'week_total'"),
    # Week totals are numbered across the month's weeks.
    ("monthly_purchases_report", ["store_id", "year", "month", "section"],
     "section = 'week_total'"),
    ("weekly_spend_report", ["store_id", "week_start", "section"], "true"),
    ("spend_summary_report", ["store_id", "section"], "true"),
])
def test_positions_run_without_gaps(spark, small_dir, name, keys, where):
    df = getattr(jobs, name)(spark, small_dir).where(where)
    w = Window.partitionBy(*keys)
    bad = (df.withColumn("_n", F.count(F.lit(1)).over(w))
           .withColumn("_max", F.max("position").over(w))
           .withColumn("_min", F.min("position").over(w))
           .where((F.col("_max") != F.col("_n")) | (F.col("_min") != 1)))
    assert bad.count() == 0
