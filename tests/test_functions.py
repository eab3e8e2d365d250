"""Column functions and small period operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from cafebooks.functions import calendar as cal
from cafebooks.functions.numeric import net_amount
from cafebooks.functions.text import parse_amount, parse_date_text, strip_ws
from cafebooks.operators import periods, totals
from cafebooks.sources.ledgers import ENTRY_SCHEMA


def test_text_cleaning(spark):
    # Made-up cell texts, including padding with tabs and no-break spaces.
    df = spark.createDataFrame([("  12.345\t",), ("1.234,56",), ("-0.5",), ("12.",),
                                ("1e3",), ("",), (None,), ("33.300000000000004",)], "t string")
    got = [r[0] for r in df.select(parse_amount("t")).collect()]
    assert got == [Decimal("12.35"), None, Decimal("-0.50"), None, None, None, None,
                   Decimal("33.30")]
    assert df.select(strip_ws("t")).first()[0] == "12.345"
    dates = spark.createDataFrame([(" 2024-05-17 ",), ("2024-05-17 14:05:00",), ("2025-02-30",),
                                   ("31/04/2025",), ("2024-5-17",)], "t string")
    assert [r[0] for r in dates.select(parse_date_text("t")).collect()] == [
        dt.datetime(2024, 5, 17), dt.datetime(2024, 5, 17, 14, 5), None, None, None]


def test_calendar_labels_and_net(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 27), dt.date(2025, 5, 3), Decimal("10"),
                                 Decimal("3"), Decimal("4"))],
                               "d date, e date, a decimal(18,2), b decimal(18,2), c decimal(18,2)")
    start, end = cal.week_bounds("d")
    r = df.select(start, end, cal.period_label("d", "day", "e"), cal.period_label("d", "compact"),
                  cal.period_label("d", "short_month"), net_amount("a", "b", "c"),
                  cal.month_name_pt(F.lit(13))).first()
    assert tuple(r) == (dt.date(2025, 4, 21), dt.date(2025, 4, 27), "27/04/2025 a 03/05/2025",
                        "2704", "4/2025", Decimal("3.00"), "Mês 13")


def _entries(spark):
    rows = [(1, "purchase", "f", n, dt.datetime(2025, 1, 1), ts, "c", "i", None, Decimal("1"))
            for n, ts in enumerate([dt.datetime(2025, 1, 30), dt.datetime(2025, 2, 1),
                                    dt.datetime(2025, 2, 3), dt.datetime(2025, 3, 9)])]
    rows.append((1, "cost", "f", 9, dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 1), "c",
                 None, None, Decimal("5")))
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def test_week_filters_splits_and_period_sets(spark):
    e = _entries(spark)
    assert periods.filter_week(e, "2025-02-01", "monday").count() == 2  # Thu 30 and Sat 1
    assert periods.filter_week(e, "2025-02-01", "sunday").count() == 2  # from Sun 26 Jan
    assert periods.filter_week(e, "2025-02-02", "sunday").count() == 1  # Mon 3 Feb only
    assert periods.filter_week(e, "2025-02-02", "prior_sunday").count() == 2
    whole = totals.weekly_totals(e.where("kind = 'purchase'"), "monday").collect()
    split = totals.weekly_totals(e.where("kind = 'purchase'"), "monday",
                                 split_months=True).collect()
    assert len(whole) == 3 and len(split) == 4
    months = periods.period_union(e, ["purchase", "cost"]).count()
    assert months == 4
    m = spark.createDataFrame([(1, 2025, 1), (1, 2025, 4)], "store_id bigint, year int, month int")
    kept = periods.restrict_to_purchase_periods(m, e).collect()
    assert [(r["year"], r["month"]) for r in kept] == [(2025, 1)]
    chrono = totals.week_of_month_index(e, chronological=True).count()
    assert chrono == 4


def test_dates_do_not_depend_on_the_session_zone(spark):
    from cafebooks.functions.text import parse_date_text
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:  # midnight of 2018-11-04 did not exist there
        df = spark.createDataFrame([(" 2018-11-04", "04/11/2018"), ("2025-02-30", "30/02/2025")], "a string, b string")
        got = df.select(parse_date_text("a").cast("string"), parse_date_text("b", "dd/MM/yyyy").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [("2018-11-04 00:00:00", "2018-11-04 00:00:00"), (None, None)]


def test_removed_column_fails_after_a_rewrite(spark, tmp_path):
    from cafebooks.sources.tables import MissingInputError, read_table
    df = spark.createDataFrame([(1, "2")], "store_id int, total string")
    df.write.parquet(f"{tmp_path}/compras.parquet")
    assert read_table(spark, str(tmp_path), "compras", ("total",)).count() == 1
    df.drop("total").write.mode("overwrite").parquet(f"{tmp_path}/compras.parquet")
    with pytest.raises(MissingInputError):
        read_table(spark, str(tmp_path), "compras", ("total",))
