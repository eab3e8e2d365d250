"""Totals and breakdowns: per ledger, month, week, category and item."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.functions import calendar as cal
from cafebooks.functions.formatting import format_amount
from cafebooks.functions.numeric import MONEY_SUM, pct, total, total_quantity
from cafebooks.operators.periods import STORE, dated, filter_week, order_by_key, range_condition
from cafebooks.sources.ledgers import trimmed_item


def _kind(e: DataFrame, kind: str) -> DataFrame:
    return e.where(F.col("kind") == kind)


def ledger_grand_totals(e: DataFrame, by=STORE) -> DataFrame:
    """All-time sum and number of entries per ledger; undated rows count."""
    return (e.groupBy(*by, F.col("kind").alias("ledger"))
            .agg(total("amount").alias("total"), F.count(F.lit(1)).alias("entries")))


def grand_total(e: DataFrame, kind: str = "purchase", by=STORE) -> DataFrame:
    return _kind(e, kind).groupBy(*by).agg(total("amount").alias("amount"))


def spend_by_category(e: DataFrame, by=STORE) -> DataFrame:
    """All-time purchases per category as written; null categories form no row."""
    return (_kind(e, "purchase").where(F.col("category").isNotNull())
            .groupBy(*by, "category").agg(total("amount").alias("amount")))


def spend_by_item(e: DataFrame, by=STORE) -> DataFrame:
    """All-time purchases per trimmed item name (case kept)."""
    return (_kind(e, "purchase").where(F.col("item").isNotNull())
            .groupBy(*by, trimmed_item("item").alias("item"))
            .agg(total("amount").alias("amount")))


def monthly_totals(e: DataFrame, kinds=None, by=STORE, year: int | None = None) -> DataFrame:
    """Total per ledger and month; months without rows are not filled.
    ``year`` keeps one calendar year (a range filter that reaches the scan)."""
    if year is not None:
        from cafebooks.operators.periods import filter_year
        e = filter_year(e, year)
    d = dated(e if kinds is None else e.where(F.col("kind").isin(*kinds)))
    return (d.groupBy(*by, F.col("kind").alias("ledger"), "year", "month")
            .agg(total("amount").alias("total")))


def month_contributions(e: DataFrame) -> DataFrame:
    """What each workbook's latest load adds to each month of its ledger: row
    count and sum. Monthly figures can be kept current from these alone."""
    return (dated(e).groupBy(F.col("kind").alias("ledger"), "source_file", "store_id", "year", "month")
            .agg(F.max("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"),
                 total("amount").alias("amount")))


def monthly_by_category(e: DataFrame, kind: str, by=STORE) -> DataFrame:
    """A ledger's amounts per month and category as written (purchases by type,
    costs by type, receipts by source); null categories form no row."""
    return (dated(_kind(e, kind)).where(F.col("category").isNotNull())
            .groupBy(*by, "year", "month", "category").agg(total("amount").alias("amount")))


def _week_keys(scheme: str, split_months: bool) -> list:
    keys = [F.year("ts").alias("year"), F.month("ts").alias("month")] if split_months else []
    if scheme == "iso":
        return [*keys, cal.iso_week("ts").alias("iso_week")]
    return [*keys, cal.week_start("ts", scheme).alias("week_start")]


def weekly_totals(e: DataFrame, scheme: str = "sunday", by=STORE,
                  split_months: bool = False) -> DataFrame:
    """Total per ledger and week, whatever the category. ``split_months``
    cuts a week that spans two months into two groups."""
    d = e.where(F.col("ts").isNotNull())
    return (d.groupBy(*by, F.col("kind").alias("ledger"), *_week_keys(scheme, split_months))
            .agg(total("amount").alias("total")))


def weekly_by_category(e: DataFrame, scheme: str = "sunday", by=STORE,
                       split_months: bool = False) -> DataFrame:
    """Purchases per week and category (null categories form no row)."""
    d = _kind(e, "purchase").where(F.col("ts").isNotNull() & F.col("category").isNotNull())
    return (d.groupBy(*by, *_week_keys(scheme, split_months), "category")
            .agg(total("amount").alias("amount")))


def _iso_split(e: DataFrame) -> DataFrame:
    return dated(e).withColumn("iso_week", cal.iso_week("ts"))


def weekly_by_category_split(e: DataFrame, by=STORE) -> DataFrame:
    """Purchases per ISO week split at month ends, and category."""
    return (_iso_split(_kind(e, "purchase")).where(F.col("category").isNotNull())
            .groupBy(*by, "year", "month", "iso_week", "category")
            .agg(total("amount").alias("amount")))


def share_of_group(breakdown: DataFrame, group: list[str], value: str = "amount") -> DataFrame:
    """Adds ``pct``: each row's share of its group's sum (null when that is zero).

    The breakdown must already exclude null categories, so the denominator is
    the sum over named categories only.
    """
    return breakdown.withColumn(
        "pct", pct(value, F.sum(value).over(Window.partitionBy(*group))))


def category_share_of_week(e: DataFrame, by=STORE) -> DataFrame:
    """Share of each category in the week's purchases of named categories."""
    b = weekly_by_category_split(e, by)
    return share_of_group(b, [*by, "year", "month", "iso_week"])


def category_share_of_total(e: DataFrame, scheme: str = "sunday", by=STORE) -> DataFrame:
    """Share of each category in *all* the week's purchases, uncategorised
    included; 0.0 when the week's total is zero."""
    d = _kind(e, "purchase").where(F.col("ts").isNotNull())
    g = (d.groupBy(*by, cal.week_start("ts", scheme).alias("week_start"), "category")
         .agg(total("amount").alias("amount")))
    week_total = F.sum("amount").over(Window.partitionBy(*by, "week_start"))
    share = F.coalesce(pct("amount", week_total), F.lit(0.0))
    return (g.withColumn("pct", share).where(F.col("category").isNotNull())
            .select(*by, "week_start", "category", "amount", "pct"))


def weekly_by_item(e: DataFrame, scheme: str = "sunday", by=STORE) -> DataFrame:
    """Purchases per week and trimmed item."""
    d = _kind(e, "purchase").where(F.col("ts").isNotNull() & F.col("item").isNotNull())
    return (d.groupBy(*by, cal.week_start("ts", scheme).alias("week_start"),
                      trimmed_item("item").alias("item"))
            .agg(total("amount").alias("amount")))


def weekly_item_detail(e: DataFrame, by=STORE) -> DataFrame:
    """Quantity and amount per month-split ISO week and item as written."""
    d = _iso_split(_kind(e, "purchase")).where(F.col("item").isNotNull())
    return (d.groupBy(*by, "year", "month", "iso_week", "item")
            .agg(total_quantity("quantity").alias("quantity"), total("amount").alias("amount")))


def monthly_category_share(e: DataFrame, by=STORE) -> DataFrame:
    """Each category's share of the month's categorised purchases."""
    return share_of_group(monthly_by_category(e, "purchase", by), [*by, "year", "month"])


def monthly_ledger_mix(e: DataFrame, by=STORE) -> DataFrame:
    """Cost types' and receipt sources' shares of the month's costs or receipts,
    in months with purchases."""
    d = dated(e.where(F.col("kind").isin("purchase", "cost", "receipt")))
    g = (d.groupBy(*by, "year", "month", F.col("kind").alias("ledger"), "category")
         .agg(total("amount").alias("amount"), F.count(F.lit(1)).alias("_n")))
    has_purchase = F.max(F.when(F.col("ledger") == "purchase", F.col("_n"))).over(
        Window.partitionBy(*by, "year", "month")) > 0
    mix = (g.withColumn("_keep", has_purchase)
           .where(F.col("_keep") & (F.col("ledger") != "purchase") & F.col("category").isNotNull()))
    return share_of_group(mix, [*by, "year", "month", "ledger"]).select(
        *by, "year", "month", "ledger", "category", "amount", "pct")


def period_week_purchase_mix(e: DataFrame, start: str, end: str, by=STORE) -> DataFrame:
    """Per Monday-Sunday week, purchases by category clipped to the range, with
    the week total (uncategorised included) and shares of named categories."""
    d = _kind(e, "purchase").where(range_condition(start, end))
    g = (d.groupBy(*by, cal.monday_week("ts").alias("week_start"), "category")
         .agg(total("amount").alias("amount")))
    w = Window.partitionBy(*by, "week_start")
    named = F.when(F.col("category").isNotNull(), F.col("amount"))
    return (g.withColumn("week_total", F.sum("amount").over(w).cast(MONEY_SUM))
            .withColumn("pct", pct("amount", F.sum(named).over(w)))
            .where(F.col("category").isNotNull())
            .select(*by, "week_start", "category", "amount", "week_total", "pct"))


def period_week_breakdown(e: DataFrame, start: str, end: str, by=STORE,
                          clip_edges: bool = False) -> DataFrame:
    """Costs by type and receipts by source over each whole Monday-Sunday week
    that holds an in-range purchase (not clipped to the range unless
    ``clip_edges``, which keeps only in-range costs and receipts).

    Only weeks overlapping the range can qualify, so the cost and receipt
    scan is restricted to those days before aggregating.
    """
    if clip_edges:
        e = e.where(F.col("kind").isin("purchase") | range_condition(start, end))
    weeks = (_kind(e, "purchase").where(range_condition(start, end))
             .select(*by, cal.monday_week("ts").alias("week_start")).distinct())
    lo = cal.monday_week(F.lit(start).cast("timestamp_ntz"))
    hi = F.date_add(cal.monday_week(F.lit(end).cast("timestamp_ntz")), 7)
    cr = e.where(F.col("kind").isin("cost", "receipt") & F.col("category").isNotNull()
                 & (F.col("ts") >= lo.cast("timestamp_ntz")) & (F.col("ts") < hi.cast("timestamp_ntz")))
    g = (cr.groupBy(*by, cal.monday_week("ts").alias("week_start"),
                    F.col("kind").alias("ledger"), "category")
         .agg(total("amount").alias("amount")))
    return (g.join(weeks, [*by, "week_start"], "left_semi")
            .select(*by, "week_start", F.date_add("week_start", 6).alias("week_end"),
                    "ledger", "category", "amount"))


def week_of_month_index(e: DataFrame, by=STORE, chronological: bool = False) -> DataFrame:
    """Numbers each month's purchase weeks 1, 2, ... in ascending ISO number.

    Late-December days in ISO week 1 therefore come first; ``chronological``
    orders by each week's first purchase date instead.
    """
    d = _iso_split(_kind(e, "purchase"))
    w = d.groupBy(*by, "year", "month", "iso_week").agg(F.min("ts").alias("_first"))
    order = "_first" if chronological else "iso_week"
    return w.withColumn("week_index", F.row_number().over(
        Window.partitionBy(*by, "year", "month").orderBy(order))).drop("_first")


def week_of_period_index(e: DataFrame, start: str, end: str, by=STORE) -> DataFrame:
    """Numbers the Monday-Sunday weeks with in-range purchases 1, 2, ... by date."""
    w = (_kind(e, "purchase").where(range_condition(start, end))
         .select(*by, cal.monday_week("ts").alias("week_start")).distinct())
    return w.select(*by, "week_start", F.date_add("week_start", 6).alias("week_end"),
                    F.row_number().over(Window.partitionBy(*by).orderBy("week_start"))
                    .alias("week_index"))


def week_statement(e: DataFrame, day: str, scheme: str = "sunday", by=STORE) -> DataFrame:
    """What a store bought, paid and received in the week that holds ``day``: one line per
    ledger and named category, in order, with the amount as printed text."""
    week = filter_week(e.where(F.col("category").isNotNull()), day, scheme)
    lines = week.groupBy(*by, "kind", "category").agg(total("amount").alias("amount"))
    return order_by_key(lines, ["kind", "category"], by).select(
        *by, "position", F.col("kind").alias("ledger"), "category", "amount", format_amount("amount", prefix="R$ ").alias("text"))
