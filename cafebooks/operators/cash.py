"""Sales against expenses from the cash book, by Sunday week and by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.functions import calendar as cal
from cafebooks.functions.numeric import MONEY_SUM, count_where, total_where
from cafebooks.operators.periods import STORE, dated


def _sales_expenses(cash: DataFrame, period: F.Column, by) -> DataFrame:
    d = cash.where(F.col("ts").isNotNull() & F.col("kind").isin("sale", "expense"))
    return (d.groupBy(*by, period.alias("period_start"))
            .agg(total_where(F.col("kind") == "sale").alias("sales"),
                 total_where(F.col("kind") == "expense").alias("expenses"))
            .withColumn("profit", (F.col("sales") - F.col("expenses")).cast(MONEY_SUM)))


def weekly_sales_vs_expenses(cash: DataFrame, by=STORE) -> DataFrame:
    """Per Sunday-started week with a sale or expense: both sums (0.00 when
    none) and profit. Equivalent to a zero-filled full outer join of the two
    weekly series, done as one conditional aggregate."""
    return (_sales_expenses(cash, cal.sunday_week("ts"), by)
            .withColumnRenamed("period_start", "week_start"))


def monthly_sales_vs_expenses(cash: DataFrame, by=STORE) -> DataFrame:
    """The same per month, with the month's first day and its yyyy-MM label."""
    m = _sales_expenses(cash, cal.month_start("ts"), by)
    return m.select(*by, F.col("period_start").alias("month_start"),
                    cal.month_label("period_start").alias("label"),
                    "sales", "expenses", "profit")


def sales_expenses_report(cash: DataFrame, by=STORE) -> DataFrame:
    """Weekly and monthly sales, expenses and profit as one table of lines."""
    week = _sales_expenses(cash, cal.sunday_week("ts"), by).select(
        *by, F.lit("week").alias("grain"), "period_start",
        cal.date_label("period_start").alias("label"), "sales", "expenses", "profit")
    month = _sales_expenses(cash, cal.month_start("ts"), by).select(
        *by, F.lit("month").alias("grain"), "period_start",
        cal.month_label("period_start").alias("label"), "sales", "expenses", "profit")
    return reduce(DataFrame.unionByName, [week, month])


def cash_book_reconciliation(cash: DataFrame, e: DataFrame) -> DataFrame:
    """Monthly sales, expenses and profit of the cash book beside those of the
    ledgers, for stores with a dated cash-book row. A side without rows in a month
    is null there. Both sides go through one aggregate."""
    rows = (dated(cash).select(*STORE, "year", "month", "kind", "amount", F.lit("book").alias("side"))
            .unionByName(dated(e).select(*STORE, "year", "month", "kind", "amount", F.lit("ledger").alias("side"))))

    def figure(side: str, sale: bool) -> F.Column:
        on = F.col("side") == side
        is_sale = F.col("kind") == "sale"
        return F.when(count_where(on) > 0, total_where(on & (is_sale if sale else ~is_sale)))

    months = rows.groupBy(*STORE, "year", "month").agg(
        figure("book", True).alias("book_sales"), figure("book", False).alias("book_expenses"),
        figure("ledger", True).alias("ledger_sales"), figure("ledger", False).alias("ledger_expenses"))
    gap = (F.col("book_sales") - F.col("book_expenses")) - (F.col("ledger_sales") - F.col("ledger_expenses"))
    return (months.withColumn("_books", F.count("book_sales").over(Window.partitionBy(*STORE)))
            .where("_books > 0").drop("_books").withColumn("profit_gap", gap.cast(MONEY_SUM)))
