"""Closings: monthly, annual and range figures, balance and profit.

The reports align ledgers by period. Each alignment here is one conditional
aggregate over ``entries`` (no physical join): a store-month row counts the
rows and sums the amounts of each ledger, and a filter on those counts
decides which periods appear -- any ledger (full outer alignment) or only
purchase months (left alignment from purchases). Partial aggregation makes a
hot store cheap: each task sends one row per store-month it saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.functions.numeric import MONEY_SUM, count_where, pct, total_where
from cafebooks.operators.periods import STORE, dated, range_condition

FIGURE = {"purchase": "purchases", "cost": "costs", "receipt": "receipts", "sale": "sales"}


def _figures(e: DataFrame, keys: list[str], kinds) -> DataFrame:
    aggs = []
    for k in kinds:
        is_k = F.col("kind") == k
        aggs += [total_where(is_k).alias(FIGURE[k]), count_where(is_k).alias(f"{k}_rows")]
    return e.where(F.col("kind").isin(*kinds)).groupBy(*keys).agg(*aggs)


def monthly_figures(e: DataFrame, kinds=("purchase", "cost", "receipt"), by=STORE) -> DataFrame:
    """Per store-month: one sum (``purchases``, ``costs``, ...) and one row
    count (``purchase_rows``, ...) per ledger, for months with any dated row."""
    return _figures(dated(e), [*by, "year", "month"], kinds)


def _balance(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "balance", (F.col("receipts") - F.col("purchases") - F.col("costs")).cast(MONEY_SUM))


def monthly_balance(e: DataFrame, by=STORE) -> DataFrame:
    """Purchases, costs, receipts and balance for every month with a row of any
    of the three ledgers, in years with purchases."""
    m = monthly_figures(e, ("purchase", "cost", "receipt"), by)
    year_has_purchases = F.max("purchase_rows").over(Window.partitionBy(*by, "year")) > 0
    return (_balance(m.withColumn("_keep", year_has_purchases).where("_keep"))
            .select(*by, "year", "month", "purchases", "costs", "receipts", "balance"))


def monthly_closing(e: DataFrame, by=STORE) -> DataFrame:
    """The same four figures, only for months with purchases."""
    m = monthly_figures(e, ("purchase", "cost", "receipt"), by)
    return (_balance(m.where(F.col("purchase_rows") > 0))
            .select(*by, "year", "month", "purchases", "costs", "receipts", "balance"))


def monthly_outflow(e: DataFrame, by=STORE) -> DataFrame:
    """Purchases, costs and their sum, for months with purchases."""
    m = monthly_figures(e, ("purchase", "cost"), by).where(F.col("purchase_rows") > 0)
    return m.select(*by, "year", "month", "purchases", "costs",
                    (F.col("purchases") + F.col("costs")).cast(MONEY_SUM).alias("outflow"))


def monthly_profit(e: DataFrame, by=STORE) -> DataFrame:
    """Sales minus purchases and costs, for months with purchases.

    A store without a sales ledger simply has no sale entries and shows 0.00
    sales.
    """
    m = monthly_figures(e, ("purchase", "sale", "cost"), by).where(F.col("purchase_rows") > 0)
    return m.select(*by, "year", "month", "purchases", "sales", "costs",
                    (F.col("sales") - F.col("purchases") - F.col("costs"))
                    .cast(MONEY_SUM).alias("profit"))


def balance_growth(monthly: DataFrame, by=STORE) -> DataFrame:
    """Change of balance from the previous listed month of the same year.

    ``delta`` is null for a year's first listed month; ``growth_pct`` is
    delta over the absolute previous balance, 0.0 when that balance is zero.
    """
    prev = F.lag("balance").over(Window.partitionBy(*by, "year").orderBy("month"))
    out = monthly.withColumn("_prev", prev)
    delta = (F.col("balance") - F.col("_prev")).cast(MONEY_SUM)
    growth = (F.when(F.col("_prev").isNull(), F.lit(None).cast("double"))
              .when(F.col("_prev") == 0, F.lit(0.0))
              .otherwise(pct(delta, F.abs(F.col("_prev")))))
    return out.withColumn("delta", delta).withColumn("growth_pct", growth).drop("_prev")


def annual_closing(e: DataFrame, by=STORE) -> DataFrame:
    """Year totals of purchases, costs and receipts, and the balance, for years
    with purchases. Equals the sum of the year's months of monthly_balance."""
    y = _figures(dated(e), [*by, "year"], ("purchase", "cost", "receipt"))
    return (_balance(y.where(F.col("purchase_rows") > 0))
            .select(*by, "year", "purchases", "costs", "receipts", "balance"))


def period_closing(e: DataFrame, start: str, end: str, by=STORE) -> DataFrame:
    """The four figures inside ``start <= ts <= end``; stores without an
    in-range purchase have no row."""
    r = _figures(e.where(range_condition(start, end)), list(by), ("purchase", "cost", "receipt"))
    return (_balance(r.where(F.col("purchase_rows") > 0))
            .select(*by, "purchases", "costs", "receipts", "balance"))


def profit_closing(e: DataFrame, by=STORE) -> DataFrame:
    """Purchases, sales, costs and profit over all purchase months, all years."""
    return profit_closing_of(monthly_profit(e, by), by)


def closing_to_long(closing: DataFrame, absolute_balance: bool = False,
                    keys=(*STORE, "year")) -> DataFrame:
    """Closing figures as (label, value) rows; balance signed or absolute."""
    bal = F.abs(F.col("balance")) if absolute_balance else F.col("balance")
    wide = closing.select(*keys, "purchases", "costs", "receipts", bal.alias("balance"))
    return wide.unpivot(list(keys), ["purchases", "costs", "receipts", "balance"],
                        "label", "value").withColumn("value", F.col("value").cast(MONEY_SUM))


def closing_composition(closing: DataFrame, keys=(*STORE, "year")) -> DataFrame:
    """Each figure's share of purchases + costs + receipts + |balance|.

    A period whose four values sum to zero has no rows.
    """
    wide = closing.select(*keys, "purchases", "costs", "receipts",
                          F.abs(F.col("balance")).alias("balance"))
    wide = wide.withColumn("_whole", F.col("purchases") + F.col("costs")
                           + F.col("receipts") + F.col("balance")).where(F.col("_whole") != 0)
    long = wide.unpivot([*keys, "_whole"], ["purchases", "costs", "receipts", "balance"],
                        "label", "value")
    return long.select(*keys, "label", F.col("value").cast(MONEY_SUM).alias("value"),
                       pct("value", "_whole").alias("pct"))


def monthly_spend_share(e: DataFrame, by=STORE) -> DataFrame:
    """Each purchase month's purchases + costs as a percentage of the store's
    total over all its purchase months."""
    return spend_share_of(monthly_outflow(e, by), by)


def spend_share_of(monthly: DataFrame, by=STORE) -> DataFrame:
    """Spend share from monthly rows that carry purchases and costs."""
    m = monthly.withColumn("spend", (F.col("purchases") + F.col("costs")).cast(MONEY_SUM))
    return m.select(*by, "year", "month", "spend",
                    pct("spend", F.sum("spend").over(Window.partitionBy(*by))).alias("pct"))


def annual_from_monthly(monthly: DataFrame, by=STORE) -> DataFrame:
    """Year closing as the sum of the year's monthly balance rows (every month
    with a row of any of the three ledgers is among them)."""
    return monthly.groupBy(*by, "year").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("purchases", "costs", "receipts",
                                                      "balance")])


def profit_closing_of(monthly_profit_rows: DataFrame, by=STORE) -> DataFrame:
    return monthly_profit_rows.groupBy(*by).agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("purchases", "sales", "costs", "profit")])


def peak_months(e: DataFrame, by=STORE) -> DataFrame:
    """For outflow, profit, sales and costs: the purchase month with the highest
    value, ties to the earliest month."""
    return peak_months_of(monthly_profit(e, by), by)


def peak_months_of(monthly_profit_rows: DataFrame, by=STORE) -> DataFrame:
    m = monthly_profit_rows.withColumn(
        "outflow", (F.col("purchases") + F.col("costs")).cast(MONEY_SUM))
    long = m.unpivot([*by, "year", "month"], ["outflow", "profit", "sales", "costs"],
                     "metric", "value")
    best = F.max(F.struct(F.col("value"), (-F.col("year")).alias("ny"),
                          (-F.col("month")).alias("nm")))
    return (long.groupBy(*by, "metric").agg(best.alias("b"))
            .select(*by, "metric", (-F.col("b.ny")).cast("int").alias("year"),
                    (-F.col("b.nm")).cast("int").alias("month"),
                    F.col("b.value").cast(MONEY_SUM).alias("value")))


def restated_balances(flagged: DataFrame, by=STORE) -> DataFrame:
    """Months whose balance differs between two views of the same entries.

    ``flagged`` carries ``is_then`` and ``is_now`` (the row belongs to the
    earlier or the later view). In each view a month is listed when it has a
    purchase, cost or receipt row in a year with a purchase row; a month
    listed on one side only has a null balance on the other.
    """
    d = dated(flagged.where(F.col("kind").isin("purchase", "cost", "receipt")))
    aggs = []
    for side in ("then", "now"):
        on = F.col(f"is_{side}")
        for k in ("purchase", "cost", "receipt"):
            aggs.append(total_where(on & (F.col("kind") == k)).alias(f"{FIGURE[k]}_{side}"))
        aggs.append(count_where(on).alias(f"rows_{side}"))
        aggs.append(count_where(on & (F.col("kind") == "purchase")).alias(f"prows_{side}"))
    m = d.groupBy(*by, "year", "month").agg(*aggs)
    year = Window.partitionBy(*by, "year")
    out = m
    for side in ("then", "now"):
        listed = (F.col(f"rows_{side}") > 0) & (F.max(f"prows_{side}").over(year) > 0)
        balance = (F.col(f"receipts_{side}") - F.col(f"purchases_{side}")
                   - F.col(f"costs_{side}")).cast(MONEY_SUM)
        out = out.withColumn(f"balance_{side}", F.when(listed, balance))
    return (out.where(F.col("balance_then").isNotNull() | F.col("balance_now").isNotNull())
            .where(~F.col("balance_then").eqNullSafe(F.col("balance_now")))
            .select(*by, "year", "month", "balance_then", "balance_now"))


def reports_due(e: DataFrame) -> DataFrame:
    """The cash reports that a set of entries gives rise to, with their closings: an
    annual one per store and year with purchases, a monthly one per such month."""
    name = {"annual": F.format_string("relatorio_anual_%d", "year"),
            "monthly": F.format_string("relatorio_%d_%d", "year", "month")}
    parts = [df.select(*STORE, F.lit(report).alias("report"), "year", "month", name[report].alias("name"),
                       "purchases", "costs", "receipts", "balance")
             for report, df in (("annual", annual_closing(e).withColumn("month", F.lit(None).cast("int"))),
                                ("monthly", monthly_closing(e)))]
    return parts[0].unionByName(parts[1])
