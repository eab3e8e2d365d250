"""Months in sequence: sales forecasts, lasting changes of balance, deficit streaks."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.functions.numeric import MONEY_SUM, total
from cafebooks.operators.closings import monthly_balance, monthly_figures


def month_number(year: Column | str = "year", month: Column | str = "month") -> Column:
    """Months counted without gaps; the year is this divided by 12."""
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return (year * 12 + month - 1).cast("int")


def smoothed(values: Column, weight: float) -> Column:
    """The level that an ordered array of numbers has reached: each value moves it by
    ``weight`` of its distance from it."""
    start = values[0]
    return F.aggregate(values, start, lambda level, x: level + (x - level) * F.lit(weight))


def monthly_sales_forecast(e: DataFrame, stores: DataFrame, start: str = "2026-01-01", months: int = 3,
                           since: str = "2022-01-01", weight: float = 0.25) -> DataFrame:
    """Each open store's sales for the ``months`` from ``start`` on, and for as many
    before it, with the known sales beside the latter.

    A forecast is the store's smoothed level of all known months since ``since``. Those
    for the months before ``start`` use only what was sold before them, so that they show
    how good the method is. Stores without sales that early are left out.
    """
    first = F.lit(start).cast("date")
    tested = F.add_months(first, -months)
    ts = F.col("ts")
    sold = e.where((F.col("kind") == "sale") & (ts >= F.lit(since).cast("timestamp_ntz")) & (ts < F.lit(start).cast("timestamp_ntz")))
    known = (sold.groupBy("store_id", F.trunc(ts.cast("date"), "month").alias("first_day")).agg(total("amount").alias("sales"))
             .groupBy("store_id").agg(F.array_sort(F.collect_list(F.struct("first_day", "sales"))).alias("known")))

    def level(months_used: Column) -> Column:
        return smoothed(F.transform(months_used, lambda m: m["sales"].cast("double")), weight)

    before = F.filter("known", lambda m: m["first_day"] < tested)
    open_stores = stores.where(F.col("closed_on").isNull() | (F.col("closed_on") >= first)).select("store_id").distinct()
    levels = (known.join(open_stores, "store_id", "left_semi").where(F.size(before) > 0)
              .select("store_id", "known", level(before).alias("_before"), level(F.col("known")).alias("_now"),
                      F.explode(F.sequence(tested, F.add_months(first, months - 1), F.expr("interval 1 month"))).alias("day")))
    sales = F.filter("known", lambda m: m["first_day"] == F.col("day"))
    return levels.select(
        "store_id", F.year("day").alias("year"), F.month("day").alias("month"),
        F.get(sales, F.lit(0)).getField("sales").alias("sales"),
        F.when(F.col("day") < first, F.col("_before")).otherwise(F.col("_now")).cast(MONEY_SUM).alias("forecast"))


def level_runs(values: list[int], shortest: int, strength: float) -> list[int]:
    """Where to cut ``values`` into runs of nearly constant level, as starts of runs.

    The cost of a division is the squared distance of the values from their run's mean,
    and for each cut ``strength`` * ln(n) * the noise, half the mean squared step from
    value to value. The cheapest division is found run by run; of equal ones the one with
    the fewest runs counts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    sums, squares = [0], [0]
    for v in values:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (n - 1) / 2
    penalty = strength * math.log(n) * noise
    best: list[tuple[float, int, int] | None] = [(0.0, 0, 0)] + [None] * n  # cost, runs and last start, by length
    for end in range(shortest, n + 1):
        options = [(best[a][0] + ((end - a) * (squares[end] - squares[a]) - (sums[end] - sums[a]) ** 2) / (end - a)
                    + (penalty if a else 0), best[a][1] + 1, a) for a in range(end - shortest + 1) if best[a]]
        best[end] = min(options)
    starts, end = [], n
    while end:
        end = best[end][2]
        starts.append(end)
    return starts[::-1]


def balance_change_points(e: DataFrame, start: str = "2022-01-01", end: str = "2026-01-01", shortest: int = 3,
                          strength: float = 3.0) -> DataFrame:
    """Per store, the months from ``start`` up to ``end`` in which the monthly balance
    moves to a new level, with the mean balance before and after.

    A level lasts ``shortest`` months at least; months without entries are skipped. A
    higher ``strength`` asks for clearer changes. A store's months travel as one array.
    """
    ts = F.col("ts")
    e = e.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
    cents = ((F.col("receipts") - F.col("purchases") - F.col("costs")) * 100).cast("long")
    months = (monthly_figures(e).select("store_id", F.struct(month_number().alias("month"), cents.alias("cents")).alias("m"))
              .groupBy("store_id").agg(F.array_sort(F.collect_list("m")).alias("months")))

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for store, own in zip(batch.column("store_id").to_pylist(), batch.column("months").to_pylist()):
                values = [m["cents"] for m in own]
                starts = level_runs(values, shortest, strength)
                means = [sum(values[a:b]) / (b - a) / 100 for a, b in zip(starts, [*starts[1:], len(values)])]
                found += [(store, *divmod(own[a]["month"], 12), x, y) for a, x, y in zip(starts[1:], means, means[1:])]
            yield pa.RecordBatch.from_pylist(
                [{"store_id": s, "year": y, "month": m + 1, "level_before": a, "level_after": b} for s, y, m, a, b in found],
                pa.schema([("store_id", pa.int64()), ("year", pa.int32()), ("month", pa.int32()),
                           ("level_before", pa.float64()), ("level_after", pa.float64())]))

    return months.mapInArrow(changes, "store_id bigint, year int, month int, level_before double, level_after double")


def deficit_streaks(e: DataFrame) -> DataFrame:
    """Per store, the unbroken runs of months with a negative balance: first and last
    month, length and total loss. A month that the monthly balance lacks ends a run."""
    number = month_number()
    months = monthly_balance(e).where("balance < 0").withColumn("_month", F.make_date("year", "month", F.lit(1)))
    # Within a run, months and their position among the store's loss months rise together.
    run = number - F.row_number().over(Window.partitionBy("store_id").orderBy("year", "month"))
    return (months.withColumn("_run", run).groupBy("store_id", "_run")
            .agg(F.min("_month").alias("first_month"), F.max("_month").alias("last_month"),
                 F.count(F.lit(1)).cast("int").alias("months"), F.sum("balance").cast(MONEY_SUM).alias("deficit"))
            .drop("_run"))
