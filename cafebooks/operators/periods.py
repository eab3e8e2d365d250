"""Period keys on entries: calendar year and month, week keys, date ranges."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cafebooks.functions import calendar as cal

STORE = ("store_id",)


@dataclass(frozen=True)
class Span:
    """A stretch of time, from ``start`` up to ``end`` (ISO text); ``end`` itself
    belongs to it if ``closed``."""
    start: str
    end: str
    closed: bool = False

    def holds(self, ts: Column) -> Column:
        start, end = (F.lit(x).cast("timestamp_ntz") for x in (self.start, self.end))
        return (ts >= start) & (ts <= end if self.closed else ts < end)

    def may_hold(self, month: Column) -> Column:
        """Whether entries of a ``yyyy-MM`` month can lie in the span."""
        return month.between(self.start[:7], self.end[:7])


def calendar_span(year: int | None, month: int | None = None) -> Span | None:
    """The span of a year or of one of its months; None for all time."""
    if year is None:
        if month is not None:
            raise ValueError("a month needs its year")
        return None
    if month is None:
        return Span(f"{year:04d}-01-01", f"{year + 1:04d}-01-01")
    after = (year + 1, 1) if month == 12 else (year, month + 1)
    return Span(f"{year:04d}-{month:02d}-01", "%04d-%02d-01" % after)


def dated(e: DataFrame) -> DataFrame:
    """Entries that have a date, with calendar ``year`` and ``month``.

    Undated entries never form a period.
    """
    return (e.where(F.col("ts").isNotNull())
            .withColumn("year", F.year("ts"))
            .withColumn("month", F.month("ts")))


def with_iso_week(e: DataFrame) -> DataFrame:
    """Adds ``iso_week``; with ``year``/``month`` it splits weeks at month ends."""
    return e.withColumn("iso_week", cal.iso_week("ts"))


def with_week_start(e: DataFrame, scheme: str, name: str = "week_start") -> DataFrame:
    return e.withColumn(name, cal.week_start("ts", scheme))


def range_condition(start: str, end: str, ts: str = "ts") -> Column:
    """``start <= ts <= end`` with both bounds read as TIMESTAMP_NTZ.

    A bare end date means midnight, so later entries of the last day are out.
    """
    return F.col(ts).between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))


def filter_year(e: DataFrame, year: int) -> DataFrame:
    """One calendar year, as a half-open ``ts`` range that reaches the scan."""
    return e.where(calendar_span(year).holds(F.col("ts")))


def filter_month(e: DataFrame, year: int, month: int) -> DataFrame:
    return e.where(calendar_span(year, month).holds(F.col("ts")))


def filter_date_range(e: DataFrame, start: str, end: str,
                      whole_end_day: bool = False) -> DataFrame:
    """``start <= ts <= end``; a bare end date means midnight unless
    ``whole_end_day``, which keeps every entry of the last day."""
    if not whole_end_day:
        return e.where(range_condition(start, end))
    stop = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return e.where((F.col("ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ts") < stop))


def week_keys(e: DataFrame) -> DataFrame:
    """Calendar keys of every dated entry under the four week schemes."""
    return e.where(F.col("ts").isNotNull()).select(
        "source_file", "row_num", "store_id",
        F.year("ts").alias("year"), F.month("ts").alias("month"),
        cal.monday_week("ts").alias("monday_week"),
        cal.iso_year("ts").cast("int").alias("iso_year"),
        cal.iso_week("ts").alias("iso_week"),
        cal.sunday_week("ts").alias("sunday_week"),
        cal.prior_sunday_week("ts").alias("prior_sunday_week"),
    )


def active_periods(e: DataFrame, grain: str = "month", kind: str = "purchase",
                   by=STORE) -> DataFrame:
    """Distinct years, months or month-split ISO weeks in which ``kind`` has a dated row."""
    keys = {"year": ["year"], "month": ["year", "month"], "week": ["year", "month", "iso_week"]}[grain]
    return with_iso_week(dated(e.where(F.col("kind") == kind))).select(*by, *keys).distinct()


def purchase_years(e: DataFrame, by=STORE) -> DataFrame:
    """Years with a dated purchase; ``is_latest`` flags each store's last one."""
    return (dated(e.where(F.col("kind") == "purchase"))
            .groupBy(*by, "year").agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("is_latest", F.col("year") == F.max("year").over(
                Window.partitionBy(*by)))
            .select(*by, "year", "is_latest"))


def filter_week(e: DataFrame, day: str, scheme: str = "monday") -> DataFrame:
    """Entries of the week holding ``day`` under a date-keyed week scheme, as a
    7-day ``ts`` range so the filter reaches the scan."""
    from cafebooks.functions import calendar as cal
    d = F.lit(day).cast("date")
    start = cal.week_start(d, scheme)
    return e.where((F.col("ts") >= start.cast("timestamp_ntz"))
                   & (F.col("ts") < F.date_add(start, 7).cast("timestamp_ntz")))


def restrict_to_purchase_periods(df: DataFrame, e: DataFrame, grain: str = "month",
                                 by=STORE) -> DataFrame:
    """Keep rows of ``df`` (with ``year`` and, for months, ``month``) whose
    period has a dated purchase in ``e`` (a semi join on the period keys)."""
    keys = {"year": ["year"], "month": ["year", "month"]}[grain]
    return df.join(active_periods(e, grain, "purchase", by), [*by, *keys], "left_semi")


def period_union(e: DataFrame, kinds, grain: str = "month", by=STORE) -> DataFrame:
    """Distinct periods in which any of ``kinds`` has a dated row."""
    keys = {"year": ["year"], "month": ["year", "month"]}[grain]
    return dated(e.where(F.col("kind").isin(*kinds))).select(*by, *keys).distinct()


def order_by_key(df: DataFrame, keys, within=STORE, name: str = "position") -> DataFrame:
    """Number rows in ascending key order within groups. For groups of any size see
    :func:`cafebooks.operators.ranking.positions`."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*within).orderBy(*keys)))
