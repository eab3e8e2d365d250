"""Calendar keys: months, the four week schemes the reports use, month names.

Weeks are computed on DATE values, never with ``date_trunc`` (which turns a
TIMESTAMP_NTZ into a zoned TIMESTAMP).

Week schemes, for Sunday 2025-04-27:

- ``monday``: Monday-to-Sunday week starting on the Monday on or before the
  day (2025-04-21).
- ``iso``: ISO-8601 week number (17) and ISO week-year.
- ``sunday``: the Sunday on or before the day (2025-04-27).
- ``prior_sunday``: the Sunday strictly before the day (2025-04-20), the
  scheme of the oldest weekly reports.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month names, January to December, as printed in the reports.
MONTH_NAMES_PT = [
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
]

WEEK_SCHEMES = ("monday", "iso", "sunday", "prior_sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(ts: Column | str) -> Column:
    return _col(ts).cast("date")


def monday_week(ts: Column | str) -> Column:
    d = as_date(ts)
    return F.date_sub(d, F.weekday(d))


def sunday_week(ts: Column | str) -> Column:
    d = as_date(ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def prior_sunday_week(ts: Column | str) -> Column:
    d = as_date(ts)
    return F.date_sub(d, F.weekday(d) + 1)


def iso_week(ts: Column | str) -> Column:
    return F.weekofyear(as_date(ts))


def iso_year(ts: Column | str) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), as_date(ts))


def week_start(ts: Column | str, scheme: str) -> Column:
    """First day of the week holding ``ts`` under a date-keyed scheme."""
    if scheme == "monday":
        return monday_week(ts)
    if scheme == "sunday":
        return sunday_week(ts)
    if scheme == "prior_sunday":
        return prior_sunday_week(ts)
    raise ValueError(f"unknown week scheme {scheme!r}; use one of {WEEK_SCHEMES}")


def month_start(ts: Column | str) -> Column:
    return F.trunc(as_date(ts), "month")


def month_label(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def date_label(d: Column | str) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def month_name_pt(month: Column | str) -> Column:
    """Portuguese month name, or 'Mês N' outside 1..12."""
    m = _col(month)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    return (F.when(m.between(1, 12), F.element_at(names, m.cast("int")))
            .otherwise(F.concat(F.lit("Mês "), m.cast("string"))))


def week_bounds(ts: Column | str) -> tuple[Column, Column]:
    """First (Monday) and last (Sunday) day of the Monday-to-Sunday week."""
    start = monday_week(ts)
    return start, F.date_add(start, 6)


# Label styles of the printed reports: day, day range, compact day-month,
# month with and without a leading zero, ISO day and ISO month.
LABEL_STYLES = {"day": "dd/MM/yyyy", "compact": "ddMM", "month": "MM/yyyy",
                "short_month": "M/yyyy", "iso": "yyyy-MM-dd", "iso_month": "yyyy-MM"}


def period_label(d: Column | str, style: str = "day", end: Column | str | None = None) -> Column:
    """A date (or, with ``end``, a range joined by ' a ') in one report style."""
    fmt = LABEL_STYLES[style]
    text = F.date_format(_col(d), fmt)
    if end is None:
        return text
    return F.concat_ws(" a ", text, F.date_format(_col(end), fmt))
