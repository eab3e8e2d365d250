"""Money arithmetic shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"
QUANTITY_SUM = "decimal(28,3)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_money() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def total(c: Column | str) -> Column:
    """Sum that skips nulls and is 0.00 for an empty group (DECIMAL(28,2))."""
    return F.coalesce(F.sum(_col(c)).cast(MONEY_SUM), zero_money())


def total_quantity(c: Column | str) -> Column:
    return F.coalesce(F.sum(_col(c)).cast(QUANTITY_SUM), F.lit(0).cast(QUANTITY_SUM))


def total_where(cond: Column, c: Column | str = "amount") -> Column:
    """Conditional sum: the total of ``c`` over the rows where ``cond`` holds."""
    return total(F.when(cond, _col(c)))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def pct(part: Column | str, whole: Column | str) -> Column:
    """part / whole * 100 as DOUBLE; null when whole is zero or null."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY_SUM)


def net_amount(inflow: Column | str, *outflows: Column | str) -> Column:
    """Inflow minus the outflows (balance: receipts - purchases - costs;
    profit: sales - purchases - costs), as DECIMAL(28,2)."""
    out = _col(inflow)
    for o in outflows:
        out = out - _col(o)
    return out.cast(MONEY_SUM)
