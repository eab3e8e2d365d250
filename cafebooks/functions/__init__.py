"""Column expressions: text cleaning, calendar keys, formatting and money sums."""

from cafebooks.functions.calendar import (MONTH_NAMES_PT, as_date, iso_week, iso_year,
                                          month_label, month_name_pt, month_start,
                                          monday_week, prior_sunday_week, sunday_week,
                                          week_start)
from cafebooks.functions.numeric import count_where, pct, total, total_quantity, total_where
from cafebooks.functions.text import (amount_state, parse_amount, parse_date_text,
                                      round_quantity, strip_ws)

__all__ = [
    "MONTH_NAMES_PT", "amount_state", "as_date",
    "count_where",
    "iso_week", "iso_year", "month_label", "month_name_pt", "month_start", "monday_week",
    "parse_amount", "parse_date_text", "pct", "prior_sunday_week", "round_quantity",
    "strip_ws", "sunday_week", "total", "total_quantity", "total_where", "week_start",
]
