"""Cleaning of raw sheet text: white space, amounts, quantities and date text.

Every function returns a Column expression that Spark evaluates inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space, the
# U+2000..U+200A spaces, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space). Written as an
# explicit class so the same pattern means the same thing in Java and RE2.
WHITE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The same characters as a plain set, for btrim (a character scan, no regex).
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")

# A plain decimal number as typed in a sheet: optional minus, digits, and an
# optional dot followed by digits. Anything else ('R$ 12,50', '1.234,56',
# '10,00', '-', '#VALUE!', 'junk') is not an amount.
AMOUNT_PATTERN = r"^-?[0-9]+([.][0-9]+)?$"

# Date text of the cash books: ISO date, optionally with a time of day.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

MONEY = "decimal(18,2)"
QUANTITY = "decimal(18,3)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and no-break spaces too)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE_CHARS))


def parse_stripped_amount(s: Column | str) -> Column:
    """Already-trimmed amount text to DECIMAL(18,2), rounded half up to cents;
    null unless it is a plain number. Rounding is decimal (12.345 -> 12.35)."""
    s = _col(s)
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast(MONEY))


def parse_amount(c: Column | str) -> Column:
    """Amount text to DECIMAL(18,2), rounded half up to cents; null when not a plain number.

    In wide projections prefer trimming in one ``select`` and calling
    :func:`parse_stripped_amount` in the next, so the trim runs once per row.
    """
    return parse_stripped_amount(strip_ws(c))


def amount_state(c: Column | str) -> Column:
    """'blank' (null or empty after trimming), 'ok' (a plain number) or 'bad' (anything else)."""
    s = strip_ws(c)
    return (F.when(s.isNull() | (s == ""), F.lit("blank"))
            .when(s.rlike(AMOUNT_PATTERN), F.lit("ok"))
            .otherwise(F.lit("bad")))


def round_quantity(c: Column | str) -> Column:
    """Quantity to DECIMAL(18,3), rounded half up; NaN and infinities become null."""
    return _col(c).try_cast(QUANTITY)


def parse_stripped_date(s: Column | str, fmt: str | None = None) -> Column:
    """Already-trimmed cash-book date text to TIMESTAMP_NTZ, or null.

    The text must be ``yyyy-MM-dd`` (midnight) or ``yyyy-MM-dd HH:mm:ss`` and
    name a real calendar day and time (``2025-02-30`` is not a date). ``fmt``
    names another date format of digits, such as ``dd/MM/yyyy``, with none left out. The session's time zone
    has no effect.
    """
    s = _col(s)
    if fmt:
        return F.when(F.char_length(s) == len(fmt), F.try_to_date(s, fmt)).cast("timestamp_ntz")
    return F.when(s.rlike(DATE_TEXT_PATTERN), s.try_cast("timestamp_ntz"))


def parse_date_text(c: Column | str, fmt: str | None = None) -> Column:
    """Cash-book date text (surrounding white space allowed) to TIMESTAMP_NTZ."""
    return parse_stripped_date(strip_ws(c), fmt)


def stripped_date_state(s: Column | str) -> Column:
    """'blank' (null or empty), 'ok' (parses) or 'bad' (text that is not a date)."""
    s = _col(s)
    return (F.when(s.isNull() | (s == ""), F.lit("blank"))
            .when(parse_stripped_date(s).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("bad")))


def date_text_state(c: Column | str) -> Column:
    return stripped_date_state(strip_ws(c))
