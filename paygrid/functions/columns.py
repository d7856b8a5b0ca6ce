"""Column expressions used across the jobs.

Text follows the payroll schema's rules: empty text counts as missing and
lengths are measured in UTF-8 bytes. Money is decimal and rounded once, half
away from zero, when it is stored.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_as_null(col: Column | str) -> Column:
    """Empty text becomes NULL; any other text is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def is_blank(col: Column | str) -> Column:
    """True when text is NULL or empty."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name; a missing part is written as empty text."""
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return F.concat(F.coalesce(f, F.lit("")), F.lit(" "), F.coalesce(l_, F.lit("")))


def cents(col: Column) -> Column:
    """Round to money, half away from zero."""
    return col.cast("decimal(15,2)")


def money_lit(value: str | Decimal, precision: int = 15, scale: int = 2) -> Column:
    return F.lit(Decimal(str(value))).cast(f"decimal({precision},{scale})")


def ts_lit(value: str | dt.datetime | Column) -> Column:
    """A timestamp_ntz literal, standing in for the clock; the same in every time zone. A Column is passed on."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_second(col: Column | str) -> Column:
    """A timestamp_ntz as text, fractions of a second dropped; the same in every time zone."""
    return F.substring((F.col(col) if isinstance(col, str) else col).cast("string"), 1, 19)


def month_window(month: int, year: int) -> tuple[dt.datetime, dt.datetime]:
    """Half-open time range [first instant of the month, first instant of the next)."""
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1..12, got {month}")
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def period_month_end(month: int, year: int) -> dt.datetime:
    """Midnight at the start of the month's last day."""
    _, end = month_window(month, year)
    return end - dt.timedelta(days=1)
