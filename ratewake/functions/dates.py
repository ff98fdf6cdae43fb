"""Date arithmetic that is independent of the session time zone and locale."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    lit,
    lpad,
    make_date,
    months_between,
    substring,
    trunc,
    when,
)

from ratewake.functions.columns import ColumnLike, as_column, matches

Alignment = Literal["month_start", "same_day", "day_band"]

# Strict yyyy-MM-dd in ASCII digits. Year 0000 is not a valid calendar year.
ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Minimum and maximum days per month for horizons with day_band alignment.
BAND_DAYS_PER_MONTH = (28, 35)


def parse_date(text: ColumnLike) -> Column:
    """Parse a strict ``yyyy-MM-dd`` string, returning null for malformed or invalid dates."""
    return when(matches(text, ISO_DATE_PATTERN), as_column(text).try_cast("date"))


def year_month(day: ColumnLike) -> Column:
    """Format a date as a ``yyyyMM`` period key."""
    return lpad((F.year(day) * 100 + F.month(day)).cast("string"), 6, "0")


def parse_year_month(text: ColumnLike) -> Column:
    """Parse a ``year_month`` key into the first day of that month."""
    year = substring(text, 1, 4).cast("int")
    month = substring(text, 5, 2).cast("int")
    return make_date(year, month, lit(1))


def month_index(day: ColumnLike) -> Column:
    """Return a sequential month index in which consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day)


def month_diff(start: ColumnLike, end: ColumnLike, whole: bool = True) -> Column:
    """Count month boundaries from ``start`` to ``end``, or fractional months if not ``whole``."""
    if whole:
        return month_index(end) - month_index(start)
    return months_between(end, start, roundOff=False)


def shift_months(day: ColumnLike, months: ColumnLike | int, align: Alignment) -> Column:
    """Shift a date by a whole number of months.

    ``month_start`` returns the first day of the target month. ``same_day`` preserves the day of
    month, clamped to the last day of the target month.
    """
    if align == "month_start":
        return add_months(trunc(day, "month"), months)
    if align == "same_day":
        return add_months(day, months)
    raise ValueError(f"align must be 'month_start' or 'same_day', not {align!r}")


def horizon_band(
    day: ColumnLike, months: Column | int, align: Alignment
) -> tuple[Column, Column]:
    """Return the inclusive date bounds of the horizon ``months`` months after ``day``."""
    if align == "day_band":
        min_days, max_days = BAND_DAYS_PER_MONTH
        return date_add(day, months * min_days), date_add(day, months * max_days)
    target = shift_months(day, months, align)
    return target, target
