"""Locale-independent date and number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    dayofmonth,
    format_number,
    lit,
    lpad,
    month,
    replace,
    try_to_date,
    when,
    year,
)

from ratewake.functions.columns import ColumnLike, as_column, matches

MISSING = "N/A"
MONTH_NAMES = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()

# Checked in order: the first threshold strictly above the p-value determines its stars.
SIGNIFICANCE_LEVELS = ((0.001, "***"), (0.01, "**"), (0.05, "*"))


def display_date(day: ColumnLike) -> Column:
    """Format a date as uppercase ``ddMMMyyyy``, e.g. ``07APR2021``."""
    return concat(
        lpad(dayofmonth(day).cast("string"), 2, "0"),
        lit(MONTH_NAMES)[month(day) - 1],
        lpad(year(day).cast("string"), 4, "0"),
    )


def parse_display_date(text: ColumnLike) -> Column:
    """Parse a date in ``display_date`` format, returning null for any other input."""
    return when(
        matches(text, "[0-9]{2}[A-Z]{3}[0-9]{4}"), try_to_date(text, "ddMMMyyyy")
    )


def number_text(value: ColumnLike, decimals: int = 0) -> Column:
    """Format a number with thousands separators, e.g. ``1,234``, or ``N/A`` if null."""
    return coalesce(_format_fixed_point(value, decimals), lit(MISSING))


def percent_text(value: ColumnLike, decimals: int = 1) -> Column:
    """Format a signed percentage (``+3.0%``, ``-0.4%``), or ``N/A`` if null. Zero gets a ``+``."""
    digits = replace(_format_fixed_point(value, decimals), lit(","))
    sign = when(digits.startswith("-"), "").otherwise("+")
    return coalesce(concat(sign, digits, lit("%")), lit(MISSING))


def tone(text: ColumnLike) -> Column:
    """Label a ``percent_text`` value ``positive`` or ``negative`` by its sign; null for ``N/A``."""
    text = as_column(text)
    return when(text.startswith("-"), "negative").when(text.startswith("+"), "positive")


def significance_stars(p_value: ColumnLike) -> Column:
    """Map a p-value to ``SIGNIFICANCE_LEVELS`` stars; empty if not significant, null if null."""
    p_value = as_column(p_value)
    star_exprs = [when(p_value < level, stars) for level, stars in SIGNIFICANCE_LEVELS]
    return coalesce(*star_exprs, when(p_value.isNotNull(), ""))


def _format_fixed_point(value: ColumnLike, decimals: int) -> Column:
    # Round to 8 decimals first to absorb floating-point error, so 2.4999999999 is treated as 2.5.
    # Values that overflow the decimal type have no fractional part to round.
    rounded = F.round(as_column(value).try_cast("decimal(38, 8)"), decimals)
    return coalesce(format_number(rounded, decimals), format_number(value, decimals))
