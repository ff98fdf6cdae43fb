"""Helpers for referencing and matching columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def matches(text: ColumnLike, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def quoted(name: str) -> str:
    """Quote a column name so that spaces, dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"
