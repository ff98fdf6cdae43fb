"""Strict parsing of CSV lines stored in a string column.

Spark's CSV reader tolerates errors that an audit must report: it pads short rows and accepts
values such as ``1e3`` or ``2020-1-5``. These expressions accept exactly one format per type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from ratewake.functions.columns import ColumnLike, as_column, matches
from ratewake.functions.dates import ISO_DATE_PATTERN, parse_date

# Accepted format for each type. The digit limits prevent overflow.
TYPE_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,18}",
    "double": r"-?[0-9]+(?:\.[0-9]+)?",
    "date": ISO_DATE_PATTERN,
}

# Matches a comma and captures the following field, up to the next unquoted comma.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"(.*)"\z'
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def clean_line(text: ColumnLike) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return."""
    text = as_column(text)
    needs_cleaning = text.startswith(_BYTE_ORDER_MARK) | text.endswith("\r")
    stripped = regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}|\r\z", "")
    return when(needs_cleaning, stripped).otherwise(text)


def split_fields(line: ColumnLike) -> Column:
    """Split on unquoted commas and strip enclosing double quotes. Whitespace is preserved."""
    line = as_column(line)
    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    unquoted = transform(
        fields, lambda field: regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1")
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def matches_type(field: ColumnLike, type_name: str) -> Column:
    """Check whether a field is valid for ``type_name``: ``string`` or a ``TYPE_PATTERNS`` key."""
    if type_name == "string":
        return lit(True)
    if type_name == "date":
        return parse_date(field).isNotNull()
    return matches(field, TYPE_PATTERNS[type_name])
