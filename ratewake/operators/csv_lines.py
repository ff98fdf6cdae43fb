"""Validation, audit and type inference of downloaded CSV files, stored as one row per line.

The input has ``file_name``, ``line_no``, ``line_text`` and an *owner* column identifying the
entity the file describes. Lines are validated without being grouped by file, so a single large
file does not become a bottleneck.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    every,
    expr,
    first,
    get,
    isnotnull,
    lit,
    min_by,
    nullif,
    posexplode_outer,
    size,
    substring,
    transform,
    when,
)

from ratewake.functions.fields import (
    TYPE_PATTERNS,
    clean_line,
    matches_type,
    split_fields,
)
from ratewake.operators.joins import join_lookup
from ratewake.operators.rows import (
    add_columns,
    add_columns_with_pushdown_barrier,
    get_latest_per_key,
    aggregate_by,
)

# In order of precedence: a line gets the first status that applies.
LINE_STATUSES = (
    "bad_header",
    "skipped",
    "bad_field_count",
    "bad_date",
    "bad_number",
    "accepted",
)

# Type inference picks the first type that matches every value in a column.
INFERRED_TYPES = ("bigint", "double", "date")


@dataclass(frozen=True)
class FileSchema:
    """The declared schema of a file type: each field's header name, column name and data type.

    The first field is the date, which together with ``owner`` forms the record key.
    """

    owner: str
    fields: tuple[tuple[str, str, str], ...]

    @property
    def header(self) -> str:
        """The expected header line."""
        return ",".join(header_name for header_name, _, _ in self.fields)

    @property
    def columns(self) -> list[str]:
        """The fields' column names."""
        return [column for _, column, _ in self.fields]

    @property
    def file_keys(self) -> list[str]:
        """The columns that identify a file."""
        return [self.owner, "file_name"]

    @property
    def plain_line(self) -> str:
        """A regex matching an unquoted line whose fields are all well formed."""
        patterns = [
            TYPE_PATTERNS.get(dtype, '[^,"]*') for _, _, dtype in self.fields[1:]
        ]
        return (
            rf"\A{TYPE_PATTERNS['date']}"
            + "".join(f",(?:{pattern})?" for pattern in patterns)
            + r"\z"
        )

    def judge_fields(self, fields: Column) -> Column:
        """Return the validation status of a data line, given its array of fields."""
        status = when(size(fields) != len(self.fields), "bad_field_count")
        status = status.when(~matches_type(fields[0], "date"), "bad_date")
        for i, (_, _, dtype) in enumerate(self.fields[1:], start=1):
            status = status.when(
                (fields[i] != "") & ~matches_type(fields[i], dtype), "bad_number"
            )
        return status.otherwise("accepted")


def find_bad_header_files(lines: DataFrame, schema: FileSchema) -> DataFrame:
    """Return the files whose first line does not match the expected header."""
    has_valid_header = min_by(clean_line("line_text") == schema.header, "line_no")
    files = aggregate_by(lines, schema.file_keys, starts_right=has_valid_header)
    return files.filter("NOT starts_right").select(*schema.file_keys)


def validate_lines(
    lines: DataFrame, schema: FileSchema, bad_header_files: DataFrame
) -> DataFrame:
    """Add each line's status as ``verdict`` and parse accepted lines; empty fields become null."""
    cleaned = lines.withColumn("_line", clean_line("line_text"))
    flagged = join_lookup(
        cleaned, add_columns(bad_header_files, _bad_file="true"), schema.file_keys
    )
    # Fast path: nearly every line is unquoted and valid, which a regex confirms without splitting.
    is_valid_unquoted = col("_line").rlike(schema.plain_line) & isnotnull(
        substring("_line", 1, 10).try_cast("date")
    )
    # For other lines, wrap the fields in a one-element array so the split is evaluated only once.
    status = (
        when(col("_bad_file"), "bad_header")
        .when(is_valid_unquoted, "accepted")
        .when(col("_line").isin("", schema.header), "skipped")
        .otherwise(transform(array(split_fields("_line")), schema.judge_fields)[0])
    )
    validated = add_columns_with_pushdown_barrier(flagged, verdict=status).withColumn(
        "_fields", when(_has_status("accepted"), split_fields("_line"))
    )
    typed_cols = [
        nullif(get("_fields", i), lit("")).try_cast(dtype).alias(column)
        for i, (_, column, dtype) in enumerate(schema.fields)
    ]
    return validated.select(
        *schema.file_keys, "line_no", "line_text", "verdict", *typed_cols
    )


def get_latest_records(validated: DataFrame, schema: FileSchema) -> DataFrame:
    """Deduplicate accepted lines per owner and date, keeping the last by file name, then line."""
    accepted = validated.filter(_has_status("accepted")).select(
        *schema.file_keys, "line_no", *schema.columns
    )
    latest = get_latest_per_key(
        accepted, [schema.owner, schema.columns[0]], ["file_name", "line_no"]
    )
    return latest.select(schema.owner, *schema.columns, "file_name", "line_no")


def get_rejected_lines(validated: DataFrame, schema: FileSchema) -> DataFrame:
    """Return the rejected lines with their raw text and rejection ``reason``."""
    return validated.filter(~_has_status("accepted") & ~_has_status("skipped")).select(
        *schema.file_keys, "line_no", "line_text", col("verdict").alias("reason")
    )


def audit_files(validated: DataFrame, schema: FileSchema) -> DataFrame:
    """Return each file's line counts by status and the date range of its accepted lines."""
    return aggregate_by(
        validated,
        schema.file_keys,
        line_count="count(*)",
        **{status: count_if(_has_status(status)) for status in LINE_STATUSES},
        first_date=F.min(schema.columns[0]),
        last_date=F.max(schema.columns[0]),
    )


def infer_schemas(lines: DataFrame, owner: str, piece_lines: int = 50_000) -> DataFrame:
    """Infer each file's column names from its header and column types from its data lines.

    Data lines are non-empty, differ from the header and have the same number of fields.
    The header is joined in chunks of ``piece_lines`` lines to spread a large file across tasks.
    """
    file_keys = [owner, "file_name"]
    cleaned = add_columns(
        lines, line=clean_line("line_text"), piece=f"line_no DIV {piece_lines}"
    )
    chunk_keys = [*file_keys, "piece"]
    chunks = aggregate_by(cleaned, chunk_keys, first_line=min_by("line", "line_no"))
    header = first("first_line").over(Window.partitionBy(*file_keys).orderBy("piece"))
    headers = chunks.withColumn("header", header).withColumn(
        "names", split_fields("header")
    )
    parsed = join_lookup(cleaned, headers, chunk_keys).withColumn(
        "fields", split_fields("line")
    )
    # Keep the header row so that a file with no data still reports its columns.
    cells = parsed.select(
        *file_keys,
        "fields",
        expr("size(fields) = size(names) AND line NOT IN ('', header) AS is_data"),
        posexplode_outer("names").alias("place", "column_name"),
    )
    has_value = expr("is_data AND field != ''")
    type_checks = {
        dtype: every(when(has_value, matches_type("field", dtype)))
        for dtype in INFERRED_TYPES
    }
    candidate_types = [
        when(all_match, dtype) for dtype, all_match in type_checks.items()
    ]
    return aggregate_by(
        add_columns(cells, field="get(fields, place)", column_no="place + 1"),
        [*file_keys, "column_no", "column_name"],
        inferred_type=coalesce(*candidate_types, lit("string")),
        value_count=count_if(has_value),
        empty_count="count_if(is_data AND field = '')",
    )


def _has_status(status: str) -> Column:
    return col("verdict") == status
