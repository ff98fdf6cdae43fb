"""CSV and JSON readers and writers that round-trip values losslessly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, from_csv, lit, raise_error, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from ratewake.functions.columns import quoted
from ratewake.sources.folders import child_path
from ratewake.sources.tables import save_table
from ratewake.sources.text_files import file_order_columns

# Spark's default formats drop the microseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Empty fields are always read as null. A custom nullValue preserves a quoted "" as an empty string.
_NULL_SENTINEL = "\x00null\x00"


# Patterns for detecting a line that ends inside a quoted field.
_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)

# Make the CSV reader return unparsed lines while still validating and skipping each file's header.
_RAW_LINE_OPTIONS = {"sep": "\x00\x01", "quote": "\x02", "escape": "\x02"}


class MissingColumnsError(ValueError):
    """Raised when a CSV input is missing a required column."""


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
    optional: Sequence[str] = (),
    position: str | None = None,
) -> DataFrame:
    """Read CSV files with a header, splitting large files across tasks.

    With a ``schema``, columns are matched by name and extra columns are ignored. Missing
    ``optional`` columns are filled with nulls. Any other missing column, a mismatched header or a
    malformed value fails the job. Without a schema, types are inferred in an extra pass.

    A line break inside quotes also fails the job unless ``multi_line`` is set, in which case each
    file is read by a single task. ``position`` names an additional sort key column that orders
    rows by file name and then by position within the file.
    """

    def build_reader(**options) -> DataFrameReader:
        return spark.read.options(**_CSV_DIALECT, nullValue=_NULL_SENTINEL).options(
            **options
        )

    source_schema = (
        build_reader(multiLine=multi_line).csv(path, inferSchema=schema is None).schema
    )
    target_schema = (
        StructType.fromDDL(schema)
        if isinstance(schema, str)
        else schema or source_schema
    )
    missing = [
        name
        for name in target_schema.names
        if name not in (*source_schema.names, *optional)
    ]
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    read_schema = StructType(
        [
            target_schema[f.name] if f.name in target_schema.names else f
            for f in source_schema
        ]
    )
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    if multi_line:
        raw_df = build_reader(multiLine=True, **strict_options).csv(
            path, schema=read_schema
        )
        record = struct(*map(quoted, read_schema.names))
    else:
        lines = spark.read.text(path)
        header = lines.filter("trim(value) != ''").first().value
        partition_fields = [read_schema[name] for name in lines.columns[1:]]
        raw_line_schema = StructType(
            [StructField(header, StringType()), *partition_fields]
        )
        raw_df = build_reader(**_RAW_LINE_OPTIONS, **strict_options).csv(
            path, schema=raw_line_schema
        )
        data_schema = StructType(
            [field for field in read_schema if field not in partition_fields]
        )
        record = _parse_line(col(quoted(header)), data_schema)
        for name in map(quoted, lines.columns[1:]):
            record = record.withField(name, col(name))
    position_columns = (
        [struct(*file_order_columns()).alias(position)] if position else []
    )
    values = [
        (
            col("record")[f.name]
            if f.name in read_schema.names
            else lit(None).cast(f.dataType)
        )
        for f in target_schema
    ]
    return raw_df.select(record.alias("record"), *position_columns).select(
        *(value.alias(name) for value, name in zip(values, target_schema.names)),
        *([position] if position else []),
    )


def _parse_line(line: Column, schema: StructType) -> Column:
    error_prefix = lit(
        "a quoted field goes on after this line; read the file with multi_line: "
    )
    has_unclosed_quote = line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    validated_line = when(
        has_unclosed_quote, raise_error(concat(error_prefix, line))
    ).otherwise(line)
    options = {"escape": '"', "nullValue": _NULL_SENTINEL, "mode": "FAILFAST"}
    return from_csv(validated_line, schema.toDDL(), options)


def import_csv(
    spark: SparkSession,
    path: str,
    library: str,
    name: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load CSV files into a library table, overwriting any existing table, and return it."""
    return save_table(read_csv(spark, path, schema, multi_line), library, name)


def export_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<folder>/<name>`` with ``df`` as CSV and read it back.

    Each task writes one file with a header. Nulls are written as empty fields and doubles keep
    full precision.
    """
    path = child_path(folder, name)
    df.write.options(**_CSV_DIALECT, **_TIMESTAMP_OPTIONS).csv(
        path, mode="overwrite", lineSep="\n"
    )
    reader = df.sparkSession.read.options(
        **_CSV_DIALECT, multiLine=True, nullValue=_NULL_SENTINEL
    )
    return reader.csv(path, schema=df.schema, lineSep="\n", mode="FAILFAST")


def export_json(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<folder>/<name>`` with ``df`` as JSON Lines and read it back.

    Null fields are included so that a front end sees the same fields in every object.
    """
    path = child_path(folder, name)
    df.write.options(**_TIMESTAMP_OPTIONS).json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return df.sparkSession.read.json(path, schema=df.schema, mode="FAILFAST")
