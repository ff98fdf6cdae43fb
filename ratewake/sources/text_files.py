"""Read downloaded text files as one numbered row per line. Large files may be split across tasks.

Each file's parent folder supplies the value of its partition column. The folder is named either
``<value>`` or ``<partition_column>=<value>``, the latter percent-encoded like a Spark partition.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from ratewake.sources.scratch import Store, materialize


def _percent_decode(text: Column | str) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def file_name() -> Column:
    """Return the decoded name of a row's source file, which Spark reports percent-encoded."""
    return _percent_decode("_metadata.file_name")


def file_order_columns() -> list[Column]:
    """Return sort keys that order a file scan by file name, then by position within the file."""
    return [
        file_name().alias("file_name"),
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("row"),
    ]


def read_unnumbered_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, partition_column: str
) -> DataFrame:
    """Read each line with its partition value, file name and the byte offset of its file split."""
    parent_name = _percent_decode(
        substring_index(substring_index("_metadata.file_path", "/", -2), "/", 1)
    )
    escaped_value = substr(parent_name, lit(len(partition_column) + 2))
    partition_value = when(
        parent_name.startswith(f"{partition_column}="), _percent_decode(escaped_value)
    ).otherwise(parent_name)
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        partition_value.alias(partition_column),
        file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("part_start"),
        col("value").alias("line_text"),
    )


def add_line_numbers(
    lines: DataFrame, partition_column: str, store: Store = materialize
) -> DataFrame:
    """Add a 1-based ``line_no`` to ``read_unnumbered_lines`` output using per-split line counts."""
    lines = store(lines.withColumn("row", monotonically_increasing_id()))
    split_keys = [partition_column, "file_name", "part_start"]
    split_sizes = lines.groupBy(*split_keys).agg(
        count("*").alias("size"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy(partition_column, "file_name").orderBy("part_start")
    )
    offsets = store(
        split_sizes.select(*split_keys, (last_line_no - col("last_row")).alias("shift"))
    )
    return lines.join(offsets, split_keys, "left").selectExpr(
        partition_column, "file_name", "row + shift AS line_no", "line_text"
    )


def read_lines(spark: SparkSession, folder: str, partition_column: str) -> DataFrame:
    """Read a folder's files as partition value, ``file_name``, ``line_no`` and ``line_text``."""
    return add_line_numbers(
        read_unnumbered_lines(spark.read, str(folder), partition_column),
        partition_column,
    )
