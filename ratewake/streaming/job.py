"""Shared streaming components: sources, the micro-batch loop and date pruning."""

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, last_day, trunc
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ratewake.functions.columns import quoted
from ratewake.sources.folders import child_path
from ratewake.sources.inputs import SCHEMAS
from ratewake.sources.keyed_table import KeyedTable
from ratewake.sources.text_files import read_unnumbered_lines

# Maximum number of date ranges in a pushed-down filter.
_MAX_DATE_RANGES = 32


def stream_input(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files from ``folder`` using its declared schema."""
    return (
        _build_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(folder)
    )


def stream_text_files(
    spark: SparkSession,
    folder: str,
    partition_column: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream downloaded files from the partition folders under ``folder``, one row per line."""
    return read_unnumbered_lines(
        _build_stream_reader(spark, files_per_batch), folder, partition_column
    )


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def build_date_range_filter(
    changes: DataFrame, column: str, whole_months: bool = False
) -> Column:
    """Build a range filter covering every date in ``changes``, for Parquet predicate pushdown.

    Only distinct dates are collected to the driver, so the collected data stays small.
    """
    bounds = (
        (trunc(column, "month"), last_day(column)) if whole_months else (column, column)
    )
    intervals = sorted(map(tuple, changes.select(*bounds).distinct().collect()))
    indices_by_gap = sorted(
        range(1, len(intervals)), key=lambda i: intervals[i - 1][1] - intervals[i][0]
    )
    split_indices = [
        i
        for i in indices_by_gap[: _MAX_DATE_RANGES - 1]
        if (intervals[i][0] - intervals[i - 1][1]).days > 1
    ]
    predicates = [
        f"{quoted(column)} BETWEEN DATE '{intervals[start][0]}' AND DATE '{intervals[end - 1][1]}'"
        for start, end in pairwise(sorted({0, *split_indices, len(intervals)}))
    ]
    return expr(" OR ".join(predicates) or "false")


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into the tables in a library folder.

    ``absorb`` is idempotent. On restart, Spark replays the unfinished batch from the checkpoint
    in the same folder, giving exactly-once semantics.
    """

    name: str

    def __init__(self, spark: SparkSession, library: str):
        self.spark = spark
        self.folder = child_path(library, self.name)

    @abstractmethod
    def absorb(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's output table."""

    def compact(self) -> list[str]:
        """Compact each of the job's tables into one segment and return the unused segment paths.

        The job must not be running. Deleting the returned paths is left to the folder's owner.
        """
        tables = [
            table for table in vars(self).values() if isinstance(table, KeyedTable)
        ]
        for table in tables:
            table.compact()
        return [path for table in tables for path in table.unused_paths()]

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query with a ``trigger_interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(lambda batch, _: self.absorb(batch))
            .option("checkpointLocation", child_path(self.folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
