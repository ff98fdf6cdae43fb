"""Shared helpers for the corpus operators: batch slicing, passthrough columns, scratch tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewake.functions.columns import quoted
from ratewake.llm.arrays import changes, lengths_to_offsets
from ratewake.sources.scratch import Store
from ratewake.sources.scratch import workspace as scratch_tables

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Bytes of text a task processes at a time. The kernels need tens of times this much memory.
SLICE_BYTES = 2 << 20

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return col(quoted(name))


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Alias columns by position to avoid collisions with operator results.

    Returns the renamed DataFrame and a mapping from original names to aliases.
    """
    aliases = {name: f"column_{index}" for index, name in enumerate(df.columns)}
    return df.toDF(*aliases.values()), aliases


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` holds at most ``max_bytes`` plus one value per slice.

    For list columns, each element counts as one byte.
    """
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // max_bytes))
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


class OutputSchema:
    """A task's output schema, in both Spark and Arrow form."""

    def __init__(self, columns: str | StructType):
        self.spark = (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        )
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        """Build a record batch from ``columns``, using this schema's column order and types."""
        return pa.RecordBatch.from_pydict(dict(columns), self.arrow)

    def table(self, columns: Columns) -> pa.Table:
        """Build an Arrow table from ``columns``, using this schema's column order and types."""
        return pa.Table.from_pydict(dict(columns), self.arrow)

    def rows(self, rows: Iterable[Mapping]) -> pa.RecordBatch:
        """Build a record batch from one mapping per row."""
        return pa.RecordBatch.from_pylist(list(rows), self.arrow)


class PassthroughColumns:
    """Input columns that pass through an operator alongside its results.

    They use positional aliases to avoid collisions with intermediate columns. If one has the same
    name as a result column, the result column replaces it.
    """

    def __init__(self, df: DataFrame, keep: Sequence[str], result_schema: str):
        result_fields = StructType.fromDDL(result_schema).fields
        result_names = {field.name.lower() for field in result_fields}
        names = [
            name for name in dict.fromkeys(keep) if name.lower() not in result_names
        ]
        self.aliases = [f"carried_{index}" for index in range(len(names))]
        self.columns = [
            quoted_col(name).alias(alias) for name, alias in zip(names, self.aliases)
        ]
        self.layout = OutputSchema(
            StructType(df.select(*self.columns).schema.fields + result_fields)
        )
        self._final_names = names + [field.name for field in result_fields]

    def restore(self, df: DataFrame) -> DataFrame:
        """Select the passthrough columns under their original names, followed by the results."""
        return df.select(*self.layout.spark.names).toDF(*self._final_names)


def map_texts(
    df: DataFrame,
    inputs: Mapping[str, Column],
    keep: Sequence[str],
    result_schema: str,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to slices of ``inputs`` without a shuffle.

    Returns the ``keep`` columns followed by the ``result_schema`` columns. Slices are sized by the
    first input. ``batch_fn`` must either return one row per input row, or include an extra ``row``
    column with the input row index of each result.
    """
    passthrough = PassthroughColumns(df, keep, result_schema)
    schema = passthrough.layout
    aliases = passthrough.aliases
    sizing_col = next(iter(inputs))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, sizing_col, slice_bytes):
            results = batch_fn(batch)
            passthrough_cols = {alias: batch[alias] for alias in aliases}
            if "row" in results:
                passthrough_cols = {
                    alias: values.take(results["row"])
                    for alias, values in passthrough_cols.items()
                }
            yield schema.batch({**passthrough_cols, **results})

    input_df = df.select(
        *passthrough.columns, *(column.alias(name) for name, column in inputs.items())
    )
    return passthrough.restore(input_df.mapInArrow(process_partition, schema.spark))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a scratch table writer for multi-step jobs that deletes shuffle files after each write.

    By default, Spark keeps shuffle files until garbage collection happens to run.
    """
    with scratch_tables(spark) as write:

        def store(df: DataFrame) -> DataFrame:
            previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            try:
                return write(df)
            finally:
                spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)

        yield store


class _CloudpickleWrapper:
    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a bounded-size model once per worker. Workers do not need this package installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def broadcast_if_small(
    materialized_df: DataFrame, max_rows: int = 1_000_000
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it has at most ``max_rows`` rows.

    Assumes narrow rows of a few numeric columns. Larger DataFrames use a shuffle join, where
    adaptive query execution splits skewed partitions.
    """
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def anti_join_ids(df: DataFrame, id_col: str, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` against a materialized single-column id table, using null-safe equality."""
    ids = broadcast_if_small(excluded_ids.toDF("unwanted"))
    return df.join(ids, df[quoted(id_col)].eqNullSafe(ids["unwanted"]), "left_anti")
