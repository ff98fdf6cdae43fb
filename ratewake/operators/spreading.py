"""Repartitioning by key, with the partition count scaled to the input size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ratewake.operators.ranking import get_shuffle_partitions

TASK_BYTES_SETTING = "spark.ratewake.inputBytesPerTask"

# Rows take several times their on-disk size during a sort, and a task with chained windows holds
# one sort buffer per window. This default corresponds to fewer than a million bars in Parquet.
DEFAULT_TASK_BYTES = 16 * 2**20

# Aggregation-only tasks hold each row once, so they can handle this multiple of the input size.
_AGGREGATE_SIZE_FACTOR = 8

# Sentinel that Spark reports when the size of a source is unknown.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, based on Spark's file listing.

    Non-file sources count as 0. The size estimate for ``df`` itself is unsuitable because Spark
    multiplies sizes at every join.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    relations = (source for source in sources if source.nodeName() == "LogicalRelation")
    sizes = (int(str(relation.stats().sizeInBytes())) for relation in relations)
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def repartition_by_input_size(
    df: DataFrame, keys: Sequence[str], copies: int = 1
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the input size.

    Uses at least one task per ``spark.ratewake.inputBytesPerTask`` bytes of input files, multiplied
    by ``copies``, the number of times the tasks will replicate each row. Spark's own partition
    count is based on compressed shuffle size and capped at the session's shuffle partitions, so it
    is used only when one task per core is enough.
    """
    num_tasks = _estimate_task_count(df, copies)
    shuffle_partitions = get_shuffle_partitions(df)
    if num_tasks <= min(
        shuffle_partitions, df.sparkSession.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, shuffle_partitions), *keys)


def needs_more_partitions(df: DataFrame) -> bool:
    """Return whether a high-cardinality aggregation of ``df`` needs more shuffle partitions."""
    return _estimate_task_count(df) > _AGGREGATE_SIZE_FACTOR * get_shuffle_partitions(
        df
    )


def _estimate_task_count(df: DataFrame, copies: int = 1) -> int:
    bytes_per_task = int(
        df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    if bytes_per_task <= 0:
        raise ValueError(f"{TASK_BYTES_SETTING} must be a positive number of bytes")
    return math.ceil(copies * estimate_input_bytes(df) / bytes_per_task)
