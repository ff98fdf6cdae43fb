"""Global ranks and row numbers without a single-partition sort."""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    rand,
    rank,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ratewake.functions.columns import quoted
from ratewake.operators.rows import aggregate_by
from ratewake.sources.scratch import checkpoint, materialize

# Maximum number of quantile cut points per column, which bounds the list sent to every task, and
# the number of values sampled per cut point.
MAX_CUT_POINTS = 50_000
_VALUES_PER_CUT_POINT = 100


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def window_rank(value_col: str, keys: Sequence[str]) -> Column:
    """Return the ascending rank within each group, averaging ties and leaving nulls unranked.

    Each group must fit in a single task.
    """
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last(value_col))
    min_rank = rank().over(window)
    max_rank = F.count(value_col).over(window)
    return when(isnotnull(value_col), (min_rank + max_rank) / 2)


def compute_quantile_cut_points(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> list[list[float]]:
    """Return sorted values that split each column into about ``num_buckets`` quantile buckets.

    A value frequent enough to span several buckets becomes a cut point. Like Spark's range
    partition bounds, cut points are estimated from a sample, so their cost does not grow with the
    table. Sampling affects only the cut points and does not drop rows from any result.
    """
    num_buckets = min(num_buckets, MAX_CUT_POINTS)
    non_null_counts = df.agg(*map(F.count, columns)).first()
    sample_fractions = [
        num_buckets * _VALUES_PER_CUT_POINT / max(count, 1) for count in non_null_counts
    ]
    sample_df = df.withColumn("_draw", rand(seed=0)).filter(
        col("_draw") < max(sample_fractions)
    )
    probabilities = expr(
        f"array({', '.join(f'{i / num_buckets!r}D' for i in range(num_buckets + 1))})"
    )
    quantiles = [
        percentile_approx(
            when(col("_draw") < fraction, col(name)), probabilities, 4 * num_buckets
        )
        for name, fraction in zip(columns, sample_fractions)
    ]
    return [
        sorted({cut + 0.0 for cut in cut_points or [0.0]})
        for cut_points in sample_df.agg(*quantiles).first()
    ]


def with_range_bucket(
    df: DataFrame, value_col: str, cut_points: Sequence[float], output_col: str
) -> DataFrame:
    """Add the ascending bucket index of ``value_col``. Each cut point gets its own bucket."""
    edges = {
        -math.inf,
        math.inf,
        *cut_points,
        *(math.nextafter(cut, math.inf) + 0.0 for cut in cut_points),
    }
    bucketizer = Bucketizer(inputCol="_unsigned_zero", outputCol=output_col)
    # Send the edges to the JVM as one JSON string; a Python list costs one Py4J call per element.
    splits_json = json.dumps(
        [json.dumps(e) if math.isinf(e) else e for e in sorted(edges | {0.0})]
    )
    splits_param = bucketizer._java_obj.splits()
    bucketizer._java_obj.setSplits(
        splits_param.jsonDecode(splits_json.replace("Infinity", "Inf"))
    )
    bucketed_df = bucketizer.transform(
        df.withColumn("_unsigned_zero", col(value_col).cast("double") + 0.0)
    )
    return bucketed_df.withColumn(output_col, col(output_col).cast("int")).drop(
        "_unsigned_zero"
    )


def add_average_ranks(
    df: DataFrame,
    value_col: str,
    scopes: Mapping[str, Sequence[str]],
    num_buckets: int | None = None,
) -> DataFrame:
    """Add an exact average rank of ``value_col`` for each scope, for groups of any size.

    ``scopes`` maps each output column to its partition keys; empty keys give a global rank.
    ``value_col`` must not contain null or NaN.

    Values are split into about ``num_buckets`` quantile buckets. A row's rank is the row count of
    all lower buckets plus its rank within its own bucket. A very frequent value gets its own
    bucket and needs no sorting, so its rows are salted across all partitions to avoid skew.
    """
    input_df = materialize(df)
    num_partitions = get_shuffle_partitions(df)
    [cut_points] = compute_quantile_cut_points(
        input_df, [value_col], num_buckets or 4 * num_partitions
    )
    bucketed_df = with_range_bucket(input_df, value_col, cut_points, "_range")
    is_cut_point = expr(
        f"{quoted(value_col)} IN ({', '.join(f'double({str(cut)!r})' for cut in cut_points)})"
    )
    salt = when(is_cut_point, pmod(xxhash64(*df.columns), lit(num_partitions)))
    ranked_df = bucketed_df.withColumn("_lane", salt).repartition("_range", "_lane")
    ranked_df = ranked_df.withColumns(
        {
            rank_col: window_rank(value_col, ["_range", "_lane", *keys])
            for rank_col, keys in scopes.items()
        }
    )
    all_keys = dict.fromkeys(key for keys in scopes.values() for key in keys)
    counts_df = materialize(
        aggregate_by(bucketed_df, [*all_keys, "_range"], _size="count(*)")
    )
    for rank_col, keys in scopes.items():
        bucket_sizes_df = aggregate_by(counts_df, [*keys, "_range"], _size="sum(_size)")
        cumulative_count = F.sum("_size").over(
            Window.partitionBy(*keys).orderBy("_range")
        )
        # Wrap the keys in a struct to make the join null-safe.
        join_key = struct(*keys, "_range").alias("_cell")
        offsets_df = bucket_sizes_df.select(
            join_key, "_size", (cumulative_count - col("_size")).alias("_below")
        )
        rank_in_bucket = when(isnull("_lane"), col(rank_col)).otherwise(
            (col("_size") + 1) / 2
        )
        ranked_df = (
            ranked_df.select("*", join_key)
            .join(offsets_df, "_cell", "left")
            .withColumn(rank_col, col("_below") + rank_in_bucket)
            .drop("_cell", "_size", "_below")
        )
    return ranked_df.drop("_range", "_lane")


def add_global_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "row_no",
    partitions: int | None = None,
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive row numbers starting at 1.

    The result is sorted across and within partitions, so a write preserves the order. The sort
    is checkpointed because Spark resamples its range bounds on every execution, and the partition
    sizes must match the rows being numbered.
    """
    partitioned_df = df.repartitionByRange(
        *([partitions] if partitions else []), *order_by
    )
    sorted_df = checkpoint(partitioned_df.sortWithinPartitions(*order_by))
    partition_id = spark_partition_id()
    partition_sizes = dict(
        sorted_df.select(partition_id.alias("part")).groupBy("part").count().collect()
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    # The lower 33 bits of this ID hold the row index within the partition.
    row_idx = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return sorted_df.select((partition_offset + row_idx).alias(output_col), "*")
