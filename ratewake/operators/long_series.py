"""Running statistics for series with any number of rows per date, such as intraday tick data."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    lag,
    lead,
    lit,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
)

from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import join_lookup
from ratewake.operators.ranking import get_shuffle_partitions
from ratewake.operators.rows import add_columns, aggregate_by
from ratewake.sources.scratch import materialize

STATISTICS = ("row_no", "previous", "moving_mean", "running_mean")


def add_running_statistics(
    df: DataFrame,
    index: SeriesIndex,
    value: str,
    span: int = 30,
    split_above: int = 200_000,
    chunks: int | None = None,
) -> DataFrame:
    """Deduplicate rows and add the ``STATISTICS`` columns for each series.

    These are the 1-based row number, the previous value, the moving mean of the last ``span``
    values and the cumulative mean. A date may have any number of rows, which ``index.tie_break``
    must order uniquely unless they are exact duplicates. ``value`` must not be null.

    A series of up to ``split_above`` rows is processed in one task. A longer one is range-partitioned
    into chunks, by default one per shuffle partition, which are processed in parallel and then
    adjusted using a small summary of the preceding chunks. Both paths give the same results.
    """
    keys = list(index.keys)
    long_keys = materialize(
        df.groupBy(*keys).count().filter(col("count") > split_above)
    )
    if long_keys.isEmpty():
        return _compute_stats_unchunked(df, index, value, span)
    if not keys:
        return _compute_stats_chunked(df, index, value, span, chunks)
    short_stats = _compute_stats_unchunked(
        df.join(long_keys, keys, "left_anti"), index, value, span
    )
    long_stats = _compute_stats_chunked(
        df.join(long_keys, keys, "left_semi"), index, value, span, chunks
    )
    return short_stats.unionByName(long_stats)


def _compute_stats_unchunked(
    df: DataFrame, index: SeriesIndex, value: str, span: int
) -> DataFrame:
    # Repartition first so that deduplication and the window share one shuffle.
    partitioned = (
        df.repartition(get_shuffle_partitions(df), *index.keys) if index.keys else df
    )
    sums = _add_local_sums(index.arrange(partitioned.distinct()), index, value, span)
    return _add_means(sums, span).select(*df.columns, *STATISTICS)


def _compute_stats_chunked(
    df: DataFrame, index: SeriesIndex, value: str, span: int, chunks: int | None
) -> DataFrame:
    chunks = chunks or get_shuffle_partitions(df)
    partitioned = df.distinct().repartitionByRange(chunks, *index.keys, *index.order)
    chunked = partitioned.withColumn("_chunk", spark_partition_id()).repartitionById(
        chunks, "_chunk"
    )
    chunk_index = replace(index, keys=(*index.keys, "_chunk"))
    is_chunk_tail = lead(value, span).over(chunk_index.by_row()).isNull()
    # Materialize so that both consumers below see the same sampled chunk boundaries.
    local_sums = materialize(
        _add_local_sums(chunked, chunk_index, value, span, _near_end=is_chunk_tail)
    )
    carryover_sum = f"aggregate(slice(_recent, 1, int({span} - row_no)), 0D, (total, v) -> total + v)"
    global_sums = add_columns(
        join_lookup(
            local_sums,
            materialize(_compute_chunk_prefix_state(local_sums, index, value, span)),
            chunk_index.keys,
        ),
        previous="IF(row_no = 1, get(_recent, 0), previous)",
        _moving_sum=f"_moving_sum + IF(row_no < {span}, {carryover_sum}, 0D)",
        _running_sum="_running_sum + _sum_before",
        row_no="row_no + _rows_before",
    )
    return _add_means(global_sums, span).select(*df.columns, *STATISTICS)


def _compute_chunk_prefix_state(
    local_sums: DataFrame, index: SeriesIndex, value: str, span: int
) -> DataFrame:
    """Return the count, sum and last ``span`` values (newest first) of the rows before each chunk."""
    summaries = aggregate_by(
        local_sums.filter("_near_end"),
        [*index.keys, "_chunk"],
        _rows="max(row_no)",
        _sum="max_by(_running_sum, row_no)",
        _tail=sort_array(collect_list(struct("row_no", value)), asc=False)[value],
    )
    chunk_window = index.whole().orderBy("_chunk")
    prefix_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    tails = collect_list("_tail").over(chunk_window.rowsBetween(-span, -1))
    return summaries.select(
        *index.keys,
        "_chunk",
        coalesce(F.sum("_rows").over(prefix_window), lit(0)).alias("_rows_before"),
        coalesce(F.sum("_sum").over(prefix_window), lit(0)).alias("_sum_before"),
        F.slice(flatten(reverse(tails)), 1, span).alias("_recent"),
    )


def _add_local_sums(
    df: DataFrame, index: SeriesIndex, value: str, span: int, **extra_cols: Column
) -> DataFrame:
    return add_columns(
        df,
        row_no=count("*").over(index.so_far()),
        previous=lag(value).over(index.by_row()),
        _moving_sum=F.sum(value).over(index.by_row().rowsBetween(1 - span, 0)),
        _running_sum=F.sum(value).over(index.so_far()),
        **extra_cols,
    )


def _add_means(sums: DataFrame, span: int) -> DataFrame:
    moving_mean = f"_moving_sum / least(row_no, {span})"
    return add_columns(
        sums, moving_mean=moving_mean, running_mean="_running_sum / row_no"
    )
