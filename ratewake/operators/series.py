"""Time series window operations: changes, leads, and moving and cumulative statistics.

All operations partition by the series keys, so chaining them requires only one shuffle.
"""

import math
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    try_divide,
    unix_date,
    when,
)

from ratewake.functions.columns import ColumnLike, as_column
from ratewake.functions.numbers import percent_change
from ratewake.operators.index import SeriesIndex
from ratewake.operators.rows import add_columns, aggregate_by


def pct_change(
    df: DataFrame,
    index: SeriesIndex,
    value_col: str,
    output_col: str = "change_pct",
    previous: str = "previous",
    first: float | None = None,
) -> DataFrame:
    """Add the previous row's value and the percent change from it, regardless of time gaps.

    The change defaults to ``first`` when there is no previous value.
    """
    change = percent_change(value_col, previous)
    if first is not None:
        change = when(isnull(previous), first).otherwise(change)
    return df.withColumn(previous, lag(value_col).over(index.by_row())).withColumn(
        output_col, change
    )


def add_lead_change(
    df: DataFrame,
    index: SeriesIndex,
    value_col: str,
    offset: int,
    lead_col: str,
    output_col: str,
) -> DataFrame:
    """Add the value ``offset`` rows ahead (``lead_col``) and the percent change to it."""
    lead_df = df.withColumn(lead_col, lead(value_col, offset).over(index.by_row()))
    return lead_df.withColumn(output_col, percent_change(lead_col, value_col))


def add_moving_averages(
    df: DataFrame,
    index: SeriesIndex,
    value_col: str,
    windows: Mapping[str, tuple[int, Literal["rows", "days"]]],
    min_values: int = 1,
) -> DataFrame:
    """Add ``avg_<label>`` and ``n_<label>`` over the non-null values in each trailing window.

    Window lengths are in rows or calendar days. The average is null if the window contains fewer
    than ``min_values`` values.
    """
    # Use a common ordering for row and range frames so all windows share one sort and one pass.
    day_window = index.whole().orderBy("_day")
    row_window = index.whole().orderBy("_day", *index.tie_break)
    frame_builders = {"rows": row_window.rowsBetween, "days": day_window.rangeBetween}
    averages = {}
    for label, (length, unit) in windows.items():
        if unit not in frame_builders:
            raise ValueError(f"a span counts 'rows' or 'days', not {unit!r}")
        frame = frame_builders[unit](1 - length, 0)
        count = F.count(value_col).over(frame)
        total = F.sum(value_col).over(frame)
        averages[f"avg_{label}"] = when(count >= max(min_values, 1), total / count)
        averages[f"n_{label}"] = count
    return (
        df.withColumn("_day", unix_date(index.time)).withColumns(averages).drop("_day")
    )


def add_running_totals(
    df: DataFrame, index: SeriesIndex, value_col: str, prefix: str
) -> DataFrame:
    """Add cumulative ``<prefix>_count``, ``<prefix>_sum`` and ``<prefix>_mean`` columns."""
    cumulative_window = index.so_far()
    count = F.count(value_col).over(cumulative_window)
    total = F.sum(value_col).over(cumulative_window)
    return df.withColumns(
        {
            f"{prefix}_count": count,
            f"{prefix}_sum": total,
            f"{prefix}_mean": try_divide(total, count),
        }
    )


def add_exponential_moving_average(
    df: DataFrame,
    index: SeriesIndex,
    value_col: ColumnLike,
    decay: float,
    output_col: str,
) -> DataFrame:
    """Add the EMA ``m[t] = decay * m[t-1] + (1 - decay) * value[t]``, seeded with the first value.

    Values must not be null. Dividing each term by ``decay ** t`` turns the recurrence into a
    cumulative sum. That factor would overflow on a long series, so the sum is computed in blocks,
    and the final sums of preceding blocks are carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie strictly between 0 and 1")
    block_size = max(1, int(math.log(1e-60) / math.log(decay)))
    weighted_df = add_columns(
        df.withColumn("_position", row_number().over(index.by_row()) - 1),
        _block=f"_position DIV {block_size}",
        _step=f"_position - _block * {block_size}",
        _fade=f"pow({decay!r}D, _step)",
        _weight=f"IF(_position = 0, 1D, {1 - decay!r}D) / _fade",
    )
    block_index = SeriesIndex((*index.keys, "_block"), index.time, index.tie_break)
    block_sums_df = weighted_df.withColumn(
        "_local",
        F.sum(col("_weight") * as_column(value_col)).over(block_index.so_far())
        * col("_fade"),
    )
    # Match the ordering of the window above so both share one sort.
    block_window = index.whole().orderBy("_block", *index.order)
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    block_ends = expr(f"collect_list(IF(_step = {block_size - 1}, _local, NULL))").over(
        preceding_window
    )
    carry_expr = f"aggregate(_ends, 0D, (carry, ending) -> carry * {decay**block_size!r}D + ending)"
    ema = expr(f"_local + {decay!r}D * _fade * {carry_expr}")
    return block_sums_df.withColumn("_ends", block_ends).select(
        *df.columns, ema.alias(output_col)
    )


def latest_snapshot(df: DataFrame, index: SeriesIndex, value_col: str) -> DataFrame:
    """Return the latest row of each series with its change from the previous row.

    Adds ``previous_time``, ``previous``, ``change_abs`` and ``change_pct``.
    """
    window = index.by_row()
    lag_lead_df = df.withColumns(
        {
            "previous_time": lag(index.time).over(window),
            "previous": lag(value_col).over(window),
            "_next": lead(index.time).over(window),
        }
    )
    return add_columns(
        lag_lead_df.filter("_next IS NULL").drop("_next"),
        change_abs=col(value_col) - col("previous"),
        change_pct=percent_change(value_col, "previous"),
    )


def total_return(
    df: DataFrame,
    index: SeriesIndex,
    value_col: str,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Return each series' first and last non-null values and the percent change between them.

    ``start`` and ``end`` are optional, inclusive date bounds.
    """
    filtered_df = df.filter(isnotnull(value_col))
    if start is not None:
        filtered_df = filtered_df.filter(col(index.time) >= start)
    if end is not None:
        filtered_df = filtered_df.filter(col(index.time) <= end)
    endpoints_df = aggregate_by(
        filtered_df,
        index.keys,
        first_date=F.min(index.time),
        last_date=F.max(index.time),
        first_value=min_by(value_col, index.position()),
        last_value=max_by(value_col, index.position()),
    )
    return endpoints_df.withColumn(
        "total_return", percent_change("last_value", "first_value")
    )
