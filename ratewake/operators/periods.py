"""Time series resampling: period statistics, downsampling, daily upsampling and decomposition."""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    expr,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    stddev_samp,
    trunc,
    unix_date,
    when,
)

from ratewake.functions.dates import month_diff
from ratewake.functions.numbers import snap_to_zero, steady_mean
from ratewake.operators.index import SeriesIndex
from ratewake.operators.rows import add_columns, aggregate_by
from ratewake.operators.series import pct_change

Period = Literal["week", "month", "quarter", "year"]


def build_level_aggregates(price_col: str, volume_col: str) -> dict[str, Column]:
    """Build the per-period aggregate expressions that do not depend on other periods."""
    return {
        "avg_close": steady_mean(price_col),
        "min_close": F.min(price_col),
        "max_close": F.max(price_col),
        "total_volume": F.sum(volume_col),
        "trading_days": count("*"),
    }


def compute_period_stats(
    df: DataFrame,
    index: SeriesIndex,
    price_col: str,
    return_col: str,
    volume_col: str,
    period: Period = "month",
) -> DataFrame:
    """Aggregate each series by period, storing the start date in a column named after ``period``.

    Volatility is the sample standard deviation of ``return_col``, not annualised.
    """
    return aggregate_by(
        df,
        [*index.keys, trunc(index.time, period).alias(period)],
        **build_level_aggregates(price_col, volume_col),
        avg_daily_return=avg(return_col),
        volatility=stddev_samp(return_col),
    )


def add_period_change(
    df: DataFrame, index: SeriesIndex, value_col: str, previous_col: str
) -> DataFrame:
    """Add ``change_pct`` and ``months_apart`` relative to the previous available period."""
    return add_columns(
        pct_change(df, index, value_col, previous=previous_col),
        change_pct=snap_to_zero("change_pct"),
        months_apart=month_diff(lag(index.time).over(index.by_row()), index.time),
    )


def sample_by_period(
    df: DataFrame,
    index: SeriesIndex,
    value_col: str,
    period: Period = "quarter",
    keep: Literal["first", "last"] = "first",
) -> DataFrame:
    """Downsample each series to its first or last non-null observation per period."""
    time_agg, value_agg = {"first": (F.min, min_by), "last": (F.max, max_by)}[keep]
    return (
        df.filter(isnotnull(value_col))
        .groupBy(*index.keys, trunc(index.time, period).alias(period))
        .agg(
            time_agg(index.time).alias(index.time),
            value_agg(value_col, index.position()).alias(value_col),
        )
    )


def resample_daily(df: DataFrame, index: SeriesIndex, value_col: str) -> DataFrame:
    """Resample each series to daily frequency between its first and last dates.

    Dates must be unique within each series. ``observed`` flags dates present in the input,
    ``value_col`` is null on the others, and ``filled`` forward-fills the last non-null value. Each
    row is exploded into the dates up to the next row, which avoids a join to a calendar table.
    """
    intervals_df = df.select(
        *index.keys,
        value_col,
        col(index.time).alias("_from"),
        lead(index.time).over(index.by_row()).alias("_next"),
        last(value_col, ignorenulls=True).over(index.so_far()).alias("filled"),
    )
    day_offsets = explode(expr("sequence(0, coalesce(datediff(_next, _from) - 1, 0))"))
    is_observed = col("_days") == 0
    return intervals_df.withColumn("_days", day_offsets).select(
        *index.keys,
        date_add("_from", "_days").alias(index.time),
        is_observed.alias("observed"),
        when(is_observed, col(value_col)).alias(value_col),
        "filled",
    )


def add_centred_trend(
    df: DataFrame, index: SeriesIndex, value_col: str, period: int = 7
) -> DataFrame:
    """Add ``trend``, the centred moving average over one ``period`` of a series with no gaps.

    An even period uses one extra row and gives both endpoints half weight. The trend is null
    unless the window frame is full and has no nulls.
    """
    half_width = period // 2
    ordered_window = index.by_row()
    centred_window = ordered_window.rowsBetween(-half_width, half_width)
    total = F.sum(value_col).over(centred_window)
    if 2 * half_width == period:
        total -= (
            lag(value_col, half_width).over(ordered_window)
            + lead(value_col, half_width).over(ordered_window)
        ) / 2
    return df.withColumn(
        "trend",
        when(count(value_col).over(centred_window) > 2 * half_width, total / period),
    )


def decompose(
    df: DataFrame, index: SeriesIndex, value_col: str, period: int = 7
) -> DataFrame:
    """Decompose a daily series with no gaps into ``trend + seasonal + irregular``.

    ``seasonal`` is the mean detrended value for each day of the cycle, centred to sum to 0 over a
    cycle. It is null unless every day of the cycle has at least one non-null trend value.
    """
    detrended_df = add_columns(
        add_centred_trend(df, index, value_col, period),
        _distance=col(value_col) - col("trend"),
        _phase=pmod(unix_date(index.time), lit(period)),
    )
    phase_window = Window.partitionBy(*index.keys, "_phase")
    phase_effects_df = add_columns(
        detrended_df,
        _effect=avg("_distance").over(phase_window),
        _rows=count("*").over(phase_window),
    )
    # Weighting by 1 / _rows counts each day of the cycle once.
    phase_count = expr("sum(IF(_effect IS NULL, 0, 1 / _rows))").over(index.whole())
    mean_effect = expr("sum(_effect / _rows)").over(index.whole()) / period
    seasonal = when(phase_count > period - 0.5, col("_effect") - mean_effect)
    return phase_effects_df.withColumn("seasonal", seasonal).select(
        *df.columns, "trend", "seasonal", expr("_distance - seasonal AS irregular")
    )
