"""Rate cut event studies on daily bars.

Bars are joined to the small market-level cuts table rather than a symbol-level one, which would
grow with the number of symbols.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from ratewake.functions.numbers import snap_to_zero
from ratewake.operators.events import (
    compute_max_drawdowns,
    event_windows,
    market_model,
    post_event_returns,
)
from ratewake.operators.index import SeriesIndex
from ratewake.operators.rows import aggregate_by
from ratewake.plans.cuts.events import load_cuts
from ratewake.plans.prices.bars import BAR_INDEX, BENCHMARK_SYMBOL
from ratewake.plans.prices.returns import daily_returns
from ratewake.plans.rates.merged import load_listings

MARKET_CUT_INDEX = SeriesIndex(("market",), "cut_date", ("rate_id",))


def _load_market_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cuts(spark, data_dir).withColumnRenamed("rate_date", "cut_date")


def _load_returns_with_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_returns(spark, data_dir).join(load_listings(spark, data_dir), "symbol")


def _compute_post_cut_close_returns(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    return post_event_returns(
        _load_returns_with_listings(spark, data_dir),
        BAR_INDEX,
        "close_price",
        _load_market_cuts(spark, data_dir),
        MARKET_CUT_INDEX,
        **options,
    ).withColumnsRenamed({"base": "close_at_cut", "later": "close_later"})


def cut_returns_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute close-to-close returns from the cut date to the same day of a later month."""
    return _compute_post_cut_close_returns(spark, data_dir, align="same_day").select(
        "symbol",
        "cut_date",
        "horizon",
        col("band_start").alias("target_date"),
        "close_at_cut",
        "close_later",
        "return_pct",
    )


def cut_returns_daily_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns from the latest close as of a cut to the mean close in a later date range."""
    return _compute_post_cut_close_returns(
        spark, data_dir, align="day_band", carry_base=True
    ).select(
        "symbol",
        "cut_date",
        "horizon",
        "base_date",
        "close_at_cut",
        col("band_rows").alias("band_bars"),
        "close_later",
        snap_to_zero("return_pct").alias("return_pct"),
    )


def abnormal_returns(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Compute each symbol's abnormal return against the benchmark in the ten days after a cut."""
    is_benchmark = col("symbol") == benchmark
    non_benchmark_df = _load_returns_with_listings(spark, data_dir).filter(
        ~is_benchmark
    )
    benchmark_df = daily_returns(spark, data_dir).filter(is_benchmark)
    # Safe to broadcast: the benchmark is a single symbol with one return per day.
    benchmark_returns_df = broadcast(
        benchmark_df.selectExpr("trade_date", "daily_return AS index_return")
    )
    return market_model(
        non_benchmark_df.join(benchmark_returns_df, "trade_date", "left"),
        BAR_INDEX,
        "daily_return",
        "index_return",
        _load_market_cuts(spark, data_dir),
        MARKET_CUT_INDEX,
    )


def event_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's mean daily return from ten bars before a cut to twenty bars after."""
    event_windows_df = event_windows(
        _load_returns_with_listings(spark, data_dir),
        BAR_INDEX,
        "daily_return",
        _load_market_cuts(spark, data_dir),
        MARKET_CUT_INDEX,
        rows_before=10,
        rows_after=20,
    )
    profile_df = aggregate_by(
        event_windows_df.filter("daily_return IS NOT NULL"),
        ["market", col("offset").alias("day_offset")],
        n="count(*)",
        mean_return="avg(daily_return)",
        std_return="stddev_samp(daily_return)",
    )
    cumulative_window = Window.partitionBy("market").orderBy("day_offset")
    return profile_df.withColumn(
        "cumulative_mean", F.sum("mean_return").over(cumulative_window)
    )


def post_cut_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure short-term risk as the maximum drawdown in the six months after each cut."""
    bars_df = _load_returns_with_listings(spark, data_dir)
    return compute_max_drawdowns(
        bars_df,
        BAR_INDEX,
        "close_price",
        _load_market_cuts(spark, data_dir),
        MARKET_CUT_INDEX,
    ).select(
        "symbol",
        "cut_date",
        col("row_count").alias("bar_count"),
        "max_drawdown",
        col("lowest").alias("lowest_close"),
        "lowest_date",
    )
