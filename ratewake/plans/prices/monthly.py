"""Monthly statistics per symbol: price level, return, volatility and volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from ratewake.functions.dates import parse_year_month, year_month
from ratewake.functions.numbers import deviation_score
from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import join_aggregates
from ratewake.operators.periods import add_period_change, compute_period_stats
from ratewake.operators.rows import add_columns
from ratewake.plans.prices.bars import BAR_INDEX, load_bars
from ratewake.plans.prices.returns import with_daily_return
from ratewake.sources.scratch import materialize

MONTH_INDEX = SeriesIndex(("symbol",), "month")
MONTH_STATS = (
    "avg_close",
    "avg_daily_return",
    "volatility",
    "min_close",
    "max_close",
    "total_volume",
    "trading_days",
)
MONTH_STATS_SCHEMA = (
    "avg_close double, avg_daily_return double, volatility double, min_close double, "
    "max_close double, total_volume bigint, trading_days bigint"
)


def compute_monthly_stats(bars: DataFrame, first: float | None = None) -> DataFrame:
    """Compute ``MONTH_STATS`` per symbol and month. Returns with no prior close default to ``first``."""
    returns = with_daily_return(bars, first)
    return compute_period_stats(
        returns, BAR_INDEX, "close_price", "daily_return", "volume"
    )


def load_monthly_stats(
    spark: SparkSession, data_dir: str, first: float | None = None
) -> DataFrame:
    """Compute monthly statistics from the price feed in ``data_dir``."""
    return compute_monthly_stats(load_bars(spark, data_dir), first)


def format_months_for_export(
    monthly_stats: DataFrame, columns: tuple[str, ...] = MONTH_STATS
) -> DataFrame:
    """Format a monthly table for storage and export, with ``year_month`` as a string key."""
    return monthly_stats.select(
        "symbol", year_month("month").alias("year_month"), *columns
    )


def parse_exported_months(exported: DataFrame) -> DataFrame:
    """Parse ``year_month`` back into ``month``, reversing ``format_months_for_export``."""
    return exported.withColumn("month", parse_year_month("year_month")).drop(
        "year_month"
    )


def with_month_change(monthly_stats: DataFrame) -> DataFrame:
    """Add the change in mean close from the symbol's previous available month."""
    return add_period_change(monthly_stats, MONTH_INDEX, "avg_close", "prev_avg_close")


def compute_adjacent_month_changes(monthly_stats: DataFrame) -> DataFrame:
    """Return each month's ``change_pct``, or null if the previous calendar month has no bars."""
    change = expr("IF(months_apart = 1, change_pct, NULL) AS change_pct")
    return with_month_change(monthly_stats).select("symbol", "month", change)


def monthly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's monthly price level, range, mean return, volatility, volume and day count."""
    return format_months_for_export(load_monthly_stats(spark, data_dir))


def monthly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in mean close, independent of the rate calendar."""
    changes = with_month_change(load_monthly_stats(spark, data_dir))
    return format_months_for_export(
        changes, ("avg_close", "prev_avg_close", "months_apart", "change_pct")
    )


def score_volatility(monthly_stats: DataFrame) -> DataFrame:
    """Add each month's percent deviation from the per-symbol and overall mean volatility."""
    symbol_mean = avg("volatility").over(MONTH_INDEX.whole()).alias("symbol_mean")
    volatilities = materialize(
        monthly_stats.select("symbol", "month", "volatility", symbol_mean)
    )
    return add_columns(
        join_aggregates(volatilities, overall_mean="avg(volatility)"),
        symbol_score=deviation_score("volatility", "symbol_mean"),
        overall_score=deviation_score("volatility", "overall_mean"),
    )


def volatility_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each month's volatility against the symbol's mean and the mean across all symbols."""
    score_cols = (
        "volatility",
        "symbol_mean",
        "overall_mean",
        "symbol_score",
        "overall_score",
    )
    return format_months_for_export(
        score_volatility(load_monthly_stats(spark, data_dir)), score_cols
    )
