"""Moving averages, seasonal decomposition and running totals of each symbol's closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ratewake.operators.index import SeriesIndex
from ratewake.operators.periods import add_centred_trend, decompose, resample_daily
from ratewake.operators.series import add_moving_averages, add_running_totals
from ratewake.plans.prices.bars import BAR_KEYS, BAR_INDEX, load_bars

CALENDAR_INDEX = SeriesIndex(("symbol",), "calendar_date")
DAYS_PER_WEEK = 7


def build_daily_calendar(bars: DataFrame) -> DataFrame:
    """Resample each symbol to every calendar day in its date range, forward-filling the close."""
    return resample_daily(
        BAR_INDEX.arrange(bars), BAR_INDEX, "close_price"
    ).withColumnsRenamed(
        {"trade_date": "calendar_date", "observed": "has_bar", "filled": "filled_close"}
    )


def compute_weekly_trend(bars: DataFrame) -> DataFrame:
    """Compute the centred seven-day moving average of the forward-filled close."""
    return add_centred_trend(
        _forward_fill_closes(bars), CALENDAR_INDEX, "filled_close", DAYS_PER_WEEK
    )


def _forward_fill_closes(bars: DataFrame) -> DataFrame:
    return build_daily_calendar(bars).select("symbol", "calendar_date", "filled_close")


def daily_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closes for every calendar day, including weekends and holidays."""
    return build_daily_calendar(load_bars(spark, data_dir))


def trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the trend-cycle of each symbol's closes using classical weekly decomposition."""
    return compute_weekly_trend(load_bars(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each symbol's closes into trend, day-of-week seasonality and residual."""
    closes = _forward_fill_closes(load_bars(spark, data_dir))
    return decompose(closes, CALENDAR_INDEX, "filled_close", DAYS_PER_WEEK)


def moving_average_30(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing moving averages of the close over 30 bars and over 30 calendar days."""
    closes = BAR_INDEX.arrange(
        load_bars(spark, data_dir).select(*BAR_KEYS, "close_price")
    )
    windows = {"30_bars": (30, "rows"), "30_days": (30, "days")}
    return add_moving_averages(closes, BAR_INDEX, "close_price", windows)


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative counts and sums of close and volume over each symbol's history."""
    bars = BAR_INDEX.arrange(load_bars(spark, data_dir))
    bars = bars.withColumn("bar_no", count("*").over(BAR_INDEX.so_far()))
    bars = add_running_totals(bars, BAR_INDEX, "close_price", "close")
    bars = add_running_totals(bars, BAR_INDEX, "volume", "volume")
    return bars.select(
        *BAR_KEYS, "bar_no", "close_count", "close_sum", "close_mean", "volume_sum"
    )
