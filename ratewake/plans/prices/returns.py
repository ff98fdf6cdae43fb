"""Daily returns and derived time series metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, sqrt

from ratewake.functions.numbers import finite, percent_change
from ratewake.operators.correlation import RANK_DECIMALS
from ratewake.operators.index import SeriesIndex
from ratewake.operators.long_series import add_running_statistics
from ratewake.operators.ranking import add_average_ranks
from ratewake.operators.rows import get_top_n_per_key
from ratewake.operators.series import (
    add_exponential_moving_average,
    add_lead_change,
    pct_change,
)
from ratewake.plans.prices.bars import (
    BAR_KEYS,
    BAR_INDEX,
    parse_valid_trade_dates,
    load_bars,
)
from ratewake.sources.inputs import read_input

UPDATE_INDEX = SeriesIndex(("symbol",), "trade_date", ("feed_id",))

# About one, three and six months, counted in trading days.
LEAD_BARS = (21, 63, 126)

# EWMA decay factor: the weight given to the previous day's variance.
VARIANCE_DECAY = 0.94


def with_daily_return(
    bars: DataFrame, default_return: float | None = None
) -> DataFrame:
    """Add ``prev_close`` and ``daily_return``, using ``default_return`` if there is no prior close."""
    return pct_change(
        BAR_INDEX.arrange(bars),
        BAR_INDEX,
        "close_price",
        "daily_return",
        "prev_close",
        default_return,
    )


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's percent change in close from the symbol's previous bar."""
    returns = with_daily_return(load_bars(spark, data_dir))
    return returns.select(*BAR_KEYS, "close_price", "prev_close", "daily_return")


def load_non_null_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the symbol, date and return of each bar with a non-null return."""
    non_null_returns = daily_returns(spark, data_dir).filter("daily_return IS NOT NULL")
    return non_null_returns.select(*BAR_KEYS, "daily_return")


def lead_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward closes and returns at ``LEAD_BARS``, as a baseline for post-cut returns."""
    bars = BAR_INDEX.arrange(load_bars(spark, data_dir))
    for offset in LEAD_BARS:
        bars = add_lead_change(
            bars,
            BAR_INDEX,
            "close_price",
            offset,
            f"close_{offset}",
            f"return_{offset}",
        )
    lead_cols = [
        f"{measure}_{offset}" for measure in ("close", "return") for offset in LEAD_BARS
    ]
    return bars.select(*BAR_KEYS, "close_price", *lead_cols)


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volatility as the square root of the EWMA of squared returns."""
    squared_return = expr("daily_return * daily_return")
    smoothed = add_exponential_moving_average(
        load_non_null_returns(spark, data_dir),
        BAR_INDEX,
        squared_return,
        VARIANCE_DECAY,
        "variance",
    )
    return smoothed.select(
        *BAR_KEYS, "daily_return", sqrt("variance").alias("ewma_volatility")
    )


def largest_daily_moves(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the largest absolute daily returns across all symbols, to help detect bad prices."""
    non_null_returns = daily_returns(spark, data_dir).filter("daily_return IS NOT NULL")
    with_magnitude = non_null_returns.withColumn(
        "size", F.round(F.abs("daily_return"), RANK_DECIMALS)
    )
    top_moves = get_top_n_per_key(
        with_magnitude, [desc("size"), "trade_date", "symbol"], count
    )
    return top_moves.select(
        "place", *BAR_KEYS, "prev_close", "close_price", "daily_return"
    )


def return_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each return overall and within its trading day, assigning ties their average rank."""
    rank_partitions = {"overall_rank": (), "day_rank": ("trade_date",)}
    return add_average_ranks(
        load_non_null_returns(spark, data_dir), "daily_return", rank_partitions
    )


def update_series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute change, moving average and running mean per price update, including superseded ones."""
    feed = parse_valid_trade_dates(read_input(spark, data_dir, "daily_prices"))
    finite_closes = feed.filter(finite("close_price").isNotNull())
    updates = finite_closes.select(*BAR_KEYS, "feed_id", "close_price")
    running_stats = add_running_statistics(
        updates, UPDATE_INDEX, "close_price", span=30
    )
    return running_stats.select(
        "feed_id",
        "symbol",
        col("row_no").alias("update_no"),
        "close_price",
        percent_change("close_price", "previous").alias("change_pct"),
        col("moving_mean").alias("avg_30"),
        "running_mean",
    )
