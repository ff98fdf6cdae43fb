"""Look up the policy rate in effect on each trading day with an as-of join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from ratewake.functions.dates import month_diff
from ratewake.functions.rates import is_cut
from ratewake.operators.joins import asof_join, join_lookup
from ratewake.operators.rows import add_columns
from ratewake.plans.prices.bars import BAR_KEYS, load_bars
from ratewake.plans.prices.returns import with_daily_return
from ratewake.plans.rates.merged import (
    MARKET_RATE_INDEX,
    RATE_VALUE_COLUMNS,
    load_listings,
    load_rates,
)


def with_rate_as_of(
    bars: DataFrame, listings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Add each bar's listing, the rate as of its trade date and the time since the last cut."""
    last_cut = F.max(when(is_cut(), col("rate_date"))).over(MARKET_RATE_INDEX.so_far())
    rate_history = rates.withColumn("last_cut", last_cut)
    return add_columns(
        asof_join(
            join_lookup(bars, listings, ["symbol"]),
            "trade_date",
            rate_history,
            MARKET_RATE_INDEX,
        ),
        days_since_cut=datediff("trade_date", "last_cut"),
        months_since_cut=month_diff("last_cut", "trade_date"),
    )


def load_returns_with_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the bars in ``data_dir`` with their daily returns and as-of policy rates."""
    returns = with_daily_return(load_bars(spark, data_dir))
    return with_rate_as_of(
        returns, load_listings(spark, data_dir), load_rates(spark, data_dir)
    )


def bars_with_policy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's daily return, sector, as-of policy rate and time since the last cut."""
    return load_returns_with_rates(spark, data_dir).select(
        *BAR_KEYS,
        "daily_return",
        "market",
        "sector",
        "rate_date",
        *RATE_VALUE_COLUMNS,
        "days_since_cut",
        "months_since_cut",
    )
