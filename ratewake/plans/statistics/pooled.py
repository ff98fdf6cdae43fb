"""Statistics on daily returns pooled across all symbols."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ratewake.operators.rank_correlation import pooled_spearman
from ratewake.operators.regression import coefficients, add_goodness_of_fit
from ratewake.operators.summaries import compute_percentiles
from ratewake.plans.rates.in_force import load_returns_with_rates
from ratewake.plans.statistics.regressions import RATE_MODEL

DAILY_MODEL = replace(RATE_MODEL, response="daily_return")


def pooled_daily_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled regression of daily returns on the prevailing rate variables."""
    model = add_goodness_of_fit(
        DAILY_MODEL.fit(load_returns_with_rates(spark, data_dir))
    )
    return coefficients(model).select(
        "term", "aliased", "estimate", "std_error", "t_value", "n", "r_squared"
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail percentiles of daily returns by prevailing change type."""
    valid_returns = load_returns_with_rates(spark, data_dir).dropna(
        subset=["change_type", "daily_return"]
    )
    percentiles = compute_percentiles(
        valid_returns, "daily_return", (1, 5, 50, 95, 99), ["change_type"]
    )
    return percentiles.withColumnsRenamed(
        {"min_value": "min_return", "max_value": "max_return"}
    )


def approx_pooled_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Spearman correlations of prevailing rates with return and volume, to within 0.01."""
    bars = load_returns_with_rates(spark, data_dir)
    return pooled_spearman(
        bars, ("policy_rate", "rate_change"), ("daily_return", "volume")
    )
