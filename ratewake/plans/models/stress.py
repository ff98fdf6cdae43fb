"""Detect calm and stressed market regimes and compare them with policy regimes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratewake.functions.rates import policy_regime
from ratewake.operators.hidden_regimes import (
    FLAGS,
    MAX_ITERATIONS,
    PARAMETERS,
    stress_probabilities,
)
from ratewake.operators.rows import add_columns, aggregate_by
from ratewake.plans.prices.bars import BAR_KEYS, BAR_INDEX
from ratewake.plans.prices.returns import load_non_null_returns
from ratewake.plans.rates.in_force import with_rate_as_of
from ratewake.plans.rates.merged import load_listings, load_rates


def label_regimes(
    returns: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Add each return's stress probability, most likely ``market_regime`` and model fit details."""
    is_stressed = col("stress_probability") > 0.5
    regime = when(is_stressed, "stressed").when(~is_stressed, "calm")
    scored = stress_probabilities(returns, BAR_INDEX, "daily_return", max_iterations)
    return scored.withColumn("market_regime", regime)


def summarize_stress_by_policy(
    daily_regimes: DataFrame, listings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the share of stressed days per symbol and policy regime.

    ``stress_lift`` is that share divided by the symbol's overall share, so values above 1 mean
    stress is more frequent under that policy. Days with no known policy have a null regime.
    """
    counts = aggregate_by(
        with_rate_as_of(daily_regimes, listings, rates),
        ["symbol", policy_regime().alias("policy_regime")],
        day_count="count(*)",
        stressed_days="sum(bigint(market_regime = 'stressed'))",
        mean_stress_probability="avg(stress_probability)",
        **{name: f"max({name})" for name in (*PARAMETERS, *FLAGS)},
    )
    overall_share = F.sum("stressed_days").over(BAR_INDEX.whole()) / F.sum(
        "day_count"
    ).over(BAR_INDEX.whole())
    shares = add_columns(
        counts, stressed_share="stressed_days / day_count", overall_share=overall_share
    )
    return add_columns(shares, stress_lift="try_divide(stressed_share, overall_share)")


def daily_market_regimes(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the regime (calm or stressed) and stress probability per symbol and day."""
    daily_regimes = label_regimes(
        load_non_null_returns(spark, data_dir), max_iterations
    )
    return daily_regimes.select(
        *BAR_KEYS, "daily_return", "stress_probability", "market_regime", *FLAGS
    )


def latent_market_regimes(
    spark: SparkSession, data_dir: str, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit each symbol's calm and stressed regimes and summarize them by cuts, holds and hikes."""
    daily_regimes = label_regimes(
        load_non_null_returns(spark, data_dir), max_iterations
    )
    return summarize_stress_by_policy(
        daily_regimes, load_listings(spark, data_dir), load_rates(spark, data_dir)
    )
