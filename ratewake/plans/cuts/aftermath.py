"""Volatility and rally duration in the calendar months after a rate cut."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratewake.functions.numbers import percent_change
from ratewake.functions.rates import abs_rate_change
from ratewake.operators.events import detect_rallies
from ratewake.operators.rows import aggregate_by
from ratewake.plans.cuts.events import load_cuts
from ratewake.plans.prices.monthly import MONTH_INDEX, load_monthly_stats
from ratewake.plans.rates.merged import load_listings, join_months_to_rates

# Cuts above this threshold, in basis points, are classified as large.
LARGE_CUT_BPS = 50


def compute_post_cut_volatility(
    monthly_stats: DataFrame, listings: DataFrame, cuts: DataFrame
) -> DataFrame:
    """Compute each symbol's mean volatility in the month of a cut and in the following month.

    ``n`` counts only the cuts for which the percent change between the two months is defined.
    """
    volatility_df = monthly_stats.select(
        "symbol",
        "month",
        col("volatility").alias("before"),
        F.max("volatility")
        .over(MONTH_INDEX.by_month().rangeBetween(1, 1))
        .alias("after"),
    ).withColumn("change_pct", percent_change("after", "before"))
    return aggregate_by(
        join_months_to_rates(volatility_df, listings, cuts),
        ["symbol"],
        cut_count="count(*)",
        n="count(change_pct)",
        mean_before="avg(before) FILTER (WHERE change_pct IS NOT NULL)",
        mean_after="avg(after) FILTER (WHERE change_pct IS NOT NULL)",
        mean_change_pct="avg(change_pct)",
    )


def compute_post_cut_rallies(
    monthly_stats: DataFrame, listings: DataFrame, cuts: DataFrame
) -> DataFrame:
    """Compute the streak of monthly gains following the month of each cut, per symbol."""
    rallies_df = detect_rallies(
        monthly_stats.select("symbol", "month", "avg_close"), MONTH_INDEX, "avg_close"
    )
    return join_months_to_rates(rallies_df, listings, cuts).select(
        "symbol",
        col("rate_date").alias("cut_date"),
        "rally_months",
        "rally_return",
        "still_open",
    )


def post_cut_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's change in volatility in the month after a large cut."""
    large_cuts_df = load_cuts(spark, data_dir).filter(abs_rate_change() > LARGE_CUT_BPS)
    return compute_post_cut_volatility(
        load_monthly_stats(spark, data_dir),
        load_listings(spark, data_dir),
        large_cuts_df,
    )


def rally_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's consecutive months of gains after each cut."""
    monthly_stats_df = load_monthly_stats(spark, data_dir)
    return compute_post_cut_rallies(
        monthly_stats_df, load_listings(spark, data_dir), load_cuts(spark, data_dir)
    )
