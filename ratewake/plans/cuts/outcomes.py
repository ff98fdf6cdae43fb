"""Summary statistics for post-cut returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratewake.functions.dates import year_month
from ratewake.operators.correlation import RANK_DECIMALS
from ratewake.operators.events import (
    unpivot_horizons,
    aggregate_monthly_events,
    summarize_outcomes,
)
from ratewake.operators.rows import get_top_n_per_key
from ratewake.operators.sampling import bootstrap_mean
from ratewake.plans.cuts.forward import CUT_INDEX, FORWARD_RETURN_COLUMNS, load_impact

# Minimum sample size for a meaningful confidence interval.
MIN_BOOTSTRAP_RETURNS = 5


def event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean post-cut return and frequency of positive returns per symbol and horizon."""
    per_symbol_df = summarize_outcomes(load_impact(spark, data_dir), ["symbol"])
    return per_symbol_df.withColumnRenamed("event_count", "cut_count").drop(
        "sum_return"
    )


def returns_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of returns across a market's symbols, per cut and horizon."""
    return compute_returns_per_cut(load_impact(spark, data_dir))


def compute_returns_per_cut(impact: DataFrame) -> DataFrame:
    """Aggregate the returns from ``compute_cut_impact`` by market, cut date and horizon."""
    per_cut_df = summarize_outcomes(impact, ["market", "cut_date"])
    return per_cut_df.select(
        "market", "cut_date", "horizon", "n", "sum_return", "mean_return"
    )


def top_recoveries(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return each symbol's top cuts by six-month return, breaking ties by earliest cut."""
    non_null_df = load_impact(spark, data_dir).filter("return_6m IS NOT NULL")
    order_by = [F.round("return_6m", RANK_DECIMALS).desc(), *CUT_INDEX.order]
    return get_top_n_per_key(non_null_df, order_by, count, CUT_INDEX.keys).select(
        "symbol", "place", "cut_date", "basis_points", "level_at_cut", "return_6m"
    )


def consolidated_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cuts in the same month into one event with its total size and forward returns."""
    retained_cols = ("policy_rate", "level_at_cut", *FORWARD_RETURN_COLUMNS)
    return aggregate_monthly_events(
        load_impact(spark, data_dir), CUT_INDEX, "basis_points", retained_cols
    ).select(
        "symbol",
        year_month("month").alias("year_month"),
        col("event_count").alias("cut_count"),
        "first_date",
        "last_date",
        col("total_size").alias("total_basis_points"),
        *retained_cols,
    )


def bootstrap_cut_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for the mean return per symbol and horizon.

    Uses a bootstrap because each mean is based on only a few cuts.
    """
    returns_df = unpivot_horizons(load_impact(spark, data_dir))
    intervals_df = bootstrap_mean(
        returns_df, "return_pct", ["symbol", "horizon"], min_rows=MIN_BOOTSTRAP_RETURNS
    )
    return intervals_df.withColumnRenamed("mean", "mean_return")
