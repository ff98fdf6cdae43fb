"""Rate cut events and price statistics for the months in which they occurred."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.functions.rates import flag_significant, is_cut
from ratewake.operators.rows import aggregate_by
from ratewake.operators.summaries import describe
from ratewake.plans.rates.merged import load_merged, load_rates

_SIGNIFICANCE_KEYS = ("symbol", "significant_cut")


def load_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rate observations from ``data_dir`` and filter them to cuts."""
    return load_rates(spark, data_dir).filter(is_cut())


def select_cuts(merged: DataFrame) -> DataFrame:
    """Filter ``merged`` to cuts, flagging those of 25 basis points or more as significant."""
    return merged.filter(is_cut()).withColumn("significant_cut", flag_significant())


def summarize_cuts(merged: DataFrame) -> DataFrame:
    """Aggregate cut count, cut size and monthly price statistics by symbol and significance."""
    return aggregate_by(
        select_cuts(merged),
        _SIGNIFICANCE_KEYS,
        n="count(*)",
        mean_basis_points="avg(basis_points)",
        mean_return="avg(avg_daily_return)",
        mean_volatility="avg(volatility)",
        mean_monthly_change="avg(monthly_change)",
        std_basis_points="stddev_samp(basis_points)",
    )


def describe_cuts(merged: DataFrame) -> DataFrame:
    """Compute descriptive statistics for each symbol's significant and minor cuts."""
    variables = ("basis_points", "avg_daily_return", "volatility", "monthly_change")
    return describe(select_cuts(merged), variables, _SIGNIFICANCE_KEYS)


def rate_cut_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's cuts with monthly price statistics and a significance flag."""
    return select_cuts(load_merged(spark, data_dir)).select(
        "symbol",
        "rate_date",
        "market",
        "change_type",
        "policy_rate",
        "basis_points",
        "avg_close",
        "avg_daily_return",
        "volatility",
        "monthly_change",
        "significant_cut",
    )


def cut_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize significant and minor cuts, treating the first change in each series as 0."""
    return summarize_cuts(load_merged(spark, data_dir, first=0.0))


def cut_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, median, standard deviation and range of cut metrics by significance."""
    return describe_cuts(load_merged(spark, data_dir))
