"""Correlations and trend lines between rate and price variables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count_distinct, grouping, when

from ratewake.functions.rates import is_cut, abs_rate_change
from ratewake.operators.correlation import (
    correlate,
    fit_line,
    fit_lines,
    labelled_correlation_matrix,
    regression_aggregates,
    rolling_line,
    with_regression_line,
)
from ratewake.operators.events import forward_returns
from ratewake.operators.joins import join_lookup
from ratewake.operators.rows import filter_complete_cases, add_columns, explode_literals
from ratewake.operators.spreading import repartition_by_input_size
from ratewake.plans.cuts.forward import FORWARD_RETURN_COLUMNS
from ratewake.plans.prices.monthly import (
    compute_adjacent_month_changes,
    load_monthly_stats,
)
from ratewake.plans.rates.merged import (
    OBSERVATION_INDEX,
    load_listings,
    load_merged,
    load_rates,
    join_months_to_rates,
)
from ratewake.sources.scratch import materialize

RATE_VARIABLES = ("policy_rate", "rate_change", "basis_points")
PRICE_VARIABLES = ("avg_close", "avg_daily_return", "volatility", "monthly_change")

# The study's primary (feature, target) pair.
RATE_EFFECT_PAIR = ("rate_change", "monthly_change")

# The (x, y) variables of each scatter chart.
SCATTER_CHARTS = {
    "change_scatter": RATE_EFFECT_PAIR,
    "volatility_scatter": ("policy_rate", "volatility"),
}


def rate_price_correlations(merged: DataFrame, **options) -> DataFrame:
    """Run ``correlate`` on every pair of rate and price variables, per symbol."""
    return correlate(merged, RATE_VARIABLES, PRICE_VARIABLES, ["symbol"], **options)


def compute_listwise_correlations(merged: DataFrame) -> DataFrame:
    """Correlate rates with prices on rows complete in all seven variables, omitting p-values."""
    return rate_price_correlations(merged, missing="listwise").drop("p_value")


def stored_rank_correlations(merged: DataFrame) -> DataFrame:
    """Compute Spearman correlations from a stored merged table, no longer partitioned by symbol.

    Ranking sorts one copy of each row per variable pair, so partitions are sized accordingly.
    """
    pair_count = len(RATE_VARIABLES) * len(PRICE_VARIABLES)
    return rate_price_correlations(
        repartition_by_input_size(merged, ["symbol"], copies=pair_count),
        method="spearman",
    )


def select_rate_effect_correlation(
    correlations: DataFrame, output_col: str
) -> DataFrame:
    """Select each symbol's correlation for ``RATE_EFFECT_PAIR`` as ``output_col``."""
    feature, target = RATE_EFFECT_PAIR
    rate_effect = correlations.filter(
        (col("feature") == feature) & (col("target") == target)
    )
    return rate_effect.select("symbol", col("r").alias(output_col))


def pearson_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate-price Pearson correlations and p-values using pairwise deletion."""
    return rate_price_correlations(load_merged(spark, data_dir))


def pearson_listwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations using listwise deletion, with initial changes set to 0."""
    return compute_listwise_correlations(load_merged(spark, data_dir, first=0.0))


def spearman_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rate-price Spearman correlations and p-values, which are robust to price outliers."""
    return rate_price_correlations(load_merged(spark, data_dir), method="spearman")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's correlation matrix of all seven variables, pooled over its symbols."""
    merged = load_merged(spark, data_dir, first=0.0)
    return labelled_correlation_matrix(
        merged, (*RATE_VARIABLES, *PRICE_VARIABLES), ["market"]
    )


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each symbol's trend lines: monthly change on rate change, volatility on policy rate."""
    return fit_scatter_lines(load_merged(spark, data_dir))


def fit_scatter_lines(merged: DataFrame) -> DataFrame:
    """Fit a regression line per symbol and ``SCATTER_CHARTS`` pair, and compute its endpoints."""
    return fit_lines(merged, list(SCATTER_CHARTS.values()), ["symbol"]).selectExpr(
        "symbol",
        "x_name",
        "y_name",
        "n",
        "slope",
        "intercept",
        "r * r AS r_squared",
        "x_min",
        "x_max",
        "intercept + slope * x_min AS y_at_min",
        "intercept + slope * x_max AS y_at_max",
    )


def correlate_events(merged: DataFrame) -> DataFrame:
    """Correlate cut size with each forward return, and rate change with volume, per symbol."""
    observations = forward_returns(merged, OBSERVATION_INDEX, "avg_close").withColumns(
        {"cut_size": when(is_cut(), abs_rate_change()), "volume": col("total_volume")}
    )
    pairs = [
        *[("cut_size", return_col) for return_col in FORWARD_RETURN_COLUMNS],
        ("rate_change", "volume"),
    ]
    return fit_lines(observations, pairs, ["symbol"]).select(
        "symbol", concat_ws("_", "x_name", "y_name").alias("pair_name"), "n", "r"
    )


def event_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how forward returns correlate with cut size, and trading volume with rate changes."""
    return correlate_events(load_merged(spark, data_dir))


def rolling_rate_correlation(
    spark: SparkSession, data_dir: str, window_size: int = 24
) -> DataFrame:
    """Compute each symbol's rolling correlation and slope of monthly change on rate change.

    Uses the last ``window_size`` observations and requires at least half that many complete rows.
    """
    window = OBSERVATION_INDEX.by_row().rowsBetween(1 - window_size, 0)
    rolling_fit = rolling_line(
        load_merged(spark, data_dir),
        *RATE_EFFECT_PAIR,
        window,
        min_rows=window_size // 2
    )
    return rolling_fit.select("symbol", "rate_date", "n", "slope", "r")


def compute_lagged_correlations(
    monthly_stats: DataFrame, listings: DataFrame, rates: DataFrame, max_lag: int = 6
) -> DataFrame:
    """Correlate rate changes with price changes 0 to ``max_lag`` months later, per symbol and lag."""
    lagged_rates = add_columns(
        explode_literals(rates, "delay_months", range(max_lag + 1)),
        month="add_months(trunc(rate_date, 'month'), delay_months)",
    )
    joined = join_months_to_rates(
        compute_adjacent_month_changes(monthly_stats), listings, lagged_rates
    )
    group_keys = ["symbol", "delay_months"]
    return fit_line(joined, "rate_change", "change_pct", group_keys).select(
        *group_keys, "n", "r"
    )


def lagged_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate rate changes with price changes at lags of zero to six months."""
    monthly_stats = load_monthly_stats(spark, data_dir)
    return compute_lagged_correlations(
        monthly_stats, load_listings(spark, data_dir), load_rates(spark, data_dir)
    )


def compare_sectors(merged: DataFrame) -> DataFrame:
    """Compute each sector's correlation with rate changes and its ratio to the pooled value."""
    aggregates = {
        **regression_aggregates(*map(col, RATE_EFFECT_PAIR)),
        "symbol_count": count_distinct("symbol"),
        "is_total": grouping("sector") == 1,
    }
    sector_rollup = filter_complete_cases(merged, RATE_EFFECT_PAIR).rollup("sector")
    fitted_lines = with_regression_line(
        sector_rollup.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    correlations = materialize(
        fitted_lines.select("sector", "symbol_count", "n", "r", "is_total")
    )
    pooled = correlations.filter("is_total").select(col("r").alias("pooled_r"))
    sectors = correlations.filter("sector IS NOT NULL").drop("is_total")
    return add_columns(
        join_lookup(sectors, pooled, []), ratio="try_divide(r, pooled_r)"
    )


def sector_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sectors by their correlation with rate changes."""
    return compare_sectors(load_merged(spark, data_dir))
