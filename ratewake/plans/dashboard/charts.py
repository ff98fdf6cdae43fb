"""Datasets for dashboard charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import asof_join, join_lookup
from ratewake.operators.periods import sample_by_period
from ratewake.operators.rows import filter_complete_cases
from ratewake.operators.sampling import stratified_sample
from ratewake.plans.prices.bars import BAR_KEYS, BAR_INDEX, load_bars
from ratewake.plans.rates.merged import (
    MARKET_RATE_INDEX,
    load_listings,
    load_merged,
    load_rates,
)
from ratewake.plans.statistics.correlations import RATE_EFFECT_PAIR
from ratewake.sources.inputs import read_input

# When markers share a date, the highest marker_id takes precedence.
MARKER_INDEX = SeriesIndex(("market",), "marker_date", ("marker_id",))


def get_quarter_opening_values(
    bars: DataFrame, listings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return each symbol's first close and its market's first rate in each quarter."""
    first_closes_df = join_lookup(
        sample_by_period(bars, BAR_INDEX, "close_price"), listings, ["symbol"]
    )
    first_rates_df = sample_by_period(rates, MARKET_RATE_INDEX, "policy_rate")
    return join_lookup(
        first_closes_df, first_rates_df, ["market", "quarter"]
    ).selectExpr(
        "symbol", "quarter AS quarter_start", "trade_date", "close_price", "policy_rate"
    )


def with_latest_marker(
    bars: DataFrame, listings: DataFrame, markers: DataFrame
) -> DataFrame:
    """As-of join each close to its market's latest marker and add the days since that marker."""
    return asof_join(
        join_lookup(bars, listings, ["symbol"]), "trade_date", markers, MARKER_INDEX
    ).select(
        *BAR_KEYS,
        "close_price",
        "marker_date",
        "marker_name",
        datediff("trade_date", "marker_date").alias("days_since"),
    )


def quarterly_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample prices and rates to one observation per quarter for the overview charts."""
    bars_df = load_bars(spark, data_dir)
    return get_quarter_opening_values(
        bars_df, load_listings(spark, data_dir), load_rates(spark, data_dir)
    )


def annotate_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each bar with the latest chart marker as of its trade date."""
    markers_df = read_input(spark, data_dir, "chart_markers")
    return with_latest_marker(
        load_bars(spark, data_dir), load_listings(spark, data_dir), markers_df
    )


def scatter_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 500,
    column_pair: tuple[str, str] = RATE_EFFECT_PAIR,
) -> DataFrame:
    """Return a deterministic uniform sample per market for a scatter plot of two merged columns."""
    points_df = filter_complete_cases(load_merged(spark, data_dir), column_pair)
    id_cols = ["symbol", "rate_date", "rate_id"]
    points_df = points_df.select(*id_cols, "market", *column_pair)
    return stratified_sample(points_df, ["market"], id_cols, size).drop("rate_id")
