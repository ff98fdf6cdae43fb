"""The study's central table: rate observations joined to each symbol's monthly statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from ratewake.functions.dates import year_month
from ratewake.functions.numbers import finite, snap_to_zero
from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import join_lookup, period_join
from ratewake.operators.series import pct_change
from ratewake.plans.prices.monthly import (
    MONTH_STATS,
    MONTH_INDEX,
    load_monthly_stats,
    with_month_change,
)
from ratewake.sources.files import export_csv
from ratewake.sources.inputs import read_input
from ratewake.sources.scratch import resolve_output_folder

# Observations with the same market and date are all retained, ordered by rate_id.
MARKET_RATE_INDEX = SeriesIndex(("market",), "rate_date", ("rate_id",))
OBSERVATION_INDEX = SeriesIndex(("symbol",), "rate_date", ("rate_id",))

RATE_VALUE_COLUMNS = ("policy_rate", "rate_change", "change_type", "basis_points")


def clean_rates(rates: DataFrame) -> DataFrame:
    """Replace NaN and infinite rates and rate changes with null."""
    return rates.withColumns(
        {col_name: finite(col_name) for col_name in ("policy_rate", "rate_change")}
    )


def load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the rate observations in ``data_dir``."""
    return clean_rates(read_input(spark, data_dir, "policy_rates"))


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the market and sector of each listed symbol."""
    return read_input(spark, data_dir, "instruments").select(
        "symbol", "market", "sector"
    )


def join_months_to_rates(
    monthly_stats: DataFrame, listings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Join each listed symbol's monthly statistics to the rate observations of its market.

    Returns one row per symbol and observation, with null statistics if the symbol has no bars in
    that month. Joins on the month of ``rate_date`` unless ``rates`` has its own ``month`` column.
    """
    if "month" not in rates.columns:
        rates = rates.withColumn("month", trunc("rate_date", "month"))
    value_columns = [
        col_name
        for col_name in monthly_stats.columns
        if col_name not in ("symbol", "month")
    ]
    listed_stats = join_lookup(monthly_stats, listings, ["symbol"], "inner")
    return period_join(listed_stats, rates, MONTH_INDEX, ["market"], value_columns)


def merge_rates(
    monthly_stats: DataFrame,
    listings: DataFrame,
    rates: DataFrame,
    first: float | None = None,
) -> DataFrame:
    """Apply ``join_months_to_rates`` and add ``monthly_change``.

    The change is computed between consecutive observations, so a month's second observation gets 0.
    It defaults to ``first`` when there is no previous average close.
    """
    joined = join_months_to_rates(monthly_stats, listings, rates)
    with_change = pct_change(
        joined, OBSERVATION_INDEX, "avg_close", "monthly_change", first=first
    )
    return with_change.withColumn(
        "monthly_change", snap_to_zero("monthly_change")
    ).drop("previous")


def load_merged(
    spark: SparkSession, data_dir: str, first: float | None = None
) -> DataFrame:
    """Build the merged table from ``data_dir``. ``first`` applies to daily and monthly changes."""
    monthly_stats = load_monthly_stats(spark, data_dir, first)
    return merge_rates(
        monthly_stats,
        load_listings(spark, data_dir),
        load_rates(spark, data_dir),
        first,
    )


def published_merged(merged: DataFrame) -> DataFrame:
    """Project the merged table to its export schema."""
    period = year_month("rate_date").alias("year_month")
    return merged.select(
        "symbol",
        "rate_date",
        "market",
        period,
        *RATE_VALUE_COLUMNS,
        *MONTH_STATS,
        "monthly_change"
    )


def merged_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the merged table as CSV and return it."""
    merged = published_merged(load_merged(spark, data_dir))
    return export_csv(merged, resolve_output_folder(spark, out_dir), "merged_analysis")


def merged_analysis_zero_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table with changes defaulting to 0 when there is no previous value."""
    return published_merged(load_merged(spark, data_dir, first=0.0))


def merged_analysis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged table with month-over-month changes, shared by a month's observations."""
    monthly_stats = with_month_change(load_monthly_stats(spark, data_dir))
    joined = join_months_to_rates(
        monthly_stats, load_listings(spark, data_dir), load_rates(spark, data_dir)
    )
    return published_merged(joined.withColumnRenamed("change_pct", "monthly_change"))
