"""Deduplicate the raw price feed to one bar per symbol and trading day.

This is the only step exposed to the feed's data skew: an index may resend its bar all day.
Those versions are deduplicated across many tasks, so downstream steps see at most one row per
symbol and day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, lit, pmod, xxhash64

from ratewake.functions.columns import matches
from ratewake.functions.dates import (
    ISO_DATE_PATTERN,
    parse_date,
    shift_months,
    year_month,
)
from ratewake.functions.display import display_date
from ratewake.functions.numbers import finite
from ratewake.operators.events import HORIZONS
from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import join_lookup
from ratewake.operators.ranking import add_global_row_number, get_shuffle_partitions
from ratewake.operators.rows import get_latest_per_key, aggregate_by
from ratewake.operators.spreading import (
    needs_more_partitions,
    repartition_by_input_size,
)
from ratewake.sources.files import export_csv
from ratewake.sources.inputs import read_input
from ratewake.sources.scratch import resolve_output_folder
from ratewake.sources.tables import save_table
from ratewake.sources.together import run_concurrently

BAR_INDEX = SeriesIndex(("symbol",), "trade_date")
BAR_KEYS = ("symbol", "trade_date")
BAR_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*BAR_PRICE_COLUMNS, "volume")

# The symbol of the index that other symbols are measured against.
BENCHMARK_SYMBOL = "IDX001"

# A gap between bars of more than this many days indicates a trading suspension, not a weekend.
LONG_GAP_DAYS = 7

# Spark pads part file numbers to five digits; beyond that, file names no longer sort numerically.
_MAX_ORDERED_FILES = 100_000

# Number of salt buckets used to spread one bar's versions across tasks in a large feed.
_NUM_SALT_BUCKETS = 64


def parse_valid_trade_dates(feed: DataFrame) -> DataFrame:
    """Cast ``trade_date`` to a date, dropping rows without a valid ``yyyy-MM-dd`` value."""
    well_formed = feed.filter(matches("trade_date", ISO_DATE_PATTERN))
    parsed = well_formed.withColumn("trade_date", col("trade_date").try_cast("date"))
    return parsed.filter("trade_date IS NOT NULL")


def with_finite_prices(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite prices with nulls."""
    return df.withColumns(
        {price_col: finite(price_col) for price_col in BAR_PRICE_COLUMNS}
    )


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Keep the row with the highest ``feed_id`` per symbol and day, even if it contains nulls."""
    versions = parse_valid_trade_dates(feed).select(
        *BAR_KEYS, "feed_id", *BAR_VALUE_COLUMNS
    )
    if needs_more_partitions(versions):
        versions = repartition_by_input_size(
            _get_latest_per_salt_bucket(versions), BAR_INDEX.keys
        )
    return with_finite_prices(get_latest_per_key(versions, BAR_KEYS, ["feed_id"]))


def _get_latest_per_salt_bucket(versions: DataFrame) -> DataFrame:
    """Reduce each bar to at most ``_NUM_SALT_BUCKETS`` versions, including the latest.

    Spark only deduplicates map-side before a shuffle that it sizes itself. With an explicit
    repartition, salting is needed to keep a frequently resent bar from overloading one task.
    """
    salted_keys = [*BAR_KEYS, "_lane"]
    salted = versions.withColumn(
        "_lane", pmod(xxhash64("feed_id"), lit(_NUM_SALT_BUCKETS))
    )
    return get_latest_per_key(
        repartition_by_input_size(salted, salted_keys), salted_keys, ["feed_id"]
    ).drop("_lane")


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price feed in ``data_dir`` and deduplicate it into daily bars."""
    return deduplicate_feed(read_input(spark, data_dir, "daily_prices"))


def published_bars(bars: DataFrame) -> DataFrame:
    """Project bars onto the output table schema, adding the ``year_month`` period key."""
    return bars.select(
        *BAR_KEYS, year_month("trade_date").alias("year_month"), *BAR_VALUE_COLUMNS
    )


def store_bars(feed: DataFrame, library: str) -> DataFrame:
    """Write the ``daily_bars`` table, quarantining rows with invalid dates in ``undated_prices``."""
    invalid_date_rows = feed.filter(parse_date("trade_date").isNull())
    # Sort by date so that readers filtering on a few months can skip most of each file.
    bars = published_bars(deduplicate_feed(feed).sortWithinPartitions("trade_date"))
    stored = run_concurrently(
        feed.sparkSession,
        bars=lambda: save_table(bars, library, "daily_bars"),
        undated=lambda: save_table(invalid_date_rows, library, "undated_prices"),
    )
    return stored["bars"]


def daily_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the study's base table, with one bar per symbol and trading day."""
    return store_bars(
        read_input(spark, data_dir, "daily_prices"),
        resolve_output_folder(spark, out_dir),
    )


def forward_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's period key, display date, and month-start and same-day horizon dates."""
    horizon_dates = [
        shift_months("trade_date", months, align).alias(f"{prefix}_{months}m")
        for prefix, align in (("start", "month_start"), ("same_day", "same_day"))
        for months in HORIZONS
    ]
    return load_bars(spark, data_dir).select(
        *BAR_KEYS,
        year_month("trade_date").alias("year_month"),
        display_date("trade_date").alias("date_text"),
        *horizon_dates,
    )


def ordered_history_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all bars, numbered by date and symbol, to CSV files whose names sort in row order."""
    bars = load_bars(spark, data_dir).select("trade_date", "symbol", *BAR_VALUE_COLUMNS)
    num_partitions = (
        _MAX_ORDERED_FILES
        if get_shuffle_partitions(bars) > _MAX_ORDERED_FILES
        else None
    )
    numbered = add_global_row_number(
        bars, ["trade_date", "symbol"], partitions=num_partitions
    )
    return export_csv(numbered, resolve_output_folder(spark, out_dir), "price_history")


def compute_feed_quality_metrics(feed: DataFrame) -> DataFrame:
    """Return one row that reconciles feed row counts and counts data quality issues in the bars."""
    messages = aggregate_by(
        feed,
        ["feed_id"],
        copies="count(*)",
        undated=F.max(parse_date("trade_date").isNull()),
    )
    feed_metrics = aggregate_by(
        messages,
        [],
        raw_rows="coalesce(sum(copies), 0)",
        repeated_rows="coalesce(sum(copies - 1), 0)",
        bad_date_rows="count_if(undated)",
    )
    gap_days = datediff("trade_date", lag("trade_date").over(BAR_INDEX.by_row()))
    bar_metrics = aggregate_by(
        BAR_INDEX.arrange(deduplicate_feed(feed)).withColumn("gap", gap_days),
        [],
        bar_count="count(*)",
        symbol_count="count_if(gap IS NULL)",
        first_date="min(trade_date)",
        last_date="max(trade_date)",
        mean_close="avg(close_price)",
        null_closes="count_if(close_price IS NULL)",
        nonpositive_closes="count_if(close_price <= 0)",
        inverted_ranges="count_if(high_price < low_price)",
        negative_volumes="count_if(volume < 0)",
        long_gaps=f"count_if(gap > {LONG_GAP_DAYS})",
    )
    superseded_expr = (
        "raw_rows - repeated_rows - bad_date_rows - bar_count AS superseded_rows"
    )
    return join_lookup(bar_metrics, feed_metrics, []).selectExpr(
        *feed_metrics.columns, superseded_expr, *bar_metrics.columns
    )


def price_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, the mean close and data quality issues as a check before the study."""
    return compute_feed_quality_metrics(read_input(spark, data_dir, "daily_prices"))
