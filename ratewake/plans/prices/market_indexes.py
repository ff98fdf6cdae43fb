"""Build an equity index per market for analysis against that market's policy rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expm1,
    lag,
    lit,
    log,
    unix_date,
    when,
)

from ratewake.functions.numbers import finite, snap_to_zero
from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import join_lookup
from ratewake.operators.rows import add_columns, get_latest_per_key, aggregate_by
from ratewake.plans.prices.bars import BAR_INDEX, BENCHMARK_SYMBOL, load_bars
from ratewake.plans.rates.merged import load_listings
from ratewake.sources.scratch import resolve_output_folder
from ratewake.sources.tables import save_table

MARKET_DAY_INDEX = SeriesIndex(("market",), "trade_date")
BASE_INDEX_LEVEL = 100


def build_chained_indexes(
    bars: DataFrame, listings: DataFrame, benchmark: str = BENCHMARK_SYMBOL
) -> DataFrame:
    """Build an equal-weighted, chain-linked index per market and trading day.

    Constituents are the symbols, excluding ``benchmark``, with a positive close on both the
    current day and the market's previous trading day. The index moves by the geometric mean of
    their price ratios and is unchanged on days with no constituents.

    Bars are pre-aggregated by their own previous trading date. Only the latest of those dates can
    match the market's, so the feed is scanned once and any market reduces to one row per day.
    """
    closes = bars.filter((col("close_price") > 0) & (col("symbol") != benchmark))
    log_returns = add_columns(
        join_lookup(BAR_INDEX.arrange(closes), listings, ["symbol"]),
        since=coalesce(
            lag(unix_date("trade_date")).over(BAR_INDEX.by_row()), lit(-(2**31))
        ),
        growth=log("close_price") - log(lag("close_price").over(BAR_INDEX.by_row())),
    ).filter("market IS NOT NULL")
    day_keys = ["market", "trade_date"]
    aggregated = aggregate_by(
        log_returns, [*day_keys, "since"], symbols="count(*)", growth="avg(growth)"
    )
    is_consecutive = col("since") == lag(unix_date("trade_date")).over(
        MARKET_DAY_INDEX.by_row()
    )
    daily_factors = add_columns(
        get_latest_per_key(aggregated, day_keys, ["since"]),
        member_count=when(is_consecutive, col("symbols")).otherwise(0),
        log_factor=when(is_consecutive, col("growth")),
    )
    log_level = F.sum(coalesce("log_factor", lit(0.0))).over(MARKET_DAY_INDEX.so_far())
    return daily_factors.select(
        *day_keys,
        "member_count",
        snap_to_zero(finite(expm1("log_factor") * 100)).alias("index_return"),
        finite(BASE_INDEX_LEVEL * exp(log_level)).alias("index_level"),
    )


def market_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a daily index of each market's symbols, starting at 100."""
    indexes = build_chained_indexes(
        load_bars(spark, data_dir), load_listings(spark, data_dir)
    )
    return save_table(indexes, resolve_output_folder(spark, out_dir), "market_index")
