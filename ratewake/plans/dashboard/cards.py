"""Per-symbol summary metrics for dashboard cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, trunc, when, year

from ratewake.functions.columns import ColumnLike
from ratewake.functions.numbers import percent_change
from ratewake.functions.rates import is_cut
from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import join_lookup, left_join_all
from ratewake.operators.rows import add_columns, aggregate_by
from ratewake.operators.series import latest_snapshot, total_return
from ratewake.plans.prices.bars import BAR_INDEX, load_bars
from ratewake.plans.prices.monthly import MONTH_INDEX
from ratewake.plans.rates.merged import MARKET_RATE_INDEX, load_listings, load_rates
from ratewake.sources.files import export_json
from ratewake.sources.scratch import resolve_output_folder

# Start date for the total return, and the date range that defines recent cuts.
RETURN_START_DATE = "2020-01-01"
RECENT_CUTS_DATE_RANGE = ("2024-01-01", "2025-12-31")


def sum_cut_basis_points(rates: DataFrame, group_by: Sequence[ColumnLike]) -> DataFrame:
    """Return the signed sum of the cuts in each group, in basis points."""
    return aggregate_by(
        rates.filter(is_cut()), group_by, cut_basis_points="sum(basis_points)"
    )


def _with_cut_percentage_points(df: DataFrame) -> DataFrame:
    return add_columns(
        df.fillna({"cut_basis_points": 0}), cut_points="cut_basis_points / 100"
    )


def build_snapshot_cards(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compare each symbol's latest bar with the previous one, without skipping null closes."""
    return latest_snapshot(
        BAR_INDEX.arrange(bars), BAR_INDEX, "close_price"
    ).selectExpr(
        "symbol",
        "trade_date AS last_date",
        "close_price AS last_close",
        "previous_time AS prev_date",
        "previous AS prev_close",
        "change_abs",
        "change_pct",
        *keep,
    )


def build_price_cards(
    bars: DataFrame, start_date: str = RETURN_START_DATE
) -> DataFrame:
    """Return each symbol's last close, month-over-month change and return since ``start_date``."""
    date_in_range = when(col("trade_date") >= start_date, col("trade_date"))
    month_ends_df = aggregate_by(
        BAR_INDEX.arrange(bars.filter("close_price IS NOT NULL")),
        ["symbol", trunc("trade_date", "month").alias("month")],
        last_date="max(trade_date)",
        last_close="max_by(close_price, trade_date)",
        base_date=F.min(date_in_range),
        base=min_by("close_price", date_in_range),
    ).withColumn("base", min_by("base", "base_date").over(MONTH_INDEX.so_far()))
    return latest_snapshot(month_ends_df, MONTH_INDEX, "last_close").select(
        "symbol",
        "last_date",
        "last_close",
        col("change_pct").alias("month_change"),
        percent_change("last_close", "base").alias("total_return"),
    )


def build_overview_cards(
    bars: DataFrame,
    listings: DataFrame,
    rates: DataFrame,
    date_range: tuple[str, str] = RECENT_CUTS_DATE_RANGE,
) -> DataFrame:
    """Enrich the output of ``build_price_cards`` with market rate metrics.

    Adds the current rate, the latest rate change and the sum of the cuts within ``date_range``.
    """
    prices_df = build_price_cards(bars)
    with_market_df = join_lookup(prices_df, listings, ["symbol"])
    current_rates_df = latest_snapshot(
        rates.filter("policy_rate IS NOT NULL"), MARKET_RATE_INDEX, "policy_rate"
    )
    current_rates_df = current_rates_df.selectExpr(
        "market", "policy_rate AS current_rate", "change_abs AS rate_move"
    )
    cuts_df = sum_cut_basis_points(
        rates.filter(col("rate_date").between(*date_range)), ["market"]
    )
    cards_df = left_join_all(
        [with_market_df, current_rates_df, cuts_df], ["market"]
    ).select(
        "symbol",
        "market",
        *prices_df.columns[1:],
        "current_rate",
        "rate_move",
        "cut_basis_points",
    )
    return _with_cut_percentage_points(cards_df)


def build_yearly_review(
    bars: DataFrame, listings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the first-to-last close return and the market's total cuts, per symbol and year."""
    year_index = SeriesIndex(("symbol", "year"), "trade_date")
    returns_df = total_return(
        bars.withColumn("year", year("trade_date")), year_index, "close_price"
    )
    returns_df = returns_df.withColumnsRenamed(
        {"first_value": "first_close", "last_value": "last_close"}
    )
    cuts_df = sum_cut_basis_points(rates, ["market", year("rate_date").alias("year")])
    joined_df = join_lookup(
        join_lookup(returns_df, listings, ["symbol"]), cuts_df, ["market", "year"]
    )
    return _with_cut_percentage_points(
        joined_df.select(*returns_df.columns, "market", "cut_basis_points")
    )


def dashboard_feed_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each symbol's overview cards as JSON for a front end, and return them."""
    bars_df = load_bars(spark, data_dir)
    cards_df = build_overview_cards(
        bars_df, load_listings(spark, data_dir), load_rates(spark, data_dir)
    )
    return export_json(
        cards_df, resolve_output_folder(spark, out_dir), "dashboard_feed"
    )


def latest_price_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close and its change from the previous trading day."""
    return build_snapshot_cards(load_bars(spark, data_dir))


def yearly_returns_and_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annual return and the sum of its market's rate cuts in that year."""
    bars_df = load_bars(spark, data_dir)
    return build_yearly_review(
        bars_df, load_listings(spark, data_dir), load_rates(spark, data_dir)
    )
