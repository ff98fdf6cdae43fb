"""Backtest of a timing strategy that holds a symbol only in the months after rate cuts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    lag,
    lead,
    lit,
    log,
    when,
)

from ratewake.functions.numbers import finite, snap_to_zero
from ratewake.functions.rates import is_cut
from ratewake.operators.joins import asof_join, join_lookup
from ratewake.operators.rows import add_columns, stack, aggregate_by
from ratewake.plans.prices.bars import BAR_INDEX, load_bars
from ratewake.plans.rates.merged import MARKET_RATE_INDEX, load_listings, load_rates

# Holding periods after a cut, in months.
HOLDING_MONTHS = (3, 6)


def compare_timing_strategies(
    bars: DataFrame,
    listings: DataFrame,
    rates: DataFrame,
    horizons: Sequence[int] = HOLDING_MONTHS,
) -> DataFrame:
    """Compare return and drawdown of post-cut timing and buy-and-hold, per symbol and horizon.

    A step is the interval between consecutive positive closes. The position is held for steps that
    start on a cut date or less than ``horizon`` months after it, so only the latest cut matters.
    Equity is tracked as a cumulative log return, and all horizons share one sort of the bars.
    Symbols must have at least two positive closes and a market with rate data.
    """
    listings_with_rates_df = listings.join(rates, "market", "left_semi").select(
        "symbol", "market"
    )
    closes_df = BAR_INDEX.arrange(bars.filter("close_price > 0"))
    steps_df = add_columns(
        join_lookup(closes_df, listings_with_rates_df, ["symbol"]),
        growth=log(lead("close_price").over(BAR_INDEX.by_row())) - log("close_price"),
    ).filter("market IS NOT NULL AND growth IS NOT NULL")
    cuts_df = rates.filter(is_cut()).select("market", *MARKET_RATE_INDEX.order)
    steps_df = asof_join(steps_df, "trade_date", cuts_df, MARKET_RATE_INDEX)

    def is_in_holding_period(months: int) -> Column:
        return coalesce(col("trade_date") < add_months("rate_date", months), lit(False))

    strategies = {
        **{f"after{months}": is_in_holding_period(months) for months in horizons},
        "always": lit(True),
    }
    log_returns = {
        name: when(is_held, col("growth")).otherwise(0.0)
        for name, is_held in strategies.items()
    }
    steps_df = add_columns(
        steps_df,
        **{
            name: F.sum(log_return).over(BAR_INDEX.so_far())
            for name, log_return in log_returns.items()
        },
    )
    step_metrics = {}
    agg_exprs = {"step_count": count("*")}
    for name, is_held in strategies.items():
        peak = greatest(F.max(name).over(BAR_INDEX.so_far()), lit(0.0))
        step_metrics[f"{name}_fall"] = col(name) - peak
        step_metrics[f"{name}_buys"] = is_held & ~lag(is_held, 1, False).over(
            BAR_INDEX.by_row()
        )
        agg_exprs[f"{name}_steps"] = count_if(is_held)
        agg_exprs[f"{name}_trades"] = count_if(f"{name}_buys")
        agg_exprs[f"{name}_return"] = _log_growth_to_percent(F.sum(log_returns[name]))
        agg_exprs[f"{name}_drawdown"] = _log_growth_to_percent(F.min(f"{name}_fall"))

    projections = [
        {
            "horizon": lit(months),
            "held_steps": f"after{months}_steps",
            "trade_count": f"after{months}_trades",
            "timed_return": f"after{months}_return",
            "timed_drawdown": f"after{months}_drawdown",
            "hold_return": "always_return",
            "hold_drawdown": "always_drawdown",
        }
        for months in horizons
    ]
    horizon_col, *metric_cols = projections[0]
    per_symbol_df = aggregate_by(
        steps_df.withColumns(step_metrics), ["symbol"], **agg_exprs
    )
    return stack(per_symbol_df, projections).select(
        "symbol", horizon_col, "step_count", *metric_cols
    )


def _log_growth_to_percent(log_growth: Column) -> Column:
    return snap_to_zero(finite(expm1(log_growth) * 100))


def cut_timing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each symbol for three or six months after every cut against buy-and-hold."""
    bars_df = load_bars(spark, data_dir)
    return compare_timing_strategies(
        bars_df, load_listings(spark, data_dir), load_rates(spark, data_dir)
    )
