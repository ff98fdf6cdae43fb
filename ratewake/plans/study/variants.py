"""Reconciliation of the two study variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ratewake.functions.dates import Alignment
from ratewake.functions.numbers import snap_to_zero
from ratewake.functions.rates import is_cut
from ratewake.operators.events import forward_returns
from ratewake.operators.index import SeriesIndex
from ratewake.operators.periods import compute_period_stats
from ratewake.operators.rows import add_columns, stack, union_all, explode_literals
from ratewake.operators.summaries import reconcile
from ratewake.plans.cuts.forward import FORWARD_RETURN_COLUMNS
from ratewake.plans.prices.bars import load_bars
from ratewake.plans.prices.returns import with_daily_return
from ratewake.plans.rates.merged import (
    OBSERVATION_INDEX,
    load_listings,
    load_merged,
    load_rates,
    merge_rates,
)
from ratewake.plans.statistics.correlations import rate_price_correlations
from ratewake.plans.statistics.regressions import RATE_MODEL
from ratewake.plans.study.runs import build_day_band_tables, build_day_band_summary
from ratewake.sources.scratch import materialize
from ratewake.sources.together import run_concurrently

_MONTHLY_MEASURES = ("avg_daily_return", "volatility", "monthly_change")


def compare_variants(
    bars: DataFrame, listings: DataFrame, rates: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compare the full study (left) with the day-band variant (right) per symbol and measure."""
    monthly_stats = materialize(_compute_monthly_stats_by_variant(bars))

    def compute_measures(
        first_return: float | None, align: Alignment, missing: str
    ) -> DataFrame:
        variant_stats = monthly_stats.filter(col("first").eqNullSafe(first_return))
        return _unpivot_measures(
            materialize(merge_rates(variant_stats, listings, rates, first_return)),
            align,
            missing,
        )

    left, right = run_concurrently(
        bars.sparkSession,
        full=lambda: compute_measures(None, "month_start", "pairwise"),
        day_band=lambda: compute_measures(0.0, "day_band", "listwise"),
    ).values()
    comparison = reconcile(
        left, right, "value", ["symbol", "measure"], ["item"], tolerance
    )
    return add_columns(
        comparison,
        max_difference=snap_to_zero("max_difference"),
        agrees="one_sided = 0 AND differing = 0",
    ).drop("left_only", "right_only", "matched", "null_mismatches")


def _compute_monthly_stats_by_variant(bars: DataFrame) -> DataFrame:
    """Compute monthly statistics for each first-bar return (null or 0.0) in a single pass."""
    variant_bars = explode_literals(with_daily_return(bars), "first", [None, 0.0])
    returns = add_columns(
        variant_bars, daily_return="IF(prev_close IS NULL, first, daily_return)"
    )
    index = SeriesIndex(("symbol", "first"), "trade_date")
    monthly_stats = compute_period_stats(
        returns, index, "close_price", "daily_return", "volume"
    )
    return monthly_stats.drop("total_volume")


def _unpivot_measures(merged: DataFrame, align: Alignment, missing: str) -> DataFrame:
    """Return a variant's results in long format: symbol, measure, item and value."""
    measure_exprs = {name: col(name) for name in _MONTHLY_MEASURES}
    # Keep non-cut observations as nulls so that symbols without cuts still report these measures.
    measure_exprs |= {
        name: when(is_cut(), col(name)) for name in FORWARD_RETURN_COLUMNS
    }
    cases = [
        {"measure": lit(name), "value": value} for name, value in measure_exprs.items()
    ]
    observations = stack(
        forward_returns(merged, OBSERVATION_INDEX, "avg_close", align=align), cases
    )
    return union_all(
        [
            observations.selectExpr(
                "symbol", "measure", "string(rate_id) AS item", "value"
            ),
            rate_price_correlations(merged, missing=missing).selectExpr(
                "symbol",
                "'r' AS measure",
                "concat(feature, ' ', target) AS item",
                "r AS value",
            ),
            RATE_MODEL.fit(merged, ["symbol"]).selectExpr(
                "symbol",
                "'intercept' AS measure",
                "'' AS item",
                "terms[0].estimate AS value",
            ),
        ]
    )


def reconcile_study_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the variants' counts, means and values with a tolerance of 0.01."""
    bars = load_bars(spark, data_dir)
    return compare_variants(
        bars, load_listings(spark, data_dir), load_rates(spark, data_dir)
    )


def study_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-band variant's four key metrics per symbol from the input tables."""
    return build_day_band_summary(
        build_day_band_tables(materialize(load_merged(spark, data_dir, first=0.0)))
    )
