"""Price statistics by rate change category, policy regime and rate cycle."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.functions.rates import classify_change, policy_regime
from ratewake.operators.events import detect_cycles
from ratewake.operators.rows import aggregate_by
from ratewake.operators.summaries import frequencies
from ratewake.plans.rates.merged import OBSERVATION_INDEX, load_merged

_MONTHLY_CHANGE_AGGREGATES = {
    "row_count": "count(*)",
    "n": "count(monthly_change)",
    "mean_monthly_change": "avg(monthly_change)",
}


def summarize_change_by_category(merged: DataFrame) -> DataFrame:
    """Compute the mean monthly change per symbol and rate change size category."""
    return aggregate_by(
        merged,
        ["symbol", classify_change().alias("change_category")],
        **_MONTHLY_CHANGE_AGGREGATES
    )


def compare_regimes(merged: DataFrame) -> DataFrame:
    """Compute each symbol's mean monthly change and volatility in cut, hold and hike periods."""
    with_regime = merged.withColumn("regime", policy_regime()).filter(
        "regime IS NOT NULL"
    )
    return aggregate_by(
        with_regime,
        ["symbol", "regime"],
        **_MONTHLY_CHANGE_AGGREGATES,
        mean_volatility="avg(volatility)"
    )


def compute_rate_cycle_returns(merged: DataFrame) -> DataFrame:
    """Compute each symbol's return per cutting or hiking cycle. Holds do not end a cycle."""
    rate_moves = merged.withColumn("direction", policy_regime()).filter(
        "direction != 'hold'"
    )
    cycles = detect_cycles(
        rate_moves, OBSERVATION_INDEX, "direction", "basis_points", "avg_close"
    )
    return cycles.withColumnRenamed("total_size", "total_basis_points")


def classify_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean monthly change for significant and minor cuts and hikes, and for holds."""
    return summarize_change_by_category(load_merged(spark, data_dir))


def regime_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare return and volatility across cut, hold and hike periods."""
    return compare_regimes(load_merged(spark, data_dir))


def policy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cutting and hiking cycles of each symbol's market, with its return per cycle."""
    return compute_rate_cycle_returns(load_merged(spark, data_dir))


def change_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations with a non-null average close by sector and change type."""
    priced_observations = load_merged(spark, data_dir).filter("avg_close IS NOT NULL")
    counts = frequencies(priced_observations, ["change_type"], within=["sector"])
    return counts.withColumnRenamed("percent_of_group", "percent_of_sector")
