"""Price sensitivity to policy rates: by sector, across the full panel and by symbol cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ratewake.operators.clustering import cluster_points
from ratewake.operators.correlation import fit_lines
from ratewake.operators.panel import fit_two_way_fixed_effects
from ratewake.operators.robust import fit_huber_regression
from ratewake.operators.rows import aggregate_by
from ratewake.plans.rates.merged import OBSERVATION_INDEX, load_merged
from ratewake.plans.statistics.correlations import RATE_EFFECT_PAIR

# A monthly change is an outlier if its absolute residual exceeds this many percentage points.
OUTLIER_THRESHOLD = 5.0
MIN_SECTOR_ROWS = 30

# The correlations in a symbol's sensitivity profile, and the minimum sample size for each.
PROFILE_CORRELATION_PAIRS = {
    "r_change": RATE_EFFECT_PAIR,
    "r_level": ("policy_rate", "monthly_change"),
    "r_volatility": ("policy_rate", "volatility"),
}
MIN_PROFILE_ROWS = 12


def compute_sensitivity_profiles(merged: DataFrame) -> DataFrame:
    """Correlate ``PROFILE_CORRELATION_PAIRS`` per symbol, with null where a sample is too small."""
    fits = fit_lines(merged, list(PROFILE_CORRELATION_PAIRS.values()), ["symbol"])
    has_min_rows = col("n") >= MIN_PROFILE_ROWS
    correlations = {
        name: F.max(
            when(has_min_rows & (col("x_name") == x) & (col("y_name") == y), col("r"))
        )
        for name, (x, y) in PROFILE_CORRELATION_PAIRS.items()
    }
    return aggregate_by(fits, ["symbol"], **correlations)


def robust_rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each sector's rate sensitivity by Huber regression to downweight crashes and bad prices."""
    merged = load_merged(spark, data_dir)
    return fit_huber_regression(
        merged, *RATE_EFFECT_PAIR, ["sector"], OUTLIER_THRESHOLD, MIN_SECTOR_ROWS
    )


def panel_rate_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rate changes, controlling for symbol and month fixed effects."""
    effect = fit_two_way_fixed_effects(
        load_merged(spark, data_dir), OBSERVATION_INDEX, *RATE_EFFECT_PAIR
    )
    return effect.withColumnRenamed("series_count", "symbol_count")


def sensitivity_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster symbols by return and volatility correlation with rates, as an alternative to sectors."""
    profiles = compute_sensitivity_profiles(load_merged(spark, data_dir))
    return cluster_points(profiles, list(PROFILE_CORRELATION_PAIRS), clusters)
