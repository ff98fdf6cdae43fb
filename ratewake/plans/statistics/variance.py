"""ANOVA and Tukey HSD tests for differences in returns between rate change types."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.operators.anova import anova, tukey_hsd
from ratewake.plans.rates.merged import load_merged


def anova_table(merged: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of mean daily return by change type, per symbol."""
    return anova(merged, "avg_daily_return", "change_type", ["symbol"])


def tukey_table(merged: DataFrame) -> DataFrame:
    """Run Tukey's HSD test on mean daily return for each pair of change types, per symbol."""
    comparisons = tukey_hsd(merged, "avg_daily_return", "change_type", ["symbol"])
    return comparisons.withColumnsRenamed({"level_a": "type_a", "level_b": "type_b"})


def anova_by_change_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each symbol's mean daily return differs by change type."""
    return anova_table(load_merged(spark, data_dir))


def tukey_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare change types pairwise, with simultaneous 95% confidence intervals."""
    return tukey_table(load_merged(spark, data_dir))
