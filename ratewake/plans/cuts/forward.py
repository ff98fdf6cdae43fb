"""Forward returns per symbol in the months after each rate cut, the study's main result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratewake.functions.dates import Alignment
from ratewake.operators.events import HORIZONS, forward_returns
from ratewake.operators.index import SeriesIndex
from ratewake.plans.cuts.events import select_cuts
from ratewake.plans.rates.merged import OBSERVATION_INDEX, load_merged
from ratewake.sources.files import export_csv
from ratewake.sources.scratch import resolve_output_folder

CUT_INDEX = SeriesIndex(("symbol",), "cut_date", ("rate_id",))
FORWARD_LEVEL_COLUMNS = tuple(f"level_{months}m" for months in HORIZONS)
FORWARD_RETURN_COLUMNS = tuple(f"return_{months}m" for months in HORIZONS)


def compute_cut_impact(
    merged: DataFrame, align: Alignment = "month_start"
) -> DataFrame:
    """Compute price levels and forward returns at each horizon, per symbol and cut.

    Levels are monthly mean closes. Forward levels come from the merged table, so they are null
    for months without an observation.
    """
    cuts_df = select_cuts(
        forward_returns(merged, OBSERVATION_INDEX, "avg_close", HORIZONS, align)
    )
    return cuts_df.withColumns(
        {"cut_date": col("rate_date"), "level_at_cut": col("avg_close")}
    )


def load_impact(
    spark: SparkSession, data_dir: str, align: Alignment = "month_start"
) -> DataFrame:
    """Load the merged table from ``data_dir`` and apply ``compute_cut_impact``."""
    return compute_cut_impact(load_merged(spark, data_dir), align)


def format_impact_for_export(impact: DataFrame) -> DataFrame:
    """Select the impact table columns to export."""
    return impact.select(
        "symbol",
        "cut_date",
        "policy_rate",
        "basis_points",
        "level_at_cut",
        *FORWARD_LEVEL_COLUMNS,
        *FORWARD_RETURN_COLUMNS,
    )


def cut_forward_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export and return each symbol's returns one, three and six calendar months after a cut."""
    impact_df = format_impact_for_export(load_impact(spark, data_dir))
    return export_csv(
        impact_df, resolve_output_folder(spark, out_dir), "cut_forward_returns"
    )


def cut_forward_returns_day_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns after each cut, treating a month as a range of 28 to 35 days."""
    return format_impact_for_export(load_impact(spark, data_dir, "day_band"))


def cut_forward_returns_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns from each cut to the observation on the same day of a later month."""
    return format_impact_for_export(load_impact(spark, data_dir, "same_day"))
