"""Human-readable report of the rate cut impact table."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.functions.display import display_date, number_text, percent_text, tone
from ratewake.operators.events import HORIZONS
from ratewake.plans.cuts.forward import load_impact
from ratewake.sources.files import export_csv
from ratewake.sources.scratch import resolve_output_folder

# Maps column names to their headers in the exported report.
COLUMN_LABELS = {
    "symbol": "Symbol",
    "cut_date": "ISO Date",
    "date_text": "Date of Cut",
    "basis_points": "Basis Points Cut",
    "level_text": "Level at Cut",
    **{f"text_{months}m": f"{months}-Month Return (%)" for months in HORIZONS},
    **{f"tone_{months}m": f"{months}-Month Tone" for months in HORIZONS},
}


def format_impact(impact: DataFrame) -> DataFrame:
    """Format dates, levels and returns for display, and add a tone column for each return.

    Missing values are shown as ``N/A``.
    """
    formatted_df = impact.select(
        "symbol",
        "cut_date",
        display_date("cut_date").alias("date_text"),
        "basis_points",
        number_text("level_at_cut").alias("level_text"),
        *[
            percent_text(f"return_{months}m").alias(f"text_{months}m")
            for months in HORIZONS
        ],
    )
    return formatted_df.withColumns(
        {f"tone_{months}m": tone(f"text_{months}m") for months in HORIZONS}
    )


def write_impact_report(impact: DataFrame, out_dir: str) -> DataFrame:
    """Write the report as CSV with ``COLUMN_LABELS`` as headers.

    The returned DataFrame uses the internal column names.
    """
    labelled_df = format_impact(impact).withColumnsRenamed(COLUMN_LABELS)
    return export_csv(labelled_df, out_dir, "cut_impact_report").toDF(*COLUMN_LABELS)


def cut_impact_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the formatted report of cuts and their forward returns."""
    return write_impact_report(
        load_impact(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
