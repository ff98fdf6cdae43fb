"""Schemas and paths of the input tables."""

from pyspark.sql import DataFrame, SparkSession

BAR_VALUES_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"

SCHEMAS = {
    # Raw price feed. A bar may be sent multiple times; rows with the same feed_id are duplicates.
    "daily_prices": (
        f"feed_id bigint, symbol string, trade_date string, {BAR_VALUES_SCHEMA}, "
        "sent_at timestamp_ntz"
    ),
    # A market's policy rate on a date, with the published change. rate_id is unique.
    "policy_rates": (
        "rate_id bigint, market string, rate_date date, policy_rate double, rate_change double, "
        "change_type string, basis_points int"
    ),
    # Security master, one row per symbol. The market determines which policy rates apply.
    "instruments": (
        "symbol string, instrument_name string, market string, sector string, profile_text string"
    ),
    # Subsequent corrections to bars. Rows with the same correction_id are duplicates.
    "price_corrections": (
        "correction_id bigint, symbol string, trade_date date, is_delete boolean, "
        f"{BAR_VALUES_SCHEMA}, issued_at timestamp_ntz, reason_text string"
    ),
    # Downloaded CSV files, one row per line.
    "price_file_lines": (
        "line_id bigint, file_name string, symbol string, line_no bigint, line_text string"
    ),
    "rate_file_lines": (
        "line_id bigint, file_name string, market string, line_no bigint, line_text string"
    ),
    # Labeled dates that annotate a market's charts.
    "chart_markers": "marker_id bigint, market string, marker_date date, marker_name string",
}


def input_path(data_dir: str, table: str) -> str:
    """Return the path to an input table's Parquet file or folder."""
    return f"{data_dir}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(data_dir, table))
