"""Ingest price files from a secondary provider and published policy rate files."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from ratewake.functions.dates import year_month
from ratewake.functions.numbers import snap_to_zero
from ratewake.operators.csv_lines import (
    LINE_STATUSES,
    FileSchema,
    audit_files,
    infer_schemas,
    validate_lines,
    find_bad_header_files,
    get_latest_records,
    get_rejected_lines,
)
from ratewake.operators.joins import join_lookup
from ratewake.operators.rows import aggregate_by, union_all
from ratewake.operators.summaries import reconcile
from ratewake.plans.prices.bars import load_bars
from ratewake.sources.inputs import read_input
from ratewake.sources.scratch import materialize, resolve_output_folder
from ratewake.sources.tables import save_table
from ratewake.sources.text_files import read_lines
from ratewake.sources.together import run_concurrently

PRICE_FILE_LAYOUT = FileSchema(
    owner="symbol",
    fields=(
        ("Date", "trade_date", "date"),
        ("Open", "open_price", "double"),
        ("High", "high_price", "double"),
        ("Low", "low_price", "double"),
        ("Close", "close_price", "double"),
        ("Volume", "volume", "bigint"),
    ),
)
RATE_FILE_LAYOUT = FileSchema(
    owner="market",
    fields=(
        ("Date", "rate_date", "date"),
        ("Policy_Rate", "policy_rate", "double"),
        ("Rate_Change", "rate_change", "double"),
        ("Change_Type", "change_type", "string"),
        ("Basis_Points", "basis_points", "int"),
    ),
)


def store_price_files(lines: DataFrame, library: str) -> DataFrame:
    """Write the ``imported_prices`` table, with invalid lines in ``imported_prices_rejected``."""
    return _store_prices(_validate_file_lines(lines, PRICE_FILE_LAYOUT), library)


def store_rate_files(lines: DataFrame, library: str) -> DataFrame:
    """Write the ``imported_rates`` table, with invalid lines in ``imported_rates_rejected``."""
    return _store_rates(_validate_file_lines(lines, RATE_FILE_LAYOUT), library)


def import_folders(
    spark: SparkSession,
    out_dir: str,
    prices: str | None = None,
    rates: str | None = None,
) -> DataFrame:
    """Import the CSV files in ``<prices>/<symbol>/`` and ``<rates>/<market>/``.

    At least one folder is required. Writes the same tables as ``store_price_files`` and
    ``store_rate_files``. Also writes and returns ``import_audit``, which has one row per file
    with line counts by status, the number of rows stored, and their mean close or rate.
    """

    def import_and_audit(
        kind: str, folder: str, layout: FileSchema, store_fn: Callable, value_col: str
    ):
        validated = _validate_file_lines(
            read_lines(spark, folder, layout.owner), layout
        )
        stored_stats = aggregate_by(
            store_fn(validated, out_dir),
            layout.file_keys,
            rows="count(*)",
            mean=avg(value_col),
        )
        return join_lookup(
            audit_files(validated, layout), stored_stats, layout.file_keys
        ).select(
            lit(kind).alias("kind"),
            col(layout.owner).alias("owner"),
            "file_name",
            "line_count",
            *LINE_STATUSES,
            coalesce("rows", lit(0)).alias("stored_rows"),
            snap_to_zero("mean").alias("stored_mean"),
        )

    sources = [
        ("price", prices, PRICE_FILE_LAYOUT, _store_prices, "close_price"),
        ("rate", rates, RATE_FILE_LAYOUT, _store_rates, "policy_rate"),
    ]
    jobs = {
        source[0]: partial(import_and_audit, *source)
        for source in sources
        if source[1] is not None
    }
    if not jobs:
        raise ValueError("a price folder, a rate folder or both are needed")
    audits = run_concurrently(spark, **jobs)
    return save_table(union_all(list(audits.values())), out_dir, "import_audit")


def _store_prices(judged: DataFrame, library: str) -> DataFrame:
    records = get_latest_records(judged, PRICE_FILE_LAYOUT).drop("line_no")
    return _store_records_and_rejects(
        records,
        get_rejected_lines(judged, PRICE_FILE_LAYOUT),
        library,
        "imported_prices",
    )


def _store_rates(judged: DataFrame, library: str) -> DataFrame:
    date_col, *value_cols = RATE_FILE_LAYOUT.columns
    records = get_latest_records(judged, RATE_FILE_LAYOUT).select(
        "market",
        date_col,
        year_month(date_col).alias("year_month"),
        *value_cols,
        "file_name",
    )
    return _store_records_and_rejects(
        records, get_rejected_lines(judged, RATE_FILE_LAYOUT), library, "imported_rates"
    )


def _validate_file_lines(lines: DataFrame, layout: FileSchema) -> DataFrame:
    # Materialize the bad-header file list so Spark knows it is small and avoids shuffling the lines.
    return validate_lines(
        lines, layout, materialize(find_bad_header_files(lines, layout))
    )


def _store_records_and_rejects(
    records: DataFrame, rejected: DataFrame, library: str, table_name: str
) -> DataFrame:
    stored = run_concurrently(
        records.sparkSession,
        records=lambda: save_table(records, library, table_name),
        rejected=lambda: save_table(rejected, library, f"{table_name}_rejected"),
    )
    return stored["records"]


def import_price_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load price files into a typed table, keeping the latest file's row per symbol and date."""
    lines = read_input(spark, data_dir, "price_file_lines")
    return store_price_files(lines, resolve_output_folder(spark, out_dir))


def import_rate_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load rate files into a typed table, keeping the latest file's row per market and date."""
    lines = read_input(spark, data_dir, "rate_file_lines")
    return store_rate_files(lines, resolve_output_folder(spark, out_dir))


def price_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each price file's accepted, skipped and rejected lines, broken down by reason."""
    validated = _validate_file_lines(
        read_input(spark, data_dir, "price_file_lines"), PRICE_FILE_LAYOUT
    )
    return audit_files(validated, PRICE_FILE_LAYOUT)


def infer_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each price file's column names and types to detect schema drift."""
    return infer_schemas(
        read_input(spark, data_dir, "price_file_lines"), PRICE_FILE_LAYOUT.owner
    )


def compare_closes(feed_bars: DataFrame, file_bars: DataFrame) -> DataFrame:
    """Report, per symbol, dates found in only one source and closes differing by a cent or more."""
    comparison = reconcile(
        feed_bars, file_bars, "close_price", ["symbol"], ["trade_date"], decimals=6
    )
    return comparison.select(
        "symbol",
        col("left_only").alias("feed_only"),
        col("right_only").alias("file_only"),
        "matched",
        "null_mismatches",
        "differing",
        "max_difference",
        col("left_mean").alias("feed_mean"),
        col("right_mean").alias("file_mean"),
    )


def reconcile_price_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed's daily closes against the secondary provider's files."""
    validated = _validate_file_lines(
        read_input(spark, data_dir, "price_file_lines"), PRICE_FILE_LAYOUT
    )
    return compare_closes(
        load_bars(spark, data_dir), get_latest_records(validated, PRICE_FILE_LAYOUT)
    )
