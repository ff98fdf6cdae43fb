"""Upsert late-arriving provider corrections into stored bars and refresh derived statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewake.operators.rows import add_columns, get_latest_per_key
from ratewake.plans.prices.bars import (
    BAR_KEYS,
    BAR_VALUE_COLUMNS,
    load_bars,
    with_finite_prices,
)
from ratewake.plans.prices.monthly import (
    MONTH_STATS_SCHEMA,
    compute_monthly_stats,
    format_months_for_export,
)
from ratewake.sources.inputs import BAR_VALUES_SCHEMA, read_input
from ratewake.sources.keyed_table import KeyedTable
from ratewake.sources.scratch import resolve_output_folder

# Sentinel correction_id for original feed bars, lower than that of any real correction.
_UNCORRECTED_VERSION = -(2**63)


def corrected_bars_table(spark: SparkSession, library: str) -> KeyedTable:
    """Return the corrected bars table. ``origin`` is ``feed``, ``updated`` or ``inserted``."""
    schema = f"symbol string, trade_date date, {BAR_VALUES_SCHEMA}, origin string, correction_id bigint"
    return KeyedTable(
        spark, library, "corrected_bars", schema, BAR_KEYS, newest=["correction_id"]
    )


def corrected_months_table(spark: SparkSession, library: str) -> KeyedTable:
    """Return the table of monthly statistics derived from the corrected bars."""
    schema = f"symbol string, year_month string, {MONTH_STATS_SCHEMA}"
    return KeyedTable(
        spark, library, "corrected_monthly_stats", schema, ["symbol", "year_month"]
    )


def store_feed_bars(table: KeyedTable, bars: DataFrame) -> DataFrame:
    """Overwrite the table with the uncorrected bars."""
    return table.replace(
        add_columns(bars, origin=lit("feed"), correction_id=lit(_UNCORRECTED_VERSION))
    )


def merge_corrections(table: KeyedTable, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction for each bar and return the changes written.

    A correction either deletes a bar or replaces all its values, even with nulls. Only corrected
    bars are written. The merge is idempotent, and the result does not depend on batching or order.
    """
    versions = corrections.select(
        *BAR_KEYS, "correction_id", "is_delete", *BAR_VALUE_COLUMNS
    )
    latest = with_finite_prices(
        get_latest_per_key(versions, BAR_KEYS, ["correction_id"])
    )
    matched_feed_keys = (
        table.read(with_deleted=True)
        .filter("origin != 'inserted'")
        .join(corrections.select(*BAR_KEYS).distinct(), list(BAR_KEYS), "left_semi")
        .select(*BAR_KEYS, lit("updated").alias("origin"))
    )
    changes = latest.join(matched_feed_keys, list(BAR_KEYS), "left").fillna(
        {"origin": "inserted"}
    )
    return table.upsert(changes)


def refresh_months(table: KeyedTable, bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Recompute the symbols in ``changes``, upserting changed months and deleting obsolete ones.

    A symbol's full history is recomputed because each bar also affects the next bar's return,
    regardless of the gap between them.
    """
    changed_symbols = changes.select("symbol").distinct()
    recomputed = format_months_for_export(
        compute_monthly_stats(bars.join(changed_symbols, "symbol", "left_semi"))
    )
    return table.sync(
        recomputed, stale=table.read().join(changed_symbols, "symbol", "left_semi")
    )


def apply_price_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feed's bars, merge the corrections into them and return the stored table."""
    bars_table = corrected_bars_table(spark, resolve_output_folder(spark, out_dir))
    store_feed_bars(bars_table, load_bars(spark, data_dir))
    merge_corrections(bars_table, read_input(spark, data_dir, "price_corrections"))
    return bars_table.read().drop("correction_id")


def refresh_monthly_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly statistics, then incrementally refresh the symbols with corrections."""
    library = resolve_output_folder(spark, out_dir)
    bars_table = corrected_bars_table(spark, library)
    months_table = corrected_months_table(spark, library)
    uncorrected = store_feed_bars(bars_table, load_bars(spark, data_dir))
    months_table.replace(format_months_for_export(compute_monthly_stats(uncorrected)))
    changes = merge_corrections(
        bars_table, read_input(spark, data_dir, "price_corrections")
    )
    refresh_months(months_table, bars_table.read(), changes)
    return months_table.read()
