"""Incremental upserts of new and revised rate observations into the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewake.operators.rows import add_columns
from ratewake.plans.imports.files import store_rate_files
from ratewake.plans.prices.monthly import load_monthly_stats
from ratewake.plans.rates.merged import (
    clean_rates,
    load_listings,
    load_rates,
    merge_rates,
)
from ratewake.sources.inputs import SCHEMAS, read_input
from ratewake.sources.keyed_table import KeyedTable
from ratewake.sources.scratch import resolve_output_folder
from ratewake.sources.tables import save_table
from ratewake.sources.together import run_concurrently

_RATE_KEYS = ["market", "rate_date"]

# An inserted observation is the only one for its market and date, so a constant id is safe.
_INSERTED_RATE_ID = 0


def revised_rates_table(spark: SparkSession, library_dir: str) -> KeyedTable:
    """Return the keyed rates table. ``origin`` is ``kept``, ``updated`` or ``inserted``."""
    schema = f"{SCHEMAS['policy_rates']}, origin string"
    return KeyedTable(
        spark, library_dir, "revised_rates", schema, [*_RATE_KEYS, "rate_id"]
    )


def revised_merged_table(spark: SparkSession, library_dir: str) -> KeyedTable:
    """Return the keyed merged table derived from the revised rates."""
    schema = (
        "symbol string, rate_date date, market string, policy_rate double, rate_change double, "
        "change_type string, basis_points int, avg_close double, monthly_change double, "
        "origin string, rate_id bigint"
    )
    return KeyedTable(
        spark, library_dir, "revised_merged", schema, ["symbol", "rate_date", "rate_id"]
    )


def upsert_rates(table: KeyedTable, published_rates: DataFrame) -> DataFrame:
    """Upsert the published observations by market and date, and return the changes."""
    original_keys = (
        table.read().filter("origin != 'inserted'").select(*_RATE_KEYS, "rate_id")
    )
    changes = add_columns(
        clean_rates(published_rates).join(original_keys, _RATE_KEYS, "left"),
        origin="IF(rate_id IS NULL, 'inserted', 'updated')",
        rate_id=f"coalesce(rate_id, {_INSERTED_RATE_ID})",
    )
    return table.upsert(changes)


def refresh_merged_markets(
    table: KeyedTable,
    monthly_stats: DataFrame,
    listings: DataFrame,
    rates: DataFrame,
    changes: DataFrame,
) -> DataFrame:
    """Recompute the merged rows for the markets in ``changes`` and write those that differ.

    Uses stored monthly price levels, so a rate revision never reads the price feed.
    """
    changed_markets = changes.select("market").distinct()
    recomputed = merge_rates(
        monthly_stats, listings, rates.join(changed_markets, "market", "left_semi")
    )
    return table.sync(
        recomputed, stale=table.read().join(changed_markets, "market", "left_semi")
    )


def revise_rates_and_remerge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the rates and merged tables, then update both from the published rate files."""
    library_dir = resolve_output_folder(spark, out_dir)
    rates_table = revised_rates_table(spark, library_dir)
    merged_table = revised_merged_table(spark, library_dir)
    listings = load_listings(spark, data_dir)
    monthly_levels = load_monthly_stats(spark, data_dir).select(
        "symbol", "month", "avg_close"
    )
    original_rates = load_rates(spark, data_dir).withColumn("origin", lit("kept"))
    stored = run_concurrently(
        spark,
        levels=lambda: save_table(monthly_levels, library_dir, "monthly_levels"),
        rates=lambda: rates_table.replace(original_rates),
        published=lambda: store_rate_files(
            read_input(spark, data_dir, "rate_file_lines"), library_dir
        ),
    )
    merged_table.replace(merge_rates(stored["levels"], listings, stored["rates"]))
    changes = upsert_rates(rates_table, stored["published"])
    refresh_merged_markets(
        merged_table, stored["levels"], listings, rates_table.read(), changes
    )
    return merged_table.read().drop("rate_id")
