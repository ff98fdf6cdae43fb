"""Find peer symbols with correlated price changes."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.operators.peers import PeerSearch
from ratewake.plans.prices.monthly import (
    compute_adjacent_month_changes,
    load_monthly_stats,
)
from ratewake.plans.rates.merged import load_listings


def closest_peers(
    spark: SparkSession, data_dir: str, search: PeerSearch = PeerSearch()
) -> DataFrame:
    """Find each symbol's most correlated peers by monthly change, within its market and sector."""
    changes = compute_adjacent_month_changes(load_monthly_stats(spark, data_dir))
    enriched = changes.join(load_listings(spark, data_dir), "symbol")
    return search.find(
        enriched, "symbol", "month", "change_pct", groups=["market", "sector"]
    )
