"""Streaming jobs that build daily bars and latest-price cards from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lag, trunc

from ratewake.functions.numbers import finite
from ratewake.operators.rows import get_latest_per_key, stack, union_all
from ratewake.plans.dashboard.cards import build_snapshot_cards
from ratewake.plans.prices.bars import (
    BAR_KEYS,
    BAR_INDEX,
    deduplicate_feed,
    parse_valid_trade_dates,
)
from ratewake.sources.inputs import BAR_VALUES_SCHEMA
from ratewake.sources.keyed_table import KeyedTable
from ratewake.streaming.job import StreamJob, build_date_range_filter


def live_bars_table(
    spark: SparkSession, folder: str, values_schema: str = BAR_VALUES_SCHEMA
) -> KeyedTable:
    """Return a bars table keeping the highest ``feed_id`` per key, regardless of arrival order."""
    schema = f"symbol string, trade_date date, feed_id bigint, {values_schema}"
    return KeyedTable(
        spark, folder, "bars", schema, BAR_KEYS, ["feed_id"], sort_by=["trade_date"]
    )


def get_bars_in_affected_months(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all bars for each symbol and month in ``changes``, with a ``month`` column added."""
    month = trunc("trade_date", "month").alias("month")
    pruned_bars = bars.filter(
        build_date_range_filter(changes, "trade_date", whole_months=True)
    )
    affected_months = changes.select("symbol", month).distinct()
    return pruned_bars.select("*", month).join(
        affected_months, ["symbol", "month"], "left_semi"
    )


class DailyBarsJob(StreamJob):
    """Maintains one bar per symbol and day, handling revisions, duplicates and late data."""

    name = "live_daily_bars"

    def __init__(self, spark: SparkSession, library: str):
        super().__init__(spark, library)
        self.bars = live_bars_table(spark, self.folder)

    def absorb(self, batch: DataFrame) -> None:
        self.bars.upsert(deduplicate_feed(batch))

    def result(self) -> DataFrame:
        return self.bars.read()


class LatestSnapshotJob(StreamJob):
    """Maintains a card per symbol with its latest close and the change from the previous bar.

    Each card stores the feed IDs of its two bars. No other state is needed, because a date that
    drops out of the latest two can never re-enter them.
    """

    name = "live_latest_snapshot"

    def __init__(self, spark: SparkSession, library: str):
        super().__init__(spark, library)
        schema = (
            "symbol string, last_date date, last_close double, prev_date date, prev_close double, "
            "change_abs double, change_pct double, last_feed_id bigint, prev_feed_id bigint"
        )
        self.cards = KeyedTable(spark, self.folder, "cards", schema, ["symbol"])

    def absorb(self, batch: DataFrame) -> None:
        columns = [*BAR_KEYS, "feed_id", "close_price"]
        cards = self.cards.read().join(
            batch.select("symbol").distinct(), "symbol", "left_semi"
        )
        column_mappings = [
            {
                "trade_date": f"{prefix}_date",
                "feed_id": f"{prefix}_feed_id",
                "close_price": f"{prefix}_close",
            }
            for prefix in ("last", "prev")
        ]
        stored_bars = stack(cards, column_mappings).filter("trade_date IS NOT NULL")
        incoming_bars = parse_valid_trade_dates(batch).withColumn(
            "close_price", finite("close_price")
        )
        versions = union_all(
            [incoming_bars.select(*columns), stored_bars.select(*columns)]
        )
        bars = get_latest_per_key(versions, BAR_KEYS, ["feed_id"]).withColumns(
            {
                "last_feed_id": col("feed_id"),
                "prev_feed_id": lag("feed_id").over(BAR_INDEX.by_row()),
            }
        )
        self.cards.sync(
            build_snapshot_cards(bars, keep=("last_feed_id", "prev_feed_id")),
            stale=cards,
        )

    def result(self) -> DataFrame:
        return self.cards.read().drop("last_feed_id", "prev_feed_id")
