"""Lateness monitoring for the live feed, by sent date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from ratewake.functions.dates import parse_date
from ratewake.operators.rows import aggregate_by
from ratewake.sources.keyed_table import KeyedTable
from ratewake.streaming.job import StreamJob, build_date_range_filter

# A row sent more than this many days after its trade date is late.
LATENESS_THRESHOLD_DAYS = 1


class FeedLatenessJob(StreamJob):
    """Counts total rows, late rows and rows without a valid trade date, per sent date.

    Messages are deduplicated however far apart they arrive. Duplicates share a sent date, so each
    batch recomputes only the dates it affects, from a narrow state table of the messages seen.
    """

    name = "live_feed_lateness"

    def __init__(self, spark: SparkSession, library_path: str):
        super().__init__(spark, library_path)
        self.ledger = KeyedTable(
            spark,
            self.folder,
            "ledger",
            "sent_date date, feed_id bigint, delay_days int",
            keys=["sent_date", "feed_id"],
            sort_by=["sent_date"],
        )
        schema = (
            "sent_date date, row_count bigint, bad_date_count bigint, late_count bigint, "
            "max_delay_days int"
        )
        self.days = KeyedTable(spark, self.folder, "days", schema, ["sent_date"])

    def absorb(self, batch_df: DataFrame) -> None:
        sent_date = col("sent_at").cast("date")
        delay = datediff(sent_date, parse_date("trade_date"))
        messages_df = batch_df.select(
            sent_date.alias("sent_date"), "feed_id", delay.alias("delay_days")
        )
        changes_df = self.ledger.upsert(messages_df.distinct())
        daily_counts_df = aggregate_by(
            self.ledger.read().filter(build_date_range_filter(changes_df, "sent_date")),
            ["sent_date"],
            row_count="count(*)",
            bad_date_count="count_if(delay_days IS NULL)",
            late_count=f"count_if(delay_days > {LATENESS_THRESHOLD_DAYS})",
            max_delay_days="max(delay_days)",
        )
        self.days.upsert(daily_counts_df)

    def result(self) -> DataFrame:
        return self.days.read()
