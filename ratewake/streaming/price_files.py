"""Streaming ingestion of price files."""

from pyspark.sql import DataFrame, SparkSession

from ratewake.operators.csv_lines import (
    validate_lines,
    find_bad_header_files,
    get_latest_records,
    get_rejected_lines,
)
from ratewake.plans.imports.files import PRICE_FILE_LAYOUT
from ratewake.plans.prices.bars import BAR_KEYS
from ratewake.sources.inputs import BAR_VALUES_SCHEMA
from ratewake.sources.keyed_table import KeyedTable
from ratewake.sources.scratch import workspace
from ratewake.sources.text_files import add_line_numbers
from ratewake.sources.together import run_concurrently
from ratewake.streaming.job import StreamJob


class PriceFileJob(StreamJob):
    """Upserts imported prices from ``stream_text_files``. Each file arrives in a single batch.

    The latest file name takes precedence, so a late-arriving older file overwrites nothing. Each
    rejected line is stored once, with its reason, in ``rejected``.
    """

    name = "live_price_files"

    def __init__(self, spark: SparkSession, library_path: str):
        super().__init__(spark, library_path)
        self.prices = KeyedTable(
            spark,
            self.folder,
            "prices",
            f"symbol string, trade_date date, {BAR_VALUES_SCHEMA}, "
            "file_name string, line_no bigint",
            keys=BAR_KEYS,
            newest=["file_name", "line_no"],
        )
        self.rejected = KeyedTable(
            spark,
            self.folder,
            "rejected",
            "symbol string, file_name string, line_no bigint, line_text string, reason string",
            keys=["symbol", "file_name", "line_no"],
        )

    def absorb(self, batch_df: DataFrame) -> None:
        with workspace(self.spark) as store:
            lines_df = add_line_numbers(batch_df, PRICE_FILE_LAYOUT.owner, store)
            validated_df = validate_lines(
                lines_df,
                PRICE_FILE_LAYOUT,
                find_bad_header_files(lines_df, PRICE_FILE_LAYOUT),
            )
            run_concurrently(
                self.spark,
                prices=lambda: self.prices.upsert(
                    get_latest_records(validated_df, PRICE_FILE_LAYOUT)
                ),
                rejected=lambda: self.rejected.upsert(
                    get_rejected_lines(validated_df, PRICE_FILE_LAYOUT)
                ),
            )

    def result(self) -> DataFrame:
        return self.prices.read().drop("line_no")
