"""Monthly statistics from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lag, lit

from ratewake.functions.numbers import percent_change
from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import join_lookup
from ratewake.operators.periods import build_level_aggregates
from ratewake.operators.rows import (
    add_columns,
    get_latest_per_key,
    aggregate_by,
    union_all,
    explode_literals,
)
from ratewake.operators.series import pct_change
from ratewake.plans.prices.bars import deduplicate_feed
from ratewake.plans.prices.monthly import (
    MONTH_STATS_SCHEMA,
    MONTH_INDEX,
    format_months_for_export,
)
from ratewake.sources.keyed_table import KeyedTable
from ratewake.sources.together import run_concurrently
from ratewake.streaming.bars import get_bars_in_affected_months, live_bars_table
from ratewake.streaming.job import StreamJob, build_date_range_filter

_KEYS = ["symbol", "month"]
_WITHIN_MONTH_INDEX = SeriesIndex(tuple(_KEYS), "trade_date")


class MonthlyStatsJob(StreamJob):
    """Incrementally updates each symbol's monthly statistics as bars arrive and are revised.

    A month depends on other months only through its first return. Each stored month therefore
    keeps its first and last close and the moments of its other returns, and a calendar table lists
    each symbol's months. A batch reads the bars of the months it changes, and needs only the
    adjacent stored months, however long the gap left by a trading suspension.
    """

    name = "live_monthly_stats"

    def __init__(self, spark: SparkSession, library_path: str):
        super().__init__(spark, library_path)
        self.bars = live_bars_table(
            spark, self.folder, "close_price double, volume bigint"
        )
        months_schema = (
            f"symbol string, month date, {MONTH_STATS_SCHEMA}, first_close double, "
            "last_close double, inner_count bigint, inner_mean double, inner_squares double"
        )
        self.months = KeyedTable(
            spark, self.folder, "months", months_schema, _KEYS, sort_by=["month"]
        )
        calendar_schema = "symbol string, months array<date>, touched array<date>"
        self.calendar = KeyedTable(
            spark, self.folder, "calendar", calendar_schema, ["symbol"]
        )

    def absorb(self, batch_df: DataFrame) -> None:
        changes_df = self.bars.upsert(deduplicate_feed(batch_df))
        recomputed_df, (month_keys_df, stored_df) = run_concurrently(
            self.spark,
            own=lambda: _compute_within_month_stats(
                get_bars_in_affected_months(self.bars.read(), changes_df)
            ),
            neighbours=lambda: self._neighbourhood(changes_df),
        ).values()
        versions_df = union_all(
            [
                stored_df.select(*recomputed_df.columns, lit(0).alias("version")),
                recomputed_df.withColumn("version", lit(1)),
            ]
        ).repartition("symbol")
        current_df = _with_opening_return(
            get_latest_per_key(versions_df, _KEYS, ["version"])
        )
        affected_keys_df = month_keys_df.filter("affected")
        self.months.sync(
            *(
                df.join(affected_keys_df, _KEYS, "left_semi")
                for df in (current_df, stored_df)
            )
        )

    def _neighbourhood(self, changes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the keys of the changed and adjacent months, and the stored rows for those keys.

        Each changed month and the next one are flagged ``affected``; the previous one is not.
        """
        changed_months_df = aggregate_by(
            changes_df, ["symbol"], touched="collect_set(trunc(trade_date, 'month'))"
        )
        if self.calendar.exists() or not self.months.exists():
            known_months_df = self.calendar.read().drop("touched")
        else:
            known_months_df = aggregate_by(
                self.months.read(), ["symbol"], months="collect_list(month)"
            )
            known_months_df = self.calendar.replace(
                add_columns(known_months_df, touched="months")
            ).drop("touched")
        months_expr = "sort_array(array_union(coalesce(months, touched), touched))"
        calendar_df = self.calendar.upsert(
            add_columns(
                join_lookup(changed_months_df, known_months_df, ["symbol"]),
                months=months_expr,
            )
        )
        month_keys_df = (
            explode_literals(
                calendar_df.withColumn("own", explode("touched")), "step", (-1, 0, 1)
            )
            .withColumn(
                "month",
                expr("get(months, int(array_position(months, own)) - 1 + step)"),
            )
            .selectExpr(*_KEYS, "step >= 0 AS affected")
            .dropna()
        )
        in_range_df = self.months.read().filter(
            build_date_range_filter(month_keys_df, "month", whole_months=True)
        )
        return month_keys_df, in_range_df.join(month_keys_df, _KEYS, "left_semi")

    def result(self) -> DataFrame:
        return format_months_for_export(self.months.read())


def _compute_within_month_stats(bars_df: DataFrame) -> DataFrame:
    return aggregate_by(
        pct_change(bars_df, _WITHIN_MONTH_INDEX, "close_price", "inner_return"),
        _WITHIN_MONTH_INDEX.keys,
        **build_level_aggregates("close_price", "volume"),
        first_close="min_by(close_price, trade_date)",
        last_close="max_by(close_price, trade_date)",
        inner_count="count(inner_return)",
        inner_mean="avg(inner_return)",
        inner_squares="coalesce(var_pop(inner_return) * count(inner_return), 0D)",
    )


def _with_opening_return(months_df: DataFrame) -> DataFrame:
    """Add each month's first return to its mean and variance using Welford's update."""
    opening_return = percent_change(
        "first_close", lag("last_close").over(MONTH_INDEX.by_row())
    )
    return add_columns(
        months_df.withColumn("opening", opening_return),
        returns="inner_count + int(opening IS NOT NULL)",
        shift="coalesce(try_divide(opening - inner_mean, returns), 0D)",
        squares="inner_squares + shift * shift * returns * inner_count",
        avg_daily_return="coalesce(inner_mean + shift, opening)",
        volatility="IF(returns > 1, sqrt(squares / (returns - 1)), NULL)",
    )
