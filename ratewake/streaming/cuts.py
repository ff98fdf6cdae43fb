"""Forward returns after rate cuts, computed from streams of prices and rate decisions."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from ratewake.functions.numbers import percent_change, snap_to_zero, steady_mean
from ratewake.functions.rates import is_cut
from ratewake.operators.events import HORIZONS
from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import join_lookup
from ratewake.operators.rows import add_columns, aggregate_by, union_all
from ratewake.plans.cuts.forward import (
    FORWARD_LEVEL_COLUMNS,
    FORWARD_RETURN_COLUMNS,
    format_impact_for_export,
)
from ratewake.plans.prices.bars import deduplicate_feed
from ratewake.plans.rates.merged import clean_rates
from ratewake.sources.inputs import SCHEMAS
from ratewake.sources.keyed_table import KeyedTable
from ratewake.sources.scratch import Store, workspace
from ratewake.sources.together import run_concurrently
from ratewake.streaming.bars import get_bars_in_affected_months, live_bars_table
from ratewake.streaming.job import StreamJob, build_date_range_filter

# Maps each horizon, in months after the cut, to its price level column.
_LEVEL_COLUMN_BY_HORIZON = dict(
    zip((0, *HORIZONS), ("level_at_cut", *FORWARD_LEVEL_COLUMNS))
)
_MONTH_KEYS = ["symbol", "month"]
_MARKET_MONTH_INDEX = SeriesIndex(("market",), "month")


def union_prices_and_rates(feed: DataFrame, rates: DataFrame) -> DataFrame:
    """Union the two streams so that a single checkpoint tracks the offsets of both."""
    return union_all(
        [
            feed.select(struct("*").alias("price")),
            rates.select(struct("*").alias("rate")),
        ]
    )


class CutReturnsJob(StreamJob):
    """Maintains each rate cut's forward returns from the ``union_prices_and_rates`` stream.

    A cut may arrive before or after its prices. Each batch recomputes the monthly price levels it
    affects. A changed level or rate observation only affects cuts in the same month or one, three
    or six months earlier, so only those cuts and their levels are read. A symbol's first bar
    backfills a row for every cut in its market.
    """

    name = "live_cut_returns"

    def __init__(self, spark: SparkSession, library: str, listings: DataFrame):
        super().__init__(spark, library)
        make_table = partial(KeyedTable, spark, self.folder)
        self.listings = listings.select("symbol", "market")
        self.bars = live_bars_table(spark, self.folder, "close_price double")
        self.symbols = make_table("symbols", "symbol string", ["symbol"])
        self.rates = make_table("rates", SCHEMAS["policy_rates"], ["rate_id"])
        level_schema = "symbol string, month date, avg_close double"
        self.levels = make_table("levels", level_schema, _MONTH_KEYS, sort_by=["month"])
        cut_schema = (
            "symbol string, rate_id bigint, cut_date date, policy_rate double, basis_points int, "
            + ", ".join(
                f"{name} double"
                for name in (
                    *_LEVEL_COLUMN_BY_HORIZON.values(),
                    *FORWARD_RETURN_COLUMNS,
                )
            )
        )
        self.cuts = make_table(
            "cuts", cut_schema, ["symbol", "rate_id"], sort_by=["cut_date"]
        )

    def absorb(self, batch: DataFrame) -> None:
        feed = batch.filter("price IS NOT NULL").select("price.*")
        incoming_rates = clean_rates(
            batch.filter("rate IS NOT NULL").select("rate.*")
        ).distinct()
        with workspace(self.spark) as store:
            changed_bars, cut_months = run_concurrently(
                self.spark,
                bars=lambda: self.bars.upsert(deduplicate_feed(feed)),
                rates=lambda: store(
                    _build_cut_months(self.rates.read(), incoming_rates)
                ),
            ).values()
            affected_months, cut_date_filter, level_month_filter = run_concurrently(
                self.spark,
                levels=lambda: self._redo_levels(changed_bars),
                due=lambda: _build_date_filters(
                    store(self._due(changed_bars, cut_months))
                ),
            )["due"]
            stored_returns = add_columns(
                self.cuts.read().filter(cut_date_filter),
                month="trunc(cut_date, 'month')",
            )
            refreshed_returns = _compute_cut_returns(
                affected_months, self.levels.read().filter(level_month_filter)
            )
            self.cuts.sync(
                refreshed_returns,
                stored_returns.join(affected_months, _MONTH_KEYS, "left_semi"),
            )
            # Commit rates and symbols last so that replaying a failed batch recomputes the same cuts.
            new_symbols = affected_months.filter("is_new").select("symbol").distinct()
            run_concurrently(
                self.spark,
                rates=lambda: self.rates.upsert(incoming_rates),
                symbols=lambda: self.symbols.upsert(new_symbols),
            )

    def result(self) -> DataFrame:
        return format_impact_for_export(self.cuts.read())

    def _redo_levels(self, changed_bars: DataFrame) -> None:
        bars = get_bars_in_affected_months(self.bars.read(), changed_bars)
        self.levels.upsert(
            aggregate_by(bars, _MONTH_KEYS, avg_close=steady_mean("close_price"))
        )

    def _due(self, changed_bars: DataFrame, cut_months: DataFrame) -> DataFrame:
        """Return the (symbol, cut month) pairs that the batch may affect."""
        symbol_sources = [
            changed_bars.select("symbol", "trade_date"),
            add_columns(self.symbols.read(), known="true"),
        ]
        if not self.symbols.exists():
            symbol_sources.append(self.levels.read().select("symbol"))
        symbols = aggregate_by(
            union_all(symbol_sources),
            ["symbol"],
            touched="collect_set(trunc(trade_date, 'month'))",
            is_new="count(known) = 0",
        )
        candidates = join_lookup(symbols, self.listings, ["symbol"]).join(
            cut_months, "market", "left"
        )
        is_affected = "is_new OR rates_changed OR arrays_overlap(touched, looks.month)"
        return candidates.filter(is_affected).select(
            *_MONTH_KEYS, "is_new", "cuts", "looks"
        )


def _build_cut_months(stored_rates: DataFrame, incoming_rates: DataFrame) -> DataFrame:
    """Return one row per market and month with a current or superseded rate cut.

    ``cuts`` holds the month's current cuts, and ``looks`` the months to look up price levels for.
    A forward level is ``shown`` only if there is a rate observation on the first of its month.
    ``rates_changed`` flags whether the batch added or removed an observation in any lookup month.
    """
    versions = union_all(
        [
            add_columns(stored_rates, is_new="false"),
            add_columns(incoming_rates, is_new="true"),
        ]
    )
    versions = versions.withColumn(
        "changed", F.max("is_new").over(Window.partitionBy("rate_id"))
    )
    is_current = col("changed") == col("is_new")
    cut_struct = expr(
        "struct(rate_id, rate_date AS cut_date, policy_rate, basis_points)"
    )
    market_months = aggregate_by(
        add_columns(versions, month="trunc(rate_date, 'month')"),
        ["market", "month"],
        cuts=collect_list(when(is_current & is_cut(), cut_struct)),
        had_cut=F.max(is_cut()),
        opens=F.max(is_current & (col("rate_date") == col("month"))),
        changed="max(changed)",
    )

    def get_value_at_horizon(column: str, horizon: int) -> Column:
        return F.max(column).over(
            _MARKET_MONTH_INDEX.by_month().rangeBetween(horizon, horizon)
        )

    def build_level_lookup(horizon: int) -> Column:
        include_level = get_value_at_horizon("opens", horizon) if horizon else lit(True)
        return struct(
            add_months("month", horizon).alias("month"), include_level.alias("shown")
        )

    rates_changed = greatest(
        *(
            get_value_at_horizon("changed", horizon)
            for horizon in _LEVEL_COLUMN_BY_HORIZON
        )
    )
    level_lookups = array(*map(build_level_lookup, _LEVEL_COLUMN_BY_HORIZON))
    return add_columns(
        market_months, looks=level_lookups, rates_changed=rates_changed
    ).filter("had_cut")


def _build_date_filters(affected_months: DataFrame) -> tuple[DataFrame, Column, Column]:
    """Return ``affected_months`` and filters covering its cut dates and price level months."""
    non_null_months = affected_months.filter("month IS NOT NULL")
    cut_date_filter = build_date_range_filter(
        non_null_months.selectExpr("month AS cut_date"), "cut_date", whole_months=True
    )
    return (
        affected_months,
        cut_date_filter,
        build_date_range_filter(
            non_null_months.select(inline("looks")), "month", whole_months=True
        ),
    )


def _compute_cut_returns(affected_months: DataFrame, levels: DataFrame) -> DataFrame:
    level_lookups = affected_months.selectExpr(
        "symbol", "month AS cut_month", "cuts", "inline(looks)"
    )
    level_aggs = {
        name: f"max(IF(shown AND month = add_months(cut_month, {horizon}), avg_close, NULL))"
        for horizon, name in _LEVEL_COLUMN_BY_HORIZON.items()
    }
    pivoted_levels = aggregate_by(
        join_lookup(level_lookups, levels, _MONTH_KEYS),
        ["symbol", "cuts"],
        **level_aggs,
    )
    returns = [
        snap_to_zero(percent_change(level, "level_at_cut"))
        for level in FORWARD_LEVEL_COLUMNS
    ]
    return pivoted_levels.select("*", inline("cuts")).withColumns(
        dict(zip(FORWARD_RETURN_COLUMNS, returns))
    )
