"""Source tables for the study's five charts, built from the study's CSV inputs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratewake.functions.numbers import snap_to_zero
from ratewake.operators.joins import asof_join, join_lookup
from ratewake.operators.rows import filter_complete_cases, stack, union_all
from ratewake.plans.cuts.forward import compute_cut_impact
from ratewake.plans.cuts.outcomes import compute_returns_per_cut
from ratewake.plans.dashboard.charts import MARKER_INDEX, with_latest_marker
from ratewake.plans.prices.bars import BAR_KEYS, deduplicate_feed
from ratewake.plans.prices.monthly import compute_monthly_stats
from ratewake.plans.rates.merged import merge_rates
from ratewake.plans.statistics.correlations import SCATTER_CHARTS, fit_scatter_lines
from ratewake.plans.study.runs import Inputs
from ratewake.sources.files import read_csv
from ratewake.sources.inputs import SCHEMAS
from ratewake.sources.scratch import materialize
from ratewake.sources.tables import save_table
from ratewake.sources.together import run_concurrently


def write_chart_tables(
    spark: SparkSession, inputs: Inputs, markers_path: str | None, out_dir: str
) -> dict[str, DataFrame]:
    """Write and return all chart tables, overwriting the output of any previous run.

    Each row of ``rate_history`` and ``price_history`` has the latest ``chart_markers`` entry as of
    its date. ``returns_by_event_date`` feeds the bar chart; ``scatter_points`` and ``trend_lines``
    feed the two scatter charts. ``markers_path`` is an optional CSV file or folder. A missing
    column fails the run before anything is written.
    """
    feed, listings, rates = inputs.read(spark).values()
    schema = SCHEMAS["chart_markers"]
    markers = (
        read_csv(spark, markers_path, schema, True)
        if markers_path
        else spark.createDataFrame([], schema)
    )
    bars, listings, rates, markers = run_concurrently(
        spark,
        bars=lambda: materialize(
            deduplicate_feed(feed).select(*BAR_KEYS, "close_price", "volume")
        ),
        listings=lambda: materialize(listings),
        rates=lambda: materialize(rates),
        marks=lambda: materialize(markers),
    ).values()
    merged = materialize(merge_rates(compute_monthly_stats(bars), listings, rates))

    trend_lines = save_table(fit_scatter_lines(merged), out_dir, "trend_lines")
    rate_levels = rates.select("market", "rate_date", "policy_rate")
    tables = {
        "chart_markers": markers.drop("marker_id"),
        "rate_history": asof_join(rate_levels, "rate_date", markers, MARKER_INDEX).drop(
            "marker_id"
        ),
        "price_history": with_latest_marker(bars, listings, markers),
        "returns_by_event_date": compute_returns_per_cut(compute_cut_impact(merged)),
        "scatter_points": _build_scatter_points(merged, trend_lines),
    }
    write_actions = {
        name: partial(save_table, df, out_dir, name) for name, df in tables.items()
    }
    return {**run_concurrently(spark, **write_actions), "trend_lines": trend_lines}


def _build_scatter_points(merged: DataFrame, trend_lines: DataFrame) -> DataFrame:
    projections = [
        {"chart": lit(chart), "x_name": lit(x), "x": x, "y": y}
        for chart, (x, y) in SCATTER_CHARTS.items()
    ]
    points = filter_complete_cases(stack(merged, projections), ["x", "y"])
    return join_lookup(points, trend_lines, ["symbol", "x_name"]).selectExpr(
        "chart", "symbol", "rate_date", "x", "y", "intercept + slope * x AS fitted"
    )


def chart_points(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the points from ``write_chart_tables`` into one schema. Missing columns are null."""

    def select_points(
        table_name: str,
        chart_expr: str,
        subject_col: str,
        date_col: str,
        *value_exprs: str,
    ) -> DataFrame:
        key_exprs = (
            f"{chart_expr} AS chart",
            f"{subject_col} AS subject",
            f"{date_col} AS point_date",
        )
        return tables[table_name].selectExpr(*key_exprs, *value_exprs)

    horizon_chart_expr = "concat('return_', horizon, 'm')"
    charts = [
        select_points(
            "scatter_points", "chart", "symbol", "rate_date", "x", "y", "fitted"
        ),
        select_points(
            "rate_history",
            "'rate'",
            "market",
            "rate_date",
            "policy_rate y",
            "marker_name",
        ),
        select_points(
            "price_history",
            "'price'",
            "symbol",
            "trade_date",
            "close_price y",
            "marker_name",
        ),
        select_points(
            "returns_by_event_date",
            horizon_chart_expr,
            "market",
            "cut_date",
            "sum_return y",
        ),
    ]
    return union_all(charts).withColumns(
        {col_name: snap_to_zero(col_name) for col_name in ("y", "fitted")}
    )
