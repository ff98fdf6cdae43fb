"""The full and day-band study pipelines, each from CSV inputs to an output folder."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, lit

from ratewake.functions.columns import quoted
from ratewake.functions.rates import is_cut
from ratewake.operators.joins import left_join_all
from ratewake.operators.ranking import add_global_row_number
from ratewake.operators.regression import coefficients, add_goodness_of_fit
from ratewake.operators.rows import aggregate_by
from ratewake.plans.cuts.events import describe_cuts, summarize_cuts
from ratewake.plans.cuts.forward import (
    FORWARD_RETURN_COLUMNS,
    compute_cut_impact,
    format_impact_for_export,
)
from ratewake.plans.cuts.report import write_impact_report
from ratewake.plans.prices.bars import BAR_VALUE_COLUMNS, deduplicate_feed, store_bars
from ratewake.plans.prices.monthly import compute_monthly_stats
from ratewake.plans.prices.trends import compute_weekly_trend
from ratewake.plans.rates.merged import (
    RATE_VALUE_COLUMNS,
    clean_rates,
    merge_rates,
    published_merged,
)
from ratewake.plans.statistics.correlations import (
    compute_listwise_correlations,
    select_rate_effect_correlation,
    rate_price_correlations,
    stored_rank_correlations,
)
from ratewake.plans.statistics.regressions import (
    build_fit_table,
    build_parameter_table,
    build_prediction_table,
    fit_rate_models,
)
from ratewake.plans.statistics.variance import anova_table, tukey_table
from ratewake.sources.files import export_csv, read_csv
from ratewake.sources.inputs import BAR_VALUES_SCHEMA, SCHEMAS
from ratewake.sources.scratch import materialize
from ratewake.sources.tables import save_table
from ratewake.sources.together import run_concurrently

log = logging.getLogger(__name__)

# Schemas of the columns that the study reads from each input.
_FEED_COLUMNS = f"feed_id bigint, symbol string, trade_date string, {BAR_VALUES_SCHEMA}"
_LISTING_COLUMNS = "symbol string, market string"
_INDEX_COLUMNS = (
    "Date string, Open double, High double, Low double, Close double, Volume bigint"
)


@dataclass(frozen=True)
class StudyInputs:
    """Folders of CSV files with headers, matching the input table schemas.

    Large price files are split across tasks. A line break inside a price field fails the run
    unless ``multi_line_prices`` is set, which reads each price file in a single task.
    """

    prices: str
    instruments: str
    rates: str
    multi_line_prices: bool = False

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the three tables, keyed by name. A missing column fails the run before any write."""
        read = partial(read_csv, spark)
        return run_concurrently(
            spark,
            daily_prices=lambda: read(
                self.prices, _FEED_COLUMNS, self.multi_line_prices
            ),
            instruments=lambda: read(
                self.instruments, _LISTING_COLUMNS, multi_line=True
            ),
            policy_rates=lambda: clean_rates(
                read(self.rates, SCHEMAS["policy_rates"], True)
            ),
        )


@dataclass(frozen=True)
class SingleIndexInputs:
    """CSV files for one index and one central bank, in their published format.

    Prices require ``Date``, ``Close`` and ``Volume``; ``Open``, ``High`` and ``Low`` are optional.
    Rates require ``Date``, ``rate_column``, ``Rate_Change``, ``Change_Type`` and ``Basis_Points``.
    For duplicate price dates, the last row is kept, ordered by file name and then line position.
    """

    prices: str
    rates: str
    rate_column: str = "Policy_Rate"
    name: str = "INDEX"

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read the same three tables as ``StudyInputs``, using ``name`` as symbol and market."""
        rate_schema = (
            f"Date date, {quoted(self.rate_column)} double, Rate_Change double, "
            "Change_Type string, Basis_Points int"
        )
        read = partial(
            read_csv, spark, optional=("Open", "High", "Low"), position="place"
        )
        feed = read(self.prices, _INDEX_COLUMNS).toDF(
            "trade_date", *BAR_VALUE_COLUMNS, "place"
        )
        rates = read(self.rates, rate_schema).toDF(
            "rate_date", *RATE_VALUE_COLUMNS, "place"
        )
        index_name = lit(self.name)

        def add_key_columns(df: DataFrame, id_col: str, name_col: str) -> DataFrame:
            return (
                add_global_row_number(df, ["place"], id_col)
                .drop("place")
                .withColumn(name_col, index_name)
            )

        return {
            "daily_prices": add_key_columns(feed, "feed_id", "symbol"),
            "instruments": spark.range(1).select(
                index_name.alias("symbol"), index_name.alias("market")
            ),
            "policy_rates": add_key_columns(clean_rates(rates), "rate_id", "market"),
        }


Inputs = StudyInputs | SingleIndexInputs


@dataclass(frozen=True)
class StudyResult:
    """A run's output tables, one-row-per-symbol summary and input row counts."""

    tables: dict[str, DataFrame]
    summary: DataFrame
    input_rows: dict[str, int]


def run_full_study(spark: SparkSession, inputs: Inputs, out_dir: str) -> StudyResult:
    """Run the full study: calendar-month horizons, pairwise and rank correlation, ANOVA and trend.

    The price files are read once, and no table is computed twice. Outputs of a previous run in
    ``out_dir`` are overwritten.
    """
    sources, get_row_counts = _attach_row_counters(inputs.read(spark))
    tables = run_concurrently(
        spark, **_build_write_actions(save_table, out_dir, **sources)
    )
    feed, listings, rates = tables.values()

    bars = tables["daily_bars"] = store_bars(feed, out_dir)
    merged, tables["trend_cycle"] = run_concurrently(
        spark,
        merged=lambda: materialize(
            merge_rates(compute_monthly_stats(bars), listings, rates)
        ),
        trend=lambda: save_table(compute_weekly_trend(bars), out_dir, "trend_cycle"),
    ).values()

    def write_cut_outputs() -> dict[str, DataFrame]:
        impact = export_csv(
            format_impact_for_export(compute_cut_impact(merged)),
            out_dir,
            "cut_forward_returns",
        )
        report = write_impact_report(impact, out_dir)
        return {"cut_forward_returns": impact, "cut_impact_report": report}

    def write_regression_outputs() -> dict[str, DataFrame]:
        models = materialize(fit_rate_models(merged))
        fit = build_fit_table(models)
        predictions = build_prediction_table(models)
        return run_concurrently(
            spark,
            **_build_write_actions(
                export_csv, out_dir, regression_parameters=build_parameter_table(models)
            ),
            **_build_write_actions(
                save_table,
                out_dir,
                regression_fit=fit,
                regression_predictions=predictions,
            ),
        )

    def write_output(
        name: str, writer: Callable, transform: Callable
    ) -> dict[str, DataFrame]:
        return {name: writer(transform(merged), out_dir, name)}

    output_specs = {
        "merged_analysis": (export_csv, published_merged),
        "pearson_pairwise": (export_csv, rate_price_correlations),
        "spearman_pairwise": (save_table, stored_rank_correlations),
        "cut_describe": (save_table, describe_cuts),
        "anova_by_change_type": (save_table, anova_table),
        "tukey_pairs": (save_table, tukey_table),
    }
    write_actions = {
        name: partial(write_output, name, *spec) for name, spec in output_specs.items()
    }
    for outputs in run_concurrently(
        spark,
        regressions=write_regression_outputs,
        cuts=write_cut_outputs,
        **write_actions,
    ).values():
        tables |= outputs
    return StudyResult(tables, _build_study_summary(tables), get_row_counts())


def run_day_band_study(
    spark: SparkSession, inputs: Inputs, out_dir: str
) -> StudyResult:
    """Run the study with day-band horizons, initial changes set to 0 and listwise correlation.

    Each input is read once. Outputs of a previous run in ``out_dir`` are overwritten.
    """
    sources, get_row_counts = _attach_row_counters(inputs.read(spark))
    sources["daily_prices"] = compute_monthly_stats(
        deduplicate_feed(sources["daily_prices"]), first=0.0
    )
    materialized = run_concurrently(
        spark, **{name: partial(materialize, df) for name, df in sources.items()}
    )
    merged = materialize(merge_rates(*materialized.values(), first=0.0))
    export_actions = _build_write_actions(
        export_csv, out_dir, **build_day_band_tables(merged)
    )
    save_actions = _build_write_actions(
        save_table, out_dir, cut_summary=summarize_cuts(merged)
    )
    tables = run_concurrently(spark, **export_actions, **save_actions)
    return StudyResult(tables, build_day_band_summary(tables), get_row_counts())


def build_day_band_tables(merged: DataFrame) -> dict[str, DataFrame]:
    """Build the five export tables of the day-band study."""
    models = materialize(fit_rate_models(merged))
    return {
        "merged_analysis_zero_start": published_merged(merged),
        "cut_forward_returns_day_band": format_impact_for_export(
            compute_cut_impact(merged, "day_band")
        ),
        "pearson_listwise": compute_listwise_correlations(merged),
        "regression_estimates_zero_start": coefficients(
            add_goodness_of_fit(models)
        ).select("symbol", "term", "estimate", "r_squared", "adj_r_squared", "rmse"),
        "regression_predictions_zero_start": build_prediction_table(models),
    }


def build_day_band_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Summarize the output of ``build_day_band_tables`` per symbol.

    Returns the cut count, correlation, R-squared and mean one-month forward return.
    """
    keys = ["symbol"]
    summaries = [
        aggregate_by(
            tables["merged_analysis_zero_start"], keys, cut_count=count_if(is_cut())
        ),
        select_rate_effect_correlation(tables["pearson_listwise"], "pearson_r"),
        aggregate_by(
            tables["regression_estimates_zero_start"], keys, r_squared="max(r_squared)"
        ),
        aggregate_by(
            tables["cut_forward_returns_day_band"],
            keys,
            mean_return_1m="avg(return_1m)",
        ),
    ]
    return left_join_all(summaries, keys)


def _build_study_summary(tables: dict[str, DataFrame]) -> DataFrame:
    keys = ["symbol"]
    rate_term = tables["regression_parameters"].filter("term = 'rate_change'")
    summaries = [
        aggregate_by(
            tables["merged_analysis"],
            keys,
            merged_rows="count(*)",
            cut_count=count_if(is_cut()),
        ),
        aggregate_by(
            tables["cut_forward_returns"],
            keys,
            **{f"mean_{c}": avg(c) for c in FORWARD_RETURN_COLUMNS},
        ),
        select_rate_effect_correlation(tables["pearson_pairwise"], "pearson_r"),
        select_rate_effect_correlation(tables["spearman_pairwise"], "spearman_r"),
        rate_term.selectExpr("symbol", "estimate AS rate_change_estimate"),
        tables["regression_fit"].select("symbol", "r_squared"),
        tables["anova_by_change_type"].selectExpr("symbol", "f_value AS anova_f"),
    ]
    return left_join_all(summaries, keys)


def _build_write_actions(
    writer: Callable, out_dir: str, **tables: DataFrame
) -> dict[str, Callable]:
    return {name: partial(writer, df, out_dir, name) for name, df in tables.items()}


def _attach_row_counters(
    tables: dict[str, DataFrame],
) -> tuple[dict[str, DataFrame], Callable[[], dict]]:
    """Attach a row count ``Observation`` to each table.

    Returns the observed tables and a function that logs and returns the counts. Call it only after
    the tables have been written.
    """
    counters = {name: Observation() for name in tables}

    def get_row_count(name: str) -> int:
        # If a shuffle produces no rows, Spark prunes that part of the plan and its observation.
        was_pruned = counters[name]._jo.getRow().length() == 0
        return tables[name].count() if was_pruned else counters[name].get["rows"]

    def get_row_counts() -> dict[str, int]:
        counts = {name: get_row_count(name) for name in tables}
        for name, count in counts.items():
            log.info("read %d rows of %s", count, name)
        return counts

    count_expr = F.count("*").alias("rows")
    return {
        name: df.observe(counters[name], count_expr) for name, df in tables.items()
    }, get_row_counts
