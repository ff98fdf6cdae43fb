"""Tests that compare results with their SQL definitions and check their physical plans."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from ratewake.plans.catalog import discover_results
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    get_sample_data_dir,
)

RESULTS = discover_results()

# These use sampling, model fitting or numerical integration; see test_models.py and test_pooled.py.
RESULTS_WITHOUT_SQL = {
    "approx_pooled_spearman",
    "approx_return_quantiles",
    "bootstrap_cut_returns",
    "daily_market_regimes",
    "latent_market_regimes",
    "panel_rate_effect",
    "rally_classifier",
    "robust_rate_sensitivity",
    "scatter_sample",
    "sensitivity_clusters",
    "tukey_pairs",
    "volatility_forecast",
}
EQUIVALENT_RESULTS = {"rate_study_resume": "cut_forward_returns"}


@pytest.fixture(scope="module")
def folders(awkward_data, empty_data):
    return {
        "sample": get_sample_data_dir("sf0.01"),
        "awkward": awkward_data,
        "empty": empty_data,
    }


@pytest.fixture(scope="module")
def computed(request, spark, folders):
    """Compute the selected results and their plans concurrently, since each job is small."""

    def compute_result(name, dataset):
        result_df = RESULTS[name](spark, folders[dataset])
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "computed" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compute_result, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", RESULTS)
def test_result_rows_and_physical_plan(computed, folders, name, data):
    table, plan = computed[name, data].result()
    if name not in RESULTS_WITHOUT_SQL:
        assert_same_rows(
            table, run_sql_definition(EQUIVALENT_RESULTS.get(name, name), folders[data])
        )
    for column in table.columns:
        assert (
            column.type != pa.float64()
            or pc.all(pc.is_finite(column), min_count=0).as_py()
        )
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize(
    "name",
    [
        "cut_forward_returns_day_band",
        "spearman_pairwise",
        "regression_fit",
        "walk_forward_backtest",
        "tukey_pairs",
        "trend_cycle",
        "bars_with_policy_rate",
    ],
)
def test_price_feed_is_scanned_once_and_shuffled_twice(spark, name):
    plan = get_physical_plan(RESULTS[name](spark, get_sample_data_dir("sf0.1")))
    assert plan.count("FileScan parquet [feed_id") == 1
    assert (
        "struct<feed_id:bigint,symbol:string,trade_date:string,close_price:double>"
        in plan
    )
    assert "partial_max_by" in plan
    assert plan.count("Exchange hashpartitioning(symbol") == 2
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "name",
    ["merged_analysis_zero_start", "bars_with_policy_rate", "cut_returns_daily_band"],
)
def test_joins_work_with_auto_broadcast_disabled(spark, awkward_data, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    result_df = RESULTS[name](session, awkward_data)
    assert_same_rows(result_df, run_sql_definition(name, awkward_data))
    assert "Broadcast" not in get_physical_plan(result_df)


@pytest.mark.parametrize("name", ["forward_dates", "merged_analysis", "daily_calendar"])
def test_results_are_independent_of_session_time_zone(spark, awkward_data, name):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Asuncion")
    assert_same_rows(
        RESULTS[name](session, awkward_data), run_sql_definition(name, awkward_data)
    )
