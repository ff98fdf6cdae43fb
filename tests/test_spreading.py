"""Verify that larger inputs increase task count, not task size, without changing results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from ratewake.operators.spreading import (
    TASK_BYTES_SETTING,
    estimate_input_bytes,
    repartition_by_input_size,
)
from ratewake.plans.catalog import discover_results
from ratewake.plans.prices.bars import load_bars
from ratewake.plans.rates.merged import load_merged
from ratewake.plans.statistics.correlations import stored_rank_correlations
from ratewake.sources.inputs import input_path, read_input
from ratewake.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    write_inputs,
)


def market(num_symbols: int) -> dict[str, list[tuple]]:
    """Generate six months of synthetic prices and policy rates."""
    rng = random.Random(num_symbols)
    symbols = [f"S{i}" for i in range(num_symbols)]
    days = [str(date(2021, 1, 1) + timedelta(offset)) for offset in range(0, 180, 5)]
    bars = [
        (symbol, day, round(rng.uniform(50, 150), 2))
        for symbol in symbols
        for day in days
    ]
    rate_changes = enumerate((0, -25, 50, -50, 25, 0), 1)
    return {
        "daily_prices": [
            (feed_id, symbol, day, *[price] * 4, 100, datetime(2021, 7, 1))
            for feed_id, (symbol, day, price) in enumerate(bars)
        ],
        "instruments": [(symbol, symbol, "AAA", "Energy", None) for symbol in symbols],
        "policy_rates": [
            (
                month,
                "AAA",
                date(2021, month, 1),
                month / 4,
                basis_points / 100,
                "Hold",
                basis_points,
            )
            for month, basis_points in rate_changes
        ],
    }


@pytest.fixture(scope="module")
def markets(spark, tmp_path_factory):
    """Create two input directories, the second with five times as many symbols."""
    return [
        write_inputs(tmp_path_factory.mktemp("market"), **market(n)) for n in (100, 500)
    ]


@pytest.fixture
def small_tasks(spark, markets):
    """Create a session where even the smaller input needs more than its two shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set(
        TASK_BYTES_SETTING, get_input_file_size(markets[0], "daily_prices") // 4
    )
    return session


def get_input_file_size(data_dir: str, table: str) -> int:
    return Path(input_path(data_dir, table)).stat().st_size


def assert_task_size_bounded(session, markets, name, build_result=None):
    max_partition_rows = []
    for data_dir in markets:
        result_df = (build_result or discover_results()[name])(session, data_dir)
        arrow_table = result_df.withColumn("task", spark_partition_id()).toArrow()
        assert_same_rows(
            arrow_table.drop_columns("task"), run_sql_definition(name, data_dir)
        )
        max_partition_rows.append(
            max(Counter(arrow_table["task"].to_pylist()).values())
        )
    assert max_partition_rows[1] < 2 * max_partition_rows[0]


def test_estimate_input_bytes_sums_file_sizes_and_ignores_other_sources(spark, markets):
    tables = ("daily_prices", "instruments")
    prices_df, listings_df = (read_input(spark, markets[0], table) for table in tables)
    in_memory_df = spark.createDataFrame([("S1",)], "symbol string")
    joined_df = prices_df.join(listings_df, "symbol").join(in_memory_df, "symbol")
    assert estimate_input_bytes(joined_df) == sum(
        get_input_file_size(markets[0], table) for table in tables
    )
    assert estimate_input_bytes(in_memory_df) == 0


def test_small_input_uses_single_partition(spark, markets):
    prices_df = read_input(spark, markets[0], "daily_prices")
    assert repartition_by_input_size(prices_df, ["symbol"]).rdd.getNumPartitions() == 1


def test_large_input_uses_at_least_configured_shuffle_partitions(small_tasks, markets):
    small_tasks.conf.set("spark.sql.shuffle.partitions", 50)
    prices_df = read_input(small_tasks, markets[1], "daily_prices")
    assert repartition_by_input_size(prices_df, ["symbol"]).rdd.getNumPartitions() == 50


def test_task_bytes_setting_must_be_positive(small_tasks):
    small_tasks.conf.set(TASK_BYTES_SETTING, 0)
    with pytest.raises(ValueError, match="positive"):
        repartition_by_input_size(small_tasks.range(3), ["id"])


def test_decomposition_task_size_is_bounded(small_tasks, markets):
    assert_task_size_bounded(small_tasks, markets, "seasonal_decomposition")


def test_ewma_volatility_task_size_is_bounded(small_tasks, markets):
    assert_task_size_bounded(small_tasks, markets, "ewma_volatility")


@pytest.mark.parametrize("name", ["trend_cycle", "daily_calendar"])
def test_calendar_task_size_is_bounded(small_tasks, markets, name):
    assert_task_size_bounded(small_tasks, markets, name)


def test_rank_correlation_task_size_is_bounded(small_tasks, markets):
    assert_task_size_bounded(small_tasks, markets, "spearman_pairwise")


def test_rank_correlation_task_size_is_bounded_for_materialized_input(
    small_tasks, markets
):
    materialized_dfs = {
        data_dir: materialize(load_merged(small_tasks, data_dir))
        for data_dir in markets
    }
    # These tables need more than two tasks only because rows are replicated for the twelve pairs.
    small_tasks.conf.set(
        TASK_BYTES_SETTING, 3 * estimate_input_bytes(materialized_dfs[markets[0]])
    )

    def build_correlations(_, data_dir):
        return stored_rank_correlations(materialized_dfs[data_dir])

    assert_task_size_bounded(
        small_tasks, markets, "spearman_pairwise", build_correlations
    )


@pytest.mark.parametrize(
    "name", ["daily_bars", "seasonal_decomposition", "spearman_pairwise"]
)
def test_repartitioning_large_input_preserves_results(small_tasks, awkward_data, name):
    small_tasks.conf.set(
        TASK_BYTES_SETTING, get_input_file_size(awkward_data, "daily_prices") // 20
    )
    assert_same_rows(
        discover_results()[name](small_tasks, awkward_data),
        run_sql_definition(name, awkward_data),
    )


def test_large_input_uses_two_shuffles_scaled_to_input_size(small_tasks, markets):
    small_tasks.conf.set(
        TASK_BYTES_SETTING, get_input_file_size(markets[1], "daily_prices") // 20
    )
    assert load_bars(small_tasks, markets[1]).rdd.getNumPartitions() >= 20
    plan = get_physical_plan(discover_results()["trend_cycle"](small_tasks, markets[1]))
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2
    assert (
        "struct<feed_id:bigint,symbol:string,trade_date:string,close_price:double>"
        in plan
    )
