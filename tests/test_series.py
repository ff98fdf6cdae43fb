"""Tests for time series metrics and resampling."""

import random

import pandas as pd
import pytest
from pytest import approx

from ratewake.operators import periods, series
from ratewake.operators.index import SeriesIndex
from ratewake.operators.long_series import add_running_statistics
from ratewake.operators.rows import (
    filter_complete_cases,
    get_latest_per_key,
    get_top_n_per_key,
)
from tests.support import (
    DAY_INDEX,
    assert_same_rows,
    collect_column,
    make_daily_series,
    day,
    collect_single_row,
)


def test_pct_change_preserves_rows_and_handles_division_by_zero(spark):
    prices_df = make_daily_series(spark, a=[100, 110, 99, 0, 5, None, 7], b=[1])
    changes_df = series.pct_change(prices_df, DAY_INDEX, "value")
    expected = [None, 10, -10, -100, None, None, None, None]
    assert collect_column(changes_df, "change_pct", "key", "day") == approx(expected)
    filled_df = series.pct_change(prices_df, DAY_INDEX, "value", first=0.0)
    assert collect_column(filled_df, "change_pct", "key", "day") == approx(
        [0, 10, -10, -100, None, None, 0, 0]
    )


def test_pct_change_without_keys_treats_input_as_single_series(spark):
    index = SeriesIndex((), "day")
    changes_df = series.pct_change(
        index.arrange(make_daily_series(spark, a=[4, 5]).drop("key")), index, "value"
    )
    assert collect_column(changes_df, "change_pct", "day") == [None, 25]


def test_moving_averages_support_row_and_day_windows(spark):
    prices_df = make_daily_series(spark, a=[1, None, ..., ..., 5, 9])
    windows = {"rows": (3, "rows"), "days": (3, "days")}
    smoothed_df = series.add_moving_averages(prices_df, DAY_INDEX, "value", windows)
    assert collect_column(smoothed_df, "avg_rows", "day") == [1, 1, 3, 7]
    assert collect_column(smoothed_df, "avg_days", "day") == [1, 1, 5, 7]
    strict_df = series.add_moving_averages(
        prices_df, DAY_INDEX, "value", windows, min_values=2
    )
    assert collect_column(strict_df, "avg_days", "day") == [None, None, None, 7]


def test_running_totals_ignore_nulls(spark):
    totals_df = series.add_running_totals(
        make_daily_series(spark, a=[None, 2, None, 4]), DAY_INDEX, "value", "v"
    )
    assert collect_column(totals_df, "v_count", "day") == [0, 1, 1, 2]
    assert collect_column(totals_df, "v_mean", "day") == [None, 2, 2, 3]


@pytest.mark.parametrize("decay", [0.94, 0.3, 1e-70])
def test_exponential_moving_average_matches_recurrence_across_blocks(spark, decay):
    rng = random.Random(1)
    values = [rng.expovariate(1) for _ in range(7000)]
    values[2200:2300] = [1e12] + [0.0] * 99
    expected = [values[0]]
    for value in values[1:]:
        expected.append(decay * expected[-1] + (1 - decay) * value)
    smoothed_df = series.add_exponential_moving_average(
        make_daily_series(spark, a=values, b=[3]), DAY_INDEX, "value", decay, "mean"
    )
    assert collect_column(smoothed_df, "mean", "key", "day") == approx(
        [*expected, 3], rel=1e-11, abs=1e-290
    )


def test_snapshot_and_total_return(spark):
    prices_df = make_daily_series(spark, a=[None, 50, 80, ..., 100])
    snapshot = collect_single_row(series.latest_snapshot(prices_df, DAY_INDEX, "value"))
    assert snapshot["previous_time"] == day("2021-01-03")
    assert (snapshot["change_abs"], snapshot["change_pct"]) == (20, 25)
    assert (
        collect_single_row(series.total_return(prices_df, DAY_INDEX, "value"))[
            "total_return"
        ]
        == 100
    )
    late_return_df = series.total_return(
        prices_df, DAY_INDEX, "value", start="2021-01-03"
    )
    assert collect_single_row(late_return_df)["total_return"] == 25
    early_return_df = series.total_return(
        prices_df, DAY_INDEX, "value", end="2021-01-04"
    )
    assert collect_single_row(early_return_df)["total_return"] == 60


def test_sample_by_period_skips_nulls(spark):
    prices_df = make_daily_series(spark, a=[None, 2, 3, None])
    assert (
        collect_single_row(periods.sample_by_period(prices_df, DAY_INDEX, "value"))[
            "value"
        ]
        == 2
    )
    assert (
        collect_single_row(
            periods.sample_by_period(prices_df, DAY_INDEX, "value", "year", "last")
        )["value"]
        == 3
    )


def test_missing_days_are_forward_filled_before_computing_trend(spark):
    calendar_df = periods.resample_daily(
        make_daily_series(spark, a=[1, 2, 3, 4, 5, ..., ..., 8, 9]), DAY_INDEX, "value"
    )
    assert collect_column(calendar_df, "filled", "day") == [1, 2, 3, 4, 5, 5, 5, 8, 9]
    assert (
        collect_column(calendar_df, "observed", "day")
        == [True] * 5 + [False] * 2 + [True] * 2
    )
    trend = collect_column(
        periods.add_centred_trend(calendar_df, DAY_INDEX, "filled"), "trend", "day"
    )
    assert trend == approx([None] * 3 + [25 / 7, 32 / 7, 39 / 7] + [None] * 3)


def test_decomposition_recovers_linear_trend_and_even_period_seasonality(spark):
    cycle = [3, -1, 0, -2]
    values = [10 + 0.5 * t + cycle[t % 4] for t in range(23)]
    components_df = periods.decompose(
        make_daily_series(spark, a=values, b=[1] * 6), DAY_INDEX, "value", period=4
    )
    long_df = components_df.where("key = 'a'")
    short_df = components_df.where("key = 'b'")
    assert collect_column(long_df, "trend", "day")[2:-2] == approx(
        [10 + 0.5 * t for t in range(2, 21)]
    )
    assert collect_column(long_df, "seasonal", "day") == approx(
        [cycle[t % 4] for t in range(23)]
    )
    assert collect_column(long_df, "irregular", "day") == approx(
        [None] * 2 + [0] * 19 + [None] * 2
    )
    assert collect_column(short_df, "seasonal") == [None] * 6


@pytest.mark.parametrize("chunks", [3, 90])
def test_chunked_running_statistics_match_pandas(spark, chunks):
    rng = random.Random(chunks)
    sizes = {"hot": 700, "warm": 150, "cold": 20}
    days = [day("2021-01-01")] * 500 + [day("2021-01-04")] * 200
    rows = [
        (key, days[i], 7 * i, rng.uniform(-5, 5))
        for key in sizes
        for i in range(sizes[key])
    ]
    rows_with_duplicates = rows + rows[::3] + rows[:1] * 400
    ticks_df = spark.createDataFrame(
        rows_with_duplicates, "key string, a date, b int, x double"
    )
    expected = pd.DataFrame(rows, columns=ticks_df.columns)
    values = expected.groupby("key").x
    expected["row_no"] = values.cumcount() + 1
    expected["previous"] = values.shift()
    expected["moving_mean"] = values.rolling(30, min_periods=1).mean().droplevel(0)
    expected["running_mean"] = values.expanding().mean().droplevel(0)

    index = SeriesIndex(("key",), "a", ("b",))
    chunked_df = add_running_statistics(
        ticks_df, index, "x", split_above=100, chunks=chunks
    )
    pd.testing.assert_frame_equal(
        chunked_df.toPandas().sort_values(["key", "b"], ignore_index=True),
        expected.sort_values(["key", "b"], ignore_index=True),
        check_dtype=False,
        rtol=1e-10,
    )


def test_chunked_running_statistics_work_without_keys(spark):
    ticks_df = spark.range(300).selectExpr(
        "id", "DATE '2021-01-01' AS day", "sin(id) AS x"
    )
    index = SeriesIndex((), "day", ("id",))
    chunked_df = add_running_statistics(ticks_df, index, "x", split_above=10)
    assert_same_rows(chunked_df, add_running_statistics(ticks_df, index, "x"))


def test_deduplication_keeps_latest_record_even_with_nulls(spark):
    rows = [("a", 1, 9, 5.0), ("a", 2, 1, None), ("a", 2, 1, None), ("b", 1, 1, 3.0)]
    versions_df = spark.createDataFrame(
        rows, "key string, issue int, line int, value double"
    )
    for order_cols in (["issue"], ["issue", "line"]):
        assert collect_column(
            get_latest_per_key(versions_df, ["key"], order_cols), "value", "key"
        ) == [None, 3.0]


def test_complete_cases_and_top_n_per_key(spark):
    complete_df = filter_complete_cases(
        make_daily_series(spark, a=[1, None, float("nan"), 4], b=[2, 3]), ["value"]
    )
    assert collect_column(
        get_top_n_per_key(complete_df, ["value"], 3), "value", "place"
    ) == [1, 2, 3]
    assert collect_column(
        get_top_n_per_key(complete_df, ["value"], 1, ["key"]), "value", "key"
    ) == [1, 2]
