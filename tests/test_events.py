"""Tests for event-study metrics against manually calculated values."""

from datetime import date

import pytest
from pytest import approx

from ratewake.operators import events
from ratewake.operators.index import SeriesIndex
from tests.support import (
    DAY_INDEX,
    collect_column,
    make_daily_series,
    day,
    collect_single_row,
)

EVENT_INDEX = SeriesIndex(("key",), "event_day")


def create_monthly_df(spark, values, extra_rows=()):
    rows = [
        ("a", date(2020, m, 1), v)
        for m, v in enumerate(values, start=1)
        if v is not ...
    ]
    return spark.createDataFrame(
        [*rows, *extra_rows], "key string, day date, value double"
    )


def create_events_df(spark, *event_dates):
    return spark.createDataFrame(
        [("a", day(text)) for text in event_dates], "key string, event_day date"
    )


@pytest.mark.parametrize(
    ("align", "mid_month_levels"),
    [
        ("month_start", [4, 6, 9]),
        ("same_day", [None] * 3),
        ("day_band", [None, None, 9.5]),
    ],
)
def test_alignments_differ_only_for_mid_month_events(spark, align, mid_month_levels):
    levels_df = create_monthly_df(
        spark, [float(m) for m in range(1, 13)], [("a", day("2020-03-15"), 3.0)]
    )
    rows_by_date = {
        row.day: row
        for row in events.forward_returns(
            levels_df, DAY_INDEX, "value", align=align
        ).collect()
    }
    assert [
        rows_by_date[day("2020-03-15")][f"level_{h}m"] for h in (1, 3, 6)
    ] == mid_month_levels
    month_start_row = rows_by_date[day("2020-03-01")]
    assert [month_start_row[f"return_{h}m"] for h in (1, 3, 6)] == approx(
        [100 / 3, 100, 200]
    )
    assert rows_by_date[day("2020-12-01")].return_1m is None


def test_base_level_is_forward_filled_across_earlier_events(spark):
    levels_df = create_monthly_df(spark, [10.0, None, ..., ..., 15.0, 30.0])
    cuts_df = create_events_df(
        spark, "2019-12-31", "2020-03-20", "2020-04-10", "2020-05-01"
    )
    filled_df = events.post_event_returns(
        levels_df, DAY_INDEX, "value", cuts_df, EVENT_INDEX, "month_start", [1], True
    )
    assert collect_column(filled_df, "base", "event_day") == [None, 10, 10, 15]
    assert collect_column(filled_df, "return_pct", "event_day") == [None, None, 50, 100]
    exact_match_df = events.post_event_returns(
        levels_df, DAY_INDEX, "value", cuts_df, EVENT_INDEX, "month_start", [1]
    )
    assert collect_column(exact_match_df, "return_pct", "event_day") == [
        None,
        None,
        None,
        100,
    ]


def test_abnormal_return_is_market_model_residual(spark):
    benchmark_df = make_daily_series(spark, a=[t % 7 for t in range(80)])
    returns_df = benchmark_df.selectExpr(
        "key",
        "day",
        "value AS index",
        "1 + 2 * value + IF(day >= '2021-03-01', 0.5D, 0D) AS own",
    )
    cuts_df = create_events_df(spark, "2021-01-20", "2021-03-01")
    model_df = events.market_model(
        returns_df, DAY_INDEX, "own", "index", cuts_df, EVENT_INDEX
    ).orderBy("event_day")
    short_history_row, fitted_row = (tuple(row)[2:] for row in model_df.collect())
    assert short_history_row == (9, None, None, 11, None)
    assert fitted_row == approx((49, 1, 2, 11, 5.5))


def test_offset_zero_is_first_row_on_or_after_event(spark):
    series_df = make_daily_series(
        spark, a=[1, 2, ..., ..., 5, None, 7] + [...] * 20 + [9]
    )
    cuts_df = create_events_df(spark, "2021-01-03", "2021-01-10")
    windows_df = events.event_windows(
        series_df, DAY_INDEX, "value", cuts_df, EVENT_INDEX, rows_before=3, rows_after=2
    )
    assert collect_column(windows_df, "offset", "offset") == [-3, -2, -1, 0, 1, 2]
    assert collect_column(windows_df, "value", "offset") == [None, 1, 2, 5, None, 7]


def test_drawdown_ignores_peaks_before_event(spark):
    series_df = make_daily_series(spark, a=[500, 50, 100, 0, 60, 50, 120])
    drawdown = collect_single_row(
        events.compute_max_drawdowns(
            series_df,
            DAY_INDEX,
            "value",
            create_events_df(spark, "2021-01-02"),
            EVENT_INDEX,
        )
    )
    assert (drawdown["row_count"], drawdown["max_drawdown"]) == (5, -50)
    assert (drawdown["lowest"], drawdown["lowest_date"]) == (50, day("2021-01-02"))


def test_flat_or_missing_month_ends_rally(spark):
    rallies_df = events.detect_rallies(
        create_monthly_df(spark, [1.0, 2.0, 4.0, 4.0, ..., 5.0, 6.0, None]),
        DAY_INDEX,
        "value",
    )
    assert collect_column(rallies_df, "rally_months", "day") == [2, 1, 0, 0, 1, 0, None]
    assert collect_column(rallies_df, "rally_return", "day") == approx(
        [300, 100, 0, 0, 20, 0, None]
    )
    assert collect_column(rallies_df, "still_open", "day") == [False] * 4 + [
        True,
        True,
        None,
    ]


def test_cycles_group_consecutive_changes_in_same_direction(spark):
    changes_df = make_daily_series(spark, a=[-50, -25, 25, -10]).selectExpr(
        "*", "sign(value) AS way", "day(day) AS level"
    )
    cycles_df = events.detect_cycles(changes_df, DAY_INDEX, "way", "value", "level")
    assert collect_column(cycles_df, "total_size", "cycle_no") == [-75, 25, -10]
    assert collect_column(cycles_df, "cycle_return", "cycle_no") == [100, 0, 0]


def test_aggregates_events_in_same_month(spark):
    cuts_df = make_daily_series(spark, a=[-90, ..., -40]).selectExpr(
        "*", "IF(value = -90, 0.65D, NULL) AS rate"
    )
    monthly_row = collect_single_row(
        events.aggregate_monthly_events(cuts_df, DAY_INDEX, "value", ["rate"])
    )
    assert (
        monthly_row["event_count"],
        monthly_row["total_size"],
        monthly_row["rate"],
    ) == (2, -130, None)


def test_zero_return_is_not_counted_as_positive(spark):
    returns_df = make_daily_series(spark, a=[5, -1, 0, None]).withColumnRenamed(
        "value", "return_1m"
    )
    result = collect_single_row(events.summarize_outcomes(returns_df, ["key"], [1]))
    assert (result["event_count"], result["n"]) == (4, 3)
    assert (result["mean_return"], result["share_positive"]) == approx((4 / 3, 1 / 3))
