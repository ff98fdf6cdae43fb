"""Tests for time-series joins against brute-force reference implementations."""

from collections import Counter
from datetime import date, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from ratewake.operators import joins
from ratewake.operators.index import SeriesIndex
from tests.support import DAY_INDEX, collect_column, make_daily_series

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
days = st.integers(-150, 150).map(lambda offset: date(1970, 1, 1) + timedelta(offset))
keys = st.sampled_from(["a", "b", "c"])
markets = st.sampled_from(["x", "y"])
MARKET_BY_KEY = {"a": "x", "b": "y", "c": None}


def count_row_occurrences(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def create_df_with_markets(spark, rows):
    rows_with_market = [
        (key, MARKET_BY_KEY[key], row_date, 1) for key, row_date in rows
    ]
    return spark.createDataFrame(
        rows_with_market, "key string, market string, day date, value int"
    )


@hypothesis_settings
@given(st.lists(st.tuples(keys, days), min_size=15), st.lists(st.tuples(markets, days)))
def test_asof_join_matches_latest_row(spark, facts, changes):
    history = [
        (market, effective_date, row_id)
        for row_id, (market, effective_date) in enumerate(changes * 2)
    ]
    joined_df = joins.asof_join(
        create_df_with_markets(spark, facts),
        "day",
        spark.createDataFrame(history, "market string, since date, id int"),
        SeriesIndex(("market",), "since", ("id",)),
    )

    def get_latest_id(key, as_of_date):
        candidates = [
            row
            for row in history
            if row[0] == MARKET_BY_KEY[key] and row[1] <= as_of_date
        ]
        return max(candidates)[2] if candidates else None

    assert count_row_occurrences(joined_df, "key", "day", "id") == Counter(
        (*fact, get_latest_id(*fact)) for fact in facts
    )


@hypothesis_settings
@given(
    st.sets(st.tuples(keys, days), min_size=15), st.sets(st.tuples(markets, days, days))
)
def test_band_joins_match_inequality_join(spark, rows, date_ranges):
    series_df = create_df_with_markets(spark, rows)
    bands_df = spark.createDataFrame(
        list(date_ranges), "market string, band_start date, band_end date"
    )
    expected_bands = {
        (key, start, end)
        for key, _ in rows
        for market, start, end in date_ranges
        if market == MARKET_BY_KEY[key]
    }
    expected_counts = Counter(
        (key, start, end)
        for key, start, end in expected_bands
        for k, d in rows
        if k == key and start <= d <= end
    )

    joined_df = joins.band_join(series_df, "day", bands_df, ["market"])
    assert (
        count_row_occurrences(joined_df, "key", "band_start", "band_end")
        == expected_counts
    )
    aggregated_df = joins.aggregate_bands(
        series_df, DAY_INDEX, bands_df, ["market"], {"n": "count(value)"}
    )
    assert count_row_occurrences(
        aggregated_df, "key", "band_start", "band_end", "n"
    ) == Counter((*band, expected_counts[band]) for band in expected_bands)


month_starts = days.map(lambda d: d.replace(day=1))


@hypothesis_settings
@given(
    st.sets(st.tuples(keys, month_starts), min_size=4),
    st.lists(st.tuples(markets, month_starts)),
)
def test_period_join_keeps_events_without_matching_period(spark, rows, events):
    joined_df = joins.period_join(
        create_df_with_markets(spark, rows),
        spark.createDataFrame(events, "market string, day date"),
        DAY_INDEX,
        ["market"],
        ["value"],
    )
    assert count_row_occurrences(joined_df, "key", "day", "value") == Counter(
        (key, month, 1 if (key, month) in rows else None)
        for key in {key for key, _ in rows}
        for market, month in events
        if market == MARKET_BY_KEY[key]
    )


def test_aggregates_are_joined_to_every_row(spark):
    series_df = make_daily_series(spark, a=[1, 3, None], b=[8])
    assert (
        collect_column(joins.join_aggregates(series_df, mean="avg(value)"), "mean")
        == [4] * 4
    )
    by_key_df = joins.join_aggregates(series_df, ["key"], mean="avg(value)")
    assert collect_column(by_key_df, "mean", "key") == [2, 2, 2, 8]
