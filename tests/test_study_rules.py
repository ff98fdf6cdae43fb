"""Tests for the merged table and post-cut forward returns on a small, hand-checkable dataset."""

from datetime import datetime

import pytest

from ratewake.plans.cuts.forward import cut_forward_returns
from ratewake.plans.rates import merged
from ratewake.plans.rates.in_force import bars_with_policy_rate
from ratewake.plans.rates.revisions import revise_rates_and_remerge
from tests.awkward_market import RATE_HEADER
from tests.support import collect_column, day, write_inputs

CLOSE_PRICES = {"02-10": 100.0, "03-10": 80.0, "04-10": 120.0, "06-10": 60.0}
RATE_DECISIONS = [
    (1, "01-01", "Hold"),
    (2, "02-01", "Hold"),
    (3, "03-01", "Cut"),
    (4, "03-15", "Emergency Cut"),
    (5, "06-01", "Hold"),
]


@pytest.fixture
def market(spark, tmp_path):
    def write_market_data(decisions=RATE_DECISIONS, **tables):
        feed = [
            (
                feed_id,
                "A",
                f"2020-{date}",
                None,
                None,
                None,
                close,
                1,
                datetime(2020, 7, 1),
            )
            for feed_id, (date, close) in enumerate(CLOSE_PRICES.items())
        ]
        rates = [
            (i, "M", day(f"2020-{date}"), float(i), 0.0, kind, 0)
            for i, date, kind in decisions
        ]
        instruments = [("A", None, "M", None, None)]
        tables |= {
            "daily_prices": feed,
            "policy_rates": rates,
            "instruments": instruments,
        }
        return write_inputs(tmp_path, **tables)

    return write_market_data


@pytest.mark.parametrize(
    ("variant", "changes"),
    [
        (merged.merged_analysis, [None, None, -20, 0, -25]),
        (merged.merged_analysis_zero_start, [0, 0, -20, 0, -25]),
        (merged.merged_analysis_by_month, [None, None, -20, -20, -50]),
    ],
)
def test_monthly_change_handles_first_rows_and_repeated_or_missing_months(
    spark, market, variant, changes
):
    assert (
        collect_column(variant(spark, market()), "monthly_change", "rate_date")
        == changes
    )


def test_forward_return_requires_rate_observation_in_target_month(spark, market):
    impact = cut_forward_returns(spark, market()).select(
        "return_1m", "return_3m", "return_6m"
    )
    assert [tuple(row) for row in impact.collect()] == [(None, -25, None)] * 2


def test_same_day_rate_observations_do_not_duplicate_bars_or_other_cuts(spark, market):
    data_dir = market([(9, "06-01", "Hike"), *RATE_DECISIONS])
    df = merged.merged_analysis(spark, data_dir)
    assert collect_column(df, "monthly_change", "rate_date", "policy_rate")[-2:] == [
        -25,
        0,
    ]
    assert collect_column(
        bars_with_policy_rate(spark, data_dir), "policy_rate", "trade_date"
    ) == [2, 3, 4, 9]
    assert collect_column(cut_forward_returns(spark, data_dir), "return_3m") == [
        -25,
        -25,
    ]


def test_inserted_observation_updates_next_change_and_preserves_existing_rows(
    spark, market
):
    revision_lines = [
        (1, "new.csv", "M", 1, RATE_HEADER),
        (2, "new.csv", "M", 2, "2020-04-01,7,0,Hold,0"),
    ]
    data_dir = market(
        [(9, "06-01", "Hike"), *RATE_DECISIONS], rate_file_lines=revision_lines
    )
    revised = revise_rates_and_remerge(spark, data_dir).orderBy(
        "rate_date", "policy_rate"
    )
    last_rows = revised.select("policy_rate", "monthly_change", "origin").collect()[-3:]
    assert list(map(tuple, last_rows)) == [
        (7, 50, "inserted"),
        (5, -50, "kept"),
        (9, 0, "kept"),
    ]
