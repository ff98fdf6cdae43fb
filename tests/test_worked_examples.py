"""Tests that compare results on small synthetic datasets with hand-computed values."""

import math
from datetime import date, datetime, timedelta

import pytest
from pytest import approx

from ratewake.plans.catalog import discover_results
from ratewake.plans.study.runs import SingleIndexInputs, run_full_study
from tests.awkward_market import PRICE_HEADER
from tests.support import day, collect_single_row, write_inputs

RESULTS = discover_results()
SENT_AT = datetime(2026, 1, 1)


def month(offset: int, day_of_month: int = 1) -> date:
    """Return the given day of the month that is ``offset`` months after January 2020."""
    return date(2020 + offset // 12, offset % 12 + 1, day_of_month)


def rate(
    rate_date: date, bps: int | None = 0, kind: str = "Hold", level: float | None = 1.0
):
    return rate_date, level, None if bps is None else bps / 100, kind, bps


def build_monthly_closes(changes: list[float]) -> dict[date, float]:
    """Build one close per month, starting at 100; month ``n + 1`` moves ``changes[n]`` percent."""
    closes = [100.0]
    for change in changes:
        closes.append(closes[-1] * (1 + change / 100))
    return {month(offset, 10): close for offset, close in enumerate(closes)}


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that computes a single-market result, as sorted tuples, from daily closes per symbol."""

    def compute_result(name, rates=(), sectors=None, tables=None, **closes):
        bars = [
            (s, trade_date, close)
            for s, series in closes.items()
            for trade_date, close in series.items()
        ]
        inputs = {
            "daily_prices": [
                (
                    feed_id,
                    symbol,
                    str(trade_date),
                    None,
                    None,
                    None,
                    close,
                    feed_id + 1,
                    SENT_AT,
                )
                for feed_id, (symbol, trade_date, close) in enumerate(bars)
            ],
            "policy_rates": [
                (rate_id, "M", *values) for rate_id, values in enumerate(rates)
            ],
            "instruments": [
                (s, None, "M", (sectors or {}).get(s), None) for s in closes
            ],
        }
        df = RESULTS[name](spark, write_inputs(tmp_path, **inputs | (tables or {})))
        return [tuple(row) for row in df.orderBy(*df.columns[:2]).collect()]

    return compute_result


def assert_rows_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    assert actual == [approx(row, abs=1e-9) for row in expected]


def test_feed_quality_counts_each_defect_and_only_gaps_over_seven_days(result):
    def make_feed_row(feed_id, trade_date, close, high=None, low=None, volume=0):
        return feed_id, "A", trade_date, None, high, low, close, volume, SENT_AT

    feed = [
        *[make_feed_row(1, "2020-01-01", 5.0)] * 2,
        make_feed_row(2, "2020-01-01", 6.0, high=2.0, low=2.0),
        *[make_feed_row(3, "2020-02-30", 1.0)] * 2,
        make_feed_row(4, "2020-01-08", 0.0, high=1.0, low=2.0),
        make_feed_row(5, "2020-01-16", math.nan, volume=-1),
    ]
    assert result("price_feed_quality", tables={"daily_prices": feed}) == [
        (7, 2, 1, 1, 3, 1, day("2020-01-01"), day("2020-01-16"), 3.0, 1, 1, 1, 1, 1)
    ]


def test_file_audit_reports_first_error_per_line_and_allows_18_digit_volume(result):
    raw_lines = [PRICE_HEADER, "", "bad,1", "2020-02-30,x,1,1,1,1", "2020-01-09,,,,,"]
    raw_lines += [
        f"2020-01-0{digits - 16},1,1,1,1,{'9' * digits}" for digits in (18, 19)
    ]
    lines = [(n, "a.csv", "A", n + 1, text) for n, text in enumerate(raw_lines)]
    lines += [(8, "b.csv", "A", 1, "Date"), (9, "b.csv", "A", 2, PRICE_HEADER)]
    assert result("price_file_audit", tables={"price_file_lines": lines}) == [
        ("A", "a.csv", 7, 0, 2, 1, 1, 1, 2, day("2020-01-02"), day("2020-01-09")),
        ("A", "b.csv", 2, 2, 0, 0, 0, 0, 0, None, None),
    ]


def test_lead_offsets_include_null_closes_and_return_null_past_last_bar(result):
    closes = {
        month(0) + timedelta(3 * n): None if n == 22 else 100.0 + n for n in range(127)
    }
    first, second, *_ = (row[2:] for row in result("lead_returns", A=closes))
    assert first == approx((100, 121, 163, 226, 21, 63, 126))
    assert second == approx((101, None, 164, None, None, 6300 / 101, None))


def test_cut_summary_treats_exactly_25_bps_as_significant(result):
    closes = {
        month(0, 2): 100.0,
        month(0, 3): 110.0,
        month(1, 2): 126.0,
        month(2, 2): 63.0,
    }
    cuts = [
        (0, -25, "Cut"),
        (1, -75, "Emergency Cut"),
        (2, -24, "Cut"),
        (3, None, "Cut"),
    ]
    rates = [rate(month(n), *cut) for n, *cut in [*cuts, (4, -99, "cut")]]
    # Returns are 0% and 10% in January and 16 / 110 in February; the mean close goes from 105 to 126.
    significant = (
        "A",
        1,
        2,
        -50,
        (5 + 1600 / 110) / 2,
        math.sqrt(50),
        10,
        math.sqrt(1250),
    )
    # March has a price level but April does not, so April's change is null rather than 0.
    minor = ("A", 0, 2, -24, -50, None, -50, None)
    assert_rows_approx_equal(
        result("cut_summary", rates, A=closes), [minor, significant]
    )


def test_regime_comparison_counts_rows_without_prices_and_excludes_unknown_change_types(
    result,
):
    kinds = ["Hold", "Cut", "Emergency Cut", "hike", "Hold", "Hike"]
    rates = [rate(month(n), kind=kind) for n, kind in enumerate(kinds)]
    assert_rows_approx_equal(
        result("regime_comparison", rates, A=build_monthly_closes([10, -20, 5, 4])),
        [
            ("A", "cut", 2, 2, -5, None),
            ("A", "hike", 1, 0, None, None),
            ("A", "hold", 2, 1, 4, None),
        ],
    )


def test_post_cut_volatility_includes_only_cuts_over_50_bps(result):
    # Daily returns are +10% and -10% in January, and +30% and -30% in February.
    prices = [(0, 2, 100.0), (0, 3, 110.0), (0, 4, 99.0), (1, 3, 128.7), (1, 4, 90.09)]
    closes = {month(n, d): close for n, d, close in prices}
    rates = [
        rate(month(n, d), bps, "Cut")
        for n, d, bps in ((0, 1, -51), (0, 9, -50), (1, 1, -60))
    ]
    expected = ("A", 2, 1, math.sqrt(200), math.sqrt(1800), 200)
    assert_rows_approx_equal(result("post_cut_volatility", rates, A=closes), [expected])


def test_cut_size_correlation_uses_only_non_null_returns(result):
    rates = [rate(month(n), -25 * (n + 1), "Cut") for n in range(3)] + [rate(month(3))]
    # Sizes 1, 2, 3 against returns 1, 3, 2; rate changes -1, -2, -3, 0 against volumes 1 to 4.
    assert_rows_approx_equal(
        result("event_return_correlation", rates, A=build_monthly_closes([10, 30, 20])),
        [
            ("A", "cut_size_return_1m", 3, 0.5),
            ("A", "cut_size_return_3m", 1, None),
            ("A", "cut_size_return_6m", 0, None),
            ("A", "rate_change_volume", 4, 0.2),
        ],
    )


def test_lagged_correlation_uses_only_price_changes_between_consecutive_months(result):
    closes = build_monthly_closes([30, 10, 20, 30]) | {month(6, 10): 5.0}
    rates = [rate(month(n), 25 * n) for n in range(3)]
    stats_by_lag = [(2, -1), (3, -0.5), (3, 1), (2, 1), (1, None), (0, None), (0, None)]
    expected = [("A", lag, *stats) for lag, stats in enumerate(stats_by_lag)]
    assert_rows_approx_equal(
        result("lagged_rate_correlation", rates, A=closes), expected
    )


def test_rolling_regression_requires_12_pairs_in_24_row_window(result):
    rates = [rate(month(n), 100 * (n % 2)) for n in range(38)]
    changes = [(2 if n <= 12 else -3) * (n % 2) for n in range(1, 38)]
    rows = result("rolling_rate_correlation", rates, A=build_monthly_closes(changes))
    window_stats = [rows[n][2:] for n in (11, 12, 35)]
    assert_rows_approx_equal(window_stats, [(11, None, None), (12, 2, 1), (24, -3, -1)])
    assert rows[34][3] == approx((2 - 11 * 3) / 12)


def test_symbol_without_sector_contributes_only_to_pooled_correlation(result):
    changes = {"A": [1, 2, 3], "B": [1, 3, 2], "C": [2, 1, 3], "D": [3, 2, 1]}
    closes = {
        symbol: build_monthly_closes(series) for symbol, series in changes.items()
    }
    rates = [rate(month(n), 25 * n) for n in range(4)]
    # Per-symbol correlations are 1, 0.5, 0.5 and -1, with equal means and variances.
    assert_rows_approx_equal(
        result(
            "sector_sensitivity", rates, {"A": "Oil", "B": "Oil", "C": "oil"}, **closes
        ),
        [("Oil", 2, 6, 0.75, 0.25, 3), ("oil", 1, 3, 0.5, 0.25, 2)],
    )


def test_walk_forward_backtest_starts_at_exactly_24_training_rows(result):
    rates = [rate(month(n), 100 * (n % 2)) for n in range(26)]
    history = [1 + 2 * (n % 2) for n in range(1, 25)]
    closes = {
        "A": build_monthly_closes([*history, 4]),
        "B": build_monthly_closes(history),
    }
    # The regression predicts 3 and the historical-mean baseline predicts 2; the actual change is 4.
    assert_rows_approx_equal(
        result("walk_forward_backtest", rates, **closes), [("A", 1, 1, 1, 2, 0.75)]
    )


def test_rate_shock_applies_to_rate_change_and_latest_non_null_rate(result):
    decisions = [(0, 1.0), (0, 1.0), (100, 2.0), (0, 2.0), (-200, 0.25), (0, None)]
    rates = [
        rate(month(n), bps, level=level) for n, (bps, level) in enumerate(decisions)
    ]
    changes = [1 + 4 * bps / 100 - 2 * level for bps, level in decisions[1:-1]]
    expected = [
        ("A", shock, 0.25, 0.5 + shock / 50, shock / 50)
        for shock in (-50, -25, 0, 25, 50)
    ]
    assert_rows_approx_equal(
        result("rate_shock_scenarios", rates, A=build_monthly_closes(changes)), expected
    )


YEAR_END_CLOSES = {
    "2019-12-31": 1.0,
    "2020-01-01": 50.0,
    "2024-01-31": 80.0,
    "2024-02-01": 90.0,
}
YEAR_END_CLOSES |= {"2024-02-09": 100.0, "2024-02-12": None}
YEAR_END_CUTS = [
    rate(day("2023-12-31"), -10, "Cut", 5.0),
    rate(day("2024-01-01"), -25, "Cut", 4.75),
    rate(day("2024-06-01"), -99, "CUT", 4.0),
    rate(day("2025-12-31"), -50, "Emergency Cut", None),
]


def test_dashboard_metrics_use_period_boundaries_as_baselines(result):
    assert result("dashboard_feed_export", YEAR_END_CUTS, A=YEAR_END_CLOSES) == [
        ("A", "M", day("2024-02-09"), 100, 25, 100, 4, -0.75, -75, -0.75)
    ]


def test_yearly_return_uses_first_and_last_non_null_close(result):
    rows = result("yearly_returns_and_cuts", YEAR_END_CUTS, A=YEAR_END_CLOSES)
    assert [(row[1], *row[-4:]) for row in rows] == [
        (2019, 0, "M", 0, 0),
        (2020, 0, "M", 0, 0),
        (2024, 25, "M", -25, -0.25),
    ]


def test_variant_reconciliation_flags_first_change_differences_above_tolerance(result):
    closes = {
        s: {month(0, 2): 100.0, month(0, 3): c}
        for s, c in (("A", 100.03), ("B", 100.01))
    }
    reconciliation = result("reconcile_study_variants", [rate(month(0))], **closes)
    rows = {row[:2]: row[2:] for row in reconciliation}
    # Zero-filling the first return halves the monthly mean and makes volatility and change non-null.
    assert rows["A", "avg_daily_return"] == approx(
        (1, 1, 0.03, 0.015, 0, 1, 0.015, False)
    )
    assert rows["B", "avg_daily_return"] == approx(
        (1, 1, 0.01, 0.005, 0, 0, 0.005, True)
    )
    assert rows["A", "monthly_change"] == (0, 1, None, 0, 1, 0, None, False)
    assert rows["A", "return_1m"] == (0, 0, None, None, 0, 0, None, True)
    assert len(rows) == 16


def test_holding_period_includes_cut_date_and_excludes_end_date(result):
    days = [
        "2020-08-28",
        "2020-08-31",
        "2020-10-01",
        "2020-11-29",
        "2020-11-30",
        "2021-01-04",
    ]
    closes = dict(
        zip([*days, "2021-01-05"], [200.0, 100.0, 0.0, 80.0, 120.0, 60.0, 90.0])
    )
    rates = [
        rate(day(cut_date), -25, "Cut") for cut_date in ("2020-08-31", "2021-01-01")
    ]
    # The three-month holding period ends on 30 November, so it excludes the drop from 120 to 60.
    assert_rows_approx_equal(
        result("cut_timing_backtest", rates, A=closes, B={days[1]: 1.0}),
        [("A", 3, 5, 3, 2, 80, -20, -55, -70), ("A", 6, 5, 4, 1, -10, -50, -55, -70)],
    )


def test_market_index_compounds_returns_of_symbols_traded_on_consecutive_days(result):
    closes = {
        "A": {1: 10, 2: 40, 4: 99, 5: 9.9},
        "B": {1: 7, 2: 7, 3: 14},
        "IDX001": {2: 1, 9: 2},
    }
    closes = {
        s: {month(0, d): float(c) for d, c in series.items()}
        for s, series in closes.items()
    }
    assert_rows_approx_equal(
        [row[2:] for row in result("market_index", **closes)],
        [(0, None, 100), (2, 100, 200), (1, 100, 400), (0, None, 400), (1, -90, 40)],
    )


def test_full_study_summary_matches_hand_computed_values(spark, tmp_path):
    closes = [100, 150, 180, 180, 144, 158.4, 63.36]
    rate_changes_bps = [-25, -50, -25, 0, 0, 25, 50]
    kinds = ["Emergency Cut", "Cut", "Cut", "Hold", "Hold", "Hike", "Hike"]
    prices = ["Date,Close,Volume"]
    rates = ["Date,Policy_Rate,Rate_Change,Change_Type,Basis_Points"]
    for offset, (close, bps, kind) in enumerate(zip(closes, rate_changes_bps, kinds)):
        prices.append(f"{month(offset, 10)},{close},1")
        rates.append(f"{month(offset)},1,{bps / 100},{kind},{bps}")
    (tmp_path / "prices.csv").write_text("\n".join(prices))
    (tmp_path / "rates.csv").write_text("\n".join(rates))
    inputs = SingleIndexInputs(f"{tmp_path}/prices.csv", f"{tmp_path}/rates.csv")

    # The closes change by 50, 20, 0, -20, 10 and -60 percent. The centred sums of squares are 7000
    # for price changes and 0.625 for rate changes; cross-products sum to -57.5 (for ranks: 17.5, 17
    # and -14). Cut, hold and hike means of 35, -10 and -25 give a between-group sum of squares of 3900.
    expected = {
        "symbol": "INDEX",
        "merged_rows": 7,
        "cut_count": 3,
        "mean_return_1m": (50 + 20 + 0) / 3,
        "mean_return_3m": (80 - 4 - 12) / 3,
        "mean_return_6m": -36.64,
        "pearson_r": -57.5 / math.sqrt(0.625 * 7000),
        "spearman_r": -14 / math.sqrt(17 * 17.5),
        "rate_change_estimate": -57.5 / 0.625,
        "r_squared": 57.5**2 / (0.625 * 7000),
        "anova_f": (3900 / 2) / (3100 / 3),
    }
    assert collect_single_row(
        run_full_study(spark, inputs, f"{tmp_path}/out").summary
    ) == approx(expected)
