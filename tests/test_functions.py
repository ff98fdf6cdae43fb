"""Tests for column expressions against manually calculated values."""

import math

import pytest
from pyspark.sql.functions import array, avg
from pytest import approx

from ratewake.functions import dates, display, distributions, fields, numbers, rates
from tests.awkward_market import BAD_DATES, BYTE_ORDER_MARK
from tests.support import day


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to rows of arguments of the given types."""

    def apply_function(function, types, rows):
        dtypes = types.split()
        columns = [f"a{i}" for i in range(len(dtypes))]
        schema = ", ".join(map(" ".join, zip(columns, dtypes)))
        df = spark.createDataFrame(
            [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )
        return [row[0] for row in df.coalesce(1).select(function(*columns)).collect()]

    return apply_function


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    parsed = evaluate(
        dates.parse_date, "string", ["2024-02-29", "0001-01-01", *BAD_DATES]
    )
    assert parsed == [day("2024-02-29"), day("0001-01-01"), *[None] * len(BAD_DATES)]


def test_period_keys_and_display_dates_round_trip(evaluate):
    input_dates = [day("2021-04-07"), day("0987-12-31"), None]
    assert evaluate(dates.year_month, "date", input_dates) == ["202104", "098712", None]
    assert evaluate(dates.parse_year_month, "string", ["202104", None]) == [
        day("2021-04-01"),
        None,
    ]
    formatted_dates = evaluate(display.display_date, "date", input_dates)
    assert formatted_dates == ["07APR2021", "31DEC0987", None]
    assert evaluate(
        display.parse_display_date, "string", [*formatted_dates, "7APR21"]
    ) == [*input_dates, None]


def test_month_shifts_for_each_alignment(evaluate):
    input_dates = [day("2021-01-31"), day("2021-02-28")]

    def compute_bands(align):
        return evaluate(
            lambda d: array(*dates.horizon_band(d, 1, align)), "date", input_dates
        )

    assert compute_bands("month_start") == [
        [day("2021-02-01")] * 2,
        [day("2021-03-01")] * 2,
    ]
    assert compute_bands("same_day") == [
        [day("2021-02-28")] * 2,
        [day("2021-03-28")] * 2,
    ]
    assert compute_bands("day_band")[0] == [day("2021-02-28"), day("2021-03-07")]
    with pytest.raises(ValueError):
        dates.shift_months("a", 1, "month_end")


def test_month_diff_returns_calendar_or_fractional_months(evaluate):
    date_ranges = [
        (day("2021-03-31"), day("2021-04-01")),
        (day("2020-12-15"), day("2022-01-15")),
    ]
    assert evaluate(dates.month_diff, "date date", date_ranges) == [1, 13]
    fractional_months = evaluate(
        lambda start, end: dates.month_diff(start, end, whole=False),
        "date date",
        date_ranges,
    )
    assert fractional_months == approx([1 / 31, 13])


def test_undefined_percent_changes_are_null(evaluate):
    pairs = [(110.0, 100.0), (5.0, 0.0), (None, 1.0), (1.0, None), (1e308, 1e-308)]
    assert evaluate(numbers.percent_change, "double double", pairs) == [
        10.0,
        *[None] * 4,
    ]


def test_deviation_score_is_zero_for_null_inputs(evaluate):
    pairs = [(1.0, 2.0), (3.0, 2.0), (None, 2.0), (1.0, None), (1.0, 0.0)]
    assert evaluate(numbers.deviation_score, "double double", pairs) == [
        -50,
        50,
        0,
        0,
        None,
    ]


def test_normalizes_non_finite_and_near_zero_values(evaluate):
    assert evaluate(numbers.finite, "double", [math.nan, -math.inf, -0.5]) == [
        None,
        None,
        -0.5,
    ]
    assert evaluate(numbers.snap_to_zero, "double", [-9e-10, 1e-9, None]) == [
        0,
        1e-9,
        None,
    ]


def test_mean_of_equal_values_is_exact(evaluate):
    assert evaluate(avg, "double", [0.1] * 3) != [0.1]
    assert evaluate(numbers.steady_mean, "double", [0.1] * 3 + [None]) == [0.1]
    assert evaluate(numbers.steady_mean, "double", [None]) == [None]


def test_25bp_cut_is_flagged_significant_but_classified_minor(evaluate):
    changes = [-0.26, -0.25, -0.01, 0.0, None, 0.25, 0.26]
    assert evaluate(rates.classify_change, "double", changes) == [
        "Significant Cut",
        "Minor Cut",
        "Minor Cut",
        "Hold",
        "Hold",
        "Minor Hike",
        "Significant Hike",
    ]
    basis_points = [-26, -25, -24, None, 25, -(2**31)]
    assert evaluate(rates.flag_significant, "int", basis_points) == [1, 1, 0, 0, 1, 1]


def test_policy_regime_requires_exact_change_type_match(evaluate):
    change_types = ["Cut", "Emergency Cut", "Hold", "Hike", "cut", "Cut ", None]
    regimes = evaluate(rates.policy_regime, "string", change_types)
    assert regimes == ["cut", "cut", "hold", "hike", None, None, None]


def test_numbers_round_half_away_from_zero_for_display(evaluate):
    returns = [3.0, -0.35, 0.25, 0.1499999999999, -0.04, 12345.67, None]
    formatted_returns = evaluate(display.percent_text, "double", returns)
    assert formatted_returns == [
        "+3.0%",
        "-0.4%",
        "+0.3%",
        "+0.2%",
        "+0.0%",
        "+12345.7%",
        "N/A",
    ]
    sign_labels = evaluate(display.tone, "string", ["-0.4%", "+0.0%", "N/A"])
    assert sign_labels == ["negative", "positive", None]
    formatted_levels = evaluate(
        display.number_text, "double", [1234.5, -0.4, -2.5, 1e33, None]
    )
    assert formatted_levels == ["1,235", "0", "-3", "1" + ",000" * 11, "N/A"]


def test_significance_star_thresholds(evaluate):
    p_values = [0.0, 0.001, 0.01, 0.05, None]
    assert evaluate(display.significance_stars, "double", p_values) == [
        "***",
        "**",
        "*",
        "",
        None,
    ]


def test_tail_probabilities_match_closed_forms(evaluate):
    t_statistics = [0.0, 1e-9, -0.5, 3.0, 1e6]
    cauchy_p_values = [2 * math.atan2(1, abs(t)) / math.pi for t in t_statistics]
    p_values = evaluate(
        distributions.t_two_sided, "double int", [(t, 1) for t in t_statistics]
    )
    assert p_values == approx(cauchy_p_values, rel=1e-12)
    [asymptotic_p_value] = evaluate(
        distributions.t_two_sided, "double bigint", [(1.959964, 10**9)]
    )
    assert asymptotic_p_value == approx(0.05, rel=1e-5)
    cases = [(21.0, 2, 6), (None, 2, 6), (1.0, 2, 0)]
    upper_tails = evaluate(distributions.f_upper_tail, "double int int", cases)
    assert upper_tails == approx([2**-9, None, None])


def test_studentized_range_matches_published_tables(evaluate):
    def compute_quantiles(level, cases):
        quantile_fn = distributions.studentized_range_quantile
        return evaluate(lambda k, dof: quantile_fn(level, k, dof), "int bigint", cases)

    critical_values = {
        (3, 1): 26.976,
        (3, 6): 4.3392,
        (4, 20): 3.9583,
        (7, 60): 4.3141,
        (10, 2): 13.988,
    }
    assert compute_quantiles(0.95, list(critical_values)) == approx(
        list(critical_values.values()), rel=5e-5
    )
    assert compute_quantiles(0.99, [(3, 10)]) == approx([5.2702], rel=5e-5)
    # For two groups, the quantile is sqrt(2) times the two-sided Student's t critical value.
    t_critical_values = {
        1: 12.7062047,
        2: 4.30265273,
        30: 2.04227246,
        10**9: 1.95996399,
    }
    assert compute_quantiles(0.95, [(2, dof) for dof in t_critical_values]) == approx(
        [math.sqrt(2) * t for t in t_critical_values.values()], rel=2e-6
    )
    assert compute_quantiles(0.95, [(1, 5), (3, 0), (None, 4)]) == [None] * 3


def test_fields_split_at_commas_outside_quotes(evaluate):
    lines = [
        'a,"b,c",,',
        '"',
        ' "x" ,"y""z"',
        'a,"b,c',
        "",
        f"{BYTE_ORDER_MARK}a,b\r\r",
    ]
    assert evaluate(
        lambda line: fields.split_fields(fields.clean_line(line)), "string", lines
    ) == [
        ["a", "b,c", "", ""],
        ['"'],
        [' "x" ', 'y""z'],
        ["a", '"b,c'],
        [""],
        ["a", "b\r"],
    ]
