"""Tests for correlation, regression, ANOVA and summary statistics."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Window
from pytest import approx

from ratewake.operators.anova import anova, tukey_hsd
from ratewake.operators.correlation import (
    correlate,
    fit_line,
    labelled_correlation_matrix,
)
from ratewake.operators.regression import (
    LeastSquares,
    coefficients,
    compute_fit_statistics,
)
from ratewake.operators.summaries import describe, frequencies, reconcile
from tests.support import (
    assert_same_rows,
    collect_column,
    make_daily_series,
    collect_single_row,
)


def points(spark, xs, ys):
    rows = [
        tuple(None if v is None else float(v) for v in pair) for pair in zip(xs, ys)
    ]
    return spark.createDataFrame(rows, "x double, y double")


@pytest.fixture
def five_points(spark):
    return points(spark, [1, 2, 3, 4, 5], [2, 4, 5, 4, 5])


@pytest.fixture
def random_table(spark):
    values = np.random.default_rng(3).normal(size=(200, 4)).round(1)
    values[:, 3] += values[:, :3] @ [0.5, -0.1, 0]
    return spark.createDataFrame(
        values.round(3).tolist(), "a double, b double, c double, y double"
    )


def test_pearson_and_spearman_match_hand_computed_values(five_points):
    pearson = collect_single_row(correlate(five_points, ["x"], ["y"]))
    assert (pearson["r"], pearson["p_value"]) == approx((0.774597, 0.124027), abs=1e-6)
    spearman = collect_single_row(
        correlate(five_points, ["x"], ["y"], method="spearman")
    )
    assert spearman["r"] == approx(0.737865)


def test_pairwise_and_listwise_deletion_use_different_rows(spark):
    df = points(spark, [1, 2, 3, None, 7], [1, 3, 2, 9, None]).selectExpr(
        "*", "nullif(x, 3) AS z"
    )
    for missing, expected in (
        ("pairwise", (3, 0.5, approx(2 / 3))),
        ("listwise", (2, 1, None)),
    ):
        row = collect_single_row(
            correlate(df, ["x", "z"], ["y"], missing=missing).where("feature = 'x'")
        )
        assert (row["n"], approx(row["r"]), row["p_value"]) == expected


def test_constant_column_has_null_correlation_regardless_of_partitioning(spark):
    df = points(spark, [0.1] * 300, range(300)).repartition(7)
    assert tuple(fit_line(df, "x", "y").select("slope", "r").first()) == (None, None)
    assert tuple(fit_line(df, "y", "x").select("slope", "r").first()) == (0, None)
    assert collect_column(
        labelled_correlation_matrix(df, ["x", "y"]), "y", "variable"
    ) == [None, 1]


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlations_match_mllib(random_table, method):
    columns = random_table.columns
    vectors = VectorAssembler(inputCols=columns, outputCol="v").transform(random_table)
    expected = Correlation.corr(vectors, "v", method).first()[0].toArray()
    actual = collect_column(
        correlate(random_table, columns, columns, method=method),
        "r",
        "feature",
        "target",
    )
    assert actual == approx(expected.ravel().tolist())


@pytest.mark.parametrize("regressors", [("x",), ("x", "hundredfold", "constant")])
def test_regression_matches_hand_computed_values_with_and_without_aliased_terms(
    five_points, regressors
):
    df = five_points.selectExpr("*", "100 * x AS hundredfold", "0.1D AS constant")
    model = LeastSquares("y", regressors)
    intercept, slope, *aliased = coefficients(model.fit(df)).collect()
    assert (intercept.estimate, intercept.std_error, intercept.p_value) == approx(
        (2.2, 0.938083, 0.100743), abs=1e-6
    )
    assert (slope.estimate, slope.std_error, slope.stars) == (
        approx(0.6),
        approx(0.08**0.5),
        "",
    )
    for term in aliased:
        assert (term.aliased, term.estimate, term.std_error, term.stars) == (
            True,
            0,
            None,
            None,
        )
    fit_stats = collect_single_row(
        compute_fit_statistics(model.score(df, model.fit(df)))
    )
    expected = {
        "model_rank": 2,
        "r_squared": 0.6,
        "adj_r_squared": 0.466667,
        "rmse": 0.692820,
    }
    expected |= {
        "residual_std_error": 0.894427,
        "mae": 0.64,
        "f_value": 4.5,
        "p_value": 0.124027,
    }
    assert {name: fit_stats[name] for name in expected} == approx(expected, abs=1e-6)


def test_regression_matches_mllib_at_full_rank(random_table):
    assembler = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features")
    vectors = assembler.transform(random_table)
    mllib_model = LinearRegression(labelCol="y", solver="normal").fit(vectors)
    models = LeastSquares("y", ("a", "b", "c")).fit(random_table)
    intercept, *slopes = coefficients(models).collect()
    terms = [*slopes, intercept]
    assert [term.estimate for term in terms] == approx(
        [*mllib_model.coefficients, mllib_model.intercept]
    )
    assert [term.std_error for term in terms] == approx(
        mllib_model.summary.coefficientStandardErrors
    )
    assert [term.p_value for term in terms] == approx(mllib_model.summary.pValues)


def test_nearly_collinear_regressors_with_large_offset_are_not_aliased(random_table):
    df = random_table.selectExpr(
        "1e6 + a AS first", "1e6 + a + b / 1000 AS second", "y"
    )
    terms = coefficients(LeastSquares("y", ("first", "second")).fit(df)).collect()
    values = df.toPandas().to_numpy()
    centred = values - values.mean(axis=0)
    expected = np.linalg.lstsq(centred[:, :2], centred[:, 2])[0]
    assert [term.estimate for term in terms[1:]] == approx(expected, rel=1e-3)


def test_perfect_fit_has_null_t_and_f_statistics(spark):
    df = points(spark, [1, 2, 3], [0.1, 0.2, 0.3])
    model = LeastSquares("y", ("x",))
    assert collect_column(coefficients(model.fit(df)), "t_value") == [None, None]
    fit_stats = collect_single_row(
        compute_fit_statistics(model.score(df, model.fit(df)))
    )
    assert (
        fit_stats["r_squared"],
        fit_stats["rmse"],
        fit_stats["mae"],
        fit_stats["f_value"],
    ) == (1, 0, 0, None)


def test_window_scoring_matches_join_scoring(random_table):
    df = random_table.selectExpr(
        "monotonically_increasing_id() AS id", "c > 0 AS side", "*"
    )
    model = LeastSquares("y", ("a", "b"))
    columns = ("id", "predicted", "residual")
    join_scores = model.score(df, model.fit(df, ["side"]), ["side"])
    window_scores = model.fit_and_score(df, Window.partitionBy("side"))
    assert_same_rows(window_scores.select(*columns), join_scores.select(*columns))


def test_anova_and_tukey_match_hand_computed_values(spark):
    groups = make_daily_series(spark, A=[1, 2, 3], B=[2, 3, 4, None], C=[6, 7, 8])
    anova_row = collect_single_row(anova(groups, "value", "key"))
    assert list(anova_row.values()) == approx(
        [9, 3, 2, 6, 42, 6, 21, 1, 21, 0.001953125]
    )
    pairs = tukey_hsd(groups, "value", "key").orderBy("level_a", "level_b").collect()
    assert [(pair.mean_difference, pair.significant) for pair in pairs] == [
        (-1, False),
        (-5, True),
        (-4, True),
    ]
    assert (pairs[0].std_error, pairs[0].upper_limit) == approx(
        (0.57735, 1.5052), abs=1e-4
    )


def test_single_row_groups_have_null_test_statistics(spark):
    groups = make_daily_series(spark, A=[1], B=[3])
    anova_row = collect_single_row(anova(groups, "value", "key"))
    assert (anova_row["ss_between"], anova_row["ss_within"], anova_row["f_value"]) == (
        2,
        0,
        None,
    )
    pair = collect_single_row(tukey_hsd(groups, "value", "key"))
    assert list(pair.values()) == ["A", "B", 1, 1, -2, *[None] * 5]


def test_describe_supports_exact_and_approximate_median(spark):
    df = make_daily_series(spark, a=[1, 2, 4, 9, None])
    assert list(collect_single_row(describe(df, ["value"])).values())[1:] == approx(
        [4, 4, 3, (38 / 3) ** 0.5, 1, 9]
    )
    assert (
        collect_single_row(describe(df, ["value"], exact_median=False))["median_value"]
        == 2
    )


def test_frequencies_count_null_as_a_category(spark):
    counts = frequencies(
        make_daily_series(spark, a=[1, 1, None], b=[1]), ["value"], within=["key"]
    )
    assert collect_column(counts, "percent_of_total", "key", "value") == [25, 50, 25]
    assert collect_column(counts, "percent_of_group", "key", "value") == approx(
        [100 / 3, 200 / 3, 100]
    )


def test_reconcile_distinguishes_missing_rows_from_null_values(spark):
    left = make_daily_series(spark, a=[1.00, 2, None, 4, ...])
    right = make_daily_series(spark, a=[1.01, 2.001, 3, ..., None])
    result = collect_single_row(
        reconcile(left, right, "value", ["key"], ["day"], decimals=6)
    )
    metrics = (
        "left_only",
        "right_only",
        "matched",
        "one_sided",
        "null_mismatches",
        "differing",
    )
    assert [result[metric] for metric in metrics] == [1, 1, 3, 2, 1, 1]
    assert result["max_difference"] == 0.01
