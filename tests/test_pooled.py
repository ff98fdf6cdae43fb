"""Validate global ranks, row numbers, sketches and sampling against pandas and NumPy."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_distinct
from pytest import approx

from ratewake.operators.rank_correlation import pooled_spearman
from ratewake.operators.ranking import add_average_ranks, add_global_row_number
from ratewake.operators.sampling import bootstrap_mean, stratified_sample
from ratewake.plans.cuts.outcomes import bootstrap_cut_returns
from ratewake.plans.dashboard.charts import scatter_sample
from ratewake.plans.statistics.pooled import (
    approx_pooled_spearman,
    approx_return_quantiles,
)
from tests.support import (
    assert_same_rows,
    collect_column,
    make_daily_series,
    run_sql_definition,
    collect_single_row,
    get_sample_data_dir,
)


def rank_correlation(pdf: pd.DataFrame, x: str, y: str) -> tuple[int, float | None]:
    ranks = pdf[[x, y]].dropna().rank()
    return len(ranks), ranks[x].corr(ranks[y]) if ranks.nunique().min() > 1 else None


@pytest.mark.parametrize("ranges", [1, 7, 300])
def test_average_ranks_are_exact_on_skewed_data(spark, ranges):
    rng = np.random.default_rng(ranges)
    values = [
        *rng.normal(size=600).round(2).tolist(),
        *[0.0, -0.0] * 200,
        5e-324,
        -5e-324,
    ]
    rows = [
        (i, [None, "hot", "hot", "rare"][i % 4], value)
        for i, value in enumerate(values)
    ]
    df = spark.createDataFrame(rows, "id int, kind string, value double")
    ranked = add_average_ranks(
        df, "value", {"overall": (), "own": ("kind",)}, ranges
    ).toPandas()
    assert sorted(ranked.id) == list(range(len(rows)))
    assert ranked.overall.equals(ranked.value.rank())
    assert ranked.own.equals(ranked.groupby("kind", dropna=False).value.rank())


def test_global_row_numbers_are_sequential_across_partitions(spark):
    unsorted_df = spark.range(5000).select((col("id") * 7919 % 5000).alias("value"))
    numbered_df = add_global_row_number(unsorted_df, ["value"], partitions=6)
    assert numbered_df.rdd.getNumPartitions() == 6
    assert [tuple(row) for row in numbered_df.collect()] == [
        (i + 1, i) for i in range(5000)
    ]


def test_pooled_spearman_is_within_tolerance_on_edge_case_distributions(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=20_000)
    pdf = pd.DataFrame(
        {
            "x": x,
            "tied": np.where(rng.random(len(x)) < 0.995, 0, x),
            "narrow": 1e12 + np.exp(x) + rng.normal(size=len(x)),
            "sparse": np.where(np.abs(x) < 0.001, -x, np.nan),
            "constant": 1.0,
        }
    )
    result_df = pooled_spearman(
        spark.createDataFrame(pdf), ["x"], list(pdf.columns[1:])
    )
    for row in result_df.collect():
        n, r = rank_correlation(pdf, row.feature, row.target)
        assert (row.n, row.r) == (n, approx(r, abs=0.002))


def test_approx_correlations_and_quantiles_match_source_data(spark, awkward_data):
    bars = run_sql_definition("bars_with_policy_rate", awkward_data).to_pandas()
    bars = bars.merge(run_sql_definition("daily_bars", awkward_data).to_pandas())
    correlations = approx_pooled_spearman(spark, awkward_data).collect()
    assert len(correlations) == 4
    for row in correlations:
        n, r = rank_correlation(bars, row.feature, row.target)
        assert (row.n, row.r) == (n, approx(r, abs=0.002))

    quantiles = approx_return_quantiles(spark, awkward_data).collect()
    assert len(quantiles) == bars.change_type.nunique()
    for row in quantiles:
        returns = bars.daily_return[bars.change_type == row.change_type].dropna()
        assert (row.n, row.min_return, row.max_return) == (
            len(returns),
            min(returns),
            max(returns),
        )
        for percentile in (1, 5, 50, 95, 99):
            estimate = row[f"p{percentile:02d}"]
            target_rank = percentile / 100 * row.n
            assert (returns < estimate).sum() <= target_rank + 1 + 0.001 * row.n
            assert (returns <= estimate).sum() >= target_rank - 1 - 0.001 * row.n


def test_stratified_sample_has_exact_size_and_ignores_row_order(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 30, 'small', 'large') AS stratum")
    sample_df = stratified_sample(df, ["stratum"], ["id"], 100)
    sizes_df = sample_df.groupBy("stratum", "weight").agg(count_distinct("id"))
    assert sorted(map(tuple, sizes_df.collect())) == [
        ("large", 29.7, 100),
        ("small", 1.0, 30),
    ]
    assert_same_rows(
        sample_df, stratified_sample(df.repartition(5), ["stratum"], ["id"], 100)
    )


def test_scatter_sample_preserves_distribution_per_market(spark):
    data_dir = get_sample_data_dir("sf0.01")
    variables = ["rate_change", "monthly_change"]
    points = (
        run_sql_definition("merged_analysis", data_dir)
        .to_pandas()
        .dropna(subset=variables)
    )
    sample = scatter_sample(spark, data_dir).toPandas()
    assert len(sample) < len(points)
    for market, population in points.groupby("market"):
        market_sample = sample[sample.market == market]
        assert len(market_sample) == min(500, len(population))
        assert market_sample.weight.sum() == approx(len(population))
        for column, level in itertools.product(variables, np.linspace(0, 1, 21)):
            threshold = population[column].quantile(level)
            cdf_values = [
                (pdf[column] <= threshold).mean() for pdf in (market_sample, population)
            ]
            assert cdf_values[0] == approx(cdf_values[1], abs=0.12)


def test_bootstrap_intervals_approximate_exhaustive_resampling(spark):
    values = [-7.5, -1, 0.25, 3, 4.5, 30]
    means = np.array(list(itertools.product(values, repeat=len(values)))).mean(axis=1)
    samples_df = make_daily_series(
        spark, a=values, b=[*values[::-1], None], flat=[0.1] * 7, few=[1, 2]
    )
    intervals_df = bootstrap_mean(samples_df, "value", ["key"], min_rows=5)
    assert collect_column(intervals_df, "key", "key") == ["a", "b", "flat"]
    a, b, flat = (
        collect_single_row(intervals_df.where(col("key") == key))
        for key in ("a", "b", "flat")
    )
    assert np.quantile(means, 0.015) <= a["lower_limit"] <= np.quantile(means, 0.035)
    assert np.quantile(means, 0.965) <= a["upper_limit"] <= np.quantile(means, 0.985)
    assert (a["lower_limit"], a["upper_limit"]) == (b["lower_limit"], b["upper_limit"])
    assert (flat["lower_limit"], flat["upper_limit"]) == (0.1, 0.1)


def test_cut_return_intervals_match_larger_numpy_bootstrap(spark, awkward_data):
    returns = (
        run_sql_definition("returns_by_horizon", awkward_data)
        .to_pandas()
        .dropna(subset=["return_pct"])
    )
    samples = {
        key: group.to_numpy()
        for key, group in returns.groupby(["symbol", "horizon"]).return_pct
    }
    intervals = bootstrap_cut_returns(spark, awkward_data).collect()
    assert len(intervals) == sum(len(values) >= 5 for values in samples.values())
    for row in intervals:
        values = samples[row.symbol, row.horizon]
        means = (
            np.random.default_rng(0).choice(values, (100_000, len(values))).mean(axis=1)
        )
        bounds = np.quantile(means, [0.01, 0.045, 0.955, 0.99]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert (row.n, row.mean_return) == (len(values), approx(values.mean()))
        assert bounds[0] <= row.lower_limit <= bounds[1]
        assert bounds[2] <= row.upper_limit <= bounds[3]
