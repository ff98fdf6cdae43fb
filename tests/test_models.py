"""Validate models against brute-force results, reference implementations and held-out data."""

import itertools
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr
from pytest import approx

from ratewake.operators.clustering import cluster_points
from ratewake.operators.hidden_regimes import stress_probabilities
from ratewake.operators.logistic import fit_logistic
from ratewake.operators.panel import fit_two_way_fixed_effects
from ratewake.operators.peers import PeerSearch
from ratewake.operators.robust import ConvergenceError, fit_huber_regression
from ratewake.plans.models import forecasts, sensitivity, stress
from ratewake.plans.prices.monthly import load_monthly_stats
from ratewake.plans.rates.merged import load_listings, load_rates
from ratewake.plans.statistics.variance import tukey_pairs
from tests.support import (
    DAY_INDEX,
    assert_same_rows,
    collect_column,
    make_daily_series,
    run_sql_definition,
    collect_single_row,
    get_sample_data_dir,
)


def huber_loss(residuals, threshold=5.0):
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= threshold,
        abs_error**2 / 2,
        threshold * (abs_error - threshold / 2),
    ).mean()


def min_huber_loss(x, y):
    design = np.column_stack([np.ones(len(x)), x])
    weights = np.ones(len(x))
    for _ in range(3000):
        sqrt_weights = np.sqrt(weights)
        residuals = (
            y
            - design
            @ np.linalg.lstsq(design * sqrt_weights[:, None], y * sqrt_weights)[0]
        )
        weights = 5 / np.maximum(np.abs(residuals), 5)
    return huber_loss(residuals)


def test_huber_regression_minimizes_loss_on_edge_cases(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=80)
    groups = {
        "outliers": (x, 1 + 2 * x + 4 * rng.standard_cauchy(80)),
        "all far": (x, 3000 * rng.normal(size=80)),
        "exact": (x, 7 - 900 * x),
        "one move": (np.r_[np.zeros(79), 0.25], np.r_[rng.normal(size=79), 800]),
        "constant x": (np.ones(80), x),
        "too few": (x[:9], x[:9]),
        None: (x, x),
    }
    rows = [
        (key, float(xi), float(yi))
        for key, points in groups.items()
        for xi, yi in zip(*points)
    ]
    df = spark.createDataFrame(
        [*rows, ("exact", None, 1.0)], "key string, x double, y double"
    )
    fits = {
        row.key: row
        for row in fit_huber_regression(df, "x", "y", ["key"], 5.0, 10).collect()
    }
    assert set(fits) == {"outliers", "all far", "exact", "one move"}
    for key, fit in fits.items():
        group_x, group_y = groups[key]
        assert fit.mean_loss == approx(
            min_huber_loss(group_x, group_y), rel=1e-9, abs=1e-12
        )
        recomputed_loss = huber_loss(group_y - fit.intercept - fit.slope * group_x)
        assert fit.mean_loss == approx(recomputed_loss, rel=1e-12, abs=1e-12)
    with pytest.raises(ConvergenceError):
        fit_huber_regression(df, "x", "y", ["key"], 5.0, max_passes=1)


def test_robust_rate_sensitivity_minimizes_loss_per_sector(spark, awkward_data):
    merged = run_sql_definition("merged_analysis", awkward_data).to_pandas()
    pdf = merged.merge(load_listings(spark, awkward_data).toPandas())
    pdf = pdf.dropna(subset=["rate_change", "monthly_change", "sector"])
    fits = sensitivity.robust_rate_sensitivity(spark, awkward_data).collect()
    assert len(fits) == (pdf.sector.value_counts() >= 30).sum()
    for fit in fits:
        x, y = (
            pdf[pdf.sector == fit.sector][["rate_change", "monthly_change"]]
            .to_numpy()
            .T
        )
        assert (fit.n, fit.mean_loss) == (
            len(x),
            approx(min_huber_loss(x, y), rel=1e-10),
        )


def fit_dummy_variable_regression(
    pdf: pd.DataFrame, with_slope: bool = True
) -> tuple[float, float]:
    columns = [pd.get_dummies(pdf.key), pd.get_dummies(pdf.day), pdf.x * with_slope]
    design = np.column_stack(columns).astype(float)
    coefficients = np.linalg.lstsq(design, pdf.y)[0]
    return coefficients[-1], np.sqrt(np.mean((pdf.y - design @ coefficients) ** 2))


@pytest.fixture
def panel():
    """Build an unbalanced panel with duplicate months and two groups with no months in common."""
    rng = np.random.default_rng(4)
    rows = [
        (
            f"s{i}",
            date(2020 + i % 2, int(month), 1),
            rng.normal(),
            50 * i + month**2 + rng.normal(),
        )
        for i in range(30)
        for month in rng.integers(1, 13, size=1 + i % 9)
    ]
    return pd.DataFrame(rows, columns=["key", "day", "x", "y"]).eval("y = y - 2 * x")


def test_fixed_effects_match_dummy_variable_regression(spark, panel):
    effect = collect_single_row(
        fit_two_way_fixed_effects(spark.createDataFrame(panel), DAY_INDEX, "x", "y")
    )
    assert (effect["n"], effect["series_count"]) == (len(panel), 30)
    assert (effect["slope"], effect["rmse"]) == approx(
        fit_dummy_variable_regression(panel), rel=1e-9
    )


def test_panel_slope_is_null_when_x_is_collinear_with_time_effects(spark, panel):
    panel["x"] = [0.1 * month_start.month for month_start in panel.day]
    effect = collect_single_row(
        fit_two_way_fixed_effects(spark.createDataFrame(panel), DAY_INDEX, "x", "y")
    )
    assert (effect["slope"], effect["rmse"]) == (
        None,
        approx(fit_dummy_variable_regression(panel, False)[1]),
    )


def test_panel_rate_effect_matches_dummy_variable_regression(spark, awkward_data):
    column_mapping = {
        "symbol": "key",
        "year_month": "day",
        "rate_change": "x",
        "monthly_change": "y",
    }
    pdf = (
        run_sql_definition("merged_analysis", awkward_data)
        .to_pandas()
        .rename(columns=column_mapping)
    )
    pdf = pdf.dropna(subset=["x", "y"])
    effect = collect_single_row(sensitivity.panel_rate_effect(spark, awkward_data))
    expected = [
        len(pdf),
        pdf.key.nunique(),
        pdf.day.nunique(),
        *fit_dummy_variable_regression(pdf),
    ]
    assert list(effect.values()) == approx(expected, rel=1e-9)


def test_rally_probabilities_match_mllib(spark, awkward_data):
    features = list(forecasts.RALLY_FEATURES)
    returns = run_sql_definition("cut_forward_returns", awkward_data).select(
        ["symbol", "cut_date", "return_3m"]
    )
    merged = run_sql_definition("merged_analysis", awkward_data).to_pandas()
    merged["cut_date"] = merged.rate_date
    examples = merged.merge(returns.to_pandas()).dropna(subset=features)
    training = examples[examples.cut_date < date(2023, 10, 1)].dropna(
        subset=["return_3m"]
    )
    labelled_df = spark.createDataFrame(
        training[features].assign(label=1.0 * (training.return_3m > 1e-9))
    )
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    features_df = assembler.transform(labelled_df.coalesce(1))
    model = LogisticRegression(regParam=0.01, standardization=False, tol=1e-12).fit(
        features_df
    )

    holdout = examples[examples.cut_date >= date(2024, 1, 1)]
    scored = holdout.merge(
        forecasts.rally_classifier(spark, awkward_data).toPandas(), how="outer"
    )
    log_odds = scored[features] @ model.coefficients.toArray() + model.intercept
    assert len(scored) == len(holdout) > 10
    assert list(scored.probability) == approx(
        list(1 / (1 + np.exp(-log_odds))), abs=1e-5
    )


def test_logistic_fit_handles_separable_and_single_class_labels(spark):
    x = np.array([-900.0, -2, -1, 1, 3, 4])
    df = make_daily_series(spark, a=[*x, None]).selectExpr(
        "value", "1D AS constant", "value > 0 AS label"
    )
    intercept, weight, constant_weight = fit_logistic(
        df, "label", ["value", "constant"], 0.005
    ).weights
    errors = np.exp(-np.logaddexp(0, -intercept - weight * x)) - (x > 0)
    gradient = [errors.mean(), (errors * x).mean() + 0.01 * weight, constant_weight]
    assert gradient == approx([0, 0, 0], abs=1e-9)
    assert fit_logistic(df.where("label"), "label", ["value"], 0.005) is None


@pytest.fixture(scope="module")
def forecast(spark):
    data_dir = get_sample_data_dir("sf0.01")

    def run_forecast(transform=lambda df: df, **options):
        monthly_df = transform(load_monthly_stats(spark, data_dir))
        features_df = forecasts.build_volatility_features(
            monthly_df, load_listings(spark, data_dir), load_rates(spark, data_dir)
        )
        return forecasts.forecast_volatility(features_df, **options)

    return run_forecast


def test_forecast_beats_previous_month_baseline_on_holdout(forecast):
    predictions = forecast().toPandas()
    assert len(predictions) > 500 and (predictions.forecast >= 0).all()
    mae = (
        predictions[["forecast", "baseline"]]
        .sub(predictions.actual, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast < 0.9 * mae.baseline


def test_forecast_has_no_leakage_from_current_or_future_months(forecast):
    perturbed_volatility = expr(
        "IF(month >= '2024-06-01', 40 * volatility, volatility)"
    )
    forecast_dfs = [
        forecast(),
        forecast(lambda df: df.withColumn("volatility", perturbed_volatility)),
    ]
    assert_same_rows(
        *[df.where("year_month <= '202406'").drop("actual") for df in forecast_dfs]
    )


def test_forecast_falls_back_to_baseline_without_training_data(forecast):
    predictions = forecast(score_from="1999-01-01").toPandas()
    assert len(predictions) and predictions.forecast.equals(predictions.baseline)


def test_sensitivity_clusters_are_compact_and_stable(spark):
    data_dir = get_sample_data_dir("sf0.1")
    features = list(sensitivity.PROFILE_CORRELATION_PAIRS)
    pdf = sensitivity.sensitivity_clusters(spark, data_dir).toPandas()
    points = pdf[features].to_numpy()
    centroids = pdf.groupby("cluster_no")[features].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert list(pdf.distance) == approx(distances[np.arange(len(pdf)), pdf.cluster_no])
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.99
    assert (pdf.distance**2).sum() <= 0.55 * ((points - points.mean(axis=0)) ** 2).sum()


def test_distinct_points_get_separate_clusters_when_fewer_than_k(spark):
    clustered_df = cluster_points(
        make_daily_series(spark, a=[0.1] * 500 + [0.1000001, 9, None]), ["value"], 4
    )
    assignments_df = clustered_df.select("value", "cluster_no", "distance").distinct()
    assert sorted(map(tuple, assignments_df.collect())) == [
        (0.1, 0, 0),
        (0.1000001, 1, 0),
        (9, 2, 0),
    ]


def test_regime_model_recovers_simulated_stress_periods_despite_outliers(spark):
    rng = np.random.default_rng(6)
    is_stressed = np.arange(1200) % 300 >= 220
    returns = rng.normal(size=1200) * np.where(is_stressed, 3, 1)
    returns[100:102] = [900, -90]
    other_series = {
        "b": list(returns[200:900]),
        "flat": [0] * 200,
        "short": [1, -2, None],
    }
    fitted = stress_probabilities(
        make_daily_series(spark, a=list(returns), **other_series), DAY_INDEX, "value"
    ).toPandas()
    series_a = fitted[fitted.key == "a"].sort_values("day")
    assert ((series_a.stress_probability > 0.5) == is_stressed).mean() > 0.97
    assert (
        series_a.calm_volatility.max(),
        series_a.stressed_volatility.max(),
    ) == approx((1, 3), rel=0.1)
    by_key = fitted.groupby("key")
    assert by_key.stress_probability.count().to_list() == [1200, 700, 200, 2]
    assert by_key.has_regimes.max().to_list() == [True, True, False, False]
    assert fitted.converged.all()
    single_series_df = stress_probabilities(
        make_daily_series(spark, b=other_series["b"]), DAY_INDEX, "value"
    )
    batch_probabilities = (
        fitted[fitted.key == "b"].sort_values("day").stress_probability
    )
    assert collect_column(single_series_df, "stress_probability", "day") == approx(
        list(batch_probabilities)
    )


def test_constant_variance_noise_has_no_regimes(spark):
    noise = np.random.default_rng(7).normal(0, 2, size=(100, 500))
    series_df = make_daily_series(
        spark, **{f"s{i}": list(row[: 5 * i + 5]) for i, row in enumerate(noise)}
    )
    fitted = stress_probabilities(series_df, DAY_INDEX, "value").toPandas()
    assert (fitted.stress_probability > 0.5).mean() < 0.02
    single_regime = fitted[~fitted.has_regimes]
    assert single_regime.calm_volatility.mean() == approx(2, rel=0.03)
    assert (
        single_regime.stressed_volatility.isna().all()
        and not single_regime.stress_probability.any()
    )


def test_regime_model_reports_non_convergence_at_max_iterations(spark):
    returns = np.random.default_rng(6).normal(size=600) * np.repeat([1, 5, 1], 200)
    fitted_df = stress_probabilities(
        make_daily_series(spark, a=list(returns)), DAY_INDEX, "value", max_iterations=1
    )
    assert not fitted_df.first().converged


def test_stress_probabilities_match_brute_force_path_enumeration(spark):
    returns = np.array([0.3, -0.5, 0.0, 2.5, -3.0, 1.9, 0.4, -0.2, 0.6, -2.2])
    fitted_df = stress_probabilities(
        make_daily_series(spark, a=list(returns)), DAY_INDEX, "value", 200, -np.inf
    )
    model = fitted_df.first()
    stddevs = np.array([model.calm_volatility, model.stressed_volatility])
    persistence = np.array([model.calm_persistence, model.stressed_persistence])

    paths = np.array(list(itertools.product([0, 1], repeat=len(returns))))
    initial_weights = (1 - persistence)[1 - paths[:, 0]]
    from_states = paths[:, :-1]
    to_states = paths[:, 1:]
    transition_probs = np.where(
        from_states == to_states, persistence[from_states], 1 - persistence[from_states]
    )
    densities = np.exp(-((returns / stddevs[paths]) ** 2) / 2) / stddevs[paths]
    weights = initial_weights * transition_probs.prod(axis=1) * densities.prod(axis=1)
    assert collect_column(fitted_df, "stress_probability", "day") == approx(
        weights @ paths / weights.sum()
    )


def test_stress_by_policy_accounts_for_every_return(spark, awkward_data):
    daily = stress.daily_market_regimes(spark, awkward_data).toPandas()
    daily = daily.merge(
        run_sql_definition("bars_with_policy_rate", awkward_data).to_pandas()
    )
    regime_by_change_type = {
        "Cut": "cut",
        "Emergency Cut": "cut",
        "Hold": "hold",
        "Hike": "hike",
    }
    daily["policy"] = daily.change_type.map(regime_by_change_type).fillna("unknown")
    rows = stress.latent_market_regimes(spark, awkward_data).collect()
    assert sum(row.day_count for row in rows) == len(daily)
    for row in rows:
        group = daily[
            (daily.symbol == row.symbol)
            & (daily.policy == (row.policy_regime or "unknown"))
        ]
        stressed_days = (
            (group.market_regime == "stressed").sum()
            if group.market_regime.any()
            else None
        )
        assert (row.day_count, row.stressed_days) == (len(group), stressed_days)


def test_tukey_pairs_match_group_statistics(spark, awkward_data):
    merged = run_sql_definition("merged_analysis", awkward_data).to_pandas()
    groups = merged.dropna(subset=["avg_daily_return"]).groupby(
        ["symbol", "change_type"]
    )
    means = groups.avg_daily_return.mean()
    sizes = groups.size()
    anova = (
        run_sql_definition("anova_by_change_type", awkward_data)
        .to_pandas()
        .set_index("symbol")
    )
    pairs = tukey_pairs(spark, awkward_data).collect()
    assert len(pairs) == (anova.group_count * (anova.group_count - 1)).sum() / 2
    for pair in pairs:
        key_a = (pair.symbol, pair.type_a)
        key_b = (pair.symbol, pair.type_b)
        anova_row = anova.loc[pair.symbol]
        assert key_a < key_b and (pair.n_a, pair.n_b) == (sizes[key_a], sizes[key_b])
        assert pair.mean_difference == approx(means[key_a] - means[key_b])
        if anova_row.df_within == 0:
            assert tuple(pair)[-5:] == (None,) * 5
        else:
            assert pair.std_error**2 == approx(
                anova_row.ms_within / 2 * (1 / sizes[key_a] + 1 / sizes[key_b])
            )
            assert pair.significant == (
                abs(pair.mean_difference) > pair.q_critical * pair.std_error
            )


@pytest.fixture(scope="module")
def peer_universe(spark):
    """Build factor-driven monthly series with missing months, duplicates and constant runs."""
    rng = np.random.default_rng(8)
    values = rng.normal(size=(12, 48))[rng.integers(12, size=500)] + rng.normal(
        size=(500, 48)
    )
    for row in range(0, 500, 3):
        values[row, : rng.integers(30)] = np.nan
    values[1:40:4] = values[1]
    values[2, 20:] = 0.1
    wide = pd.DataFrame(values.T, columns=[f"s{i:03d}" for i in range(500)])
    kinds = {name: "small" if i >= 470 else "large" for i, name in enumerate(wide)}
    rows = [
        (name, kinds[name], date(2020 + month // 12, month % 12 + 1, 1), value)
        for name in wide
        for month, value in wide[name].dropna().items()
    ]
    pairs = (
        wide.corr(min_periods=24)
        .stack()
        .rename_axis(["name", "peer"])
        .reset_index(name="r")
    )
    pairs = pairs[
        (pairs.name != pairs.peer) & (pairs.name.map(kinds) == pairs.peer.map(kinds))
    ]
    ranked = pairs.assign(order=-pairs.r.round(11)).sort_values(["order", "peer"])
    top_peers = ranked.groupby("name").head(5)
    df = spark.createDataFrame(
        rows, "name string, kind string, month date, value double"
    )
    return df, top_peers


@pytest.mark.parametrize("block", [2_000, 100, 12])
def test_peer_search_is_exact_for_any_block_size(peer_universe, block):
    df, expected = peer_universe
    actual = (
        PeerSearch(block=block).find(df, "name", "month", "value", ["kind"]).toPandas()
    )
    expected = expected.assign(place=expected.groupby("name").cumcount() + 1)
    matched = actual.merge(expected, on=["name", "peer", "place"])
    assert len(matched) == len(actual) == len(expected)
    assert list(matched.r_x) == approx(list(matched.r_y))
    months = df.toPandas().groupby("name").month.agg(set)
    assert list(matched.n) == [
        len(months[name] & months[peer])
        for name, peer in zip(matched.name, matched.peer)
    ]
