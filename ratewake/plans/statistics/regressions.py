"""Per-symbol regressions of monthly change on the rate variables, with scenarios and backtests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnotnull, max_by, when

from ratewake.functions.numbers import feature_array, snap_to_zero
from ratewake.operators.regression import (
    LeastSquares,
    coefficients,
    compute_fit_statistics,
)
from ratewake.operators.rows import (
    filter_complete_cases,
    add_columns,
    aggregate_by,
    explode_literals,
)
from ratewake.plans.rates.merged import OBSERVATION_INDEX, load_merged
from ratewake.sources.files import export_csv
from ratewake.sources.scratch import resolve_output_folder

# basis_points is normally 100 * rate_change, in which case it is dropped as aliased (collinear).
RATE_MODEL = LeastSquares(
    "monthly_change", ("rate_change", "basis_points", "policy_rate")
)

# Rate shocks for scenario analysis, in basis points.
RATE_SHOCKS_BPS = (-50, -25, 0, 25, 50)

# Minimum number of prior complete observations required for a backtest prediction.
MIN_HISTORY = 24


def fit_rate_models(merged: DataFrame) -> DataFrame:
    """Fit one model per symbol, as input to the parameter, fit and prediction tables."""
    return RATE_MODEL.fit_series(merged, OBSERVATION_INDEX)


def build_parameter_table(models: DataFrame) -> DataFrame:
    """Return the coefficient estimate and its significance per symbol and term."""
    return coefficients(models).select(
        "symbol",
        "term",
        "aliased",
        "estimate",
        "std_error",
        "t_value",
        "p_value",
        "stars",
    )


def build_fit_table(models: DataFrame) -> DataFrame:
    """Return goodness-of-fit statistics per symbol."""
    return compute_fit_statistics(RATE_MODEL.own_rows(models), ["symbol"]).select(
        "symbol",
        "n",
        "model_rank",
        "r_squared",
        "adj_r_squared",
        "rmse",
        "residual_std_error",
        "mae",
        "f_value",
        "p_value",
    )


def build_prediction_table(models: DataFrame) -> DataFrame:
    """Return every complete observation with its fitted change and residual."""
    return RATE_MODEL.own_rows(models).select(
        "symbol",
        "rate_date",
        "monthly_change",
        snap_to_zero("predicted").alias("predicted_change"),
        snap_to_zero("residual").alias("residual"),
    )


def build_scenario_table(
    merged: DataFrame, shocks_bps: tuple[int, ...] = RATE_SHOCKS_BPS
) -> DataFrame:
    """Apply each shock to each symbol's latest rate; return the predicted change and shock effect."""
    position_if_not_null = when(isnotnull("policy_rate"), OBSERVATION_INDEX.position())
    latest_rate = max_by("policy_rate", position_if_not_null).over(
        OBSERVATION_INDEX.whole()
    )
    models = RATE_MODEL.fit(
        merged.withColumn("current_rate", latest_rate), ["symbol", "current_rate"]
    )
    scenarios = add_columns(
        explode_literals(models.filter("n > 0"), "basis_points", shocks_bps),
        rate_change="basis_points / 100",
        policy_rate="current_rate + rate_change",
    )
    rate_change = col("rate_change")
    deltas = {
        "rate_change": rate_change,
        "basis_points": col("basis_points"),
        "policy_rate": rate_change,
    }
    return scenarios.select(
        "symbol",
        col("basis_points").alias("shock_basis_points"),
        "current_rate",
        RATE_MODEL.prediction().alias("predicted_change"),
        RATE_MODEL.effect(deltas).alias("effect"),
    )


def build_backtest_table(
    merged: DataFrame, min_history: int = MIN_HISTORY
) -> DataFrame:
    """Compute out-of-sample errors per symbol, predicting each observation from prior months.

    ``skill`` is the relative reduction in squared error against a historical-mean baseline. Moments
    accumulate over an expanding window, so all refits take a single pass.
    """
    expanding_window = OBSERVATION_INDEX.by_month().rangeBetween(
        Window.unboundedPreceding, -1
    )
    error_metrics = aggregate_by(
        RATE_MODEL.fit_and_score(merged, expanding_window).filter(
            col("n") >= min_history
        ),
        ["symbol"],
        n="count(*)",
        rmse="sqrt(avg(residual * residual))",
        mae="avg(abs(residual))",
        baseline_rmse="sqrt(avg(pow(monthly_change - response_mean, 2)))",
    )
    return add_columns(
        error_metrics, skill="1 - pow(try_divide(rmse, baseline_rmse), 2)"
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regression's complete cases as ``features`` and ``label`` for other estimators."""
    complete_cases = filter_complete_cases(
        load_merged(spark, data_dir, first=0.0), RATE_MODEL.variables
    )
    return complete_cases.select(
        "symbol",
        "rate_date",
        feature_array(RATE_MODEL.regressors).alias("features"),
        col(RATE_MODEL.response).alias("label"),
    )


def regression_parameters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export and return each symbol's coefficient estimates with their significance."""
    parameters = build_parameter_table(fit_rate_models(load_merged(spark, data_dir)))
    return export_csv(
        parameters, resolve_output_folder(spark, out_dir), "regression_parameters"
    )


def regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's R-squared, error metrics and overall F-test."""
    return build_fit_table(fit_rate_models(load_merged(spark, data_dir)))


def regression_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export and return each complete observation's actual change, prediction and residual."""
    predictions = build_prediction_table(fit_rate_models(load_merged(spark, data_dir)))
    return export_csv(
        predictions, resolve_output_folder(spark, out_dir), "regression_predictions"
    )


def rate_shock_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's monthly change under each rate shock scenario."""
    return build_scenario_table(load_merged(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each symbol's model on out-of-sample months."""
    return build_backtest_table(load_merged(spark, data_dir))
