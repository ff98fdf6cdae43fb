"""Forecasting models trained and scored on a time-based split."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    expr,
    lit,
    percentile,
    trunc,
)

from ratewake.functions.numbers import EPSILON, finite
from ratewake.operators.joins import join_lookup
from ratewake.operators.logistic import fit_logistic
from ratewake.operators.regression import LeastSquares
from ratewake.operators.rows import filter_complete_cases, add_columns, aggregate_by
from ratewake.plans.cuts.forward import load_impact
from ratewake.plans.prices.monthly import (
    MONTH_INDEX,
    load_monthly_stats,
    format_months_for_export,
)
from ratewake.plans.rates.merged import load_listings, load_rates
from ratewake.sources.scratch import materialize

# First day of the out-of-sample scoring period.
SCORING_START_DATE = "2024-01-01"

# Training rate cuts end three months earlier, so their labels are known when scoring starts.
TRAINING_CUTOFF_DATE = "2023-10-01"

RALLY_FEATURES = ("rate_change", "policy_rate", "volatility", "monthly_change")
RALLY_PENALTY = 0.005

# All variables except the rate terms are log ratios of volatility to the symbol's historical median.
VOLATILITY_MODEL = LeastSquares(
    "excess", ("last_month", "last_quarter", "rate_rise", "rate_fall")
)

# Clip the natural log ratios to this magnitude, because a single bad price can inflate a
# month's volatility a hundredfold.
_MAX_EXCESS = 1.0


def predict_rally_probabilities(
    impact: DataFrame,
    train_before: str = TRAINING_CUTOFF_DATE,
    score_from: str = SCORING_START_DATE,
) -> DataFrame:
    """Predict the probability of a three-month gain per recent cut, alongside the label ``rose``."""
    label = (col("return_3m") > EPSILON).alias("rose")
    examples = materialize(
        filter_complete_cases(impact, RALLY_FEATURES).select(
            "symbol", "cut_date", label, *RALLY_FEATURES
        )
    )
    training_set = examples.filter(col("cut_date") < train_before)
    model = fit_logistic(training_set, "rose", RALLY_FEATURES, RALLY_PENALTY)
    probability = model.probability() if model else lit(None).cast("double")
    scoring_set = examples.filter(col("cut_date") >= score_from)
    return scoring_set.select(
        "symbol", "cut_date", "rose", probability.alias("probability")
    )


def build_volatility_features(
    monthly_stats: DataFrame, listings: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build lagged features for months where current and prior-month volatility are non-null."""
    month_window = MONTH_INDEX.by_month()
    median = percentile("volatility", 0.5)
    history = add_columns(
        monthly_stats.filter("volatility IS NOT NULL"),
        actual="volatility",
        baseline=F.max("volatility").over(month_window.rangeBetween(-1, -1)),
        quarter=median.over(month_window.rangeBetween(-3, -1)),
        usual=median.over(month_window.rangeBetween(Window.unboundedPreceding, -1)),
    ).filter("baseline IS NOT NULL")
    next_month = add_months(trunc("rate_date", "month"), 1).alias("month")
    rate_changes = aggregate_by(
        rates, ["market", next_month], last_move="sum(rate_change)"
    )

    def build_log_ratio_sql(volatility_col: str) -> str:
        ratio = f"coalesce(try_divide({volatility_col}, usual), 1D)"
        return f"ln(greatest(exp(-{_MAX_EXCESS}), least(exp({_MAX_EXCESS}), {ratio})))"

    return add_columns(
        join_lookup(
            join_lookup(history, listings, ["symbol"]),
            rate_changes,
            ["market", "month"],
        ),
        excess=build_log_ratio_sql("actual"),
        last_month=build_log_ratio_sql("baseline"),
        last_quarter=build_log_ratio_sql("quarter"),
        rate_rise="greatest(last_move, 0D)",
        rate_fall="least(last_move, 0D)",
    ).select(
        "symbol", "month", "actual", "baseline", "usual", *VOLATILITY_MODEL.variables
    )


def forecast_volatility(
    examples: DataFrame, score_from: str = SCORING_START_DATE
) -> DataFrame:
    """Fit a pooled model on the months before ``score_from`` and forecast the remaining months.

    The model predicts the log ratio of a month's volatility to the symbol's historical median.
    Without training data, ``forecast`` falls back to ``baseline``, the prior month's volatility.
    """
    examples = materialize(examples)
    in_scoring_period = col("month") >= score_from
    model = VOLATILITY_MODEL.fit(
        examples.filter(~in_scoring_period).filter("usual > 0")
    )
    scored = VOLATILITY_MODEL.score(
        examples.filter(in_scoring_period), model
    ).withColumn(
        "forecast", coalesce(finite(expr("usual * exp(predicted)")), "baseline")
    )
    return format_months_for_export(scored, ("actual", "baseline", "forecast"))


def rally_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier rate cuts and predict the probability of a positive three-month return."""
    return predict_rally_probabilities(load_impact(spark, data_dir))


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's monthly volatility from historical prices and rates."""
    listings = load_listings(spark, data_dir)
    rates = load_rates(spark, data_dir)
    return forecast_volatility(
        build_volatility_features(load_monthly_stats(spark, data_dir), listings, rates)
    )
