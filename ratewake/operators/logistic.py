"""Logistic regression with a ridge penalty on unscaled features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import exp, expr, isnotnull

from ratewake.functions.columns import quoted
from ratewake.operators.robust import ConvergenceError
from ratewake.operators.rows import filter_complete_cases, add_columns, aggregate_by

# Once the predicted loss decrease is below this, one last step reaches the optimum to about that accuracy.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model whose ``weights`` are the intercept followed by one weight per feature."""

    features: tuple[str, ...]
    weights: tuple[float, ...]

    def log_odds(self) -> Column:
        """Return the linear predictor for each row."""
        terms = zip(self.weights, ["1", *map(quoted, self.features)])
        return expr(
            " + ".join(f"{float(weight)!r}D * {name}" for weight, name in terms)
        )

    def probability(self) -> Column:
        """Return the predicted probability that a row's label is true."""
        return 1 / (1 + exp(-self.log_odds()))


def fit_logistic(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    penalty: float,
    max_iterations: int = 100,
) -> LogisticModel | None:
    """Minimise mean log loss plus ``penalty`` times the sum of squared feature weights.

    Returns ``None`` unless the boolean ``label`` has both classes. Newton's method takes a few
    iterations, each a single global aggregation over ``df``, so ``df`` should be materialized.
    """
    training_df = filter_complete_cases(df, features).filter(isnotnull(label))
    ridge = np.array([0.0, *[2 * penalty] * len(features)])
    weights = np.zeros(len(ridge))
    step = np.zeros(len(ridge))
    best_loss = np.inf
    for _ in range(max_iterations):
        candidate = weights + step
        stats = _compute_loss_and_derivatives(
            training_df, label, LogisticModel(tuple(features), tuple(candidate))
        )
        if not stats.has_both:
            return None
        loss = stats.loss + ridge @ candidate**2 / 2
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss = candidate, loss
        gradient = np.array(stats.gradient) + ridge * weights
        step = -np.linalg.solve(np.array(stats.curvature) + np.diag(ridge), gradient)
        if -gradient @ step < _TOLERANCE:
            return LogisticModel(tuple(features), tuple((weights + step).tolist()))
    raise ConvergenceError(
        f"the logistic fit was still moving after {max_iterations} passes"
    )


def _compute_loss_and_derivatives(
    df: DataFrame, label: str, model: LogisticModel
) -> Row:
    """Compute the mean log loss of ``model`` with its gradient and Hessian."""
    terms = ["1D", *map(quoted, model.features)]
    scored = add_columns(
        df.withColumn("_z", model.log_odds()),
        _y=f"double({quoted(label)})",
        _p="1 / (1 + exp(-_z))",
    )

    def build_means_sql(factor: str, products: Sequence[str]) -> str:
        return (
            f"array({', '.join(f'avg({factor} * {product})' for product in products)})"
        )

    # Sorting the factors makes symmetric entries the same aggregate, which Spark computes once.
    hessian = [
        build_means_sql("_p * (1 - _p)", [" * ".join(sorted((a, b))) for b in terms])
        for a in terms
    ]
    return aggregate_by(
        scored,
        [],
        has_both="min(_y) < max(_y)",
        loss="avg(greatest(_z, 0D) + log1p(exp(-abs(_z))) - _y * _z)",
        gradient=build_means_sql("(_p - _y)", terms),
        curvature=f"array({', '.join(hessian)})",
    ).first()
