"""Outlier-robust linear regression for any number of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ratewake.operators.joins import join_lookup
from ratewake.operators.rows import filter_complete_cases, add_columns, aggregate_by
from ratewake.sources.scratch import materialize

# A group has converged when a Newton step's predicted relative loss reduction is below this.
_TOLERANCE = 1e-13


class ConvergenceError(RuntimeError):
    """Raised when an iterative fit does not converge within the maximum number of passes."""


def fit_huber_regression(
    df: DataFrame,
    x_col: str,
    y_col: str,
    keys: Sequence[str],
    threshold: float,
    min_rows: int = 2,
    max_passes: int = 200,
) -> DataFrame:
    """Fit a Huber regression per group, returning ``n``, ``intercept``, ``slope`` and ``mean_loss``.

    The loss is half the squared residual up to ``threshold`` and linear beyond it (Huber 1964).
    Groups with a null key, a constant ``x_col`` or fewer than ``min_rows`` rows are excluded.

    Each pass runs one aggregation over the unconverged groups, then takes a damped Newton step for
    each. Solver state is materialized with one row per group. Convergence typically takes three or
    four passes, or a few dozen if nearly every residual exceeds the threshold.
    """
    complete_df = filter_complete_cases(df, [x_col, y_col]).dropna(
        subset=list(keys) or [x_col]
    )
    xy_columns = [
        col(x_col).cast("double").alias("x"),
        col(y_col).cast("double").alias("y"),
    ]
    points_df = materialize(complete_df.select(*keys, *xy_columns))
    group_stats_df = aggregate_by(
        points_df,
        keys,
        n="count(*)",
        varies="min(x) < max(x)",
        centre="avg(x)",
        height="percentile_approx(y, 0.5, 100)",
    ).filter(f"varies AND n >= {min_rows}")
    initial_state = {
        "slope": "0D",
        "damping": "4e-4D",
        "best": "NULL",
        "mean_loss": "double('inf')",
    }
    state_df = add_columns(materialize(group_stats_df), **initial_state, done="false")
    for _ in range(max_passes):
        state_df = materialize(
            _take_damped_step(
                join_lookup(
                    state_df,
                    _evaluate_candidate_fits(points_df, state_df, keys, threshold),
                    keys,
                )
            )
        )
        if state_df.filter("NOT done").isEmpty():
            return state_df.selectExpr(
                *keys,
                "n",
                "best.height - best.slope * centre AS intercept",
                "best.slope AS slope",
                "mean_loss",
            )
    raise ConvergenceError(f"some lines were still moving after {max_passes} passes")


def _evaluate_candidate_fits(
    points_df: DataFrame, state_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each candidate fit's loss, negative gradient, and inlier and outlier moments."""
    candidates_df = state_df.filter("NOT done").select(
        *keys, "centre", "height", "slope"
    )
    residuals_df = add_columns(
        join_lookup(points_df, candidates_df, keys, "inner"),
        u="x - centre",
        e="y - height - slope * u",
        pull=f"greatest(-{threshold}D, least({threshold}D, e))",
        near="double(pull = e)",
        far="IF(pull = e, 0D, pull / e)",
    )
    trial_expr = """struct(
        max(height) AS height, max(slope) AS slope, avg(pull * (e - pull / 2)) AS loss,
        avg(pull) AS pull0, avg(pull * u) AS pull1,
        avg(near) AS near0, avg(near * u) AS near1, avg(near * u * u) AS near2,
        avg(far) AS far0, avg(far * u) AS far1, avg(far * u * u) AS far2)"""
    return aggregate_by(residuals_df, keys, trial=trial_expr)


def _take_damped_step(evaluated_df: DataFrame) -> DataFrame:
    """Accept the candidate fit if it lowers the loss, then compute the next candidate.

    Only inliers contribute to the Hessian. ``damping`` blends in the outliers: at 1 this is an
    iteratively reweighted least squares step, which never overshoots, and near 0 a Newton step.
    """
    flagged_df = add_columns(
        evaluated_df,
        improved="NOT done AND trial.loss < mean_loss",
        stalled="NOT improved AND damping = 1",
    )
    best_fit_df = add_columns(
        flagged_df,
        best="IF(improved, trial, best)",
        mean_loss="IF(improved, trial.loss, mean_loss)",
        damping="IF(improved, greatest(damping / 4, 1e-9), least(damping * 16, 1D))",
    )
    step_df = add_columns(
        best_fit_df,
        **{f"c{i}": f"best.near{i} + damping * best.far{i}" for i in range(3)},
        rise="try_divide(c2 * best.pull0 - c1 * best.pull1, c0 * c2 - c1 * c1)",
        turn="try_divide(c0 * best.pull1 - c1 * best.pull0, c0 * c2 - c1 * c1)",
        promised="coalesce(rise * best.pull0 + turn * best.pull1, 0D)",
    )
    return add_columns(
        step_df,
        height="best.height + rise",
        slope="best.slope + turn",
        done=f"done OR stalled OR promised <= {_TOLERANCE} * (mean_loss + {_TOLERANCE})",
    ).select(*[name for name in evaluated_df.columns if name != "trial"])
