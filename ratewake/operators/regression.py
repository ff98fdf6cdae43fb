"""Ordinary least squares for any number of groups, entirely in column expressions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import array, col, collect_list, expr, inline, lit, struct

from ratewake.functions.columns import quoted
from ratewake.functions.display import significance_stars
from ratewake.functions.distributions import f_upper_tail, t_two_sided
from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import join_lookup
from ratewake.operators.moments import (
    compute_group_moments,
    mean_column_name,
    product_name,
    add_window_moments,
)
from ratewake.operators.rows import (
    filter_complete_cases,
    add_columns,
    add_columns_with_pushdown_barrier,
    aggregate_by,
)

# A variable is fully explained when at most this fraction of its centred sum of squares remains.
EXPLAINED_TOLERANCE = 1e-9

# Columns of a fitted model. ``terms`` holds the intercept followed by the regressors, each as
# struct<term, aliased, estimate, variance_factor>.
MODEL_COLUMNS = ("n", "model_rank", "response_mean", "sst", "sse", "terms")


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression of ``response`` on an intercept and ``regressors``, using complete cases.

    Each group is aggregated to its centred moments, and the sweep operator is applied to the
    regressors in the order given (Goodnight 1979). A regressor that is constant or collinear with
    earlier ones is *aliased*: it is excluded and its estimate is 0, so collinear input still has
    a well-defined solution.
    """

    response: str
    regressors: tuple[str, ...]

    @property
    def variables(self) -> tuple[str, ...]:
        """The regressor column names followed by the response column name."""
        return (*self.regressors, self.response)

    def fit(self, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Fit one model per group, of any size. ``n`` is 0 for groups with no complete rows."""
        return self._solve(compute_group_moments(df, self.variables, keys), keys)

    def score(
        self, df: DataFrame, models_df: DataFrame, keys: Sequence[str] = ()
    ) -> DataFrame:
        """Join each complete row to its group's model and add ``predicted`` and ``residual``."""
        return self._with_residual(
            join_lookup(filter_complete_cases(df, self.variables), models_df, keys)
        )

    def fit_series(self, df: DataFrame, index: SeriesIndex) -> DataFrame:
        """Fit one model per series with complete rows, stored in ``rows`` for ``own_rows``."""
        rows_expr = collect_list(struct(*index.order, *map(quoted, self.variables)))
        complete_df = filter_complete_cases(df, self.variables)
        moments_df = compute_group_moments(
            complete_df, self.variables, index.keys, rows=rows_expr
        )
        return self._solve(moments_df, [*index.keys, "rows"])

    def own_rows(self, models_df: DataFrame) -> DataFrame:
        """Score the training rows stored by ``fit_series``, without a join or a second pass."""
        return self._with_residual(models_df.select("*", inline("rows")).drop("rows"))

    def fit_and_score(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Fit a model on each complete row's ``window`` frame and score the row in one pass."""
        moments_df = add_window_moments(
            filter_complete_cases(df, self.variables), self.variables, window
        )
        return self._with_residual(self._solve(moments_df, df.columns))

    def prediction(self) -> Column:
        """Return the fitted value expression. Requires the model and regressor columns."""
        regressor_columns = {name: col(quoted(name)) for name in self.regressors}
        return expr("terms[0].estimate") + self.effect(regressor_columns)

    def effect(self, deltas: Mapping[str, Column]) -> Column:
        """Return the change in the fitted value when the named regressors change by ``deltas``."""
        return sum(
            expr(f"terms[{self.regressors.index(name) + 1}].estimate") * delta
            for name, delta in deltas.items()
        )

    def _with_residual(self, df: DataFrame) -> DataFrame:
        residual_expr = f"{quoted(self.response)} - predicted"
        return add_columns(df, predicted=self.prediction(), residual=residual_expr)

    def _solve(
        self, moments_df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        regressor_indices = range(len(self.regressors))
        response_idx = len(regressor_indices)
        intercept_idx = len(regressor_indices) + 1
        cell_name = product_name

        # Centred moments are the cross-product matrix with the intercept already swept out.
        intercept_exprs = {
            cell_name(i, intercept_idx): mean_column_name(i)
            for i in range(intercept_idx)
        }
        intercept_exprs[cell_name(intercept_idx, intercept_idx)] = "try_divide(-1D, n)"
        total_ss_exprs = {f"_total{i}": cell_name(i, i) for i in range(intercept_idx)}
        matrix_df = add_columns(moments_df, **intercept_exprs, **total_ss_exprs)
        for pivot in regressor_indices:
            matrix_df = _sweep(matrix_df, pivot, size=intercept_idx + 1)

        def build_term(name: str, i: int, aliased_expr: str) -> Column:
            return struct(
                lit(name).alias("term"),
                expr(f"{aliased_expr} AS aliased"),
                expr(f"{cell_name(i, response_idx)} + 0D AS estimate"),
                expr(f"-{cell_name(i, i)} AS variance_factor"),
            )

        slope_terms = [
            build_term(self.regressors[i], i, f"_inverse{i} = 0")
            for i in regressor_indices
        ]
        sse_col = cell_name(response_idx, response_idx)
        solved_df = add_columns(
            matrix_df,
            model_rank=" + ".join(
                ["1", *[f"int(_inverse{i} > 0)" for i in regressor_indices]]
            ),
            response_mean=mean_column_name(response_idx),
            sst=f"_total{response_idx}",
            sse=f"IF(n <= model_rank OR {sse_col} <= {EXPLAINED_TOLERANCE} * sst, 0D, {sse_col})",
            terms=array(build_term("intercept", intercept_idx, "false"), *slope_terms),
        )
        return add_columns_with_pushdown_barrier(
            solved_df, _model=struct(*MODEL_COLUMNS)
        ).select(*passthrough_cols, "_model.*")


def _sweep(matrix_df: DataFrame, pivot: int, size: int) -> DataFrame:
    """Sweep a symmetric matrix on ``pivot``, using an inverse of 0 to skip an aliased regressor."""
    cell_name = product_name
    inverse_col = f"_inverse{pivot}"
    pivot_col = cell_name(pivot, pivot)
    inverse_exprs = {
        inverse_col: f"IF({pivot_col} > {EXPLAINED_TOLERANCE} * _total{pivot}, 1 / {pivot_col}, 0D)"
    }
    sweep_exprs = {}
    for i, j in combinations_with_replacement(range(size), 2):
        if i == j == pivot:
            sweep_exprs[cell_name(i, j)] = f"-{inverse_col}"
        elif pivot in (i, j):
            sweep_exprs[cell_name(i, j)] = f"{cell_name(i, j)} * {inverse_col}"
        else:
            sweep_exprs[cell_name(i, j)] = (
                f"{cell_name(i, j)} - {cell_name(i, pivot)} * {inverse_col} * {cell_name(pivot, j)}"
            )
    return add_columns(add_columns(matrix_df, **inverse_exprs), **sweep_exprs)


def coefficients(models_df: DataFrame) -> DataFrame:
    """Return one row per fitted model and ``term``, with its estimate and classical t-test.

    ``std_error``, ``t_value``, ``p_value`` and ``stars`` are null for an aliased term and for a
    perfect fit.
    """
    coefficients_df = add_columns(
        models_df.filter("n > 0").select("*", inline("terms")),
        std_error="IF(aliased OR sse = 0, NULL, sqrt(sse / (n - model_rank) * variance_factor))",
        t_value="try_divide(estimate, std_error)",
    )
    return (
        coefficients_df.withColumn(
            "p_value", t_two_sided("t_value", expr("n - model_rank"))
        )
        .withColumn("stars", significance_stars("p_value"))
        .drop("terms", "variance_factor")
    )


def add_goodness_of_fit(models_df: DataFrame) -> DataFrame:
    """Add R-squared, error metrics and the overall F-test to each fitted model.

    ``rmse`` divides by the row count, while ``residual_std_error`` divides by the residual
    degrees of freedom.
    """
    metrics_df = add_columns(
        models_df.filter("n > 0"),
        r_squared="1 - try_divide(sse, sst)",
        adj_r_squared="1 - try_divide((1 - r_squared) * (n - 1), n - model_rank)",
        rmse="sqrt(sse / n)",
        residual_std_error="sqrt(try_divide(sse, n - model_rank))",
        f_value="try_divide((sst - sse) * (n - model_rank), sse * (model_rank - 1))",
    )
    p_value = f_upper_tail("f_value", expr("model_rank - 1"), expr("n - model_rank"))
    return metrics_df.withColumn("p_value", p_value)


def compute_fit_statistics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the ``add_goodness_of_fit`` metrics and ``mae`` from scored training rows."""
    model_aggregates = {
        name: f"max({name})" for name in ("n", "model_rank", "sst", "sse")
    }
    return add_goodness_of_fit(
        aggregate_by(
            scored_df,
            keys,
            **model_aggregates,
            mae="avg(IF(sse = 0, 0D, abs(residual)))",
        )
    )
