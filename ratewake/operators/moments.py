"""Centred multivariate moments, the shared input for correlation matrices and regression.

The moments support partial aggregation, so each task shuffles one row per group regardless of
group size. Centring keeps them numerically stable when values are far from zero.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ratewake.operators.rows import add_columns, null_if_incomplete, aggregate_by


def mean_column_name(i: int) -> str:
    """Return the column name for the mean of variable ``i``."""
    return f"_mean{i}"


def product_name(i: int, j: int) -> str:
    """Return the column name for the centred sum of products of variables ``i`` and ``j``."""
    return f"_product{min(i, j)}_{max(i, j)}"


def compute_group_moments(
    df: DataFrame,
    variables: Sequence[str],
    keys: Sequence[str],
    **extra_aggregates: Column,
) -> DataFrame:
    """Compute ``n``, means and centred cross products per group.

    The moments use only rows with no missing ``variables``. ``extra_aggregates`` are computed in
    the same pass.
    """
    num_vars = len(variables)
    return _add_centred_products(
        aggregate_by(
            _add_indexed_variables(df, variables),
            keys,
            **_build_moment_aggregates(num_vars),
            **extra_aggregates,
        ),
        num_vars,
    )


def add_window_moments(
    df: DataFrame, variables: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Add ``n``, means and centred cross products computed over each row's ``window`` frame."""
    num_vars = len(variables)
    window_exprs = {
        name: F.expr(expr).over(window)
        for name, expr in _build_moment_aggregates(num_vars).items()
    }
    return _add_centred_products(
        _add_indexed_variables(df, variables).withColumns(window_exprs), num_vars
    )


def _add_indexed_variables(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {f"_v{i}": null_if_incomplete(v, variables) for i, v in enumerate(variables)}
    )


def _build_moment_aggregates(num_vars: int) -> dict[str, str]:
    aggregates = {"n": "count(_v0)"}
    for i in range(num_vars):
        aggregates[mean_column_name(i)] = f"avg(_v{i})"
        aggregates[f"_min{i}"] = f"min(_v{i})"
        aggregates[f"_max{i}"] = f"max(_v{i})"
    for i, j in combinations_with_replacement(range(num_vars), 2):
        aggregates[product_name(i, j)] = f"covar_pop(_v{i}, _v{j})"
    return aggregates


def _add_centred_products(moments_df: DataFrame, num_vars: int) -> DataFrame:
    # Merging partial aggregates can give a constant column a tiny variance; force it to exactly 0.
    product_exprs = {
        product_name(i, j): (
            f"IF(_min{i} = _max{i} OR _min{j} = _max{j}, 0D, n * {product_name(i, j)})"
        )
        for i, j in combinations_with_replacement(range(num_vars), 2)
    }
    return add_columns(moments_df, **product_exprs)
