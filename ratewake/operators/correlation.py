"""Grouped Pearson and Spearman correlation and simple linear regression."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    expr,
    lit,
    var_pop,
    when,
)

from ratewake.functions.distributions import t_two_sided
from ratewake.operators.moments import compute_group_moments, product_name
from ratewake.operators.ranking import add_average_ranks, window_rank
from ratewake.operators.rows import add_columns, null_if_incomplete, stack, aggregate_by

Pair = tuple[str, str]

# A correlation within this tolerance of 0 or +/-1 is treated as exactly that value.
R_TOLERANCE = 1e-12

# Values that are equal when rounded to this many decimals are ties in a rank correlation.
RANK_DECIMALS = 8


def regression_aggregates(x: Column, y: Column) -> dict[str, Column]:
    """Build the aggregate expressions required by ``with_regression_line``.

    ``x`` and ``y`` must be null on the same rows.
    """
    return {
        "n": count(x),
        "x_min": F.min(x),
        "x_max": F.max(x),
        "_y_min": F.min(y),
        "_y_max": F.max(y),
        "_x_mean": avg(x),
        "_y_mean": avg(y),
        "_x_variance": var_pop(x),
        "_y_variance": var_pop(y),
        "_covariance": covar_pop(x, y),
    }


def with_regression_line(aggregated: DataFrame) -> DataFrame:
    """Add ``slope``, ``intercept`` and ``r`` to the result of ``regression_aggregates``.

    All three are null if x is constant. ``r`` is also null if y is constant.
    """
    return add_columns(
        aggregated,
        _slope="IF(_y_min < _y_max, try_divide(_covariance, _x_variance), 0D)",
        slope="IF(x_min < x_max, _slope, NULL)",
        intercept="_y_mean - slope * _x_mean",
        _r=_pearson("_covariance", "_x_variance", "_y_variance"),
        r=f"IF(x_min < x_max AND _y_min < _y_max, IF(abs(_r) <= {R_TOLERANCE}, 0D, _r), NULL)",
    )


def fit_line(df: DataFrame, x: str, y: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each group's least-squares line and correlation over its ``n`` complete pairs."""
    fits = with_regression_line(
        aggregate_by(df, keys, **regression_aggregates(*pairwise_complete(x, y)))
    )
    return fits.select(*keys, "n", "x_min", "x_max", "slope", "intercept", "r")


def rolling_line(
    df: DataFrame, x: str, y: str, window: WindowSpec, min_rows: int = 2
) -> DataFrame:
    """Add ``n``, ``slope`` and ``r`` computed over each row's window frame.

    ``slope`` and ``r`` are null if the frame has fewer than ``min_rows`` complete pairs.
    """
    window_aggs = {
        name: agg.over(window)
        for name, agg in regression_aggregates(*pairwise_complete(x, y)).items()
    }
    masked_stats = [
        expr(f"IF(n >= {min_rows}, {name}, NULL) AS {name}") for name in ("slope", "r")
    ]
    return with_regression_line(df.withColumns(window_aggs)).select(
        *df.columns, "n", *masked_stats
    )


def fit_lines(
    df: DataFrame,
    pairs: Sequence[Pair],
    keys: Sequence[str] = (),
    method: Literal["pearson", "spearman"] = "pearson",
    missing: Literal["pairwise", "listwise"] = "pairwise",
) -> DataFrame:
    """Compute ``fit_line`` for several pairs in one pass, labelled by ``x_name`` and ``y_name``.

    ``pairwise`` uses each pair's own complete rows, while ``listwise`` uses only rows complete in
    all variables. ``spearman`` fits the average ranks of those rows. It sorts each key's rows in a
    single task, which suits series; without keys, ranking is range-partitioned across many tasks.
    """
    if method not in ("pearson", "spearman") or missing not in ("pairwise", "listwise"):
        raise ValueError(
            f"unknown method {method!r} or treatment of missing values {missing!r}"
        )
    variables = list(dict.fromkeys(name for pair in pairs for name in pair))
    if method == "spearman":
        df = df.withColumns({name: F.round(name, RANK_DECIMALS) for name in variables})
    if missing == "listwise":
        df = df.withColumns(
            {name: null_if_incomplete(name, variables) for name in variables}
        )
    pair_labels = [{"x_name": lit(x), "y_name": lit(y)} for x, y in pairs]
    if method == "pearson":
        return _pearson_lines(df, pairs, pair_labels, keys)
    projections = [
        dict(zip(("_pair", "_x", "_y"), (lit(pair_idx), *pairwise_complete(*pair))))
        for pair_idx, pair in enumerate(pairs)
    ]
    group_keys = [*keys, "_pair"]
    points = _rank_points(stack(df, projections).select(*group_keys, "_x", "_y"), keys)
    label_cols = {
        name: array(*(labels[name] for labels in pair_labels))[col("_pair")]
        for name in pair_labels[0]
    }
    return (
        fit_line(points, "_x", "_y", group_keys).withColumns(label_cols).drop("_pair")
    )


def _rank_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``_x`` and ``_y`` with their average ranks within each key and pair."""
    value_cols = ("_x", "_y")
    if keys:
        return points.withColumns(
            {name: window_rank(name, [*keys, "_pair"]) for name in value_cols}
        )
    complete_rows = points.filter("_x IS NOT NULL")
    for name in value_cols:
        complete_rows = add_columns(
            add_average_ranks(complete_rows, name, {"_rank": ["_pair"]}),
            **{name: "_rank"},
        )
        complete_rows = complete_rows.drop("_rank")
    return complete_rows.unionByName(points.filter("_x IS NULL"))


def _pearson_lines(
    df: DataFrame,
    pairs: Sequence[Pair],
    pair_labels: list[dict[str, Column]],
    keys: Sequence[str],
) -> DataFrame:
    """Aggregate all pairs in wide format first, then unpivot to one row per group and pair."""
    pair_aggs = [regression_aggregates(*pairwise_complete(*pair)) for pair in pairs]
    wide_aggs = {
        f"{name}_{i}": agg
        for i, aggs in enumerate(pair_aggs)
        for name, agg in aggs.items()
    }
    projections = [
        {**pair_labels[i], **{name: f"{name}_{i}" for name in aggs}}
        for i, aggs in enumerate(pair_aggs)
    ]
    fits = with_regression_line(stack(aggregate_by(df, keys, **wide_aggs), projections))
    return fits.select(
        *keys, "n", "x_min", "x_max", "slope", "intercept", "r", *pair_labels[0]
    )


def correlate(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    keys: Sequence[str] = (),
    method: Literal["pearson", "spearman"] = "pearson",
    missing: Literal["pairwise", "listwise"] = "pairwise",
) -> DataFrame:
    """Compute ``n``, ``r`` and the two-sided ``p_value`` per group, ``feature`` and ``target``."""
    pairs = [(feature, target) for feature in features for target in targets]
    t_statistic = expr("r * sqrt(try_divide(n - 2, (1 - r) * (1 + r)))")
    p_value = (
        when(expr("r IS NULL OR n < 3"), None)
        .when(expr(f"1 - abs(r) <= {R_TOLERANCE}"), 0.0)
        .otherwise(t_two_sided(t_statistic, expr("n - 2")))
    )
    return fit_lines(df, pairs, keys, method, missing).select(
        *keys,
        col("x_name").alias("feature"),
        col("y_name").alias("target"),
        "n",
        "r",
        p_value.alias("p_value"),
    )


def labelled_correlation_matrix(
    df: DataFrame, variables: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's Pearson correlation matrix, with one row and column per variable.

    Groups with no complete rows are omitted.
    """

    def build_correlation_expr(i: int, j: int) -> Column:
        if i == j:
            return expr(f"IF({product_name(i, i)} > 0, 1D, NULL)")
        return expr(
            _pearson(product_name(i, j), product_name(i, i), product_name(j, j))
        )

    rows = [
        {
            "variable": lit(row),
            **{
                column: build_correlation_expr(i, j)
                for j, column in enumerate(variables)
            },
        }
        for i, row in enumerate(variables)
    ]
    moments = compute_group_moments(df, variables, keys).filter("n > 0")
    return stack(moments, rows).select(*keys, "variable", "n", *variables)


def pairwise_complete(x: str, y: str) -> tuple[Column, Column]:
    """Return ``x`` and ``y`` as doubles, both null if either is missing."""
    return null_if_incomplete(x, [x, y]), null_if_incomplete(y, [x, y])


def _pearson(xy: str, xx: str, yy: str) -> str:
    ratio = f"try_divide({xy}, sqrt({xx}) * sqrt({yy}))"
    return f"IF(abs({ratio}) > 1, sign({xy}), {ratio})"
