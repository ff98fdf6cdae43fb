"""Descriptive statistics, frequency tables and DataFrame reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, percentile_approx

from ratewake.operators.joins import join_aggregates
from ratewake.operators.rows import add_columns, stack, aggregate_by, union_all
from ratewake.sources.scratch import materialize

# The rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY of the group size.
SKETCH_ACCURACY = 10_000


def describe(
    df: DataFrame,
    variables: Sequence[str],
    group_by: Sequence[str] = (),
    exact_median: bool = True,
) -> DataFrame:
    """Compute count, mean, median, sample standard deviation, min and max per group and variable.

    An exact median holds all of a group's values in memory; disable it for unbounded groups.
    """
    projections = [
        {"variable": lit(name), "_value": col(name).cast("double")}
        for name in variables
    ]
    approx_median = f"percentile_approx(_value, 0.5, {SKETCH_ACCURACY})"
    return aggregate_by(
        stack(df, projections),
        [*group_by, "variable"],
        n="count(_value)",
        mean_value="avg(_value)",
        median_value="median(_value)" if exact_median else approx_median,
        std_value="stddev_samp(_value)",
        min_value="min(_value)",
        max_value="max(_value)",
    )


def compute_percentiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute approximate percentiles (``pNN``) for groups of any size.

    Also returns the exact ``n``, ``min_value`` and ``max_value`` of each group.
    """
    stats_df = aggregate_by(
        df,
        group_by,
        n=count(value_col),
        min_value=F.min(value_col),
        max_value=F.max(value_col),
        _sketch=percentile_approx(
            value_col, [p / 100 for p in percentiles], SKETCH_ACCURACY
        ),
    )
    percentile_cols = [
        col("_sketch")[i].alias(f"p{p:02d}") for i, p in enumerate(percentiles)
    ]
    return stats_df.select(*group_by, "n", "min_value", *percentile_cols, "max_value")


def frequencies(
    df: DataFrame, categories: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Count each combination of ``within`` and ``categories``, treating null as a category.

    Each count is also reported as a percentage of all rows and of its ``within`` group.
    """
    counts_df = materialize(
        aggregate_by(df, [*within, *categories], row_count="count(*)")
    )
    with_total_df = join_aggregates(counts_df, _total="sum(row_count)")
    group_window = Window.partitionBy(*within)
    group_total = F.sum("row_count").over(group_window) if within else col("_total")
    return add_columns(
        with_total_df,
        percent_of_total="row_count / _total * 100",
        percent_of_group=col("row_count") / group_total * 100,
    ).drop("_total")


def reconcile(
    left: DataFrame,
    right: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    join_keys: Sequence[str],
    tolerance: float = 0.01,
    decimals: int | None = None,
) -> DataFrame:
    """Compare ``value_col`` between two DataFrames and summarize the differences per group.

    Rows are matched on ``group_by`` and ``join_keys``, and counted as ``left_only``, ``right_only``
    or ``matched``. Values are ``one_sided`` if present on only one side (``null_mismatches`` among
    matched rows), and ``differing`` if their absolute difference is at least ``tolerance``, after
    rounding it to ``decimals`` if given.
    """
    keys = [*group_by, *join_keys]
    left_tagged_df = left.select(
        *keys, col(value_col).alias("_left"), lit(True).alias("_in_left")
    )
    right_tagged_df = right.select(
        *keys, col(value_col).alias("_right"), lit(True).alias("_in_right")
    )
    # Union and group both sides to get a null-safe full outer join without a sort.
    agg_exprs = {
        name: F.max(name) for name in ("_left", "_in_left", "_right", "_in_right")
    }
    joined_df = aggregate_by(
        union_all([left_tagged_df, right_tagged_df]), keys, **agg_exprs
    )
    abs_diff = expr("abs(_left - _right)")
    if decimals is not None:
        abs_diff = F.round(abs_diff, decimals)
    return aggregate_by(
        joined_df.withColumn("_gap", abs_diff),
        group_by,
        left_only="count_if(_in_right IS NULL)",
        right_only="count_if(_in_left IS NULL)",
        matched="count_if(_in_left AND _in_right)",
        left_count="count(_left)",
        right_count="count(_right)",
        left_mean="avg(_left)",
        right_mean="avg(_right)",
        one_sided="count_if(isnull(_left) != isnull(_right))",
        null_mismatches="count_if(_in_left AND _in_right AND isnull(_left) != isnull(_right))",
        differing=count_if(col("_gap") >= tolerance),
        max_difference="max(_gap)",
    )
