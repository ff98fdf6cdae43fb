"""Approximate rank correlation over a whole table, using histograms to avoid a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ratewake.operators.correlation import pairwise_complete
from ratewake.operators.ranking import compute_quantile_cut_points, with_range_bucket
from ratewake.operators.rows import (
    add_columns,
    stack,
    aggregate_by,
    union_all,
    explode_literals,
)
from ratewake.sources.scratch import materialize


def pooled_spearman(
    df: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
    num_buckets: int = 400,
) -> DataFrame:
    """Compute exact ``n`` and approximate Spearman's ``r`` per ``feature`` and ``target``.

    Uses all pairwise-complete rows. Each variable is bucketed by quantile, and values within a
    bucket are ranked as ties. Frequent values keep their exact ranks, and the error in ``r`` is at
    most about ``3 / num_buckets``. Only each pair's joint histogram is shuffled, and
    ``num_buckets`` bounds its size.
    """
    pairs = [(feature, target) for feature in features for target in targets]
    pair_columns = {
        f"_{axis}{pair_id}": column
        for pair_id, pair in enumerate(pairs)
        for axis, column in zip("xy", pairwise_complete(*pair))
    }
    values_df = materialize(
        df.select(*dict.fromkeys([*features, *targets]))
    ).withColumns(pair_columns)
    for name, cut_points in zip(
        pair_columns,
        compute_quantile_cut_points(values_df, list(pair_columns), num_buckets),
    ):
        values_df = with_range_bucket(values_df, name, cut_points, f"{name}_range")
    pair_ids = range(len(pairs))
    projections = [
        {"_pair": lit(i), "_x": f"_x{i}_range", "_y": f"_y{i}_range"} for i in pair_ids
    ]
    histogram_df = aggregate_by(
        stack(values_df, projections), ["_pair", "_x", "_y"], size="count(_x)"
    )
    # Add a zero-count cell per pair so that every pair appears in the result for empty input.
    placeholder_df = explode_literals(
        df.sparkSession.range(1).select(col("id").alias("size")), "_pair", pair_ids
    )
    ranked_df = add_columns(
        union_all([histogram_df, placeholder_df]),
        dx=_centred_rank_expr("_x"),
        dy=_centred_rank_expr("_y"),
    )
    correlations_df = aggregate_by(
        ranked_df,
        ["_pair"],
        n="sum(size)",
        r="try_divide(sum(size * dx * dy), sqrt(sum(size * dx * dx) * sum(size * dy * dy)))",
    )
    feature_names, target_names = (lit(list(names)) for names in zip(*pairs))
    return correlations_df.select(
        feature_names[col("_pair")].alias("feature"),
        target_names[col("_pair")].alias("target"),
        "n",
        expr("IF(abs(r) > 1, sign(r), r) AS r"),
    )


def _centred_rank_expr(bucket_col: str) -> Column:
    """Return a bucket's average rank minus the mean rank: (rows below - rows above) / 2."""
    window = Window.partitionBy("_pair").orderBy(bucket_col)
    cumulative_count = F.sum("size").over(window)
    tie_count = F.sum("size").over(Window.partitionBy("_pair", bucket_col))
    total_count = F.sum("size").over(Window.partitionBy("_pair"))
    return ((cumulative_count - tie_count) - (total_count - cumulative_count)) / 2
