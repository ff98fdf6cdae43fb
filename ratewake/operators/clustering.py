"""K-means clustering."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, col, expr, sqrt, struct

from ratewake.functions.columns import quoted
from ratewake.functions.numbers import feature_array, steady_mean
from ratewake.operators.joins import join_aggregates
from ratewake.operators.rows import filter_complete_cases
from ratewake.sources.scratch import materialize

# A point is treated as equal to a centroid if their squared distance is below this threshold.
_SQUARED_DISTANCE_EPSILON = 1e-28


def cluster_points(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int, seed: int = 0
) -> DataFrame:
    """Cluster the complete rows, adding ``cluster_no`` and the ``distance`` to the cluster mean.

    No cluster is empty, and identical points share a cluster. With fewer distinct points than
    ``num_clusters``, each gets its own. Clusters are numbered from 0 in centroid sort order.
    """
    points = materialize(filter_complete_cases(df, feature_cols))
    if points.isEmpty():
        return points.selectExpr("*", "0 AS cluster_no", "0D AS distance")
    vectors = points.select(
        array_to_vector(feature_array(feature_cols)).alias("features")
    )
    model = KMeans(k=num_clusters, seed=seed, maxIter=200, tol=1e-4).fit(vectors)
    centroids_with_sizes = zip(model.clusterCenters(), model.summary.clusterSizes)
    centroids = [centroid.tolist() for centroid, size in centroids_with_sizes if size]

    # Random initialization can miss a rare point and leave a cluster empty.
    # Reseed each empty cluster with the farthest point.
    while len(centroids) < num_clusters:
        min_squared_distance = array_min(_squared_distances(feature_cols, centroids))
        farthest = points.agg(
            F.max(struct(min_squared_distance, feature_array(feature_cols)))
        ).first()[0]
        if farthest[0] < _SQUARED_DISTANCE_EPSILON:
            break
        centroids.append(farthest[1])

    distances = _squared_distances(feature_cols, sorted(centroids))
    nearest_cluster = (array_position(distances, array_min(distances)) - 1).cast("int")
    means = {f"_mean{i}": steady_mean(name) for i, name in enumerate(feature_cols)}
    clustered = join_aggregates(
        points.withColumn("cluster_no", nearest_cluster), ["cluster_no"], **means
    )
    squared_distance = sum(
        (col(name) - col(mean)) ** 2 for name, mean in zip(feature_cols, means)
    )
    return clustered.select(
        *df.columns, "cluster_no", sqrt(squared_distance).alias("distance")
    )


def _squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    def build_distance_sql(centroid: Sequence[float]) -> str:
        diffs = [
            f"{quoted(name)} - {value!r}D"
            for name, value in zip(feature_cols, centroid)
        ]
        return " + ".join(f"pow({diff}, 2)" for diff in diffs)

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")
