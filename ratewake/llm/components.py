"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from ratewake.llm.frames import Store, broadcast_if_small


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two integer columns. Roots have no output row of their own. In each
    iteration, a node picks its smallest neighbour as its parent and then shortcuts to its
    grandparent, while its other edges are rewired to the parents of both endpoints (following
    Liu and Tarjan, 2019). Path lengths halve on every iteration, the edge count never grows, and
    no node's adjacency list is ever collected in one place.
    """
    src, dst = edges.columns
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    edges = store(edges.filter(col("node") != col("root")))
    while True:
        parents = broadcast_if_small(store(edges.groupBy("node").agg(F.min("root"))))
        joined = edges.join(parents.toDF("node", "parent"), "node")
        joined = joined.join(parents.toDF("root", "above"), "root", "left")
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        new_dst = coalesce("above", "root")
        if (
            joined.filter((new_src != col("node")) | (new_dst != col("root"))).count()
            == 0
        ):
            return parents.toDF("node", "root")
        rewired_edges = joined.filter(new_src != new_dst).select(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("root"),
        )
        edges = store(rewired_edges.distinct())
