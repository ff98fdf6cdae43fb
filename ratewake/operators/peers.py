"""Find the most correlated peers of each series within its group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, expr, median, struct

from ratewake.functions.dates import month_index
from ratewake.operators.joins import join_lookup
from ratewake.operators.peer_tiles import find_peers_in_tile
from ratewake.operators.rows import (
    filter_complete_cases,
    add_columns,
    aggregate_by,
    get_top_n_per_key,
)
from ratewake.sources.scratch import materialize


@dataclass(frozen=True)
class PeerSearch:
    """Finds the top ``count`` peers per series by Pearson correlation over overlapping months.

    A pair must overlap by at least ``min_shared`` months, over which neither series is constant.
    Ties are broken by peer name in ascending order.

    The search is exact and uses the same algorithm at every scale. Each group is salted into
    blocks of about ``block`` series, and each pair of blocks forms one tile that covers both
    directions. A tile emits only the top peers per series, so the full set of pairs is never
    materialized as rows. A group of ``n`` series requires about ``n * n / 2`` correlations,
    distributed evenly across equally sized tasks.
    """

    count: int = 5
    min_shared: int = 24
    block: int = 2_000

    def find(
        self,
        df: DataFrame,
        name_col: str,
        month_col: str,
        value_col: str,
        groups: Sequence[str],
    ) -> DataFrame:
        """Find peers in monthly data. Returns ``name_col``, ``peer``, ``place``, ``n`` and ``r``."""
        points_expr = collect_list(
            struct(month_index(month_col).alias("m"), col(value_col).alias("v"))
        )
        histories_df = aggregate_by(
            filter_complete_cases(df, [value_col]).dropna(subset=list(groups)),
            [name_col, *groups],
            points=points_expr,
            middle=median(value_col),
            varies=F.min(value_col) < F.max(value_col),
        ).filter(f"varies AND size(points) >= {self.min_shared}")
        series_df = materialize(
            histories_df.select(
                struct(*groups).alias("group"),
                col(name_col).alias("name"),
                col("points.m").alias("months"),
                expr("transform(points.v, v -> v - middle)").alias("values"),
            )
        )
        block_counts_df = materialize(
            aggregate_by(series_df, ["group"], blocks=f"ceil(count(*) / {self.block})")
        )
        tiled_df = add_columns(
            join_lookup(series_df, block_counts_df, ["group"]),
            own="pmod(xxhash64(name, 'block'), blocks)",
            other="explode(sequence(0, blocks - 1))",
        )
        tiled_df = add_columns(
            tiled_df, tile="struct(least(own, other), greatest(own, other))"
        )

        top_n, min_overlap = self.count, self.min_shared
        schema = series_df.selectExpr(
            "group", "name", "name AS peer", "0L AS n", "0D AS r"
        ).schema
        candidates_df = tiled_df.groupBy("group", "tile").applyInArrow(
            lambda tile: find_peers_in_tile(tile, top_n, min_overlap),
            schema.toNullable(),
        )
        top_peers_df = get_top_n_per_key(
            candidates_df, [desc("r"), "peer"], top_n, ["group", "name"]
        )
        return top_peers_df.select(
            col("name").alias(name_col), "peer", "place", "n", "r"
        )
