"""DataFrame helpers for deduplication, complete-case filtering, top-N and named expressions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, inline, lit, max_by, struct

from ratewake.functions.columns import ColumnLike, as_column, quoted


def add_columns(df: DataFrame, **exprs: str | Column) -> DataFrame:
    """Add or replace columns, given as SQL expressions or ``Column`` objects.

    A new column may reference new columns defined earlier in the same call.
    """
    return df.withColumns(
        {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in exprs.items()
        }
    )


def aggregate_by(
    df: DataFrame, by: Sequence[ColumnLike], **aggregates: str | Column
) -> DataFrame:
    """Compute named aggregates per group, given as SQL expressions or ``Column`` objects."""
    return df.groupBy(*by).agg(
        *[
            (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
            for name, expr in aggregates.items()
        ]
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by``, nulls included.

    The ``order_by`` columns must be non-null, and tied rows must be exact duplicates. Uses an
    aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [quoted(name) for name in df.columns if name not in keys]
    if len(order_by) == 1:
        # One aggregate per column preserves hash aggregation and allows column pruning.
        latest_values = [
            F.expr(f"max_by({name}, {quoted(order_by[0])}) AS {name}")
            for name in value_cols
        ]
        return df.groupBy(*keys).agg(*latest_values)
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")


def filter_complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the numeric ``columns``."""
    return df.filter(_complete_case_predicate(columns))


def null_if_incomplete(value_col: str, columns: Sequence[str]) -> Column:
    """Return ``value_col`` as a double, or null if any of ``columns`` is null or NaN."""
    return F.expr(
        f"IF({_complete_case_predicate(columns)}, double({quoted(value_col)}), NULL)"
    )


def _complete_case_predicate(columns: Sequence[str]) -> str:
    return " AND ".join(
        f"{c} IS NOT NULL AND NOT isnan({c})" for c in map(quoted, columns)
    )


def stack(df: DataFrame, projections: Sequence[Mapping[str, ColumnLike]]) -> DataFrame:
    """Repeat each row once per projection, adding that projection's columns. Preserves nulls."""
    structs = [
        struct(*[as_column(c).alias(name) for name, c in projection.items()])
        for projection in projections
    ]
    return df.select("*", inline(array(*structs)))


def add_columns_with_pushdown_barrier(
    df: DataFrame, **columns: ColumnLike
) -> DataFrame:
    """Add columns while preventing predicate pushdown from inlining their expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expressions, and the copies
    multiply when expressions depend on each other. Generator output columns are not inlined.
    """
    return stack(df, [columns])


def explode_literals(df: DataFrame, output_col: str, values: Sequence) -> DataFrame:
    """Explode a small list of literal ``values`` into ``output_col``, repeating each input row."""
    return df.withColumn(output_col, explode(lit(list(values))))


def get_top_n_per_key(
    df: DataFrame,
    order_by: Sequence[ColumnLike],
    top_n: int,
    keys: Sequence[ColumnLike] = (),
) -> DataFrame:
    """Return the first ``top_n`` rows per key by ``order_by``, numbered from 1 in ``place``.

    Each task keeps only its local top rows before the shuffle. ``order_by`` should break all ties.
    """
    if not keys:
        df = df.orderBy(*order_by).limit(top_n)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= top_n)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
