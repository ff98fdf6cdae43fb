"""Regression with two-way fixed effects on an unbalanced monthly panel."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ratewake.functions.dates import month_index
from ratewake.operators.index import SeriesIndex
from ratewake.operators.regression import EXPLAINED_TOLERANCE
from ratewake.operators.rows import filter_complete_cases, aggregate_by
from ratewake.sources.scratch import materialize


def fit_two_way_fixed_effects(
    df: DataFrame, index: SeriesIndex, x_col: str, y_col: str
) -> DataFrame:
    """Regress ``y_col`` on ``x_col`` with series and month fixed effects.

    Returns one row: ``n``, ``series_count``, ``month_count``, ``slope`` and ``rmse``. The slope is
    null if ``x_col`` is collinear with the fixed effects.

    The fit is exact and non-iterative. The series effects, of which there may be millions, are
    absorbed by demeaning each series on the executors. The remaining normal equations have one
    unknown per month, so their size is independent of the number of series.
    """
    panel_df = materialize(
        filter_complete_cases(df, [x_col, y_col]).select(
            *index.keys,
            month_index(index.time).alias("_month"),
            col(x_col).cast("double").alias("_x"),
            col(y_col).cast("double").alias("_y"),
        )
    )
    months, x_sum_squares = panel_df.selectExpr(
        "sort_array(collect_set(_month))",
        "IF(min(_x) < max(_x), var_pop(_x) * count(*), 0D)",
    ).first()
    slope, month_effects = _solve(
        _compute_centred_products(panel_df, index, months), x_sum_squares
    )

    map_entries = ", ".join(
        f"{month}, {effect!r}D" for month, effect in zip(months, month_effects.tolist())
    )
    residual_expr = (
        f"_y - {slope or 0.0!r}D * _x - map({map_entries or '0, 0D'})[_month]"
    )
    series_df = aggregate_by(
        panel_df,
        index.keys,
        size="count(*)",
        squares=f"var_pop({residual_expr}) * count(*)",
    )
    return aggregate_by(
        series_df,
        [],
        n="coalesce(sum(size), 0)",
        series_count="count_if(size > 0)",
        month_count=lit(len(months)).cast("long"),
        slope=lit(slope).cast("double"),
        rmse="sqrt(sum(squares) / sum(size))",
    )


def _compute_centred_products(
    panel_df: DataFrame, index: SeriesIndex, months: list[int]
) -> np.ndarray:
    """Compute the cross-product matrix of the month indicators, x and y, demeaned by series."""
    size = len(months) + 2

    def sum_partition_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for batch in batches:
            lengths = batch["points"].value_lengths().to_numpy()
            month, *values = (
                field.to_numpy() for field in batch["points"].flatten().flatten()
            )
            series_idx = np.repeat(np.arange(len(lengths)), lengths)
            month_idx = np.searchsorted(months, month)
            centred = np.array(
                [v - (np.bincount(series_idx, v) / lengths)[series_idx] for v in values]
            )
            counts = np.zeros((len(lengths), len(months)))
            np.add.at(counts, (series_idx, month_idx), 1)
            month_sums = np.array(
                [np.bincount(month_idx, v, len(months)) for v in centred]
            )
            indicator_products = np.diag(counts.sum(axis=0)) - counts.T @ (
                counts / lengths[:, None]
            )
            products += np.block(
                [[indicator_products, month_sums.T], [month_sums, centred @ centred.T]]
            )
        nonzero_idx = np.flatnonzero(products)
        yield pa.record_batch(
            {"cell": nonzero_idx, "product": products.ravel()[nonzero_idx]}
        )

    series_df = aggregate_by(
        panel_df, index.keys, points="collect_list(struct(_month, _x, _y))"
    )
    partial_sums_df = series_df.filter("size(points) > 0").mapInArrow(
        sum_partition_products, "cell bigint, product double"
    )
    totals = aggregate_by(partial_sums_df, ["cell"], product="sum(product)").toArrow()
    products = np.zeros(size * size)
    products[totals["cell"].to_numpy()] = totals["product"].to_numpy()
    return products.reshape(size, size)


def _solve(
    products: np.ndarray, x_sum_squares: float
) -> tuple[float | None, np.ndarray]:
    """Solve for the slope and month effects by first partialling the months out of x and y."""
    # The effects are identified only up to a constant per connected set of months, so use a
    # pseudoinverse that drops those directions.
    eigenvalues, eigenvectors = np.linalg.eigh(products[:-2, :-2])
    is_identified = eigenvalues > 1e-12 * max(eigenvalues.max(initial=0.0), 1.0)
    pseudoinverse = (
        eigenvectors[:, is_identified] / eigenvalues[is_identified]
    ) @ eigenvectors[:, is_identified].T
    month_effects = pseudoinverse @ products[:-2, -2:]
    (xx, xy), _ = products[-2:, -2:] - products[-2:, :-2] @ month_effects
    if x_sum_squares == 0 or xx <= EXPLAINED_TOLERANCE * x_sum_squares:
        return None, month_effects[:, 1]
    slope = float(xy / xx)
    return slope, month_effects[:, 1] - slope * month_effects[:, 0]
