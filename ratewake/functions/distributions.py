"""Tail probabilities and critical values, intended for aggregated rows."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pandas_udf, try_divide, try_reflect, when

from ratewake.functions.columns import ColumnLike, as_column

# Bundled with every Spark distribution, so p-values are computed entirely in the JVM.
_BETA_CLASS = "org.apache.commons.math3.special.Beta"


def f_upper_tail(
    statistic: ColumnLike, df_between: ColumnLike, df_within: ColumnLike
) -> Column:
    """Return ``P(F > statistic)`` under the F distribution, or null if any argument is null."""
    a = as_column(df_within) / 2.0
    b = as_column(df_between) / 2.0
    scaled = b * as_column(statistic)
    upper = _incomplete_beta(try_divide(a, a + scaled), a, b)
    # For small statistics the argument above rounds to 1, so use the complement for precision.
    lower = _incomplete_beta(try_divide(scaled, a + scaled), b, a)
    return when(a > 0, when(scaled >= b, upper).when(scaled < b, 1 - lower))


def t_two_sided(statistic: ColumnLike, degrees: ColumnLike) -> Column:
    """Return ``P(|T| > |statistic|)`` under Student's t, whose square follows F(1, degrees)."""
    return f_upper_tail(F.pow(statistic, 2), lit(1), degrees)


def studentized_range_quantile(
    level: float, groups: ColumnLike, degrees: ColumnLike
) -> Column:
    """Compute the ``level`` quantile of the studentized range, accurate to about six digits.

    Returns null for fewer than two groups or no degrees of freedom. Results are cached per task,
    so each distinct ``(groups, degrees)`` pair is integrated once.
    """

    @pandas_udf("double")
    def quantiles(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        cdf_tables, quantile_cache = {}, {}
        for group_counts, degrees_of_freedom in batches:
            cache_keys = list(zip(group_counts.fillna(0), degrees_of_freedom.fillna(0)))
            for k, dof in set(cache_keys) - quantile_cache.keys():
                if k >= 2 and dof >= 1:
                    if k not in cdf_tables:
                        cdf_tables[k] = _normal_range_table(k)
                    quantile_cache[k, dof] = _studentized_quantile(
                        level, dof, *cdf_tables[k]
                    )
            yield pd.Series(
                [quantile_cache.get(key) for key in cache_keys], dtype="float64"
            )

    return quantiles(groups, degrees)


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    return try_reflect(lit(_BETA_CLASS), lit("regularizedBeta"), x, a, b).cast("double")


def _normal_range_table(groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Tabulate the CDF of the range of ``groups`` standard normal variables."""
    step = 0.002
    grid = np.arange(-9.0, 23.0, step)
    normal_cdf = np.array([0.5 * math.erfc(-z / math.sqrt(2)) for z in grid])
    lower_indices = np.arange(0, round(18 / step), 50)
    widths = np.arange(round(14 / step))
    weights = np.exp(-0.5 * grid[lower_indices] ** 2)
    interval_probs = (
        normal_cdf[lower_indices + widths[:, None]] - normal_cdf[lower_indices]
    )
    return widths * step, groups * interval_probs ** (groups - 1) @ (
        weights / weights.sum()
    )


def _studentized_quantile(
    level: float, degrees: int, widths: np.ndarray, cdf: np.ndarray
) -> float:
    """Bisect for the ``level`` quantile, integrating the range CDF over the sample stddev."""
    half_width = 7 / math.sqrt(degrees)
    log_scale = np.linspace(-half_width - 20 / degrees, min(half_width, 2.5), 600)
    scale = np.exp(log_scale)
    weights = np.exp(degrees * (log_scale - (scale**2 - 1) / 2))
    weights /= weights.sum()
    low, high = 1e-6, 1e6
    while high - low > 1e-9 * low:
        mid = math.sqrt(low * high)
        if np.interp(mid * scale, widths, cdf) @ weights < level:
            low = mid
        else:
            high = mid
    return high
