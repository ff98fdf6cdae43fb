"""Null-safe arithmetic: missing or undefined results are null rather than NaN or an error."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, isnull, least, try_divide, when

from ratewake.functions.columns import ColumnLike, as_column

# Means of the same prices can differ by rounding error; changes below this tolerance count as 0.
EPSILON = 1e-9


def finite(value: ColumnLike) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(value)
    return when(F.abs(value) < math.inf, value)


def percent_change(new: ColumnLike, old: ColumnLike) -> Column:
    """Compute ``(new - old) / old * 100``; null on null input, division by zero or overflow."""
    old = as_column(old)
    return finite(try_divide(as_column(new) - old, old) * 100)


def snap_to_zero(value: ColumnLike, below: float = EPSILON) -> Column:
    """Remove floating-point noise by setting values with magnitude less than ``below`` to 0."""
    value = as_column(value)
    return when(F.abs(value) < below, 0.0).otherwise(value)


def deviation_score(value: ColumnLike, mean: ColumnLike) -> Column:
    """Return the percent deviation of ``value`` from ``mean``, or a neutral 0 if either is null."""
    return when(isnull(value) | isnull(mean), 0.0).otherwise(
        percent_change(value, mean)
    )


def steady_mean(value: ColumnLike) -> Column:
    """Aggregate to the mean, clamped to the min and max so that it is exact for constant input.

    The plain mean of a constant price has rounding error that varies with the number of days,
    which would produce spurious correlations downstream.
    """
    return least(greatest(avg(value), F.min(value)), F.max(value))


def feature_array(columns: Sequence[ColumnLike]) -> Column:
    """Assemble columns into a dense ``array<double>``; apply ``array_to_vector`` for MLlib."""
    return array(*[as_column(column).cast("double") for column in columns])
