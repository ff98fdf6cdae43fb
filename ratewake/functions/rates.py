"""Classification rules for central bank rate decisions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, when

from ratewake.functions.columns import ColumnLike, as_column

# Published decision types for each policy regime. Matching is case- and whitespace-sensitive.
REGIME_TYPES = {"cut": ("Cut", "Emergency Cut"), "hold": ("Hold",), "hike": ("Hike",)}


def is_cut(change_type: ColumnLike = "change_type") -> Column:
    """Check whether a decision was published as a cut, regardless of the sign of its change."""
    return as_column(change_type).isin(*REGIME_TYPES["cut"])


def policy_regime(change_type: ColumnLike = "change_type") -> Column:
    """Map a decision type to ``cut``, ``hold`` or ``hike``; null if missing or unrecognized."""
    change_type = as_column(change_type)
    return coalesce(
        *[
            when(change_type.isin(*types), regime)
            for regime, types in REGIME_TYPES.items()
        ]
    )


def abs_rate_change(basis_points: ColumnLike = "basis_points") -> Column:
    """Return the absolute rate change in basis points."""
    return F.abs(as_column(basis_points).cast("double"))


def flag_significant(
    basis_points: ColumnLike = "basis_points", threshold: int = 25
) -> Column:
    """Return 1 for a move of at least ``threshold`` basis points, and 0 if smaller or null."""
    return when(abs_rate_change(basis_points) >= threshold, 1).otherwise(0)


def classify_change(
    rate_change: ColumnLike = "rate_change", threshold: float = 0.25
) -> Column:
    """Name a change by its size and direction, such as ``Minor Cut`` or ``Significant Hike``.

    Only a change beyond ``threshold`` points is significant. No change, or an unknown one, is
    a ``Hold``.
    """
    change = as_column(rate_change)
    magnitude = when(F.abs(change) > threshold, "Significant ").otherwise("Minor ")
    direction = when(change < 0, "Cut").when(change > 0, "Hike")
    return coalesce(concat(magnitude, direction), lit("Hold"))
