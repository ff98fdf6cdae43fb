"""Keys, ordering and window specifications for the time series in a table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft, struct, unix_date

from ratewake.functions.dates import month_index
from ratewake.operators.spreading import repartition_by_input_size


@dataclass(frozen=True)
class SeriesIndex:
    """The columns that identify a series and order its rows.

    ``time`` is a date column. A series has at most about one row per date, so its length is bounded
    regardless of table size and its window partition fits in one task. ``tie_break`` orders rows
    that share a date. Only ``long_series`` is designed for series without that bound.
    """

    keys: tuple[str, ...]
    time: str
    tie_break: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns of a series."""
        return (self.time, *self.tie_break)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by series and sort by time before applying windows to a large table.

        The window needs this shuffle anyway; here the partition count scales with input size.
        Pre-sorting on a single numeric key uses Spark's radix sort and leaves little work for
        the window's own sort on string keys. It also makes summation order deterministic
        across runs.
        """
        if not self.keys:
            return df
        sort_key = shiftleft(F.hash(*self.keys).cast("long"), 24) + unix_date(self.time)
        return repartition_by_input_size(df, self.keys).sortWithinPartitions(sort_key)

    def position(self) -> Column:
        """Return a single sort key for the rows of a series, for ``min_by`` and ``max_by``."""
        return struct(*self.order) if self.tie_break else col(self.time)

    def whole(self) -> WindowSpec:
        """Return a window over all rows of a series."""
        return Window.partitionBy(*self.keys)

    def by_row(self) -> WindowSpec:
        """Return a time-ordered window for lags and row-based frames."""
        return self.whole().orderBy(*self.order)

    def so_far(self) -> WindowSpec:
        """Return an expanding window over the current row and all preceding rows."""
        return self.by_row().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def by_day(self) -> WindowSpec:
        """Return a window for range frames measured in calendar days."""
        return self.whole().orderBy(unix_date(self.time))

    def by_month(self) -> WindowSpec:
        """Return a window for range frames measured in calendar months."""
        return self.whole().orderBy(month_index(self.time))
