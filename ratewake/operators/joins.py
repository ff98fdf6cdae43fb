"""Temporal joins, all planned as equi-joins.

Spark plans a join on a date inequality alone as a nested loop join. Here the side with date
ranges is exploded into calendar buckets, which then become part of the join key. No join hints
are used: Spark broadcasts a side that it measures as small, and otherwise shuffles and splits
skewed partitions.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_append,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from ratewake.operators.index import SeriesIndex
from ratewake.operators.rows import aggregate_by

BUCKET_DAYS = 32

# Sentinel bucket that no date maps to, used to join every band to one placeholder row per series.
_PLACEHOLDER_BUCKET = -(2**40)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the columns of ``lookup``, which must be unique on the join keys ``on``.

    If ``on`` is empty, its single row is added to every row of ``df`` via a scalar subquery. Prefer
    a left join even when every row matches: Spark tends to overestimate the size of an aggregate,
    and in an inner join it may then broadcast ``df`` instead.
    """
    if on:
        return df.join(lookup, list(on), how)
    scalar_subquery = lookup.select(struct(*lookup.columns)).scalar()
    return df.withColumn("_only_row", scalar_subquery).select(
        *df.columns, "_only_row.*"
    )


def join_aggregates(
    df: DataFrame, by: Sequence[str] = (), **aggregates: str | Column
) -> DataFrame:
    """Join per-group or global aggregates back to every row.

    Unlike a window, this never moves a whole group into one task, but it scans ``df`` twice.
    """
    return join_lookup(df, aggregate_by(df, by, **aggregates), by)


def left_join_all(dfs: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Left-join the remaining DataFrames to the first. Each must be unique on the join keys."""
    return reduce(lambda left, right: join_lookup(left, right, on), dfs)


def period_join(
    monthly: DataFrame,
    events: DataFrame,
    index: SeriesIndex,
    on: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each series to the events matching ``on``, using its row for the event's month.

    Both tables store the first day of the month in ``index.time``. If the series has no row for an
    event's month, the event is kept and ``value_cols`` are null; the other columns of ``monthly``
    must be constant within a series.

    Each monthly row is exploded to fill the adjacent missing months, which preserves every event
    without a second pass over the series.
    """
    month, window = col(index.time), index.by_row()
    event_bounds = aggregate_by(
        events, on, _first_event=F.min(month), _last_event=F.max(month)
    )
    intervals = monthly.withColumns(
        {
            "_from": when(lag(month).over(window).isNotNull(), month),
            "_to": add_months(lead(month).over(window), -1),
        }
    )
    clipped = join_lookup(intervals, event_bounds, on, "inner").withColumns(
        {"_from": greatest("_from", "_first_event"), "_to": least("_to", "_last_event")}
    )
    covered_months = expr(
        "explode(IF(_from <= _to, sequence(_from, _to, INTERVAL 1 MONTH), NULL))"
    )
    is_observed_month = col("_month") == month
    gap_filled = clipped.withColumn("_month", covered_months).withColumns(
        {
            **{name: when(is_observed_month, col(name)) for name in value_cols},
            index.time: col("_month"),
        }
    )
    return gap_filled.select(*monthly.columns).join(events, [*on, index.time])


def asof_join(
    facts: DataFrame, time: str, timeline: DataFrame, index: SeriesIndex
) -> DataFrame:
    """Join each fact to the latest ``timeline`` row dated on or before ``time``.

    Rows are matched on ``index.keys``. Unmatched facts get nulls; no fact is dropped or
    duplicated.
    """
    intervals = timeline.withColumn("_until", lead(index.time).over(index.by_row()))
    exploded = _explode_buckets(
        intervals, col(index.time), coalesce("_until", index.time)
    )
    join_keys = [*index.keys, "_bucket"]
    exploded = exploded.withColumnsRenamed(
        {key: f"_timeline{key}" for key in join_keys}
    )

    # The last interval is open-ended, so clamp later facts to the bucket it starts in.
    last_dates = aggregate_by(timeline, index.keys, _last=F.max(index.time))
    bucketed = join_lookup(facts, last_dates, index.keys).withColumn(
        "_bucket", _bucket(least(time, "_last"))
    )
    join_conditions = [
        *[col(key) == col(f"_timeline{key}") for key in join_keys],
        col(index.time) <= col(time),
        isnull("_until") | (col(time) < col("_until")),
    ]
    timeline_cols = [name for name in timeline.columns if name not in index.keys]
    return bucketed.join(exploded, join_conditions, "left").select(
        *facts.columns, *timeline_cols
    )


def band_join(
    series: DataFrame, time: str, bands: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Range-join rows to bands where ``time`` is between ``band_start`` and ``band_end``."""
    exploded = _explode_buckets(bands, col("band_start"), col("band_end"))
    joined = series.withColumn("_bucket", _bucket(col(time))).join(
        exploded, [*on, "_bucket"]
    )
    return joined.filter(_in_band(time)).drop("_bucket")


def aggregate_bands(
    series: DataFrame,
    index: SeriesIndex,
    bands: DataFrame,
    on: Sequence[str],
    aggregates: Mapping[str, str | Column],
) -> DataFrame:
    """Aggregate each series over each of the distinct ``bands`` matching the join keys ``on``.

    Empty bands are kept without a second pass over the series: each series' first row also emits a
    placeholder with null non-key columns, which joins to every band and is ignored by counts and means.
    """
    key_cols = list(dict.fromkeys([*index.keys, *on]))
    bucket = _bucket(col(index.time))
    is_placeholder = col("_bucket") == _PLACEHOLDER_BUCKET
    buckets = when(col("_row") == 1, array(bucket, lit(_PLACEHOLDER_BUCKET)))
    bucketed = (
        series.withColumn("_row", row_number().over(index.by_row()))
        .withColumn("_bucket", explode(buckets.otherwise(array(bucket))))
        .withColumns(
            {
                c: when(~is_placeholder, col(c))
                for c in series.columns
                if c not in key_cols
            }
        )
    )
    exploded = _explode_buckets(
        bands, col("band_start"), col("band_end"), _PLACEHOLDER_BUCKET
    )
    matches_band = isnull(index.time) | _in_band(index.time)
    joined = bucketed.join(exploded, [*on, "_bucket"]).filter(matches_band)
    return aggregate_by(
        joined, list(dict.fromkeys([*key_cols, *bands.columns])), **aggregates
    )


def _bucket(date: Column) -> Column:
    return floor(unix_date(date) / BUCKET_DAYS)


def _explode_buckets(
    df: DataFrame, start: Column, end: Column, extra_bucket: int | None = None
) -> DataFrame:
    buckets = sequence(_bucket(start), _bucket(end))
    if extra_bucket is not None:
        buckets = array_append(buckets, extra_bucket)
    return df.withColumn("_bucket", explode(buckets))


def _in_band(time: str) -> Column:
    return col(time).between(col("band_start"), col("band_end"))
