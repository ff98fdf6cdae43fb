"""Event-study metrics for time series after, around and between dated events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    get,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    trunc,
    when,
)

from ratewake.functions.dates import (
    BAND_DAYS_PER_MONTH,
    Alignment,
    horizon_band,
    month_diff,
)
from ratewake.functions.numbers import (
    EPSILON,
    percent_change,
    snap_to_zero,
    steady_mean,
)
from ratewake.operators.correlation import (
    regression_aggregates,
    pairwise_complete,
    with_regression_line,
)
from ratewake.operators.index import SeriesIndex
from ratewake.operators.joins import aggregate_bands, join_lookup, band_join
from ratewake.operators.rows import add_columns, stack, aggregate_by, explode_literals

# Months after an event at which returns are measured.
HORIZONS = (1, 3, 6)


def forward_returns(
    df: DataFrame,
    index: SeriesIndex,
    level: str,
    horizons: Sequence[int] = HORIZONS,
    align: Alignment = "month_start",
) -> DataFrame:
    """Add ``level_<h>m`` and ``return_<h>m`` for each horizon, where events are rows of the series.

    The forward level is taken on the first of the target month (``month_start``), on the same
    day of that month (``same_day``), or as the mean over a ``day_band``. Range frames avoid a
    self-join; filter to the event rows afterwards.
    """
    levels = {f"level_{h}m": _forward_level(index, level, h, align) for h in horizons}
    returns = {
        f"return_{h}m": snap_to_zero(percent_change(f"level_{h}m", level))
        for h in horizons
    }
    return df.withColumns(levels).withColumns(returns)


def _forward_level(
    index: SeriesIndex, level: str, months: int, align: Alignment
) -> Column:
    if align == "day_band":
        min_days, max_days = BAND_DAYS_PER_MONTH
        return avg(level).over(
            index.by_day().rangeBetween(min_days * months, max_days * months)
        )
    target_month = index.by_month().rangeBetween(months, months)
    if align == "month_start":
        return F.max(when(dayofmonth(index.time) == 1, col(level))).over(target_month)
    target_date, _ = horizon_band(index.time, months, align)
    month_rows = collect_list(struct(index.time, level)).over(target_month)
    return get(F.filter(month_rows, lambda row: row[index.time] == target_date), 0)[
        level
    ]


def unpivot_horizons(
    returns: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Unpivot the ``return_<h>m`` columns into one row per ``horizon`` with its ``return_pct``."""
    return stack(
        returns, [{"horizon": lit(h), "return_pct": f"return_{h}m"} for h in horizons]
    )


def post_event_returns(
    series: DataFrame,
    index: SeriesIndex,
    value: str,
    events: DataFrame,
    event_index: SeriesIndex,
    align: Alignment,
    horizons: Sequence[int] = HORIZONS,
    carry_base: bool = False,
) -> DataFrame:
    """Compute returns per series, event and ``horizon``, where events are in a separate table.

    Series are joined to events on ``event_index.keys``. ``base`` is the value on the event date,
    or with ``carry_base`` the latest value as of that date; ``base_date`` is when it was observed.
    ``later`` is the mean of the ``band_rows`` values from ``band_start`` to ``band_end``.
    """
    events = events.select(*event_index.keys, *event_index.order)
    event_date = col(event_index.time)

    # Horizon 0 provides the base value. To forward-fill it, each event's band extends back to the
    # previous event, and values that precede all events are joined on the first event's date.
    base_start = event_date
    join_date = col(index.time)
    if carry_base:
        base_start = coalesce(lag(event_date).over(event_index.by_row()), event_date)
        first_events = aggregate_by(
            events, event_index.keys, _first_event=F.min(event_date)
        )
        series = join_lookup(series, first_events, event_index.keys)
        join_date = greatest(join_date, "_first_event")
    start, end = horizon_band(event_date, col("horizon"), align)
    is_base = col("horizon") == 0
    bands = add_columns(
        explode_literals(
            events.withColumn("band_start", base_start), "horizon", [0, *horizons]
        ),
        band_start=when(is_base, col("band_start")).otherwise(start),
        band_end=when(is_base, event_date).otherwise(end),
    )
    observed_date = when(isnotnull(value), col(index.time))
    aggregates = {
        "band_rows": count(value),
        "later": steady_mean(value),
        "base_date": F.max(observed_date),
        "base": max_by(value, observed_date),
    }
    aligned = series.withColumn("_matched_on", join_date)
    aligned_index = SeriesIndex(index.keys, "_matched_on")
    band_stats = aggregate_bands(
        aligned, aligned_index, bands, event_index.keys, aggregates
    )
    frame_start = Window.unboundedPreceding if carry_base else Window.currentRow
    base_window = (
        index.whole().orderBy(event_date).rangeBetween(frame_start, Window.currentRow)
    )
    base_cols = {
        name: last(when(is_base, col(name)), ignorenulls=True).over(base_window)
        for name in ("base_date", "base")
    }
    horizon_rows = band_stats.withColumns(base_cols).filter(~is_base)
    return horizon_rows.withColumn("return_pct", percent_change("later", "base"))


def market_model(
    returns: DataFrame,
    index: SeriesIndex,
    value: str,
    benchmark: str,
    events: DataFrame,
    event_index: SeriesIndex,
    estimation_days: tuple[int, int] = (-365, -11),
    event_days: tuple[int, int] = (0, 10),
    min_days: int = 30,
) -> DataFrame:
    """Compute the abnormal return against the ``benchmark`` column per series and event.

    ``alpha`` and ``beta`` are fitted on the ``n_before`` days of the estimation window, given at
    least ``min_days``. ``abnormal_return`` sums the residuals of the ``n_event`` days of the
    event window (MacKinlay 1997). Windows are in calendar days relative to the event.
    """
    event_date = event_index.time
    bands = events.select(
        *event_index.keys,
        *event_index.order,
        date_add(event_date, min(*estimation_days, *event_days)).alias("band_start"),
        date_add(event_date, max(*estimation_days, *event_days)).alias("band_end"),
    )
    day_offset = datediff(index.time, event_date)
    in_estimation = day_offset.between(*estimation_days)
    in_event = day_offset.between(*event_days)
    x, y = pairwise_complete(benchmark, value)
    aggregates = {
        **regression_aggregates(when(in_estimation, x), when(in_estimation, y)),
        "n_event": count(when(in_event, x)),
        "_event_x": F.sum(when(in_event, x)),
        "_event_y": F.sum(when(in_event, y)),
    }
    fitted = with_regression_line(
        aggregate_bands(returns, index, bands, event_index.keys, aggregates)
    )
    return add_columns(
        fitted,
        n_before="n",
        alpha=f"IF(n >= {min_days}, intercept, NULL)",
        beta=f"IF(n >= {min_days}, slope, NULL)",
        abnormal_return="_event_y - n_event * alpha - beta * _event_x",
    ).select(
        *index.keys,
        event_date,
        "n_before",
        "alpha",
        "beta",
        "n_event",
        "abnormal_return",
    )


def event_windows(
    series: DataFrame,
    index: SeriesIndex,
    value: str,
    events: DataFrame,
    event_index: SeriesIndex,
    rows_before: int,
    rows_after: int,
    max_wait_days: int = 7,
) -> DataFrame:
    """Return the value for each series, event and row ``offset`` from the event.

    Offset 0 is the series' first row on or after the event date. An event is dropped for a series
    that has no row within ``max_wait_days``. Offsets outside the series have a null value.
    """
    window = index.by_row()
    event_date = event_index.time
    shifted = [
        lead(value, offset).over(window)
        for offset in range(-rows_before, rows_after + 1)
    ]
    windowed = series.withColumns(
        {"_around": array(*shifted), "_previous": lag(index.time).over(window)}
    )
    bands = add_columns(
        events.select(*event_index.keys, event_date),
        band_start=col(event_date),
        band_end=date_add(event_date, max_wait_days),
    )
    anchor_rows = band_join(windowed, index.time, bands, event_index.keys).filter(
        isnull("_previous") | (col("_previous") < col(event_date))
    )
    key_cols = dict.fromkeys([*index.keys, *event_index.keys, event_date])
    exploded = anchor_rows.select(
        *key_cols, posexplode("_around").alias("offset", value)
    )
    return exploded.withColumn("offset", col("offset") - rows_before)


def compute_max_drawdowns(
    series: DataFrame,
    index: SeriesIndex,
    value: str,
    events: DataFrame,
    event_index: SeriesIndex,
    months: int = 6,
) -> DataFrame:
    """Compute each series' maximum percent drawdown in the ``months`` months after each event.

    Only positive values are used, and events with none are dropped.
    """
    bands = add_columns(
        events.select(*event_index.keys, *event_index.order),
        band_start=col(event_index.time),
        band_end=add_months(event_index.time, months),
    )
    periods = band_join(
        series.filter(col(value) > 0), index.time, bands, event_index.keys
    )
    period_index = SeriesIndex(
        (*index.keys, *event_index.order), index.time, index.tie_break
    )
    running_extrema = periods.withColumns(
        {
            "_peak": F.max(value).over(period_index.so_far()),
            "_low": F.min(value).over(
                period_index.by_row().rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    is_new_low = isnull("_low") | (col(value) < col("_low"))
    return aggregate_by(
        running_extrema,
        period_index.keys,
        row_count="count(*)",
        max_drawdown=F.min(percent_change(value, "_peak")),
        lowest=F.min(value),
        lowest_date=F.max(when(is_new_low, col(index.time))),
    )


def detect_rallies(monthly: DataFrame, index: SeriesIndex, level: str) -> DataFrame:
    """Annotate each month with the streak of consecutive monthly gains that follows it.

    ``rally_months`` is the streak's length and ``rally_return`` its percent gain. ``still_open`` is
    true if it ends at the series' last non-null level. All three are null where ``level`` is null.
    """
    window = index.by_row()
    month = col(index.time)
    level_col = col(level)
    rises_next_month = (lead(month).over(window) == add_months(month, 1)) & (
        lead(level_col).over(window) - level_col > EPSILON
    )
    with_peaks = monthly.withColumns(
        {
            "_summit": when(rises_next_month, None).otherwise(struct(month, level_col)),
            "_last": F.max(when(level_col.isNotNull(), month)).over(index.whole()),
        }
    )
    reverse_window = (
        index.whole().orderBy(month.desc()).rowsBetween(Window.unboundedPreceding, 0)
    )
    next_peak = when(
        level_col.isNotNull(), last("_summit", ignorenulls=True).over(reverse_window)
    )
    peak = col("_summit")
    return with_peaks.withColumn("_summit", next_peak).select(
        *monthly.columns,
        month_diff(month, peak[index.time]).alias("rally_months"),
        percent_change(peak[level], level_col).alias("rally_return"),
        (peak[index.time] == col("_last")).alias("still_open"),
    )


def detect_cycles(
    df: DataFrame, index: SeriesIndex, direction: str, size: str, level: str
) -> DataFrame:
    """Group consecutive moves in the same ``direction`` into cycles, numbered by ``cycle_no``.

    Returns one row per cycle with its date range, move count, ``total_size`` and the percent
    change in ``level`` from its first move to its last.
    """
    direction_changed = ~col(direction).eqNullSafe(lag(direction).over(index.by_row()))
    numbered = df.withColumn("_turns", direction_changed).withColumn(
        "cycle_no", count_if("_turns").over(index.so_far()).cast("int")
    )
    sort_key = index.position()
    return aggregate_by(
        numbered,
        [*index.keys, "cycle_no", direction],
        start_date=F.min(index.time),
        end_date=F.max(index.time),
        move_count="count(*)",
        total_size=F.sum(size),
        cycle_return=percent_change(max_by(level, sort_key), min_by(level, sort_key)),
    )


def aggregate_monthly_events(
    events: DataFrame, index: SeriesIndex, size: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Aggregate events by ``month``, summing ``size`` and taking ``keep_cols`` from the latest."""
    return (
        aggregate_by(
            events,
            [*index.keys, trunc(index.time, "month").alias("month")],
            event_count="count(*)",
            first_date=F.min(index.time),
            last_date=F.max(index.time),
            total_size=F.sum(size),
            _last=max_by(struct(*keep_cols), index.position()),
        )
        .select("*", "_last.*")
        .drop("_last")
    )


def summarize_outcomes(
    returns: DataFrame, by: Sequence[str], horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute the count, sum, mean and positive share of non-null returns per group and horizon."""
    totals = aggregate_by(
        unpivot_horizons(returns, horizons),
        [*by, "horizon"],
        event_count="count(*)",
        n="count(return_pct)",
        sum_return="sum(return_pct)",
        mean_return="avg(return_pct)",
        positive_count=f"count_if(return_pct > {EPSILON})",
    )
    return add_columns(totals, share_positive="try_divide(positive_count, n)")
