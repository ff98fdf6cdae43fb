"""Tests that streaming jobs match the batch results regardless of arrival order."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, expr

from ratewake.cli import main
from ratewake.functions.rates import is_cut
from ratewake.plans.cuts.forward import compute_cut_impact, format_impact_for_export
from ratewake.plans.imports.files import store_price_files
from ratewake.plans.prices.bars import deduplicate_feed
from ratewake.plans.prices.monthly import (
    compute_monthly_stats,
    format_months_for_export,
)
from ratewake.plans.rates.merged import clean_rates, load_listings, merge_rates
from ratewake.sources.inputs import SCHEMAS, read_input
from ratewake.sources.keyed_table import KeyedTable
from ratewake.sources.tables import load_table
from ratewake.streaming.bars import (
    DailyBarsJob,
    LatestSnapshotJob,
    get_bars_in_affected_months,
)
from ratewake.streaming.cuts import CutReturnsJob, union_prices_and_rates
from ratewake.streaming.job import build_date_range_filter, stream_input
from ratewake.streaming.lateness import FeedLatenessJob
from ratewake.streaming.monthly import MonthlyStatsJob
from ratewake.streaming.price_files import PriceFileJob
from tests.awkward_market import PRICE_HEADER
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    get_physical_plan,
    write_files,
)


def copy_slice_to_inbox(data_dir, table, inbox, slice_index, num_slices):
    """Copy one of ``num_slices`` slices of a randomly ordered table to an inbox directory."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    slice_size = -(-rows.num_rows // num_slices)
    inbox.mkdir(exist_ok=True)
    # Spark ignores underscore-prefixed files, so writing then renaming prevents partial reads.
    pq.write_table(
        rows.slice(slice_index * slice_size, slice_size), inbox / "_incoming"
    )
    (inbox / "_incoming").rename(inbox / f"{slice_index}.parquet")


@pytest.mark.parametrize(
    ("job_type", "definition"),
    [
        (DailyBarsJob, "bars_in_force"),
        (LatestSnapshotJob, "latest_price_snapshot"),
        (MonthlyStatsJob, "monthly_price_stats"),
        (FeedLatenessJob, "feed_lateness"),
    ],
)
def test_job_recovers_from_crash_between_write_and_checkpoint_commit(
    spark, awkward_data, tmp_path, job_type, definition
):
    class CrashingJob(job_type):
        batches = 0

        def absorb(self, batch):
            super().absorb(batch)
            self.batches += 1
            if self.batches == 2:
                raise RuntimeError("lost before the batch was recorded")

    for slice_index in range(3):
        copy_slice_to_inbox(
            awkward_data, "daily_prices", tmp_path / "inbox", slice_index, 3
        )
    feed = stream_input(
        spark, str(tmp_path / "inbox"), "daily_prices", files_per_batch=1
    )
    with pytest.raises(StreamingQueryException, match="lost before"):
        CrashingJob(spark, tmp_path).catch_up(feed)
    assert_same_rows(
        job_type(spark, tmp_path).catch_up(feed),
        run_sql_definition(definition, awkward_data),
    )


def test_cuts_may_arrive_before_or_after_their_prices(spark, awkward_data, tmp_path):
    inboxes = {table: tmp_path / table for table in ("daily_prices", "policy_rates")}
    for inbox in inboxes.values():
        inbox.mkdir()
    stream = union_prices_and_rates(
        *[stream_input(spark, str(path), t) for t, path in inboxes.items()]
    )
    for table, slice_index in (
        ("policy_rates", 0),
        ("daily_prices", 0),
        ("daily_prices", 1),
        ("policy_rates", 1),
    ):
        copy_slice_to_inbox(awkward_data, table, inboxes[table], slice_index, 2)
        cuts = CutReturnsJob(
            spark, tmp_path, load_listings(spark, awkward_data)
        ).catch_up(stream)
    assert_same_rows(cuts, run_sql_definition("cut_forward_returns", awkward_data))


def test_late_bar_rewrites_only_its_month_and_the_next(spark, awkward_data, tmp_path):
    feed = read_input(spark, awkward_data, "daily_prices")
    job = MonthlyStatsJob(spark, tmp_path)
    is_late = expr("symbol = 'IDX001' AND trade_date <=> '2020-06-30'")
    job.absorb(feed.filter(~is_late))
    job.absorb(feed.filter(is_late))
    latest_segment = spark.read.parquet(str(max(tmp_path.glob(f"{job.name}/months/*"))))
    assert sorted(row.month.month for row in latest_segment.collect()) == [6, 7]
    assert_same_rows(
        job.result(), run_sql_definition("monthly_price_stats", awkward_data)
    )

    affected_bars = get_bars_in_affected_months(
        job.bars.read(), deduplicate_feed(feed.filter(is_late))
    )
    assert "GreaterThanOrEqual(trade_date,2020-06-01)" in get_physical_plan(
        affected_bars
    )


def create_bar_revision(spark, symbol: str, trade_date: str):
    """Create a bar revision that takes precedence over any row in the synthetic feed."""
    row = (10**12, symbol, trade_date, None, None, None, 77.0, 1, None)
    return spark.createDataFrame([row], SCHEMAS["daily_prices"])


def capture_sync_scans(monkeypatch, table: KeyedTable) -> list[str]:
    """Patch ``table.sync`` to append the file scans of its inputs to the returned list."""
    scans, original_sync = [], table.sync

    def sync_spy(fresh, stale):
        plans = get_physical_plan(fresh) + get_physical_plan(stale)
        scans.extend(line for line in plans.splitlines() if "FileScan" in line)
        return original_sync(fresh, stale)

    monkeypatch.setattr(table, "sync", sync_spy)
    return scans


@pytest.fixture
def verbose(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "5000")
    return session


def test_late_bar_updates_month_after_trading_gap_and_prunes_unrelated_months(
    verbose, tmp_path, monkeypatch
):
    days = ["2019-01-10", "2020-01-10", "2020-02-10", "2021-05-10", "2021-06-10"]
    rows = [
        (n, "A", day, None, None, None, 100.0 + n, 1, None)
        for n, day in enumerate(days)
    ]
    feed = verbose.createDataFrame(rows, SCHEMAS["daily_prices"])
    job = MonthlyStatsJob(verbose, tmp_path)
    late_bar = create_bar_revision(verbose, "A", "2020-02-20")
    job.absorb(feed)
    scans = capture_sync_scans(monkeypatch, job.months)
    job.absorb(late_bar)
    expected = format_months_for_export(
        compute_monthly_stats(deduplicate_feed(feed.union(late_bar)))
    )
    assert_same_rows(job.result(), expected)
    month_scans = [scan for scan in scans if "/months/" in scan]
    assert month_scans
    for scan in month_scans:
        bounds = re.findall(r"OrEqual\(month,(.{7})", scan)
        assert bounds == ["2020-01", "2020-02", "2021-05", "2021-05"]


def test_single_day_batch_pushes_date_filters_down_to_cuts_and_levels(
    verbose, awkward_data, tmp_path, monkeypatch
):
    feed, rates = (
        read_input(verbose, awkward_data, t) for t in ("daily_prices", "policy_rates")
    )
    listings = load_listings(verbose, awkward_data)
    late_bar = create_bar_revision(verbose, "LONG1", "2020-04-15")
    job = CutReturnsJob(verbose, tmp_path, listings)
    job.absorb(union_prices_and_rates(feed, rates))
    scans = capture_sync_scans(monkeypatch, job.cuts)
    job.absorb(union_prices_and_rates(late_bar, rates.limit(0)))
    for table, date_col in (("cuts", "cut_date"), ("levels", "month")):
        table_scans = [scan for scan in scans if f"/{table}/" in scan]
        assert table_scans and all(
            f"LessThanOrEqual({date_col},2020-" in scan for scan in table_scans
        )

    shifted_cuts = rates.filter(is_cut()).withColumn(
        "rate_date", add_months("rate_date", 2)
    )
    job.absorb(union_prices_and_rates(feed.limit(0), shifted_cuts))
    rates = rates.join(shifted_cuts, "rate_id", "left_anti").union(shifted_cuts)
    merged = merge_rates(
        compute_monthly_stats(deduplicate_feed(feed.union(late_bar))), listings, rates
    )
    assert_same_rows(
        job.result(), format_impact_for_export(compute_cut_impact(clean_rates(merged)))
    )


def test_compaction_preserves_rows_and_lists_unused_segments(spark, tmp_path, capsys):
    for day in ("2020-01-02", "2020-01-03"):
        DailyBarsJob(spark, tmp_path).absorb(create_bar_revision(spark, "A", day))
    segments = sorted(map(str, tmp_path.glob("*/bars/*")))
    main(["compact", "daily-bars", f"--out={tmp_path}"])
    assert capsys.readouterr().out.split() == segments
    result = DailyBarsJob(spark, tmp_path).result()
    assert result.count() == 2 and not any(
        s in f for s in segments for f in result.inputFiles()
    )


def test_late_arriving_older_file_does_not_overwrite_newer_rows(
    spark, awkward_data, tmp_path
):
    file_names = ["p (1).csv", "p%20.csv", "p+1.csv", "p.csv", "p[2].csv"]
    extra_lines = [
        (
            0,
            name,
            "NAMES",
            line_index + 1,
            f"2020-01-0{line_index},1,1,1,1,1" if line_index else PRICE_HEADER,
        )
        for file_index, name in enumerate(file_names)
        for line_index in range(len(file_names) + 1 - file_index)
    ]
    lines = read_input(spark, awkward_data, "price_file_lines")
    lines = lines.union(spark.createDataFrame(extra_lines, lines.schema))
    for batch_filter in ("file_name != 'a.csv'", "file_name = 'a.csv'"):
        write_files(lines.filter(batch_filter), "symbol", tmp_path / "inbox")
        main(
            [
                "follow",
                "price-files",
                f"--inbox={tmp_path / 'inbox'}",
                f"--out={tmp_path}",
            ]
        )
    job = PriceFileJob(spark, tmp_path)
    assert_same_rows(job.result(), store_price_files(lines, tmp_path))
    assert_same_rows(
        job.rejected.read(), load_table(spark, tmp_path, "imported_prices_rejected")
    )


def test_cli_follow_streams_prices_and_rates(spark, awkward_data, tmp_path):
    for table in ("daily_prices", "policy_rates"):
        copy_slice_to_inbox(awkward_data, table, tmp_path / table, 0, 1)
    command = [
        "follow",
        "cut-returns",
        f"--inbox={tmp_path}/daily_prices",
        f"--out={tmp_path}",
    ]
    with pytest.raises(SystemExit, match="--rates-inbox"):
        main(command)
    main([*command, f"--rates-inbox={tmp_path}/policy_rates", f"--data={awkward_data}"])
    job = CutReturnsJob(spark, tmp_path, load_listings(spark, awkward_data))
    assert_same_rows(
        job.result(), run_sql_definition("cut_forward_returns", awkward_data)
    )


def test_running_job_publishes_after_each_micro_batch(spark, awkward_data, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = FeedLatenessJob(spark, tmp_path)
    query = job.start(
        stream_input(spark, str(tmp_path / "inbox"), "daily_prices"), "1 second"
    )
    totals = []
    try:
        for slice_index in range(2):
            copy_slice_to_inbox(
                awkward_data, "daily_prices", tmp_path / "inbox", slice_index, 2
            )
            # The first call may return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            totals.append(job.result().agg(F.sum("row_count")).first()[0])
    finally:
        query.stop()
    assert 0 < totals[0] < totals[1]
    assert_same_rows(job.result(), run_sql_definition("feed_lateness", awkward_data))


def test_date_range_filter_covers_all_changes_and_skips_largest_gaps(spark):
    days = [
        (date.min,),
        *[(date(2020, 1, 1) + timedelta(offset),) for offset in range(3000)],
    ]
    calendar = spark.createDataFrame(days, "day date")
    changes = spark.createDataFrame(days[:200:2] + days[-1:], "day date")
    covered = calendar.filter(build_date_range_filter(changes, "day"))
    assert changes.subtract(covered).isEmpty() and covered.count() < 200
    assert calendar.filter(build_date_range_filter(changes.limit(0), "day")).isEmpty()
