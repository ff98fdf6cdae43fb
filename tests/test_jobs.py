"""Tests for the outputs and rerun behavior of jobs that write tables and export files."""

import csv
import os
import shutil
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ratewake.cli import main
from ratewake.operators.csv_lines import infer_schemas
from ratewake.plans.cuts.report import cut_impact_report
from ratewake.plans.dashboard.charts import scatter_sample
from ratewake.plans.imports.files import (
    import_folders,
    import_price_files,
    store_rate_files,
)
from ratewake.plans.prices import corrections
from ratewake.plans.prices.bars import (
    deduplicate_feed,
    daily_bars,
    load_bars,
    ordered_history_export,
)
from ratewake.plans.rates import revisions
from ratewake.plans.rates.merged import load_listings
from ratewake.plans.study.chart_tables import chart_points
from ratewake.plans.study.runs import (
    SingleIndexInputs,
    StudyInputs,
    run_day_band_study,
    run_full_study,
)
from ratewake.plans.study.stages import run_stages
from ratewake.sources.files import MissingColumnsError, export_csv
from ratewake.sources.inputs import read_input
from ratewake.sources.tables import load_table, save_table
from tests.awkward_market import BAD_DATES
from tests.support import (
    assert_same_rows,
    collect_column,
    run_sql_definition,
    write_files,
)


def list_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*") if path.is_file()}


def test_daily_bars_quarantines_invalid_dates_and_overwrites_on_rerun(
    spark, awkward_data, tmp_path
):
    daily_bars(spark, awkward_data, tmp_path)
    daily_bars(spark, awkward_data, tmp_path)
    assert_same_rows(
        load_table(spark, tmp_path, "daily_bars"),
        run_sql_definition("daily_bars", awkward_data),
    )
    invalid_dates_df = load_table(spark, tmp_path, "undated_prices")
    assert {row.trade_date for row in invalid_dates_df.collect()} == set(BAD_DATES)


def test_price_import_keeps_latest_rows_and_records_rejection_reasons(
    spark, awkward_data, tmp_path
):
    imported_df = import_price_files(spark, awkward_data, tmp_path).where(
        "symbol = 'IDX001'"
    )
    rows = imported_df.orderBy("trade_date").collect()
    assert [(row.trade_date.day, row.close_price, row.file_name) for row in rows] == [
        (2, 4.26, "b.csv"),
        (3, 4.0, "b.csv"),
        (6, None, "b.csv"),
        (9, 8.0, "é.csv"),
        (11, 0.0, "b.csv"),
    ]
    reason_counts_df = (
        load_table(spark, tmp_path, "imported_prices_rejected")
        .groupBy("reason")
        .count()
    )
    assert dict(reason_counts_df.collect()) == {
        "bad_header": 10,
        "bad_field_count": 4,
        "bad_date": 2,
        "bad_number": 10,
    }


def test_chunked_schema_inference_preserves_header(spark, awkward_data):
    lines_df = read_input(spark, awkward_data, "price_file_lines")
    schemas_df = infer_schemas(lines_df, "symbol", piece_lines=2)
    assert_same_rows(schemas_df, run_sql_definition("infer_file_schemas", awkward_data))


def test_exported_files_sorted_by_name_preserve_row_order(
    spark, awkward_data, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    bar_count = ordered_history_export(session, awkward_data, tmp_path).count()
    files = sorted(tmp_path.glob("price_history/*.csv"))
    assert len(files) > 1
    assert list(pd.concat(map(pd.read_csv, files)).row_no) == list(
        range(1, bar_count + 1)
    )


def test_report_header_uses_display_labels(spark, awkward_data, tmp_path):
    cut_impact_report(spark, awkward_data, tmp_path)
    with next(tmp_path.glob("cut_impact_report/*.csv")).open() as report_file:
        assert {"Date of Cut", "1-Month Return (%)"} <= set(
            next(csv.reader(report_file))
        )


def test_corrections_are_incremental_and_idempotent(spark, awkward_data, tmp_path):
    corrections.refresh_monthly_stats(spark, awkward_data, tmp_path)
    refreshed_df = spark.read.parquet(
        str(max(tmp_path.glob("corrected_monthly_stats/*")))
    )
    assert {row.symbol for row in refreshed_df.collect()} == {
        "IDX001",
        "ONE",
        "TWO",
        "LONG2",
        "NEW",
    }
    assert refreshed_df.count() <= 12

    bars_table = corrections.corrected_bars_table(spark, tmp_path)
    months_table = corrections.corrected_months_table(spark, tmp_path)
    changes = corrections.merge_corrections(
        bars_table, read_input(spark, awkward_data, "price_corrections")
    )
    assert (
        corrections.refresh_months(months_table, bars_table.read(), changes).count()
        == 0
    )
    assert_same_rows(
        months_table.read(), run_sql_definition("refresh_monthly_stats", awkward_data)
    )


@pytest.mark.parametrize("lots", [((1, 3), (2, 4)), ((2, 4), (1, 3))])
def test_merge_handles_out_of_order_corrections(spark, awkward_data, tmp_path, lots):
    bars_table = corrections.corrected_bars_table(spark, tmp_path)
    corrections.store_feed_bars(bars_table, load_bars(spark, awkward_data))
    corrections_df = read_input(spark, awkward_data, "price_corrections")
    for excluded_ids in lots:
        corrections.merge_corrections(
            bars_table,
            corrections_df.where(~corrections_df.correction_id.isin(*excluded_ids)),
        )
    expected = run_sql_definition("apply_price_corrections", awkward_data)
    assert_same_rows(bars_table.read().drop("correction_id"), expected)


def test_reloading_rate_files_is_idempotent(spark, awkward_data, tmp_path):
    revisions.revise_rates_and_remerge(spark, awkward_data, tmp_path)
    rates_table = revisions.revised_rates_table(spark, tmp_path)
    merged_table = revisions.revised_merged_table(spark, tmp_path)
    published_rates_df = store_rate_files(
        read_input(spark, awkward_data, "rate_file_lines"), tmp_path
    )
    changes = revisions.upsert_rates(rates_table, published_rates_df)
    levels_df = load_table(spark, tmp_path, "monthly_levels")
    listings_df = load_listings(spark, awkward_data)
    assert (
        revisions.refresh_merged_markets(
            merged_table, levels_df, listings_df, rates_table.read(), changes
        ).count()
        == 0
    )
    expected = run_sql_definition("revise_rates_and_remerge", awkward_data)
    assert_same_rows(merged_table.read().drop("rate_id"), expected)


@pytest.fixture(scope="module")
def csv_inputs(spark, awkward_data, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("csv")
    tables = ("daily_prices", "instruments", "policy_rates")
    for table in tables:
        export_csv(read_input(spark, awkward_data, table), csv_dir, table)
    return StudyInputs(
        *[str(csv_dir / table) for table in tables], multi_line_prices=True
    )


def test_full_study_writes_all_outputs(spark, awkward_data, csv_inputs, tmp_path):
    export_csv(spark.range(5), tmp_path, "merged_analysis")
    study = run_full_study(spark, csv_inputs, str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} >= set(study.tables)
    for name in set(study.tables) - {*study.input_rows, "tukey_pairs"}:
        assert_same_rows(study.tables[name], run_sql_definition(name, awkward_data))
    assert len(study.tables) == 16 and study.tables["tukey_pairs"].count() > 0

    def group_by_symbol(name: str, predicate: str = "symbol == symbol"):
        return (
            run_sql_definition(name, awkward_data)
            .to_pandas()
            .query(predicate)
            .groupby("symbol")
        )

    rate_effect_filter = "feature == 'rate_change' and target == 'monthly_change'"
    cuts_by_symbol = group_by_symbol("cut_forward_returns")
    expected_metrics = {
        "merged_rows": group_by_symbol("merged_analysis").size(),
        "cut_count": cuts_by_symbol.size(),
        **{
            f"mean_return_{h}m": cuts_by_symbol[f"return_{h}m"].mean()
            for h in (1, 3, 6)
        },
        "pearson_r": group_by_symbol("pearson_pairwise", rate_effect_filter).r.max(),
        "spearman_r": group_by_symbol("spearman_pairwise", rate_effect_filter).r.max(),
        "rate_change_estimate": group_by_symbol(
            "regression_parameters", "term == 'rate_change'"
        ).estimate.max(),
        "r_squared": group_by_symbol("regression_fit").r_squared.max(),
        "anova_f": group_by_symbol("anova_by_change_type").f_value.max(),
    }
    summary = study.summary.toPandas().set_index("symbol").sort_index()
    expected = pd.DataFrame(expected_metrics).fillna({"cut_count": 0})
    pd.testing.assert_frame_equal(summary, expected, check_dtype=False)
    for table, row_count in study.input_rows.items():
        assert row_count == read_input(spark, awkward_data, table).count()


def test_writes_chart_tables_from_csv_inputs(spark, awkward_data, csv_inputs, tmp_path):
    export_csv(read_input(spark, awkward_data, "chart_markers"), tmp_path, "markers")
    input_args = [
        f"--{name}={getattr(csv_inputs, name)}"
        for name in ("prices", "instruments", "rates")
    ]
    output_dir = tmp_path / "out"
    save_table(spark.range(3), output_dir, "rate_history")
    input_args += [f"--markers={tmp_path}/markers", "--multi-line-prices"]
    main(["charts", f"--out={output_dir}", *input_args])
    tables = {
        path.name: load_table(spark, output_dir, path.name)
        for path in output_dir.iterdir()
    }
    assert_same_rows(
        chart_points(tables), run_sql_definition("chart_points", awkward_data)
    )
    assert_same_rows(
        tables["trend_lines"], run_sql_definition("trend_lines", awkward_data)
    )
    assert tables["chart_markers"].columns == ["market", "marker_date", "marker_name"]

    sample_df = scatter_sample(
        spark, awkward_data, 5, ("policy_rate", "volatility")
    ).drop("market")
    points_df = (
        tables["scatter_points"]
        .where("chart = 'volatility_scatter'")
        .drop("chart", "fitted")
    )
    assert (
        set()
        < {row[:4] for row in sample_df.collect()}
        < set(map(tuple, points_df.collect()))
    )


def test_imports_and_audits_files_from_directories(spark, awkward_data, tmp_path):
    for table, partition_col in (
        ("price_file_lines", "symbol"),
        ("rate_file_lines", "market"),
    ):
        write_files(
            read_input(spark, awkward_data, table),
            partition_col,
            tmp_path / partition_col,
        )
    output_dir = tmp_path / "out"
    rates_audit_df = import_folders(
        spark, str(output_dir), rates=str(tmp_path / "market")
    )
    assert set(collect_column(rates_audit_df, "kind")) == {"rate"}
    main(
        [
            "import",
            f"--prices={tmp_path}/symbol",
            f"--rates={tmp_path}/market",
            f"--out={output_dir}",
        ]
    )
    definitions_by_table = {
        "import_audit": "import_audit",
        "imported_prices": "import_price_files",
        "imported_rates": "import_rate_files",
    }
    for table, definition in definitions_by_table.items():
        assert_same_rows(
            load_table(spark, output_dir, table),
            run_sql_definition(definition, awkward_data),
        )


def test_price_files_are_split_and_deduplicated_by_file_name_order(
    spark, csv_inputs, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    input_tables = StudyInputs(
        csv_inputs.prices, csv_inputs.instruments, csv_inputs.rates
    ).read(session)
    assert input_tables["daily_prices"].rdd.getNumPartitions() > len(
        input_tables["daily_prices"].inputFiles()
    )

    (tmp_path / "rates.csv").write_text(
        "Date,Policy_Rate,Rate_Change,Change_Type,Basis_Points\n"
    )
    (tmp_path / "prices").mkdir()
    for file_name, close_prices in {
        "p.csv": [1],
        "p[2].csv": range(9_000),
        "p (1).csv": [2] * 20_000,
    }.items():
        lines = [
            "Date,High,Close,Volume",
            *(f"2020-01-02,7,{close},5" for close in close_prices),
        ]
        (tmp_path / "prices" / file_name).write_text("\n".join(lines))
    input_tables = SingleIndexInputs(
        f"{tmp_path}/prices", f"{tmp_path}/rates.csv"
    ).read(session)
    [bar] = deduplicate_feed(input_tables["daily_prices"]).collect()
    assert (bar.open_price, bar.high_price, bar.close_price) == (None, 7, 8_999)


def test_day_band_study_is_idempotent(spark, awkward_data, csv_inputs, tmp_path):
    input_args = [
        f"--{name}={getattr(csv_inputs, name)}"
        for name in ("prices", "instruments", "rates")
    ]
    main(
        [
            "study",
            "--variant=day-band",
            "--multi-line-prices",
            f"--out={tmp_path}",
            *input_args,
        ]
    )
    study = run_day_band_study(spark, csv_inputs, str(tmp_path))
    assert_same_rows(study.summary, run_sql_definition("study_headline", awkward_data))
    for name in (
        "merged_analysis_zero_start",
        "cut_forward_returns_day_band",
        "cut_summary",
    ):
        assert_same_rows(study.tables[name], run_sql_definition(name, awkward_data))
    assert len({path.parent for path in tmp_path.glob("*/*.csv")}) == 6
    for table, row_count in study.input_rows.items():
        assert row_count == read_input(spark, awkward_data, table).count()


def test_single_index_study_runs_from_price_and_rate_csv_files(spark, tmp_path):
    close_prices = {"02-03": 1, "03-02": 90, "03-31": 110, "04-01": 120, "06-01": 75}
    lines = [
        f"2020-{date},0,{close},5"
        for date, close in [*close_prices.items(), ("02-03", 125)]
    ]
    (tmp_path / "index.csv").write_text("\n".join(["Date,Open,Close,Volume", *lines]))
    (tmp_path / "rates.csv").write_text(
        "Date,Bank Rate,Rate_Change,Change_Type,Basis_Points\n"
        "2020-02-01,2.0,0,Hold,0\n"
        "2020-03-01,1.5,-0.5,Cut,-50\n"
        "2020-03-20,1.0,-0.5,Emergency Cut,-50\n"
        "2020-04-01,1.0,0,Hold,0\n"
        "2020-06-01,1.0,0,Hold,0\n"
    )
    inputs = SingleIndexInputs(
        f"{tmp_path}/index.csv", f"{tmp_path}/rates.csv", "Bank Rate"
    )
    tables = run_full_study(spark, inputs, f"{tmp_path}/out").tables
    changes = collect_column(tables["merged_analysis"], "monthly_change", "rate_date")
    assert changes == [None, -20, 0, 20, -37.5]
    report_df = tables["cut_impact_report"].select(
        "date_text", "text_1m", "text_3m", "text_6m"
    )
    assert sorted(map(tuple, report_df.collect())) == [
        ("01MAR2020", "+20.0%", "-25.0%", "N/A"),
        ("20MAR2020", "+20.0%", "-25.0%", "N/A"),
    ]


@pytest.mark.parametrize("run", [run_full_study, run_day_band_study])
def test_study_fails_on_missing_column_before_writing(spark, csv_inputs, tmp_path, run):
    invalid_inputs = StudyInputs(
        csv_inputs.prices, csv_inputs.instruments, rates=csv_inputs.instruments
    )
    with pytest.raises(MissingColumnsError, match="policy_rate"):
        run(spark, invalid_inputs, str(tmp_path))
    assert not list_files(tmp_path)


def test_restart_reuses_completed_stages_and_recomputes_partial_stage(
    spark, awkward_data, tmp_path
):
    expected = run_sql_definition("cut_forward_returns", awkward_data)
    merged_df = run_stages(
        spark, awkward_data, str(tmp_path), stop_after="merged_analysis"
    )
    partial_df = spark.createDataFrame(merged_df.limit(50).toArrow())
    save_table(partial_df, tmp_path, "merged_analysis")
    completed_stage_files = list_files(tmp_path / "daily_bars") | list_files(
        tmp_path / "monthly_price_stats"
    )

    assert_same_rows(run_stages(spark, awkward_data, str(tmp_path)), expected)
    files_after_restart = list_files(tmp_path)
    assert completed_stage_files <= files_after_restart
    assert_same_rows(run_stages(spark, awkward_data, str(tmp_path)), expected)
    assert list_files(tmp_path) == files_after_restart


def test_stages_built_from_different_inputs_are_invalidated(
    spark, awkward_data, empty_data, tmp_path
):
    main(["stages", f"--data={empty_data}", f"--out={tmp_path}"])
    run_stages(spark, awkward_data, str(tmp_path), stop_after="daily_bars")
    resumed_df = run_stages(spark, awkward_data, str(tmp_path))
    assert_same_rows(
        resumed_df, run_sql_definition("cut_forward_returns", awkward_data)
    )


def test_new_rates_recompute_only_rate_stages(
    spark, awkward_data, empty_data, tmp_path
):
    data_dir = shutil.copytree(awkward_data, tmp_path / "data")
    output_dir = tmp_path / "out"
    assert run_stages(spark, str(data_dir), str(output_dir)).count() > 0
    price_stage_files = list_files(output_dir / "monthly_price_stats")
    shutil.copy(f"{empty_data}/policy_rates.parquet", data_dir)
    assert run_stages(spark, str(data_dir), str(output_dir)).count() == 0
    assert list_files(output_dir / "monthly_price_stats") == price_stage_files


def test_changed_rates_with_same_file_size_recompute_only_rate_stages(
    spark, awkward_data, tmp_path
):
    data_dir = shutil.copytree(awkward_data, tmp_path / "data")
    output_dir = tmp_path / "out"
    path = data_dir / "policy_rates.parquet"
    file_sizes = []
    rates_by_run = []
    price_stage_files = []
    rates = pq.read_table(path)
    for increment in (0, 1):
        updated_rates = rates.set_column(
            3, "policy_rate", pc.add(rates["policy_rate"], increment)
        )
        pq.write_table(updated_rates, path, compression="none", use_dictionary=False)
        os.utime(path, (increment, increment))
        file_sizes.append(path.stat().st_size)
        rates_by_run.append(
            collect_column(
                run_stages(spark, str(data_dir), str(output_dir)).dropna(),
                "policy_rate",
            )
        )
        price_stage_files.append(
            list_files(output_dir / "daily_bars")
            | list_files(output_dir / "monthly_price_stats")
        )
    assert (
        file_sizes[0] == file_sizes[1] and price_stage_files[0] == price_stage_files[1]
    )
    assert (
        sum(rates_by_run[1]) - sum(rates_by_run[0])
        == pytest.approx(len(rates_by_run[0]))
        and rates_by_run[0]
    )


def test_cli_lists_and_runs_results(spark, awkward_data, tmp_path, capsys):
    main(["list"])
    assert "cut_forward_returns " in capsys.readouterr().out
    for name in ("event_outcomes", "dashboard_feed_export"):
        main(["run", name, f"--data={awkward_data}", f"--out={tmp_path}"])
    outcomes_df = load_table(spark, tmp_path, "event_outcomes")
    assert_same_rows(outcomes_df, run_sql_definition("event_outcomes", awkward_data))
    assert list(tmp_path.glob("dashboard_feed/*.json"))
