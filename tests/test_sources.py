"""Tests for file I/O, table storage and scratch space."""

import json
import math
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ratewake.sources.files import (
    MissingColumnsError,
    export_csv,
    export_json,
    import_csv,
    read_csv,
)
from ratewake.sources.folders import ManagedFolder
from ratewake.sources.keyed_table import KeyedTable
from ratewake.sources.scratch import CHECKPOINT_SETTING, materialize, get_shared_root
from ratewake.sources.tables import load_table, save_table
from ratewake.sources.text_files import read_lines
from ratewake.sources.together import run_concurrently
from tests.support import collect_column, make_daily_series, day, get_physical_plan

SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.mark.parametrize("export", [export_csv, export_json])
def test_export_round_trip_is_lossless(spark, tmp_path, export):
    texts = [
        "",
        None,
        " padded ",
        'a "quoted", text\\',
        "two\r\nlines\r",
        "#1",
        "é",
        "null",
    ]
    numbers = [0.1 + 0.2, None, -0.0, math.nan, math.inf, -math.inf, 5e-324, 1e22]
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 123456)
    rows = [
        (text, i, x, timestamp.date(), timestamp)
        for i, (text, x) in enumerate(zip(texts, numbers))
    ]
    df = spark.createDataFrame(
        rows, "`a.b c` string, i int, x double, d date, t timestamp_ntz"
    )
    export(df.union(df), tmp_path, "rows")
    written_df = export(df, tmp_path, "rows")
    assert repr(written_df.orderBy("i").collect()) == repr(df.collect())


def test_json_export_includes_null_fields(spark, tmp_path):
    export_json(make_daily_series(spark, a=[None]).coalesce(1), tmp_path, "feed")
    [file] = (tmp_path / "feed").glob("*.json")
    assert json.loads(file.read_text()) == {
        "key": "a",
        "day": "2021-01-01",
        "value": None,
    }


def test_csv_schema_is_matched_by_name_or_inferred(spark, tmp_path):
    path = tmp_path / "rates.csv"
    path.write_bytes(
        b"\xef\xbb\xbfDate,Rate (%),Note.1\r\n2020-03-01,0.65,cut\r\n2020-04-01,,\r\n"
    )
    selected_df = read_csv(spark, str(path), "`Rate (%)` double, Date date")
    assert list(map(tuple, selected_df.collect())) == [
        (0.65, day("2020-03-01")),
        (None, day("2020-04-01")),
    ]
    import_csv(spark, str(path), tmp_path, "rates")
    stored_df = load_table(spark, tmp_path, "rates")
    assert stored_df.dtypes == [
        ("Date", "date"),
        ("Rate (%)", "double"),
        ("Note.1", "string"),
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_read_csv_discovers_partition_columns(spark, tmp_path, multi_line):
    (tmp_path / "code=007").mkdir()
    (tmp_path / "code=007" / "part.csv").write_text("a,b\n1,x\n")
    df = read_csv(spark, str(tmp_path), "code string, a int", multi_line)
    assert tuple(df.first()) == ("007", 1)


def test_read_csv_raises_on_invalid_input(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,word\n")
    with pytest.raises(MissingColumnsError, match="c, d"):
        read_csv(spark, str(tmp_path), "a int, c int, d int")
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path), "a int, b int").collect()
    (tmp_path / "two.csv").write_text("b,a\n1,2\n")
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path), "a string, b string").collect()


@pytest.mark.parametrize("schema", ["n bigint, `the, text` string", None])
def test_large_csv_file_is_split_across_tasks(spark, tmp_path, schema):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    raw_to_parsed = {
        '""': "",
        "": None,
        '"a,""b"""': 'a,"b"',
        " pad ": " pad ",
        '5" disk': '5" disk',
    }
    lines = [f"{n},{text}" for n, text in enumerate(list(raw_to_parsed) * 400)]
    (tmp_path / "large.csv").write_text("\n".join(['n,"the, text"', *lines]))
    stored_df = import_csv(
        session, str(tmp_path / "large.csv"), tmp_path, "table", schema
    )
    assert len(stored_df.inputFiles()) > 3
    assert (
        collect_column(stored_df, "the, text", "n")
        == list(raw_to_parsed.values()) * 400
    )


@pytest.mark.parametrize("schema", ["a string", None])
def test_quoted_newline_requires_multi_line_option(spark, tmp_path, schema):
    (tmp_path / "broken.csv").write_text('a,b\n1,"first\n2,second"\n')
    with pytest.raises(SPARK_ERRORS, match="multi_line"):
        read_csv(spark, str(tmp_path), schema).select("a").collect()
    assert read_csv(spark, str(tmp_path), schema, multi_line=True).count() == 1


@pytest.mark.parametrize("home", ["007 +%", "symbol=007%20+%25"])
def test_read_lines_preserves_line_numbers_across_splits(spark, tmp_path, home):
    assert read_lines(spark, tmp_path, "symbol").count() == 0
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    lines = [f"line {n}\r" if n % 7 else "" for n in range(1, 1001)]
    (tmp_path / home).mkdir()
    (tmp_path / home / "a+b 5%.csv").write_bytes("\n".join(lines).encode())
    expected = [
        ("007 +%", "a+b 5%.csv", line_number, text)
        for line_number, text in enumerate(lines, 1)
    ]
    assert (
        sorted(map(tuple, read_lines(session, tmp_path, "symbol").collect()))
        == expected
    )


def test_partitioned_table_is_fully_overwritten_and_supports_pruning(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    save_table(make_daily_series(session, old=[1]), tmp_path, "prices", ["key"])
    stored_df = save_table(
        make_daily_series(session, a=[2], b=[3]), tmp_path, "prices", ["key"]
    )
    assert collect_column(stored_df, "key", "key") == ["a", "b"]
    assert "PartitionFilters: [isnotnull(key" in get_physical_plan(
        stored_df.filter("key = 'a'")
    )


@pytest.mark.parametrize("name", ["", ".", "..", "../other", "a/b", "*"])
def test_save_table_rejects_unsafe_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        save_table(spark.range(1), tmp_path, name)


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, tmp_path, "theirs")


def test_materialize_writes_under_shared_root(spark):
    [file] = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert get_shared_root(spark).removeprefix("file:") in file


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
    settings = {CHECKPOINT_SETTING: "hdfs:///shared"}
    assert (
        get_shared_root(SimpleNamespace(conf=settings, sparkContext=context))
        == "hdfs:///shared"
    )


def test_run_concurrently_propagates_errors(spark):
    assert run_concurrently(spark, a=spark.range(2).count, b=spark.range(3).count) == {
        "a": 2,
        "b": 3,
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, a=spark.range(2).count, b=lambda: 1 / 0)


class TestKeyedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def open_table(self, spark, tmp_path):
        return lambda **options: KeyedTable(
            spark, tmp_path, "t", self.SCHEMA, ["key"], **options
        )

    @pytest.fixture
    def rows(self, spark):
        def build_changes(delete=(), **values):
            changes = [(key, value, key in delete) for key, value in values.items()]
            return spark.createDataFrame(
                changes, f"{self.SCHEMA}, is_delete boolean"
            ).coalesce(1)

        return build_changes

    def test_upserts_insert_update_and_delete(self, open_table, rows):
        table = open_table()
        assert not table.exists() and table.read().collect() == []
        table.replace(rows(a=1, b=2, c=3))
        table.upsert(rows(a=None, b=0, d=4, x=0, delete="bx"))
        assert dict(table.read().collect()) == {"a": None, "c": 3, "d": 4}
        table.upsert(rows(b=5, d=0, delete="d"))
        assert dict(open_table().read().collect()) == {"a": None, "b": 5, "c": 3}
        table.replace(rows(z=9))
        assert dict(table.read().collect()) == {"z": 9}

    def test_small_upserts_do_not_shuffle_large_base(self, spark, open_table, rows):
        table = open_table()
        table.replace(
            spark.range(20_000).selectExpr("'k' || id AS key", "int(id) AS value")
        )
        table.upsert(rows(k1=-1, k2=0, k3=-3, delete=["k2"]))
        table.upsert(rows(k3=-4, new=-5))
        assert dict(table.read().filter("value < 5").collect()) == {
            "k0": 0,
            "k1": -1,
            "k3": -4,
            "k4": 4,
            "new": -5,
        }
        assert "LeftAnti, BuildRight" in get_physical_plan(table.read())

    def test_failed_write_preserves_last_committed_state(
        self, spark, open_table, rows, tmp_path
    ):
        table = open_table()
        table.replace(rows(a=1))
        with pytest.raises(SPARK_ERRORS):
            table.replace(
                spark.range(9).selectExpr("'a' AS key", "int(1 / (id - 8)) AS value")
            )
        table.upsert(rows(a=2))
        max(tmp_path.glob("t/*/_COMMITTED")).unlink()
        assert dict(open_table().read().collect()) == {"a": 1}
        open_table().upsert(rows(b=3))
        assert dict(open_table().read().collect()) == {"a": 1, "b": 3}

    def test_out_of_order_upserts_keep_latest_version(self, open_table, rows):
        table = open_table(newest=["value"])
        table.upsert(rows(a=5, b=5, delete="b"))
        table.upsert(rows(a=3, c=1))
        table.compact()
        table.upsert(rows(b=4, c=2))
        assert dict(table.read().collect()) == {"a": 5, "c": 2}

    def test_sync_writes_only_changed_rows(self, open_table, rows):
        table = open_table()
        table.replace(rows(same=None, changed=1, gone=2, outside=3))
        stale_df = table.read().filter("key != 'outside'")
        written_df = table.sync(rows(same=None, changed=None, new=4), stale_df)
        assert collect_column(written_df, "key", "key") == ["changed", "gone", "new"]
        assert dict(table.read().collect()) == {
            "same": None,
            "changed": None,
            "new": 4,
            "outside": 3,
        }

    def test_compaction_preserves_rows_and_keeps_files_from_other_runs(
        self, open_table, rows
    ):
        [previous_run_file] = open_table().replace(rows(first=0, second=0)).inputFiles()
        table = open_table(max_segments=3)
        expected = {"first": 0}
        for step in range(7):
            table.upsert(rows(**{f"k{step % 3}": step}, second=0, delete=["second"]))
            expected[f"k{step % 3}"] = step
        assert dict(table.read().collect()) == expected
        assert len(table.read().inputFiles()) <= 3
        assert 1 <= len(table.unused_paths()) <= 4
        assert Path(previous_run_file.removeprefix("file://")).exists()
