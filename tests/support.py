"""Shared test helpers for building input data, running DuckDB queries and comparing tables."""

import os
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratewake.operators.index import SeriesIndex
from ratewake.plans.definitions import get_sql_definition
from ratewake.sources.inputs import SCHEMAS

DAY_INDEX = SeriesIndex(("key",), "day")

day = date.fromisoformat


def make_daily_series(spark: SparkSession, **series: list) -> DataFrame:
    """Build ``key``, ``day`` and ``value`` rows starting on 2021-01-01; ``...`` skips a day."""
    rows = [
        (
            key,
            date(2021, 1, 1) + timedelta(offset),
            None if value is None else float(value),
        )
        for key, values in series.items()
        for offset, value in enumerate(values)
        if value is not ...
    ]
    return spark.createDataFrame(rows[::-1], "key string, day date, value double")


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named data directory under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def write_inputs(data_dir: Path, **tables: list[tuple]) -> str:
    """Write the input tables as Parquet; omitted tables are empty. Requires a Spark session."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_files(lines_df: DataFrame, partition_col: str, output_dir: Path) -> None:
    """Write a DataFrame of lines as text files under ``<output_dir>/<partition_col>=<value>/``."""
    lines_by_file = (
        lines_df.toPandas()
        .sort_values("line_no")
        .groupby([partition_col, "file_name"])
        .line_text
    )
    for (partition_value, file_name), lines in lines_by_file:
        partition_dir = output_dir / f"{partition_col}={partition_value}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / file_name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )


def run_duckdb_query(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def run_sql_definition(name: str, data_dir: str) -> pa.Table:
    """Run the SQL definition ``name`` in DuckDB and return its rows."""
    return run_duckdb_query(get_sql_definition(name), data_dir)


def collect_column(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column's values into a list, sorted by ``order_by`` if given."""
    return [
        row[column] for row in (df.orderBy(*order_by) if order_by else df).collect()
    ]


def collect_single_row(df: DataFrame) -> dict:
    """Return the only row of a DataFrame as a dict."""
    [row] = df.collect()
    return row.asDict()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows in any order; doubles match to about 8 digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    exact_cols = [
        name
        for name, dtype in _get_column_types(actual).items()
        if dtype not in ("double", "list")
    ]
    double_cols = [
        name for name, dtype in _get_column_types(actual).items() if dtype == "double"
    ]
    sort_keys = [(name, "ascending") for name in exact_cols + double_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if name in double_cols:
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-8, atol=1e-9
            )
            matches |= pc.and_(left.is_null(), right.is_null()).to_numpy()
        else:
            matches = np.array(
                [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], bool
            )
        mismatches = np.flatnonzero(~matches)
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, first:\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        f.name: str(f.type).removeprefix("large_").partition("<")[0]
        for f in table.schema
    }
