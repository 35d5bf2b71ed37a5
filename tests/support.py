"""Helpers for building test inputs and comparing results."""

import io
import math
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from aisleseat.sources.tables import SCHEMAS


def write_rows(path, table_name, rows):
    """Write dicts to a Parquet file using the named table's schema. Missing values are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])), path
    )


def write_tables(data_dir, tables):
    for table_name, rows in tables.items():
        write_rows(f"{data_dir}/{table_name}.parquet", table_name, rows)
    return str(data_dir)


def table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert row == tuple(
                map(_with_float_tolerance, expected_row)
            ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_scalable(plans):
    """Assert that no plan has a Cartesian product, nested loop join or row-at-a-time Python UDF."""
    for plan in plans:
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
        ), plan


def read_report_lines(report_dir):
    (part_file,) = Path(report_dir).glob("part-*")
    return part_file.read_text(encoding="utf-8").split("\n")[:-1]


def _with_float_tolerance(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
    return value


def _sort_key(row):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [round(v, 7) for v in row if isinstance(v, float) and not math.isnan(v)]
    return exact, rounded
