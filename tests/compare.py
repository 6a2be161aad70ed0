"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from pathlib import Path

import duckdb

from tillhouse.sql import complete

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_query(data_dir, query):
    """Run a query in DuckDB and return its rows. The query may reference the shared views."""
    return connect(data_dir).sql(complete(query)).fetchall()


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_sorted_rows(df):
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows):
    def sort_key(row):
        non_float_key = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"


def assert_matches_sql(df, data_dir, statement, ordered=False):
    """Assert that the DataFrame has the same column names, types and rows as the statement's result in DuckDB."""
    expected = connect(data_dir).sql(statement)
    types = [str(dtype).lower() for dtype in expected.types]
    assert df.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    if ordered:
        assert_same_rows(df.collect(), expected.fetchall())
    else:
        assert_same_rows(collect_sorted_rows(df), sort_rows(expected.fetchall()))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
