"""Helpers for comparing job output with DuckDB results computed from the same files."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in `data_dir` and return the rows as dicts."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def rows(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with naive UTC timestamps regardless of the local time zone."""
    return [_strip_timezones(row) for row in df.toArrow().to_pylist()]


def column(df: DataFrame, name: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [
        row["value"] for row in rows(df.select(name).toDF("value").orderBy("value"))
    ]


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a mapping from `key_col` to `value_col`, asserting that the keys are unique."""
    pairs = [tuple(row.values()) for row in rows(df.select(key_col, value_col))]
    assert len(dict(pairs)) == len(pairs), f"{key_col} repeats in {pairs}"
    return dict(pairs)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` matches the query result on the query's columns, ignoring row order."""
    assert_same_rows(rows(df), query_duckdb(data_dir, sql))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match on the expected columns within float tolerance, ignoring order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(expected[0]) if expected else []
    actual = [{name: row[name] for name in columns} for row in actual]
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            _values_equal(row[name], expected_row[name]) for name in columns
        ), f"{row} is not {expected_row}"


def _strip_timezones(row: dict) -> dict:
    return {
        name: value.replace(tzinfo=None) if isinstance(value, datetime) else value
        for name, value in row.items()
    }


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected
