"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from ordermill.catalogue import expand_sql_references

# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')")
    return connection


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Return the rows of ``sql``, which may reference the library's SQL files as ``${name}``."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql_references(sql)).fetchall()


def collect_sorted_rows(result: DataFrame | Iterable[Sequence[Any]]) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def assert_same_rows(
    actual: Iterable[Sequence[Any]], expected: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows are equal, ignoring order and small floating-point differences."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``actual_df`` has the same column names, types and rows as the SQL result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(expected.columns, (_SPARK_TYPES.get(dtype, dtype) for dtype in types))
        )
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(actual_df.collect(), expected.fetchall())


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11)
    return got == wanted
