"""Helpers for comparing a DataFrame with expected rows, independent of row order and session time zone."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps normalized to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return the sorted rows."""
    with connect_duckdb(data_dir) as connection:
        return collect_sorted_rows(connection.sql(query).to_arrow_table())


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, query: str) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query against the tables in `data_dir`."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _plain(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error does not change the order."""

    def sort_key(row: tuple) -> tuple:
        floats = [
            (math.isnan(value), 0.0 if math.isnan(value) else value)
            for value in row
            if isinstance(value, float)
        ]
        return [repr(value) for value in row if not isinstance(value, float)], floats

    return sorted(map(_plain, rows), key=sort_key)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right
