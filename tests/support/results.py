"""Collect and compare Spark and DuckDB results as sorted lists of tuples."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.support.landing import ALL_TABLES


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, optionally selecting only the given columns, sorted with nulls first."""
    return sort_nulls_first(
        map(tuple, (df.select(*columns) if columns else df).collect())
    )


def collect_values(df: DataFrame, column: str) -> list:
    """Collect the values of one column, sorted with nulls first."""
    return [value for (value,) in collect_rows(df, column)]


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the input tables in a folder and return the rows as dicts."""
    with _connect_duckdb(folder).cursor() as cursor:
        result = cursor.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame and query have the same columns and rows, including duplicates. Floats are compared to 9 digits."""
    expected = run_duckdb_query(folder, sql)
    assert all(sorted(row) == sorted(df.columns) for row in expected[:1])
    expected_rows = [[row[name] for name in df.columns] for row in expected]
    assert _normalize_rows(df.collect()) == _normalize_rows(
        expected_rows
    ), f"over {folder}"


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 1})
    for table in ALL_TABLES:
        path = Path(folder, f"{table.name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def _normalize_rows(rows) -> list[tuple]:
    def normalize_value(value):
        return f"{round(value, 9) + 0.0:.9g}" if isinstance(value, float) else value

    return sort_nulls_first(tuple(map(normalize_value, row)) for row in rows)
