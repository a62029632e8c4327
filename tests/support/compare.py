"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pytest


def collect_rows(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def fetch_sql_table(data_dir, sql):
    """Run a DuckDB query on the raw tables in `data_dir` and return an Arrow table."""
    return _connect_duckdb(data_dir).sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir, sql):
    return fetch_sql_table(data_dir, sql).to_pylist()


def assert_matches_sql(df, data_dir, sql):
    expected = fetch_sql_table(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows(df, expected.to_pylist())


def assert_rows(df, expected):
    """Assert that `df` contains exactly the expected rows, in any order.

    Expected rows are tuples, or dicts containing at least the DataFrame's columns.
    """
    columns = df.columns
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=_sort_key
    )
    expected_rows = sorted((_as_tuple(row, columns) for row in expected), key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_same, got, want)
        ), f"{columns}\n{got}\n{want}"
    assert len(actual_rows) == len(expected_rows)


def parametrize_queries(*cases):
    """Parametrise a test by `(query, expected)`, naming each case after its query."""
    return pytest.mark.parametrize(
        "query, expected", cases, ids=[q.__name__ for q, _ in cases]
    )


@cache
def _connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def _as_tuple(row, columns):
    return tuple(row[name] for name in columns) if isinstance(row, dict) else row


def _same(got, want):
    if isinstance(got, float) and want is not None:
        return math.isclose(got, want, rel_tol=1e-8, abs_tol=1e-10)
    return got == want


def _sort_key(row):
    """Build a sort key with exact values first, so floating-point error cannot reorder rows."""

    def is_fractional(value):
        return isinstance(value, float) and not math.isclose(
            value, round(value), abs_tol=1e-10
        )

    exact_values = [
        (
            ""
            if is_fractional(value)
            else repr(round(value) if isinstance(value, float) else value)
        )
        for value in row
    ]
    return exact_values, [
        float(f"{value * math.pi:.9g}") for value in row if is_fractional(value)
    ]
