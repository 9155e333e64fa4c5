"""Helpers for comparing Spark results with expected rows."""

from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pytest


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_rows(df, *columns):
    """Collect rows as tuples sorted with nulls first, optionally selecting only the given columns."""
    return _sort_nulls_first(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_values(df, column):
    """Collect one column's values, sorted with nulls first."""
    return [value for (value,) in collect_rows(df, column)]


def assert_matches_sql(df, connection, sql):
    """Assert that the DataFrame has the same columns and rows as the SQL result, with a tolerance for floats only."""
    result = connection.execute(sql)
    assert df.columns == [column[0] for column in result.description]
    actual = collect_rows(df)
    expected = _sort_nulls_first(result.fetchall())

    actual_counts, expected_counts = (
        Counter(map(_mask_floats, rows)) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"
    assert _extract_floats(actual) == pytest.approx(_extract_floats(expected), rel=1e-9)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_parquet_files(directory):
    """List Parquet files recursively. Spark uses new file names on each write, so equal sets mean no rewrite."""
    return set(Path(directory).rglob("*.parquet"))


def _sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _mask_floats(row):
    return tuple("float" if isinstance(value, float) else value for value in row)


def _extract_floats(rows):
    return [value for row in rows for value in row if isinstance(value, float)]
