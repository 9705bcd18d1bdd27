"""Helpers for comparing a job's output with the result of its reference SQL statement."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from labtally.statements import load_statement


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the folder's tables as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_statement_rows(folder: str, name: str) -> list[dict]:
    """Run a packaged SQL statement and return its rows."""
    return run_sql(folder, load_statement(name)).to_pylist()


def assert_matches_statement(
    result: DataFrame, folder: str, name: str, min_rows: int = 0
) -> None:
    """Run :func:`assert_matches_sql` against a packaged SQL statement."""
    assert_matches_sql(result, folder, load_statement(name), min_rows)


def assert_matches_sql(
    result: DataFrame, folder: str, sql: str, min_rows: int = 0
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    actual, expected = result.toArrow(), run_sql(folder, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows >= min_rows
    sort_keys = [
        (column.name, "ascending")
        for column in actual.schema
        if column.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.schema:
        actual_col = actual[column.name]
        expected_col = expected[column.name]
        if column.type == pa.float64():
            assert actual_col.is_null().equals(expected_col.is_null()), column.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, err_msg=column.name
            )
        elif not actual_col.equals(expected_col):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            mismatch = next(
                pair
                for pair in row_pairs
                if pair[0][column.name] != pair[1][column.name]
            )
            raise AssertionError(
                f"{column.name} differs: got {mismatch[0]}, expected {mismatch[1]}"
            )


def assert_rows(result: DataFrame, *expected: tuple) -> None:
    """Assert the result has exactly these rows, in any order, rounding doubles to six places."""

    def normalize(rows) -> Counter:
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert normalize(result.collect()) == normalize(expected)
