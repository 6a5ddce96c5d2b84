"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "card_lines",
    "hotel_invoice_lines",
    "hotel_expense_lines",
    "statement_uploads",
    "statement_files",
)

_SPARK_TYPES = {"VARCHAR": "string", "VARCHAR[]": "array<string>", "INTEGER": "int"}


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def collect_rows(table: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as plain tuples, converting nested arrays to tuples as well."""
    return [
        _to_hashable(row)
        for row in (table.collect() if isinstance(table, DataFrame) else table)
    ]


def _mask_floats(row: tuple) -> tuple:
    return tuple(float if isinstance(value, float) else value for value in row)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs have the same multiset of rows, comparing floats with a tolerance."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    actual_counts = Counter(map(_mask_floats, actual))
    expected_counts = Counter(map(_mask_floats, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {unexpected[:3]};\n"
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )
    expected_by_key = {_mask_floats(row): row for row in expected}
    for row in actual:
        expected_row = expected_by_key[_mask_floats(row)]
        for value, expected_value in zip(row, expected_row):
            if isinstance(value, float):
                assert math.isclose(
                    value, expected_value, rel_tol=1e-9, abs_tol=1e-7
                ), (row, expected_row)


def assert_same_records(actual: DataFrame, expected: Iterable[Mapping]) -> None:
    """Like `assert_same_rows`, but with expected rows given as mappings keyed by column name."""
    columns = actual.columns
    assert_same_rows(
        actual, [[record.get(name) for name in columns] for record in expected]
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(str(Path(data_dir, f"{table}.parquet"))).create_view(
            table
        )
    return connection


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of the DuckDB query over ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        assert_same_rows(actual, expected.fetchall())
