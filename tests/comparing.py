"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from blocktime.plain_sql import load_plain_sql
from blocktime.sources.tables import TABLE_SCHEMAS, table_path


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, using Arrow to preserve timestamp time zones."""
    return sort_rows(to_tuples(df.toArrow()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row):
        exact = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float | None)
        ]
        return (
            [value is None for value in row],
            exact,
            [round(value, 6) for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    actual = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sort_rows(actual)
    )
    expected = sort_rows(expected)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        return a == b

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def duckdb_table(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return connection.sql(statement).to_arrow_table()


def duckdb_rows(data_dir: str, statement: str) -> list[tuple]:
    return to_tuples(duckdb_table(data_dir, statement))


def assert_matches_sql(actual_df: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that `actual_df` has the same column names, types and rows as the query's plain SQL run in DuckDB."""
    actual = actual_df.toArrow()
    expected = duckdb_table(data_dir, load_plain_sql(query))
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_same_rows(to_tuples(actual), to_tuples(expected))
