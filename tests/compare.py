"""Helpers for comparing Spark results with DuckDB's or with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from assentry.plans.sql import load_sql


def spark_type(kind) -> str:
    """Return the Spark type name for a DuckDB type."""
    if kind.id == "list":
        return f"array<{spark_type(kind.child)}>"
    if kind.id == "struct":
        return f"struct<{','.join(f'{name}:{spark_type(field_type)}' for name, field_type in kind.children)}>"
    return {"varchar": "string", "integer": "int"}.get(kind.id, kind.id)


def connect_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_reference_sql(query_name: str, data_dir: str) -> list[tuple]:
    """Run one of the library's SQL queries on the dataset in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(load_sql(query_name)).fetchall()


def plain(value):
    """Recursively convert rows, structs and lists to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def sort_rows(rows) -> list[tuple]:
    """Return a DataFrame or iterable of rows as tuples, in an order robust to rounding errors."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows

    def sort_key(row: tuple):
        exact_values = [None if isinstance(value, float) else value for value in row]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    return sorted(map(plain, rows), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = actual_row == expected_row or all(
            (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result of ``sql`` on the dataset."""
    relation = connect_duckdb(data_dir).sql(sql)
    expected_types = map(spark_type, relation.types)
    assert actual_df.dtypes == list(zip(relation.columns, expected_types)), (
        actual_df.dtypes,
        relation.types,
    )
    assert_same_rows(actual_df, relation.fetchall())
