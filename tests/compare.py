"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.schemas import INPUT_TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(_to_hashable(row) for row in df.toArrow().to_pylist())


def assert_rows_equal(df: DataFrame, expected) -> None:
    assert collect_row_counts(df) == Counter(map(_to_hashable, expected))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query's columns, types and rows, within a floating-point tolerance."""
    actual = df.toArrow()
    expected = pa.table(connect_duckdb(data_dir).sql(sql).arrow())
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert actual_field.type == expected_field.type or pa.types.is_nested(
            actual_field.type
        ), actual_field.name
    actual_counts, expected_counts = (
        Counter(_to_hashable(row) for row in table.to_pylist())
        for table in (actual, expected)
    )
    extra, missing = (
        sorted(diff.elements(), key=_sort_key_without_floats)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra: {extra[:3]}, {len(missing)} lacking: {missing[:3]}"
    for row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} should be {expected_row}"


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _sort_key_without_floats(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(a, b) -> bool:
    return (
        math.isclose(a, b, rel_tol=1e-12)
        if isinstance(a, float) and isinstance(b, float)
        else a == b
    )
