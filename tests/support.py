"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
    return connection


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC regardless of the system time zone."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        floats_last = sorted(
            zip(table.schema.types, row), key=lambda cell: cell[0] == pa.float64()
        )
        return [(value is not None, value) for _, value in floats_last]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that columns and rows match the query result, ignoring row order. Doubles use a 1e-9 tolerance."""
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    actual_rows = _sorted_tuples(actual)
    expected_rows = _sorted_tuples(expected)
    if len(actual_rows) != len(expected_rows):
        extra = Counter(actual_rows) - Counter(expected_rows)
        missing = Counter(expected_rows) - Counter(actual_rows)
        raise AssertionError(
            f"extra rows {list(extra)[:3]}, missing rows {list(missing)[:3]}"
        )
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_match, left, right)), f"found {left}, expected {right}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
