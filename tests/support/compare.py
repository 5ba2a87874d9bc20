"""Assertions for comparing Spark DataFrames with expected rows or DuckDB query results."""

import math
import os
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from starmill.sources.tables import SOURCE_TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order, independent of Spark's row order."""
    return _sort_rows(df.collect())


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has the expected rows in any order, within floating-point tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for left, right in zip(actual, expected, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with the source tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            path_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{path_glob}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB result for ``sql``."""
    expected = database(data_dir).sql(sql)
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_rows_equal(df, expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.8e}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-12)
    return left == right
