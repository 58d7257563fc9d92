"""Helpers for comparing results as multisets of rows and querying Parquet tables with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support.builders import SCHEMAS
from viatica.statements import with_silver_ctes


def read_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(Path(source) / f"{table}.parquet").to_pylist()


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(Path(source) / f"{name}.parquet"))
        return connection.sql(sql).to_arrow_table()


def query_silver(source: str, sql: str) -> list[tuple]:
    """Run a query against the Silver tables as derived by DuckDB and return its rows."""
    return as_tuples(run_sql(source, with_silver_ctes(sql)))


def as_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return [tuple(row) for row in rows]


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual = sorted(as_tuples(actual), key=_sort_key)
    expected = sorted(as_tuples(expected), key=_sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected)
