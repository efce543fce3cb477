"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sightline.definitions import get_definition_sql, with_shared_ctes
from sightline.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_expected_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its rows as tuples."""
    return [
        tuple(row.values())
        for row in run_sql(data_dir, with_shared_ctes(query)).to_pylist()
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order; doubles match to nine digits."""
    assert actual.column_names == expected.column_names
    actual, expected = _cast_to_utc(actual), _cast_to_utc(expected)
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)
        for table in (actual, expected)
    )
    for got, wanted in zip(actual_rows, expected_rows):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql_definition(job, result: DataFrame, data_dir: str) -> None:
    """Assert that ``result`` matches the SQL definition of ``job`` run over ``data_dir``."""
    assert_same_rows(result.toArrow(), run_sql(data_dir, get_definition_sql(job)))


def _cast_to_utc(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
