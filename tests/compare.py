"""Helpers for comparing Spark results with DuckDB's or with each other, ignoring row order."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dockledger.sources.extracts import EXTRACTS


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run ``sql`` in an in-process DuckDB with the extracts in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for name in EXTRACTS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as plain tuples, sorted with nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, comparing floats with a small tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value.values()) if isinstance(value, dict) else value


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value: object) -> tuple:
        if isinstance(value, tuple):
            return True, _sort_key(value)
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return [value_sort_key(value) for value in row]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def submit_selected_queries(
    request, queries: Mapping[str, Callable], spark, folder: str
) -> dict:
    """Run the queries for a module's selected tests concurrently and return futures by name.

    Query planning dominates on tiny inputs, so this makes a test run several times faster.
    """
    tests = (item for item in request.session.items if item.module is request.module)
    selected_names = {
        item.callspec.params.get("name") for item in tests if hasattr(item, "callspec")
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda query: query(spark, folder).toArrow(), query)
            for name, query in queries.items()
            if name in selected_names
        }
