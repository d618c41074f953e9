"""Helpers for comparing results with each other and with DuckDB queries, ignoring row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def records(data: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries. Unlike ``collect``, this preserves timestamp time zones."""
    return (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    selected = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected)), key=_sort_key)


def run_sql(query: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in Path(folder).glob("*.parquet"):
            connection.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, query: str, folder: str | Path
) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(query, folder)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert_same_rows(records(actual), records(expected))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring row order and allowing a small floating-point tolerance."""
    left, right = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left_row, right_row in zip(left, right, strict=False):
        assert len(left_row) == len(right_row) and all(
            map(_values_equal, left_row, right_row)
        ), f"{left_row} is not {right_row}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"


def _values_equal(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return type(ours) is type(theirs) and ours == theirs


def _sort_key(row: tuple) -> list[tuple]:
    return [_value_sort_key(value) for value in row]


def _value_sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    if isinstance(value, datetime) and value.tzinfo:
        return (1, value.astimezone(UTC))
    return (1, repr(value) if isinstance(value, list | dict) else value)
