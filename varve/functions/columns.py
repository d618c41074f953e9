"""Helpers for column names, schemas and column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

Schema = Mapping[str, str]
"""Ordered mapping from column name to Spark SQL type."""

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")


def quoted(name: str) -> str:
    """Quote a name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Return a Column unchanged, or resolve a string as an exact top-level column name."""
    return col(quoted(value)) if isinstance(value, str) else value


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def is_numeric(data_type: str) -> bool:
    return data_type.partition("(")[0] in _NUMERIC_TYPES


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, treating null as false."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def is_in_integers(expression: str, numbers: Iterable[int]) -> Column:
    """Build an integer IN predicate for an SQL expression. Faster to build than ``isin`` for thousands of values."""
    in_list = ", ".join(f"{number:d}L" for number in numbers)
    return expr(f"{expression} IN ({in_list})") if in_list else lit(False)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, preserving order."""
    names = [when(condition, lit(name)) for name, condition in conditions.items()]
    return array_compact(array(*names).cast("array<string>"))


def log1p_count(count: Column | str) -> Column:
    """Compute ln(1 + count), treating null and negative counts as 0."""
    return log1p(greatest(count, lit(0)))


def most_frequent(value: str, count: str) -> Column:
    """Aggregate to the non-null value with the highest count, or the smallest on a tie. Expects one row per value."""
    return F.min(when(col(value).isNotNull(), struct(-col(count), value)))[value]


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))
