"""Row-level comparison of two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, struct, when

from varve.functions.columns import as_column, names_where


def differences(
    expected: DataFrame, actual: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compare two tables with unique keys and return the keys whose ``difference`` is missing, surplus or unequal.

    ``unequal_columns`` is a comma-separated list of the expected table's columns that differ. Comparison is null-safe.
    """
    compare_cols = [name for name in expected.columns if name not in key]
    row = struct(*map(as_column, compare_cols))
    expected_row = col("_wanted")
    actual_row = col("_found")
    difference = (
        when(actual_row.isNull(), "missing")
        .when(expected_row.isNull(), "surplus")
        .otherwise("unequal")
    )
    unequal_cols = array_join(
        names_where(
            {
                name: ~expected_row[name].eqNullSafe(actual_row[name])
                for name in compare_cols
            }
        ),
        ",",
    )
    return (
        expected.select(*key, row.alias("_wanted"))
        .join(actual.select(*key, row.alias("_found")), list(key), "full")
        .where(~expected_row.eqNullSafe(actual_row))
        .select(
            *key,
            difference.alias("difference"),
            when(expected_row != actual_row, unequal_cols).alias("unequal_columns"),
        )
    )
