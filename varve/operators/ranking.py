"""Top-N and latest-row selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from varve.functions.columns import as_column


def top_per_key(
    df: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1.

    Spark also applies a ``row_number`` filter before the shuffle, so each task shuffles at most ``limit`` rows per
    key, regardless of skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(as_column, key)).orderBy(*map(as_column, order_by))
    )
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def latest_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest."""
    descending = [as_column(column).desc_nulls_last() for column in order_by]
    return top_per_key(df, key, descending, 1, "_position").drop("_position")
