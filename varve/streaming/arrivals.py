"""Streaming deduplication without a watermark, so duplicates are dropped however late they arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, struct

ARRIVAL_TIME = "_arrived"


def with_arrival_time(df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which is checkpointed and therefore stable across retries."""
    return df.withColumn(ARRIVAL_TIME, current_timestamp())


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every copy of a row to one task, whereas an aggregation in update mode combines
    them before the shuffle. The state store holds one entry per distinct row, so rows should be narrow.
    """
    flagged_df = (
        with_arrival_time(df)
        .groupBy(*df.columns)
        .agg((F.min(ARRIVAL_TIME) == F.max(ARRIVAL_TIME)).alias("_is_new"))
    )
    return flagged_df.where("_is_new").drop("_is_new")


def deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`deduplicate_rows`, but by key. Keep the lowest row by non-key columns in the key's first micro-batch."""
    value_columns = [name for name in df.columns if name not in key]
    return (
        with_arrival_time(df)
        .groupBy(*key)
        .agg(
            F.min(struct(ARRIVAL_TIME, *value_columns)).alias("_first"),
            F.max(ARRIVAL_TIME).alias(ARRIVAL_TIME),
        )
        .where(col("_first")[ARRIVAL_TIME] == col(ARRIVAL_TIME))
        .select(*key, *(col("_first")[name].alias(name) for name in value_columns))
    )
