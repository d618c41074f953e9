"""Load monitoring reports: row count reconciliation and ingestion latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from varve.entity import LOAD_TIME, Entity
from varve.functions.columns import alias_columns
from varve.functions.times import whole_seconds_between
from varve.operators.merge import merge_steps
from varve.operators.quantiles import median, percentile, with_cumulative_counts
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep


def reconciliation(
    df: DataFrame, entity: Entity, batch_col: str, scratch: SharedPath
) -> DataFrame:
    """Count row outcomes per batch for a dry run of loading the batches into empty layers.

    A row is quarantined, superseded by a later row with the same key and batch, inserted, updated or ignored. One
    scan aggregates the input to counts and a merge candidate per key and batch, and the merge is simulated on those.
    """
    is_invalid = col("_failing")
    comparison_cols = dict.fromkeys([entity.event_time, *entity.merge_rule.columns])
    sortable_row = struct(struct(*entity.order).alias("_order"), *comparison_cols)
    key_stats = (
        df.withColumn("_failing", entity.suite.broken(entity.raw_schema))
        .groupBy(*entity.key, batch_col)
        .agg(
            count("*").alias("received"),
            count_if(is_invalid).alias("quarantined"),
            F.max(when(~is_invalid, sortable_row))
            .dropFields("_order")
            .alias("candidate"),
        )
    )
    key_stats = keep(key_stats, scratch).rows
    candidates = key_stats.where(col("candidate").isNotNull()).select(
        *entity.key, batch_col, "candidate.*"
    )
    changes = merge_steps(
        candidates.drop(batch_col).limit(0),
        candidates,
        entity.key,
        batch_col,
        entity.merge_rule,
    )
    received = F.sum("received")
    quarantined = F.sum("quarantined")
    candidate_count = count("candidate")
    upserted = count("after")
    updated = count("before")
    counts = {
        "received": received,
        "quarantined": quarantined,
        "superseded": received - quarantined - candidate_count,
        "inserted": upserted - updated,
        "updated": updated,
        "ignored": candidate_count - upserted,
        "stale_updates": count_if(
            col("after")[entity.event_time] < col("before")[entity.event_time]
        ),
    }
    return (
        key_stats.unionByName(changes, allowMissingColumns=True)
        .groupBy(batch_col)
        .agg(*alias_columns(counts))
    )


def latency(
    df: DataFrame, batch_col: str, event_time: str, scratch: SharedPath
) -> DataFrame:
    """Compute the min, exact median, p95 and max event-to-load latency per batch, in whole seconds."""
    histogram = df.groupBy(
        batch_col, whole_seconds_between(event_time, LOAD_TIME).alias("delay")
    ).count()
    return (
        with_cumulative_counts(histogram, [batch_col], "delay", "count", scratch)
        .groupBy(batch_col)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum("at").alias("timed_rows"),
            F.min("delay").alias("min_seconds"),
            median("delay").alias("median_seconds"),
            percentile("delay", 95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )
