"""History reports and integrity checks for a change feed.

Every report first deduplicates the feed to one row per key and version, or one per change type. The size of later
window partitions is therefore bounded by the number of table versions, regardless of duplicate deliveries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from varve.functions.columns import any_of, as_column, names_where
from varve.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIME,
    DELETE,
    INSERT,
    POST_IMAGE,
    PRE_IMAGE,
    VERSION,
    is_change,
    determines_state,
    snapshot,
    change_type_order,
    writes_row,
)
from varve.operators.reshape import stack

_CHANGE_TYPES = {
    "inserted": INSERT,
    "before": PRE_IMAGE,
    "after": POST_IMAGE,
    "deleted": DELETE,
}


def _group_by_key_and_version(
    feed: DataFrame, key: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and version, with a struct per change type plus the ``prior`` and new ``state``.

    A state is null when the key is absent from the table.
    """
    deduplicated = feed.groupBy(
        key, VERSION, CHANGE_TYPE, COMMIT_TIME, *value_cols
    ).count()
    versions = (
        deduplicated.repartition(key)
        .groupBy(key, VERSION)
        .agg(
            F.max(COMMIT_TIME).alias(COMMIT_TIME),
            F.max("count").alias("deliveries"),
            *(
                F.max(when(is_change(change), struct(*value_cols))).alias(name)
                for name, change in _CHANGE_TYPES.items()
            ),
        )
    )
    upserted_row = coalesce("after", "inserted")
    # Wrap in a struct to distinguish a delete (null row field) from a version with no state change (null struct).
    state_change = when(
        coalesce(upserted_row, "deleted").isNotNull(), struct(upserted_row.alias("row"))
    )

    def state_at(offset: int) -> Column:
        running_window = (
            Window.partitionBy(key)
            .orderBy(VERSION)
            .rowsBetween(Window.unboundedPreceding, offset)
        )
        return last(state_change, ignorenulls=True).over(running_window)["row"]

    return versions.withColumns({"prior": state_at(-1), "state": state_at(0)})


def find_feed_anomalies(
    feed: DataFrame, key: str, metrics: Sequence[str], event_time: str
) -> DataFrame:
    """Detect duplicate, missing or out-of-order changes.

    Returns one row per key, version and anomaly. The result is empty for a consistent feed.
    """
    before = col("before")
    after = col("after")
    prior = col("prior")
    anomaly_conditions = {
        "repeated_row": col("deliveries") > 1,
        "unpaired_update": before.isNull() != after.isNull(),
        "double_insert": col("inserted").isNotNull()
        & col("deleted").isNull()
        & prior.isNotNull(),
        "unknown_post": coalesce("deleted", before, after).isNotNull() & prior.isNull(),
        "preimage_mismatch": before != prior,
        "went_back": after[event_time] < before[event_time],
    }
    versions = _group_by_key_and_version(feed, key, [*metrics, event_time])
    return versions.select(
        key, VERSION, explode(names_where(anomaly_conditions)).alias("problem")
    )


def summarize_versions(feed: DataFrame, key: str, measure: str) -> DataFrame:
    """Return each version's change counts and the resulting row count (``live_rows``) and measure sum (``live_total``).

    Both are running sums of each key's delta from its prior state, which avoids building a snapshot per version.
    """

    def measure_or_zero(state_col: str) -> Column:
        return coalesce(col(state_col)[measure].cast("bigint"), lit(0))

    def exists_flag(state_col: str) -> Column:
        return col(state_col).isNotNull().cast("int")

    # An unpartitioned window is safe here: its input has only one row per version.
    running_window = Window.orderBy(VERSION).rowsBetween(Window.unboundedPreceding, 0)
    return (
        _group_by_key_and_version(feed, key, [measure])
        .groupBy(VERSION)
        .agg(
            F.max(COMMIT_TIME).alias("committed_at"),
            count("inserted").alias("inserts"),
            count("after").alias("updates"),
            count("deleted").alias("deletes"),
            F.sum(exists_flag("state") - exists_flag("prior")).alias("live_rows"),
            F.sum(measure_or_zero("state") - measure_or_zero("prior")).alias(
                "live_total"
            ),
        )
        .withColumns(
            {
                name: F.sum(name).over(running_window)
                for name in ("live_rows", "live_total")
            }
        )
    )


def build_scd2_history(
    feed: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a key existed with unchanged tracked values."""
    commit_window = Window.partitionBy(key).orderBy(VERSION, "step")
    values = col("values")
    return (
        feed.where(determines_state())
        .select(key, VERSION, CHANGE_TYPE, COMMIT_TIME, *tracked_cols)
        .distinct()
        .withColumns(
            {
                "step": change_type_order(),
                "values": when(writes_row(), struct(*tracked_cols)),
            }
        )
        .withColumn("same", any_of([values == lag(values).over(commit_window)]))
        .where(~col("same"))
        .withColumns(
            {
                "valid_to": lead(COMMIT_TIME).over(commit_window),
                "period_no": count(values).over(commit_window).cast("int"),
            }
        )
        .where(values.isNotNull())
        .select(
            key,
            "period_no",
            *tracked_cols,
            col(COMMIT_TIME).alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def find_orphaned_values(
    feed: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Find values, by ``dimension`` and ``member``, that are in the table's history but not its current snapshot."""
    members = {name: {"member": as_column(name)} for name in columns}
    historical_values = (
        stack(feed.where(writes_row()), [key, VERSION], "dimension", members)
        .dropna(subset=["member"])
        .groupBy("dimension", "member")
        .agg(
            count_distinct(key).alias("former_rows"),
            F.max(VERSION).alias("last_version"),
        )
    )
    current_values = stack(snapshot(feed, [key]), [], "dimension", members).distinct()
    return historical_values.join(current_values, ["dimension", "member"], "left_anti")
