"""Jobs over ``post_changes``, the exported change feed of a clean table."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from varve.analytics import feeds
from varve.operators import changes
from varve.operators.changes import CHANGE_TYPE, COMMIT_TIME, VERSION
from varve.plans.replays import import_changes
from varve.posts import METRICS, POST_COLUMNS, POSTS
from varve.runtime.scratch import run_folder
from varve.sources.exports import read_export
from varve.streaming.clean import get_clean_table

SNAPSHOT_TIME = datetime(2026, 3, 8, tzinfo=UTC)


def snapshot_as_of(
    spark: SparkSession, sf_dir: str, as_of: int | datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the clean table as of a timestamp or version, including the version that wrote each post."""
    snapshot_df = changes.snapshot(
        read_export(spark, sf_dir, "post_changes"), POSTS.key, as_of
    )
    return snapshot_df.select(
        *POSTS.clean_schema, col(VERSION).alias("written_version")
    )


def net_changes_from_version(
    spark: SparkSession, sf_dir: str, version: int = 4
) -> DataFrame:
    """Return one net insert, update or delete per post changed since ``version``, so a consumer can catch up."""
    diff_df = changes.diff_since_version(
        read_export(spark, sf_dir, "post_changes"), POSTS.key, version, POST_COLUMNS
    )
    net_change = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    value_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in ("score", "comments", "flair")
        for side in ("old", "new")
    ]
    return diff_df.select("post_id", net_change.alias("net_change"), *value_cols)


def table_restore(spark: SparkSession, sf_dir: str, version: int = 7) -> DataFrame:
    """Restore a copy of the clean table to ``version`` and return the restore commit's change records."""
    table = import_changes(
        sf_dir, get_clean_table(run_folder(spark, "feed-copy"), POSTS)
    )
    restore_versions = table.restore(version, POST_COLUMNS)
    return (
        table.log.read()
        .where(col(VERSION).isin(restore_versions))
        .select(*POST_COLUMNS, CHANGE_TYPE, VERSION)
    )


def change_log_compaction(
    spark: SparkSession, sf_dir: str, recent_versions: int = 3
) -> DataFrame:
    """Copy the feed, compact all but its most recent versions into a base snapshot and return the compacted log."""
    table = import_changes(
        sf_dir, get_clean_table(run_folder(spark, "feed-copy"), POSTS)
    )
    table.compact_all_but(recent_versions)
    table.log.vacuum()
    return table.log.read().drop(COMMIT_TIME)


def post_history_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each post's title, author and flair from the change feed."""
    return feeds.build_scd2_history(
        read_export(spark, sf_dir, "post_changes"),
        "post_id",
        ["title", "author", "flair"],
    )


def change_feed_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect duplicate, missing and out-of-order changes in the feed before consumers rely on it."""
    return feeds.find_feed_anomalies(
        read_export(spark, sf_dir, "post_changes"), "post_id", METRICS, "extracted_time"
    )


def commit_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the changes in each table version, with the resulting post count and total score."""
    summary_df = feeds.summarize_versions(
        read_export(spark, sf_dir, "post_changes"), "post_id", "score"
    )
    return summary_df.withColumnsRenamed(
        {"live_rows": "live_posts", "live_total": "live_score"}
    )


def unused_dimension_members(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orphaned dimension members: authors, flairs and domains that no current post references."""
    changes_df = read_export(spark, sf_dir, "post_changes")
    orphaned_df = feeds.find_orphaned_values(
        changes_df, "post_id", list(POSTS.dimensions.values())
    )
    return orphaned_df.withColumnRenamed("former_rows", "former_posts")
