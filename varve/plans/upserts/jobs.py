"""Jobs that merge ``post_extracts`` into a clean table and audit the results."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, when

from varve.analytics.growth import find_text_only_edits
from varve.analytics.loads import reconciliation
from varve.entity import LOAD_TIME, UPDATE_TIME, Entity
from varve.operators.backfill import merge_history
from varve.operators.changes import CHANGE_TYPE, INSERT, POST_IMAGE, VERSION, is_change
from varve.operators.merge import MergeRule
from varve.posts import METRICS, OBSERVATIONS, latest_observations
from varve.runtime.scratch import keep, run_folder
from varve.sources.exports import read_export
from varve.storage.keyed import KeyedTable
from varve.storage.versioned import Origin
from varve.streaming.clean import get_clean_table, to_clean_rows, merge_raw

DAILY_BATCHES = Origin("post_extracts", "batch_no")
_SUMMARY_COLUMNS = [
    "post_id",
    "title",
    "author",
    "score",
    "upvote_ratio",
    "comments",
    "flair",
    "extracted_time",
]


def latest_per_post(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest observation of each post, with the post's count of distinct source lines."""
    observations_df = read_export(spark, sf_dir, "post_extracts")
    counts_df = observations_df.groupBy("post_id").agg(
        count_distinct("line_id").alias("sightings")
    )
    return (
        latest_observations(observations_df)
        .join(counts_df, "post_id")
        .select(*observations_df.drop(LOAD_TIME).columns, "sightings")
    )


def merge_into_stored(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge all observations into the stored posts in one commit, and return each post with its merge action."""
    observations_df = read_export(spark, sf_dir, "post_extracts")
    clean_table = _stored_posts_table(spark, sf_dir, OBSERVATIONS)
    is_merged = col(VERSION).isin(merge_raw(clean_table, observations_df, OBSERVATIONS))
    action = (
        when(is_merged & is_change(INSERT), "inserted")
        .when(is_merged, "updated")
        .when(col("seen"), "unchanged")
        .otherwise("untouched")
    )
    source_keys_df = observations_df.select(
        "post_id", lit(True).alias("seen")
    ).distinct()
    posts_df = clean_table.last_writes().join(source_keys_df, "post_id", "left")
    return posts_df.select(*clean_table.columns, action.alias("action")).drop(
        UPDATE_TIME
    )


def upsert_guarded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge batch by batch using null-safe metric comparison, never letting late rows overwrite newer ones."""
    guarded_entity = replace(
        OBSERVATIONS,
        merge_rule=MergeRule(METRICS, null_safe=True, not_older="extracted_time"),
    )
    clean_table = _stored_posts_table(spark, sf_dir, guarded_entity)
    merge_raw(
        clean_table,
        read_export(spark, sf_dir, "post_extracts"),
        guarded_entity,
        DAILY_BATCHES,
    )
    postimages_df = clean_table.log.read(since=clean_table.log.horizon() + 1).where(
        is_change(POST_IMAGE)
    )
    update_counts_df = postimages_df.groupBy("post_id").agg(count("*").alias("updates"))
    return (
        clean_table.rows()
        .select(*_SUMMARY_COLUMNS)
        .join(update_counts_df, "post_id", "left")
        .fillna({"updates": 0})
    )


def upsert_overwrite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each batch unconditionally, and return each post with the batch that last wrote it."""
    schema = {**OBSERVATIONS.clean_schema, "batch_no": "bigint"}
    table = KeyedTable(run_folder(spark, "overwrite"), schema, OBSERVATIONS.key)
    table.load(
        read_export(spark, sf_dir, "stored_posts").withColumn(
            "batch_no", lit(None).cast("bigint")
        )
    )
    latest_df = latest_observations(
        read_export(spark, sf_dir, "post_extracts"), "batch_no"
    )
    table.put(to_clean_rows(latest_df, OBSERVATIONS), DAILY_BATCHES)
    return table.rows().select(
        *_SUMMARY_COLUMNS, "selftext", col("batch_no").alias("written_batch")
    )


def silver_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge batch by batch into an empty clean table and return its full change feed."""
    clean_table = get_clean_table(run_folder(spark, "change-feed"), OBSERVATIONS)
    merge_raw(
        clean_table,
        read_export(spark, sf_dir, "post_extracts"),
        OBSERVATIONS,
        DAILY_BATCHES,
    )
    return clean_table.log.read().select(*_SUMMARY_COLUMNS, CHANGE_TYPE, VERSION)


def silver_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the clean table from all observations in extraction order, as if none had arrived late."""
    work_dir = run_folder(spark, "backfill")
    observations_df = read_export(spark, sf_dir, "post_extracts")
    merged_df = merge_history(
        observations_df, "post_id", "extracted_time", "line_id", METRICS, work_dir
    )
    rebuilt_df = keep(to_clean_rows(merged_df, OBSERVATIONS), work_dir).rows
    get_clean_table(work_dir / "clean", OBSERVATIONS).load(rebuilt_df)
    return rebuilt_df.select(*_SUMMARY_COLUMNS, "line_id", "updates")


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each batch's row counts: quarantined, superseded within the batch, inserted, updated or ignored."""
    observations_df = read_export(spark, sf_dir, "post_extracts")
    return reconciliation(
        observations_df, OBSERVATIONS, "batch_no", run_folder(spark, "reconciliation")
    )


def missed_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find text edits that never reach the clean table because the merge compares only metrics."""
    stored_df = read_export(spark, sf_dir, "stored_posts")
    return find_text_only_edits(stored_df, read_export(spark, sf_dir, "post_extracts"))


def _stored_posts_table(spark: SparkSession, sf_dir: str, entity: Entity) -> KeyedTable:
    clean_table = get_clean_table(run_folder(spark, "merge"), entity)
    clean_table.load(read_export(spark, sf_dir, "stored_posts"))
    return clean_table
