"""Jobs that publish and evaluate data quality rules, quarantine and reprocess invalid rows, and profile raw data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.analytics import loads
from varve.entity import LOAD_TIME
from varve.lakehouse import Lakehouse
from varve.posts import POST_SCHEMA, POSTS, latest_observations
from varve.quality import files, quarantine, reports
from varve.quality.gate import (
    QUARANTINE_SCHEMA,
    REASONS_COLUMN,
    is_rejected,
    quarantine_records,
)
from varve.quality.suggestions import suggest_suite
from varve.quality.suites import SuiteStore, suite_name
from varve.runtime.scratch import run_folder
from varve.sources.exports import read_export, read_for_parsing
from varve.storage.versioned import Origin, VersionedTable

logger = logging.getLogger(__name__)

VALIDATED_TABLES = ("post_extracts", "stored_posts", "post_changes")


def rule_suite_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the declared rules as one suite file per table, and return them as the quality gate would load them."""
    store = SuiteStore(run_folder(spark, "suites"))
    store.publish(read_export(spark, sf_dir, "quality_rules"))
    return store.rules()


def rule_suggestions(
    spark: SparkSession, sf_dir: str, held_out_from: int = 5
) -> DataFrame:
    """Infer a rule suite from the earlier batches, save it, and count each rule's failures in the holdout batches."""
    observations_df = read_export(spark, sf_dir, "post_extracts")
    is_held_out = col("batch_no") >= held_out_from
    suite = suggest_suite(observations_df.where(~is_held_out).select(*POSTS.raw_schema))
    store = SuiteStore(run_folder(spark, "suggested-suite"))
    store.save(suite_name(POSTS.raw_name), suite)
    checks = {
        position: rule.broken(POSTS.raw_schema)
        for position, rule in enumerate(suite.rules, 1)
        if rule.column_name
    }
    failure_counts_df = reports.count_failures(
        observations_df.where(is_held_out), checks
    )
    return (
        store.rules()
        .join(failure_counts_df, col("position") == col("rule_id"), "left")
        .drop("rule_id", "status")
    )


def rule_suite_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every declared rule against its table and report whether it passed, failed or could not be applied."""
    tables = {name: read_export(spark, sf_dir, name) for name in VALIDATED_TABLES}
    return reports.evaluate_rules(read_export(spark, sf_dir, "quality_rules"), tables)


def rule_unexpected_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the 20 most frequent invalid values for each format and value-set rule, for reporting upstream."""
    observations_df = read_export(spark, sf_dir, "post_extracts")
    return reports.top_invalid_values(
        observations_df,
        POSTS.suite,
        ["is_video", "is_self", "created_utc"],
        "line_id",
        20,
    )


def cast_loss_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the values that become null when cast, and those for which validation and casting disagree."""
    observations_df = read_export(spark, sf_dir, "post_extracts")
    return reports.cast_losses(
        observations_df, POSTS.suite, POSTS.typed_columns(), "batch_no"
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile each post column in the observations, as a basis for writing rules."""
    return reports.profile(read_export(spark, sf_dir, "post_extracts"), POST_SCHEMA)


def batch_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in each batch's author, flair and domain distributions relative to the stored posts."""
    latest_df = latest_observations(
        read_export(spark, sf_dir, "post_extracts"), "batch_no"
    )
    baseline_df = read_export(spark, sf_dir, "stored_posts")
    drift_df = reports.measure_drift(
        latest_df, baseline_df, "batch_no", list(POSTS.dimensions.values())
    )
    return drift_df.withColumnRenamed("row_count", "posts")


def load_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure extraction-to-load latency per batch to monitor data freshness."""
    observations_df = read_export(spark, sf_dir, "post_extracts")
    return loads.latency(
        observations_df, "batch_no", "extracted_time", run_folder(spark, "latency")
    )


def quarantine_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine each invalid observation with its failure reasons and JSON payload, and return the records."""
    observations_df = read_export(spark, sf_dir, "post_extracts")
    rejected_df = observations_df.withColumn(
        REASONS_COLUMN, POSTS.suite.reasons(POST_SCHEMA)
    ).where(is_rejected())
    table = VersionedTable(
        run_folder(spark, "quarantine"), {"line_id": "bigint", **QUARANTINE_SCHEMA}
    )
    table.append(
        quarantine_records(
            rejected_df, "post_extracts", col("batch_no"), list(POSTS.raw_schema)
        )
    )
    logger.info(
        "quarantined rows by batch: %s",
        dict(table.rows().groupBy("batch_id").count().collect()),
    )
    return table.rows().drop("ingestion_time")


def table_level_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and report on each archived file, rejecting the whole file if a schema mismatch is its only failure."""
    work_dir = run_folder(spark, "file-gate")
    files_df = read_for_parsing(spark, sf_dir, "csv_drops")
    return files.validate_files(
        files_df, Lakehouse(work_dir, POSTS).gate, Origin("csv_drops", 0), work_dir
    )


def quarantine_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize quarantined records by day, column and rule to prioritize fixes."""
    return quarantine.triage(
        read_export(spark, sf_dir, "quarantine_log"), "post_id"
    ).withColumnRenamed("keys", "posts")


def quarantine_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Revalidate a copy of the quarantine against the current rules and return the rows released to the raw table."""
    work_dir = run_folder(spark, "quarantine-replay")
    quarantine_table = VersionedTable(work_dir / "quarantine", QUARANTINE_SCHEMA)
    quarantine_table.append(read_for_parsing(spark, sf_dir, "quarantine_log"))
    raw_table = VersionedTable(
        work_dir / "raw", {"table_name": "string", **POSTS.raw_schema}
    )
    quarantine.reprocess_quarantine(
        quarantine_table, raw_table, POST_SCHEMA, POSTS.suite
    )
    return raw_table.rows().drop(LOAD_TIME)
