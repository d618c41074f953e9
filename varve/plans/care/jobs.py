"""Lakehouse maintenance: loading from a starting version, schema evolution, publishing, purging and batch rollback."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from varve.entity import UPDATE_TIME
from varve.lakehouse import Lakehouse
from varve.operators.changes import COMMIT_TIME
from varve.operators.joins import LookupJoin
from varve.plans.replays import import_changes, replay_observations, reset_installation
from varve.posts import (
    DELETION_REDACTIONS,
    FACT_COLUMNS,
    POSTS,
    ROW_RULES,
    OBSERVATIONS,
    DELETED_MARKER,
    is_deleted_post,
)
from varve.quality.rules import COLUMNS_MATCH, Rule, Suite
from varve.runtime.scratch import keep, measure_size_bytes, run_folder
from varve.sources.exports import read_export
from varve.storage.upkeep import JsonPayloadTable
from varve.storage.versioned import Origin, VersionedTable

# First batch in which each newly added source column appears.
FIRST_BATCH_BY_COLUMN = {"awards": 3, "badges": 6}
_DAILY_BATCHES = Origin("export", "batch_no")
_SUMMARY_COLUMNS = ["title", "author", "score", "upvote_ratio", "comments", "flair"]


def lakehouse_from_version(
    spark: SparkSession, sf_dir: str, starting_version: int = 6
) -> DataFrame:
    """Merge raw data from ``starting_version`` onward into the stored posts and star schema, and return the facts."""
    lakehouse = Lakehouse(run_folder(spark, "late-start"), OBSERVATIONS)
    lakehouse.clean.load(read_export(spark, sf_dir, "stored_posts"))
    lakehouse.star_layer().drain()
    lakehouse.raw.append(read_export(spark, sf_dir, "post_extracts"), _DAILY_BATCHES)
    lakehouse.run(starting_version=starting_version)
    return lakehouse.fact.table.rows().drop(UPDATE_TIME)


def schema_evolution_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a source that gains two columns, and return the facts joined to the raw and clean ``awards`` data."""
    work_dir = run_folder(spark, "evolving-load")
    permissive_suite = Suite(
        [
            Rule(
                COLUMNS_MATCH,
                value_set=list(OBSERVATIONS.raw_schema),
                exact_match=False,
            ),
            *ROW_RULES,
        ]
    )
    lakehouse = Lakehouse(work_dir, replace(OBSERVATIONS, suite=permissive_suite))
    observations_df = read_export(spark, sf_dir, "evolving_extracts")
    for start_batch, stop_batch in pairwise(
        [-(2**63), *sorted(FIRST_BATCH_BY_COLUMN.values()), 2**63]
    ):
        future_cols = [
            name
            for name, first_batch in FIRST_BATCH_BY_COLUMN.items()
            if first_batch > start_batch
        ]
        batches_df = observations_df.where(
            col("batch_no").between(start_batch, stop_batch - 1)
        ).drop(*future_cols)
        source_table = VersionedTable(work_dir / "arrivals", dict(batches_df.dtypes))
        source_table.append(batches_df, _DAILY_BATCHES)
        lakehouse.run(source_table.stream())
    clean_awards_df = lakehouse.clean.rows().select(
        "post_id", col("awards").alias("clean_awards")
    )
    raw_counts_df = (
        lakehouse.raw.rows()
        .groupBy("post_id")
        .agg(count("awards").alias("raw_award_rows"))
    )
    fact_df = lakehouse.fact.table.rows().select(
        "post_id", *_SUMMARY_COLUMNS, "extracted_time", *FIRST_BATCH_BY_COLUMN
    )
    return fact_df.join(clean_awards_df, "post_id").join(raw_counts_df, "post_id")


def star_publish(
    spark: SparkSession, sf_dir: str, first_edition_at: int = 4
) -> DataFrame:
    """Publish the star schema as plain tables mid-feed and after the full feed, and return both editions' facts."""
    installation = reset_installation(spark, "dashboard")
    work_dir = run_folder(spark, "editions")
    lakehouse, edition_dfs = installation.set_up(), []
    for edition_number, end_version in enumerate((first_edition_at, None), 1):
        import_changes(sf_dir, lakehouse.clean, end_version)
        lakehouse.star_layer(clock=col(COMMIT_TIME)).drain()
        edition = lakehouse.publish()
        installation.register_edition()
        fact_df = lakehouse.editions.read("fact", edition).drop(UPDATE_TIME)
        for name, column in POSTS.dimensions.items():
            dimension_df = lakehouse.editions.read(name, edition).withColumnRenamed(
                UPDATE_TIME, f"{column}_updated"
            )
            fact_df = LookupJoin.plan(
                fact_df, column, measure_size_bytes(dimension_df)
            )(fact_df, dimension_df, "left")
        update_time_cols = [f"{column}_updated" for column in POSTS.dimensions.values()]
        edition_dfs.append(
            fact_df.select(
                lit(edition_number).alias("edition"), *FACT_COLUMNS, *update_time_cols
            )
        )
    # Materialize the result so it stays readable after the next installation reset.
    return keep(reduce(DataFrame.unionByName, edition_dfs), work_dir).rows


def lakehouse_purge(
    spark: SparkSession, sf_dir: str, lagging_from: int = 7
) -> DataFrame:
    """Redact deleted posts' authors and bodies while two layers lag, catch up, and count rows by table and author."""
    work_dir = run_folder(spark, "lakehouse-purge")
    lakehouse = Lakehouse(work_dir, OBSERVATIONS)
    replay = replay_observations(sf_dir, work_dir)
    lakehouse.run(replay.deliver(below=lagging_from).stream())
    lakehouse.raw_layer(replay.deliver().stream()).drain()
    if unpurged := lakehouse.purge(is_deleted_post(), DELETION_REDACTIONS).leftovers:
        raise RuntimeError(f"erased values remain in {unpurged}")
    lakehouse.run()

    tables = {
        name: lakehouse.tables[name].rows() for name in ("raw", "clean", "fact")
    } | {
        "quarantine": JsonPayloadTable(
            lakehouse.quarantine, "raw_data", OBSERVATIONS.raw_schema
        ).read(),
        "changes": lakehouse.clean.log.rows(),
        "dim_authors": lakehouse.tables["dim_authors"]
        .rows()
        .withColumn("selftext", lit(None).cast("string")),
    }
    labelled_dfs = (
        df.select(lit(name).alias("table_name"), "author", "selftext")
        for name, df in tables.items()
    )
    by_author = reduce(DataFrame.unionByName, labelled_dfs).groupBy(
        "table_name", "author"
    )
    return by_author.agg(
        count("*").alias("row_count"),
        count_if(col("selftext") != DELETED_MARKER).alias("bodies"),
    )


def load_retraction(
    spark: SparkSession, sf_dir: str, faulty_batch: int = 6
) -> DataFrame:
    """Load all batches, roll back one, and return the clean and fact rows that the rollback removes or corrects."""
    lakehouse = Lakehouse(run_folder(spark, "retraction"), OBSERVATIONS)
    lakehouse.raw.append(read_export(spark, sf_dir, "post_extracts"), _DAILY_BATCHES)
    lakehouse.run()
    row_struct = struct(
        *_SUMMARY_COLUMNS, "domain", "url", "selftext", "extracted_time"
    )

    def read_snapshot(struct_name: str) -> DataFrame:
        table_dfs = (
            lakehouse.tables[name].rows().select(lit(name), "post_id", row_struct)
            for name in ("clean", "fact")
        )
        return reduce(DataFrame.union, table_dfs).toDF(
            "table_name", "post_id", struct_name
        )

    before_df = read_snapshot("old")
    lakehouse.retract(faulty_batch)
    changed_df = before_df.join(
        read_snapshot("new"), ["table_name", "post_id"], "left"
    ).where("NOT old <=> new")
    action = when(col("new").isNull(), "removed").otherwise("corrected").alias("action")
    return changed_df.select(
        "table_name", "post_id", action, inline(array(coalesce("new", "old")))
    )
