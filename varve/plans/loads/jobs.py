"""Jobs that load the raw, clean and star layers, individually or end to end.

A job that takes a ``state`` directory persists its tables and checkpoint there, and reads only new files on
later runs.
"""

from __future__ import annotations

import time
from datetime import UTC, datetime
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from varve.entity import UPDATE_TIME, Entity
from varve.functions.columns import any_of, to_ddl
from varve.lakehouse import Lakehouse
from varve.operators.changes import CHANGE_TYPE, COMMIT_TIME, VERSION, from_version
from varve.plans.replays import import_changes, replay_observations
from varve.posts import (
    FREE_TEXT_COLUMNS,
    LISTED_POSTS,
    POST_COLUMNS,
    POST_SCHEMA,
    POSTS,
    OBSERVATIONS,
)
from varve.runtime.scratch import run_folder
from varve.schedule import run_scheduled_load
from varve.sources.exports import Replay, read_export, read_for_parsing, stream_export
from varve.sources.landing import restore_landing_files, stream_landing_files
from varve.streaming.clean import build_clean_stream, get_clean_table
from varve.streaming.runner import process_all_available, running
from varve.streaming.star import FactTable, get_dimension_tables, build_star_stream

# These jobs load a backlog, which the low steady-state default would split into unnecessary micro-batches.
BACKLOG_FILES_PER_BATCH = 10_000
SECOND_RUN_FROM = datetime(2026, 3, 7, tzinfo=UTC)
SECONDS_BETWEEN_ARRIVALS = 0.4


def bronze_ingest(
    spark: SparkSession,
    sf_dir: str,
    state: str | None = None,
    files_per_batch: int = BACKLOG_FILES_PER_BATCH,
) -> DataFrame:
    """Restore archived CSVs to the landing zone, stream them through the quality gate and return the raw table."""
    work_dir = run_folder(spark, "raw-load", state)
    lakehouse = Lakehouse(work_dir, POSTS)
    restore_landing_files(read_export(spark, sf_dir, "csv_drops"), work_dir / "landing")
    lakehouse.raw_layer(
        stream_landing_files(work_dir / "landing", POST_SCHEMA, files_per_batch)
    ).drain()
    return lakehouse.raw.rows().select(*POST_COLUMNS)


def silver_upsert(
    spark: SparkSession,
    sf_dir: str,
    state: str | None = None,
    starting_version: int | None = None,
) -> DataFrame:
    """Upsert streamed observations into a clean table, one merge and version per daily batch, and return the table."""
    work_dir = run_folder(spark, "clean-load", state)
    raw_df = stream_export(
        spark, sf_dir, "post_extracts", all_waiting=True
    ).withColumnRenamed("batch_no", VERSION)
    clean_table = get_clean_table(work_dir / "clean", OBSERVATIONS)
    build_clean_stream(
        from_version(raw_df, starting_version),
        clean_table,
        OBSERVATIONS,
        work_dir / "checkpoint",
    ).drain()
    return clean_table.rows().drop(UPDATE_TIME)


def gold_star_upsert(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Stream the change feed into a fact table and its three dimensions, and return the facts."""
    work_dir = run_folder(spark, "star-load", state)
    fact = FactTable(work_dir / "fact", POSTS)
    targets = [fact, *get_dimension_tables(work_dir, POSTS).values()]
    build_star_stream(
        "star",
        stream_export(spark, sf_dir, "post_changes"),
        targets,
        work_dir / "checkpoint",
    ).drain()
    return fact.table.rows().drop(UPDATE_TIME)


def dimension_upsert(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Stream the change feed into the dimensions and return all members with their last-seen commit time."""
    work_dir = run_folder(spark, "dimension-load", state)
    changes_df = stream_export(spark, sf_dir, "post_changes").select(
        *POSTS.dimensions.values(), CHANGE_TYPE, COMMIT_TIME
    )
    dimensions = list(get_dimension_tables(work_dir, POSTS).values())
    build_star_stream(
        "dimensions",
        changes_df,
        dimensions,
        work_dir / "checkpoint",
        clock=col(COMMIT_TIME),
    ).drain()
    member_dfs = [
        dim.table.rows().select(
            lit(dim.column).alias("dimension"),
            col(dim.column).alias("member"),
            UPDATE_TIME,
        )
        for dim in dimensions
    ]
    return reduce(DataFrame.unionByName, member_dfs)


def fact_mirror_with_deletes(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Stream the change feed into a fact table that mirrors the clean table, including deletes, and return it."""
    work_dir = run_folder(spark, "fact-mirror", state)
    fact = FactTable(work_dir / "fact", POSTS, mirror=True)
    build_star_stream(
        "mirror",
        stream_export(spark, sf_dir, "post_changes"),
        [fact],
        work_dir / "checkpoint",
    ).drain()
    return fact.table.rows().drop(UPDATE_TIME)


def star_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the star schema from a clean table whose older changes have been compacted, and return the facts."""
    lakehouse = Lakehouse(run_folder(spark, "star-rebuild"), POSTS)
    import_changes(sf_dir, lakehouse.clean)
    lakehouse.clean.compact_all_but(recent=3)
    lakehouse.star_layer().drain()
    return lakehouse.fact.table.rows().drop(UPDATE_TIME)


def star_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the star schema from the change feed and list its stale posts, which were deleted or changed upstream."""
    lakehouse = Lakehouse(run_folder(spark, "star-audit"), POSTS)
    import_changes(sf_dir, lakehouse.clean)
    lakehouse.star_layer().drain()
    return lakehouse.audit()


def lakehouse_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the CSV files through all three layers in two incremental runs and return the fact table."""
    work_dir = run_folder(spark, "lakehouse")
    lakehouse = Lakehouse(work_dir, POSTS)
    source_df = stream_landing_files(
        work_dir / "landing", POST_SCHEMA, BACKLOG_FILES_PER_BATCH
    )
    for files_df in _split_into_runs(
        read_export(spark, sf_dir, "csv_drops"), col("landed_at") >= SECOND_RUN_FROM
    ):
        restore_landing_files(files_df, work_dir / "landing")
        lakehouse.run(source_df)
    return lakehouse.fact.table.rows().drop(UPDATE_TIME)


def listing_to_star_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the scheduled load from listings to star schema twice, and return the facts without free-text columns."""
    work_dir = run_folder(spark, "scheduled-load")
    lakehouse = Lakehouse(work_dir, LISTED_POSTS)
    run_dfs = _split_into_runs(
        read_for_parsing(spark, sf_dir, "listing_fetches"),
        col("fetched_at") >= SECOND_RUN_FROM,
    )
    for run_number, fetches_df in enumerate(run_dfs, 1):
        run_scheduled_load(
            fetches_df,
            f"run-{run_number}",
            work_dir / "landing",
            lakehouse,
            BACKLOG_FILES_PER_BATCH,
        )
    return lakehouse.fact.table.rows().drop(UPDATE_TIME, *FREE_TEXT_COLUMNS)


def lakehouse_continuous(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all three layers continuously as observations arrive, and return each fact with its raw row count."""
    work_dir = run_folder(spark, "continuous-load")
    lakehouse = Lakehouse(work_dir, OBSERVATIONS)
    replay = replay_observations(sf_dir, work_dir)
    with running(lakehouse.layers(replay.table.stream())) as queries:
        for batch_no in replay.waiting:
            replay.deliver(below=batch_no + 1)
            time.sleep(SECONDS_BETWEEN_ARRIVALS)
        process_all_available(queries)
    raw_counts_df = (
        lakehouse.raw.rows().groupBy("post_id").agg(count("*").alias("raw_rows"))
    )
    fact_df = lakehouse.fact.table.rows().join(raw_counts_df, "post_id", "left")
    return fact_df.select(
        "post_id", "raw_rows", "score", "upvote_ratio", "comments", "extracted_time"
    )


def configured_run_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load user events through all three layers in two runs using a JSON entity config, and return the facts."""
    entity = Entity.from_json(
        files(__package__).joinpath("events.json").read_text(encoding="utf-8")
    )
    work_dir = run_folder(spark, "event-load")
    lakehouse = Lakehouse(work_dir, entity)
    events_df = spark.read.schema(to_ddl(entity.source_schema)).parquet(
        f"{sf_dir}/events.parquet"
    )
    in_second_run = any_of([col("ts") >= lit("2024-01-16").cast("timestamp_ntz")])
    replay = Replay(events_df, in_second_run, work_dir / "arrivals")
    for run_number in (1, 2):
        lakehouse.run(replay.deliver(below=run_number).stream())
    return lakehouse.fact.table.rows().drop(UPDATE_TIME)


def _split_into_runs(df: DataFrame, in_second_run: Column) -> list[DataFrame]:
    return [df.where(~in_second_run), df.where(in_second_run)]
