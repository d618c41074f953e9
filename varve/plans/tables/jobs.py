"""Jobs that create, write, stream from and rewrite stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    map_from_arrays,
)

from varve.functions.columns import sum_or_zero
from varve.functions.times import utc_day
from varve.operators.changes import VERSION
from varve.plans.replays import replay_observations, reset_installation
from varve.posts import DELETION_REDACTIONS, POST_COLUMNS, POSTS, is_deleted_post
from varve.runtime.scratch import keep, run_folder
from varve.sources.exports import read_export
from varve.storage.upkeep import compact_by_day, purge
from varve.storage.versioned import VersionedTable
from varve.storage.warehouse import Warehouse
from varve.streaming.clean import get_clean_table
from varve.streaming.live import build_upsert_table
from varve.streaming.runner import append_to_files


def lakehouse_bootstrap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Create a fresh lakehouse, load the stored posts, rerun setup and describe the registered tables."""
    installation = reset_installation(spark, "lakehouse")
    installation.set_up().clean.load(read_export(spark, sf_dir, "stored_posts"))
    lakehouse = installation.set_up()
    installation.verify()

    def describe_table(name: str) -> DataFrame:
        df = spark.table(installation.qualified(name))
        names, types = map(list, zip(*df.dtypes, strict=True))
        columns = explode(map_from_arrays(lit(names), lit(types))).alias(
            "column_name", "data_type"
        )
        return df.agg(count("*").alias("row_count")).select(
            lit(name).alias("table_name"), columns, "row_count"
        )

    # Materialize the result so that it survives the next reset.
    return keep(
        reduce(DataFrame.unionByName, map(describe_table, lakehouse.tables)),
        installation.base,
    ).rows


def table_write_modes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite a named table, append to it and replace its schema, reading back a summary after each step."""
    warehouse = Warehouse(run_folder(spark, "write-modes"))
    writes = [
        ("stored_posts", "overwrite"),
        ("stored_posts", "append"),
        ("post_extracts", "overwrite"),
    ]
    summary_dfs = []
    for step, (source, mode) in enumerate(writes, 1):
        warehouse.write("posts", read_export(spark, sf_dir, source), mode)
        posts_df = warehouse.read("posts")
        summary_dfs.append(
            posts_df.agg(
                lit(step).alias("step"),
                count("*").alias("row_count"),
                count_distinct("post_id").alias("posts"),
                sum_or_zero("score").alias("score_sum"),
                lit(",".join(sorted(posts_df.columns))).alias("column_names"),
                lit(dict(posts_df.dtypes)["created_utc"]).alias("created_type"),
            )
        )
    return reduce(DataFrame.unionByName, summary_dfs)


def stream_append_sink(
    spark: SparkSession, sf_dir: str, second_run_from: int = 5
) -> DataFrame:
    """Stream observations to an append-only sink in two runs plus a third with no new data, and return its rows."""
    work_dir = run_folder(spark, "append-sink")
    replay = replay_observations(sf_dir, work_dir)
    observations_df = replay.table.stream().drop(VERSION)
    for upper_bound in (second_run_from, None, None):
        replay.deliver(upper_bound)
        append_to_files(
            observations_df, work_dir / "copy", work_dir / "checkpoint"
        ).awaitTermination()
    return spark.read.schema(observations_df.schema).parquet(str(work_dir / "copy"))


def raw_replay_from_version(
    spark: SparkSession,
    sf_dir: str,
    starting_version: int = 4,
    min_retained_version: int = 2,
) -> DataFrame:
    """Consume the raw table from a given version, expire older versions between runs and summarize the rows read."""
    work_dir = run_folder(spark, "raw-replay")
    replay = replay_observations(sf_dir, work_dir, ["post_id", "extracted_time"])
    summary_df = (
        replay.deliver(below=starting_version + 1)
        .stream(starting_version)
        .where(col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            count("*").alias("rows_received"),
            F.min(VERSION).alias("first_version"),
            F.max(VERSION).alias("last_version"),
            F.max("extracted_time").alias("last_extracted"),
        )
    )
    consumer = build_upsert_table(work_dir / "consumer", summary_df, ["post_id"])
    consumer.stream.drain()
    replay.table.expire(before=min_retained_version)
    replay.table.vacuum()
    replay.deliver()
    consumer.stream.drain()
    return consumer.table.rows()


def raw_table_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate and compact the raw table by extraction day, and compare daily row counts before and after."""
    raw_df = read_export(spark, sf_dir, "post_extracts")
    compacted_table = VersionedTable(run_folder(spark, "raw-compaction"))
    compact_by_day(raw_df, compacted_table, POST_COLUMNS, "line_id", "extracted_time")
    day = utc_day("extracted_time").alias("extracted_day")
    before_df = raw_df.select(day, lit(True).alias("is_old"))
    after_df = compacted_table.rows().select(
        day, lit(False).alias("is_old"), "post_id", "load_time"
    )
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .groupBy("extracted_day")
        .agg(
            count_if("is_old").alias("rows_before"),
            count_if(~col("is_old")).alias("rows_after"),
            count_distinct("post_id").alias("posts"),
            count_if(datediff(utc_day("load_time"), "extracted_day") > 1).alias(
                "late_rows"
            ),
        )
    )


def deleted_post_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Redact the author and body of deleted posts in copies of the raw and clean tables; return one row per post."""
    work_dir = run_folder(spark, "purge")
    clean_table = get_clean_table(work_dir / "clean", POSTS)
    clean_table.load(read_export(spark, sf_dir, "stored_posts"))
    tables = {
        "raw": replay_observations(sf_dir, work_dir).deliver(),
        "clean": clean_table.log,
    }
    result = purge(tables, "post_id", is_deleted_post(), DELETION_REDACTIONS, work_dir)
    if result.leftovers:
        raise RuntimeError(f"erased values remain in {result.leftovers}")
    return result.ledger
