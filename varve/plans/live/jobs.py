"""Jobs that refresh a live table and return its rows.

Jobs that do not depend on arrival order stream the export files directly. Given a ``state`` directory, they persist
their table and checkpoint there and read only new files on later runs. The other jobs replay the export in ascending
batch order, across two runs of the stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from varve.operators.changes import VERSION
from varve.plans.replays import drain_in_two_runs, replay_observations
from varve.posts import METRICS, POSTS
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import run_folder
from varve.sources.exports import read_export, stream_export
from varve.streaming import feed, sightings
from varve.streaming.live import LiveTable

_LINE_COLUMNS = ["line_id", "post_id", "extracted_time"]

_LiveTableFactory = Callable[[DataFrame, SharedPath], LiveTable]


def stream_dedup_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate observations, keeping the first row received no matter how late a duplicate arrives."""
    deduplicated_df = _replay_live_table(
        spark, sf_dir, sightings.first_sightings, [*_LINE_COLUMNS, *METRICS]
    )
    return deduplicated_df.select(
        "post_id",
        "extracted_time",
        "line_id",
        "batch_no",
        "score",
        "upvote_ratio",
        "comments",
    )


def stream_score_milestones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one alert when a post's observed score first reaches each of 100, 1,000 and 10,000."""
    return _replay_live_table(
        spark, sf_dir, sightings.score_milestones, [*_LINE_COLUMNS, "score"]
    )


def stream_late_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route rows more than a day behind the stream's high-water mark to a late-data table, and return that table."""
    late_df = _replay_live_table(spark, sf_dir, sightings.late_rows)
    return late_df.select(
        "line_id",
        "batch_no",
        "post_id",
        "extracted_time",
        "high_mark",
        "seconds_behind",
    )


def stream_hourly_activity(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Maintain exact hourly counts of observations and posts per flair."""
    return _drain_live_table(
        stream_export(spark, sf_dir, "post_extracts"), sightings.hourly_activity, state
    )


def stream_trending_domains(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Maintain the top five domains by post count for each one-day sliding window."""
    top_domains_df = _drain_live_table(
        stream_export(spark, sf_dir, "post_extracts"), sightings.trending_domains, state
    )
    return top_domains_df.select("window_start", "rank", "domain", "posts")


def stream_listing_sessions(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Sessionize each post's observations into continuous periods on the front page."""
    return _drain_live_table(
        stream_export(spark, sf_dir, "post_extracts"), sightings.front_page_stays, state
    )


def stream_quality_alerts(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Maintain the hourly validation failure rate and flag the hours that indicate a source failure."""
    table_factory = partial(sightings.quality_alerts, suite=POSTS.suite)
    return _drain_live_table(
        stream_export(spark, sf_dir, "post_extracts"), table_factory, state
    )


def stream_breakout_posts(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Flag new posts that exceed their author's highest stored score."""
    table_factory = partial(
        sightings.breakout_posts,
        stored_posts=read_export(spark, sf_dir, "stored_posts"),
    )
    return _drain_live_table(
        stream_export(spark, sf_dir, "post_extracts"), table_factory, state
    )


def incremental_flair_totals(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Incrementally maintain totals per flair from the change feed, without scanning the source table."""
    return _drain_live_table(
        stream_export(spark, sf_dir, "post_changes"), feed.flair_totals, state
    )


def stream_update_deltas(
    spark: SparkSession, sf_dir: str, state: str | None = None
) -> DataFrame:
    """Combine the pre-image and post-image of each update in the change feed into one delta event."""
    deltas_df = _drain_live_table(
        stream_export(spark, sf_dir, "post_changes"), feed.update_deltas, state
    )
    return deltas_df.withColumnRenamed("feed_version", VERSION)


def _drain_live_table(
    stream_df: DataFrame, table_factory: _LiveTableFactory, state: str | None
) -> DataFrame:
    live_table = table_factory(
        stream_df, run_folder(stream_df.sparkSession, "live-table", state) / "live"
    )
    live_table.stream.drain()
    return live_table.table.rows()


def _replay_live_table(
    spark: SparkSession,
    sf_dir: str,
    table_factory: _LiveTableFactory,
    columns: Sequence[str] = (),
) -> DataFrame:
    work_dir = run_folder(spark, "live-table")
    replay = replay_observations(sf_dir, work_dir, columns)
    live_table = table_factory(replay.table.stream(), work_dir / "live")
    drain_in_two_runs(replay, live_table.stream)
    return live_table.table.rows()
