"""Check that live table results are unaffected by arrival order, batch boundaries and crashes."""

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf

from tests.by_hand import CHANGE_FEED_SCHEMA, create_df, time_at_hour, post
from tests.comparing import assert_same_rows, records, run_sql, to_sorted_tuples
from varve.operators.changes import VERSION
from varve.plans.live import jobs
from varve.plans.loads import jobs as loads
from varve.plans.loads.drills import stop_after_first_write
from varve.plans.replays import drain_in_two_runs, replay_observations
from varve.plans.statements import get_job_sql
from varve.posts import POSTS, OBSERVATION_SCHEMA
from varve.sources.exports import Replay
from varve.storage.versioned import Origin
from varve.streaming import sightings
from varve.streaming.arrivals import deduplicate_rows
from varve.streaming.live import LiveTable, build_totals_table
from varve.streaming.star import FactTable, build_star_stream


def make_live_fact_table(changes, folder, mirror):
    fact = FactTable(folder / "fact", POSTS, mirror)
    return LiveTable(
        build_star_stream("star", changes, [fact], folder / "checkpoint"), fact.table
    )


def assert_matches_job_result(live_table, job, tables_dir):
    expected = run_sql(get_job_sql(job), tables_dir)
    actual_df = (
        live_table.table.rows()
        .withColumnRenamed("feed_version", VERSION)
        .select(*expected.column_names)
    )
    assert_same_rows(records(actual_df), records(expected))


@pytest.mark.parametrize(
    ("job", "define"),
    [
        (jobs.stream_dedup_extracts, sightings.first_sightings),
        (jobs.stream_score_milestones, sightings.score_milestones),
        (jobs.stream_late_rows, sightings.late_rows),
    ],
)
def test_rows_are_appended_exactly_once_after_crash(folder, table_folders, job, define):
    replay = replay_observations(table_folders["hostile"], folder)
    for run_stream in (lambda stream: stream.drain(), stop_after_first_write):
        run_stream(define(replay.deliver_half().stream(), folder / "live").stream)
    live_table = define(replay.deliver().stream(), folder / "live")
    live_table.stream.drain()
    assert_matches_job_result(live_table, job, table_folders["hostile"])


def test_stale_change_does_not_restore_deleted_post_after_compaction(spark, folder):
    fact = FactTable(folder, POSTS, mirror=True)
    changes = [
        {"post_id": "a", "_change_type": change_type, VERSION: version}
        for version, change_type in enumerate(["insert", "delete"])
    ]
    changes_df = create_df(spark, CHANGE_FEED_SCHEMA, changes)
    fact.apply(changes_df, Origin("stream", 0))
    fact.table.compact(0)
    fact.apply(changes_df.where(col(VERSION) == 0), Origin("stream", 1))
    assert fact.table.rows().isEmpty()


def test_totals_micro_batch_is_evaluated_once(spark, folder, table_folders):
    evaluations = spark.sparkContext.accumulator(0)

    @udf("bigint")
    def count_evaluation(_):
        evaluations.add(1)
        return 1

    replay = replay_observations(table_folders["hostile"], folder)
    lines_df = deduplicate_rows(replay.table.stream().select("line_id", "flair"))
    live_table = build_totals_table(
        folder / "live",
        lines_df.select("flair", count_evaluation("line_id").alias("lines")),
        {"lines": F.sum("lines")},
    )
    drain_in_two_runs(replay, live_table.stream)
    assert (
        evaluations.value == live_table.table.rows().agg(F.sum("lines")).first()[0] > 0
    )


@pytest.mark.parametrize(
    ("define", "times", "kept"),
    [
        (sightings.first_sightings, "extracted_time", [0, 40, 80.5, 104]),
        (sightings.front_page_stays, "first_seen", [0, 40, 80.5, 104]),
        (sightings.hourly_activity, "window_start", [0, 40, 80, 104]),
        (
            sightings.trending_domains,
            "window_start",
            [*range(-18, 1, 6), *range(18, 37, 6), *range(60, 103, 6)],
        ),
    ],
)
def test_late_arriving_rows_are_not_dropped(spark, folder, define, times, kept):
    events = [(0, 0), (0, 104), (1, 0), (1, 40), (1, 80.5), (1, 104)]
    rows = [
        post(
            "a",
            at=hour,
            batch_no=batch_no,
            line_id=int(hour),
            domain="d",
            is_self="False",
        )
        for batch_no, hour in events
    ]
    replay = Replay(
        create_df(spark, OBSERVATION_SCHEMA, rows), "batch_no", folder / "arrivals"
    )
    live_table = define(replay.table.stream(), folder / "live")
    drain_in_two_runs(replay, live_table.stream)
    assert to_sorted_tuples(live_table.table.rows(), times) == [
        (time_at_hour(hour),) for hour in kept
    ]


def test_retried_batch_is_not_marked_late_by_its_own_high_watermark(spark, folder):
    rows = [post("a", at=hour, batch_no=0, line_id=hour) for hour in (0, 100)]
    replay = Replay(
        create_df(spark, OBSERVATION_SCHEMA, rows), "batch_no", folder / "arrivals"
    )
    live_table = sightings.late_rows(replay.deliver().stream(), folder / "live")
    stop_after_first_write(live_table.stream)
    live_table.stream.drain()
    assert live_table.table.rows().isEmpty()
