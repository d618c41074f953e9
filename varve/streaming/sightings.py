"""Live tables built from the sightings stream.

Late data is always accepted, so there are no watermarks, and tables that deduplicate keep state for every
sighting. The latest windows are always visible.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    timestamp_micros,
    unix_micros,
    when,
)

from varve.functions.columns import any_of, alias_columns
from varve.functions.times import (
    DAY,
    HOUR,
    period_start,
    add_duration,
    whole_seconds_between,
)
from varve.operators.changes import CHANGE_TYPE, DELETE, POST_IMAGE, VERSION
from varve.operators.joins import LookupJoin, prefilter_by_keys
from varve.operators.ranges import build_range_filter
from varve.operators.ranking import top_per_key
from varve.posts import has_known_author
from varve.quality.rules import Suite
from varve.runtime.caching import cached
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import MaterializedResult, measure_size_bytes
from varve.storage.keyed import KeyedTable
from varve.storage.versioned import Origin, VersionedTable
from varve.streaming.arrivals import deduplicate_by_key, deduplicate_rows
from varve.streaming.live import (
    LiveTable,
    build_totals_table,
    appended,
    build_summary_table,
    build_upsert_table,
)
from varve.streaming.runner import Stream

MILESTONES = [100, 1_000, 10_000]
TRENDING_TOP_N = 5
TRENDING_WINDOW = DAY
TRENDING_SLIDE = 6 * HOUR
SESSION_GAP = 6 * HOUR
LATENESS_THRESHOLD = DAY
ALERT_MIN_ROWS = 20
ALERT_RATE_DENOMINATOR = 10
BREAKOUT_MIN_POSTS = 3

_SIGHTING_KEY = ["post_id", "extracted_time"]


def first_sightings(sightings: DataFrame, folder: SharedPath) -> LiveTable:
    """Deduplicate sightings by post and extraction time, keeping the first row received."""
    valid_df = sightings.dropna(subset=_SIGHTING_KEY).select(
        *_SIGHTING_KEY, "batch_no", "line_id", "score", "upvote_ratio", "comments"
    )
    return appended(folder, deduplicate_by_key(valid_df, _SIGHTING_KEY))


def score_milestones(sightings: DataFrame, folder: SharedPath) -> LiveTable:
    """Emit one alert the first time a post is seen to reach each score milestone. Alerts are never updated."""
    reached_milestones = F.filter(
        lit(MILESTONES), lambda milestone: milestone <= col("score")
    )
    milestones_df = sightings.dropna(subset=_SIGHTING_KEY).select(
        "post_id",
        explode(reached_milestones).alias("milestone"),
        "batch_no",
        "extracted_time",
        "line_id",
        "score",
    )
    return appended(
        folder,
        deduplicate_by_key(milestones_df, ["post_id", "milestone"]).drop("line_id"),
    )


def hourly_activity(sightings: DataFrame, folder: SharedPath) -> LiveTable:
    """Compute the distinct line count, distinct post count and maximum score per hour and flair.

    Each row is exploded into a line row and a post row, so one deduplication state serves both exact counts.
    """
    is_line_row = col("as_line")
    exploded_df = (
        sightings.dropna(subset=_SIGHTING_KEY)
        .withColumn("as_line", explode(lit([True, False])))
        .select(
            period_start("extracted_time", HOUR).alias("window_start"),
            "flair",
            when(is_line_row, col("line_id")).alias("line_id"),
            when(is_line_row, col("score")).alias("score"),
            when(~is_line_row, col("post_id")).alias("post_id"),
        )
    )
    increments_df = deduplicate_rows(exploded_df).select(
        "window_start",
        "flair",
        col("line_id").isNotNull().cast("bigint").alias("sightings"),
        col("post_id").isNotNull().cast("bigint").alias("posts"),
        col("score").alias("max_score"),
    )
    totals = {
        "sightings": F.sum("sightings"),
        "posts": F.sum("posts"),
        "max_score": F.max("max_score"),
    }
    return build_totals_table(folder, increments_df, totals)


def quality_alerts(sightings: DataFrame, folder: SharedPath, suite: Suite) -> LiveTable:
    """Compute the hourly share of rows failing a quality rule, and alert if it is high and there are enough rows."""
    row_count = col("row_count")
    failed_count = col("failing_rows")
    hourly_df = (
        sightings.dropna(subset=["extracted_time"])
        .groupBy(period_start("extracted_time", HOUR).alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(suite.broken(dict(sightings.dtypes))).alias("failing_rows"),
        )
        .withColumn("failing_share", failed_count / row_count)
        .withColumn(
            "alert",
            (row_count >= ALERT_MIN_ROWS)
            & (failed_count * ALERT_RATE_DENOMINATOR > row_count),
        )
    )
    return build_upsert_table(folder, hourly_df, ["window_start"])


def trending_domains(sightings: DataFrame, folder: SharedPath) -> LiveTable:
    """Rank the top domains by distinct link posts in each sliding window. Only affected windows are re-ranked."""
    links_df = sightings.dropna(subset=[*_SIGHTING_KEY, "domain"]).where(
        ~col("is_self").eqNullSafe("True")
    )
    last_start = period_start("extracted_time", TRENDING_SLIDE)
    window_starts = [
        add_duration(last_start, -i * TRENDING_SLIDE)
        for i in range(TRENDING_WINDOW // TRENDING_SLIDE)
    ]
    windowed_df = links_df.select(
        explode(array(*window_starts)).alias("window_start"), "domain", "post_id"
    )
    schema = {"window_start": "timestamp", "domain": "string", "posts": "bigint"}
    counts = KeyedTable(folder / "counts", schema, ["window_start", "domain"])
    top_domains = KeyedTable(
        folder / "table", {**schema, "rank": "int"}, ["window_start", "rank"]
    )

    def count_posts(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*counts.key).agg(count("*").alias("posts"))

    def update_rankings(batch_counts: MaterializedResult, origin: Origin) -> None:
        counts.accumulate(batch_counts, {"posts": F.sum("posts")}, origin)
        # Safe to broadcast: four rows per calendar day, regardless of the number of posts.
        windows = broadcast(batch_counts.rows.select("window_start").distinct())
        affected_df = counts.rows_around(
            windows, batch_counts.count, ["window_start"]
        ).join(windows, "window_start", "left_semi")
        top_domains.put(
            top_per_key(
                affected_df, ["window_start"], [desc("posts"), "domain"], TRENDING_TOP_N
            ),
            origin,
        )

    return build_summary_table(
        folder, deduplicate_rows(windowed_df), top_domains, count_posts, update_rankings
    )


def front_page_stays(sightings: DataFrame, folder: SharedPath) -> LiveTable:
    """Sessionise each post's sightings in the listings. A late row can extend a session or merge two.

    Sightings in the same ``SESSION_GAP`` time bucket always share a session. They are pre-aggregated into one span,
    so even the most frequently seen post adds at most four spans per day to the window function that merges them.
    """
    lines = sightings.dropna(subset=_SIGHTING_KEY).select(
        "line_id", *_SIGHTING_KEY, "score"
    )
    schema = {
        "post_id": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "sightings": "bigint",
        "max_score": "int",
    }
    sessions = KeyedTable(folder / "table", schema, ["post_id", "first_seen"])

    def merge_spans(spans: MaterializedResult, origin: Origin) -> None:
        sessions.record(
            _compute_session_changes(
                sessions.rows_around(spans.rows, spans.count, ["post_id"]), spans.rows
            ),
            origin,
        )

    return build_summary_table(
        folder, deduplicate_rows(lines), sessions, _aggregate_spans, merge_spans
    )


def _aggregate_spans(lines: DataFrame) -> DataFrame:
    by_period = lines.groupBy(
        "post_id", period_start("extracted_time", SESSION_GAP).alias("period")
    )
    return by_period.agg(
        F.min("extracted_time").alias("first_seen"),
        F.max("extracted_time").alias("last_seen"),
        count("*").alias("sightings"),
        F.max("score").alias("max_score"),
    ).drop("period")


def _compute_session_changes(stored_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return upserts for sessions that new spans create or extend, and deletes for stored sessions merged into them."""
    combined_df = stored_df.withColumn("is_new", lit(False)).unionByName(
        spans_df.withColumn("is_new", lit(True))
    )
    post_window = Window.partitionBy("post_id").orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        post_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~any_of(
        [col("first_seen") <= add_duration(max_previous_end, SESSION_GAP)]
    )
    stored_start = when(~col("is_new"), col("first_seen"))
    return (
        combined_df.withColumn("start", when(is_session_start, col("first_seen")))
        .withColumn("start", F.max("start").over(post_window))
        .groupBy("post_id", "start")
        .agg(
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
            F.max("max_score").alias("max_score"),
            bool_or("is_new").alias("changed"),
            collect_list(stored_start).alias("stored_starts"),
        )
        .where("changed")
        .withColumn("first_seen", explode(array_union(array("start"), "stored_starts")))
        .withColumn(
            CHANGE_TYPE,
            when(col("first_seen") == col("start"), POST_IMAGE).otherwise(DELETE),
        )
    )


def late_rows(sightings: DataFrame, folder: SharedPath) -> LiveTable:
    """Route late rows to a side table and all other rows to ``on_time``.

    A row is late if it is more than ``LATENESS_THRESHOLD`` behind the high-water mark, the latest event time in all
    earlier batches. The mark is committed last, together with the on-time rows, so it stays consistent with both
    tables across restarts.
    """
    schema = dict(sightings.drop(VERSION).dtypes)
    on_time_table = VersionedTable(folder / "on_time", schema)
    late_table = VersionedTable(
        folder / "late",
        {**schema, "high_mark": "timestamp", "seconds_behind": "bigint"},
    )
    is_late = any_of(
        [add_duration("extracted_time", LATENESS_THRESHOLD) < col("high_mark")]
    )

    def route_batch(batch: DataFrame, origin: Origin) -> None:
        if on_time_table.position(origin.writer) == origin.batch:
            return
        high_water_mark, marks_by_batch = (
            on_time_table.latest_note().get("high_mark"),
            {},
        )
        for batch_no, max_event_time in sorted(
            batch.groupBy("batch_no")
            .agg(F.max(unix_micros("extracted_time")))
            .collect()
        ):
            marks_by_batch[batch_no] = high_water_mark
            high_water_mark = max(
                (
                    time
                    for time in (high_water_mark, max_event_time)
                    if time is not None
                ),
                default=None,
            )
        mark_lookup = map_from_arrays(
            lit(list(marks_by_batch)), lit(list(marks_by_batch.values()))
        ).cast("map<bigint,bigint>")
        annotated_df = batch.withColumn(
            "high_mark", timestamp_micros(mark_lookup[col("batch_no")])
        )
        lag_seconds = whole_seconds_between("extracted_time", "high_mark")
        late_table.append(
            annotated_df.where(is_late).withColumn("seconds_behind", lag_seconds),
            origin,
        )
        on_time_table.append(
            annotated_df.where(~is_late),
            origin,
            {origin.batch: {"high_mark": high_water_mark}},
        )

    return LiveTable(
        Stream(folder.name, sightings, route_batch, folder / "checkpoint"), late_table
    )


def breakout_posts(
    sightings: DataFrame, folder: SharedPath, stored_posts: DataFrame
) -> LiveTable:
    """Track new posts that exceed their author's best stored score. Baselines are fixed at initial stream setup."""
    baselines = VersionedTable(
        folder / "previous_bests", {"author": "string", "previous_best": "int"}
    )
    if baselines.latest_version() is None:
        by_author = stored_posts.where(has_known_author()).groupBy("author")
        author_stats_df = by_author.agg(
            F.max("score").alias("previous_best"), count("score").alias("posts")
        )
        baselines.append(author_stats_df.where(col("posts") >= BREAKOUT_MIN_POSTS))
    baseline_size_bytes = measure_size_bytes(baselines.rows())
    schema = {
        "post_id": "string",
        **baselines.schema,
        "peak_score": "int",
        "first_beaten_at": "timestamp",
    }
    breakouts = KeyedTable(folder / "table", schema, ["post_id", "author"])
    totals = {
        "previous_best": F.max("previous_best"),
        "peak_score": F.max("peak_score"),
        "first_beaten_at": F.min("first_beaten_at"),
    }

    def find_candidates(batch: DataFrame) -> DataFrame:
        scores_df = batch.withColumnsRenamed(
            {"score": "peak_score", "extracted_time": "first_beaten_at"}
        )
        return (
            LookupJoin.plan(batch, "author", baseline_size_bytes)(
                scores_df, baselines.rows(), drop_copies=True
            )
            .where(col("peak_score") > col("previous_best"))
            .groupBy("post_id", "author")
            .agg(*alias_columns(totals))
        )

    def record_breakouts(candidates: MaterializedResult, origin: Origin) -> None:
        ids_in_range = stored_posts.select("post_id").where(
            build_range_filter(candidates.rows, "post_id")
        )
        existing_ids = prefilter_by_keys(
            ids_in_range, candidates.rows, ["post_id"], candidates.count
        )
        with cached(
            candidates.rows.join(existing_ids, "post_id", "left_anti")
        ) as new_posts:
            breakouts.accumulate(replace(candidates, rows=new_posts), totals, origin)

    valid_df = sightings.dropna(subset=["post_id", "score"]).where(has_known_author())
    return build_summary_table(
        folder,
        valid_df.select(*_SIGHTING_KEY, "author", "score"),
        breakouts,
        find_candidates,
        record_breakouts,
    )
