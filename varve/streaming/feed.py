"""Live tables derived from the change feed of the clean posts table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from varve.functions.json_text import row_as_json
from varve.operators.changes import (
    CHANGE_TYPE,
    DELETE,
    POST_IMAGE,
    PRE_IMAGE,
    VERSION,
    is_change,
    writes_row,
)
from varve.runtime.paths import SharedPath
from varve.streaming.arrivals import ARRIVAL_TIME, deduplicate_rows, with_arrival_time
from varve.streaming.live import LiveTable, build_totals_table, appended

EDITABLE_TEXT_COLUMNS = ["title", "author", "flair", "selftext"]


def flair_totals(feed: DataFrame, folder: SharedPath) -> LiveTable:
    """Maintain post, score and comment totals per flair: add inserts and post-images, subtract deletes and pre-images."""
    sign = when(writes_row(), 1).when(is_change(DELETE, PRE_IMAGE), -1).cast("bigint")
    changes_df = feed.where(sign.isNotNull()).select(
        "post_id", CHANGE_TYPE, VERSION, "flair", "score", "comments"
    )
    metrics = {
        "posts": lit(1),
        "score_sum": col("score"),
        "comments_sum": col("comments"),
    }
    deltas_df = deduplicate_rows(changes_df).select(
        "flair",
        *(
            (sign * coalesce(metric, lit(0))).alias(name)
            for name, metric in metrics.items()
        ),
    )
    return build_totals_table(
        folder, deltas_df, {name: F.sum(name) for name in metrics}
    )


def update_deltas(feed: DataFrame, folder: SharedPath) -> LiveTable:
    """Emit one event per update describing what changed, as soon as both its pre-image and post-image have arrived.

    The state store holds a SHA-256 digest instead of the text columns, so entries stay small regardless of post size.
    """
    image = struct(ARRIVAL_TIME, "score", "comments", "upvote_ratio", "text")
    image_pairs_df = (
        with_arrival_time(feed.where(is_change(PRE_IMAGE, POST_IMAGE)))
        .withColumn("text", unhex(sha2(row_as_json(EDITABLE_TEXT_COLUMNS), 256)))
        .groupBy("post_id", VERSION)
        .agg(
            F.min(when(is_change(PRE_IMAGE), image)).alias("before"),
            F.min(when(is_change(POST_IMAGE), image)).alias("after"),
            F.max(ARRIVAL_TIME).alias(ARRIVAL_TIME),
        )
    )
    before, after = col("before"), col("after")
    is_newly_complete = greatest(before[ARRIVAL_TIME], after[ARRIVAL_TIME]) == col(
        ARRIVAL_TIME
    )

    def compute_delta(name: str, data_type: str) -> Column:
        return after[name].cast(data_type) - before[name]

    events_df = image_pairs_df.where(
        before.isNotNull() & after.isNotNull() & is_newly_complete
    ).select(
        "post_id",
        col(VERSION).alias("feed_version"),
        compute_delta("score", "bigint").alias("score_delta"),
        compute_delta("comments", "bigint").alias("comments_delta"),
        compute_delta("upvote_ratio", "double").alias("ratio_delta"),
        (before["text"] != after["text"]).alias("text_changed"),
    )
    return appended(folder, events_df)
