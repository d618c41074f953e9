"""Reports on how posts change between observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from varve.functions.columns import alias_columns
from varve.functions.parsing import parse_utc_seconds
from varve.functions.times import HOUR, hours_between, add_duration
from varve.operators.joins import detect_hot_keys, lookup_join
from varve.operators.reshape import stack
from varve.operators.running import split_into_range_slices, with_previous
from varve.posts import METRICS, OBSERVATIONS, latest_observations
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep

AGES_IN_HOURS = (1, 6, 24)
EDITABLE_COLUMNS = ("title", "author", "flair", "domain", "url", "selftext")


def steps(
    observations: DataFrame, scratch: SharedPath, value_cols: Sequence[str] = ("score",)
) -> DataFrame:
    """Pair each scored observation with the post's ``previous`` one, dropping those without a predecessor.

    Observations with the same post and timestamp are deduplicated by keeping the highest ``line_id``.
    """
    scored = observations.dropna(subset=["post_id", "extracted_time", "score"])
    latest_values = {name: max_by(name, "line_id") for name in value_cols}
    deduplicated = scored.groupBy("post_id", "extracted_time").agg(
        *alias_columns(latest_values)
    )
    sliced = split_into_range_slices(
        deduplicated,
        ["post_id"],
        ["extracted_time"],
        scratch,
        only=detect_hot_keys(observations, "post_id"),
    )
    return with_previous(sliced, ["post_id"], ["extracted_time"], value_cols).where(
        col("previous").isNotNull()
    )


def velocity(observations: DataFrame, scratch: SharedPath) -> DataFrame:
    """Compute each post's mean and peak score gain per hour."""
    gain = col("score").cast("bigint") - col("previous.score")
    observed_hours = hours_between(
        F.min("previous.extracted_time"), F.max("extracted_time")
    )
    return (
        steps(observations, scratch)
        .groupBy("post_id")
        .agg(
            count("*").alias("steps"),
            F.sum(gain).alias("score_gain"),
            (F.sum(gain) / observed_hours).alias("mean_rate"),
            F.max(
                gain / hours_between("previous.extracted_time", "extracted_time")
            ).alias("peak_rate"),
            count_if(gain < 0).alias("falling_steps"),
        )
    )


def metrics_at_ages(
    observations: DataFrame, scratch: SharedPath, ages: Sequence[int] = AGES_IN_HOURS
) -> DataFrame:
    """Return each post's latest scored observation as of each age in hours, or nulls if there was none yet.

    The as-of lookup uses one conditional aggregate per age, which avoids sorting or exploding the observations.
    """
    with_post_id = observations.where(col("post_id").isNotNull())
    creation_times = (
        with_post_id.groupBy("post_id")
        .agg(F.min(parse_utc_seconds("created_utc")).alias("created"))
        .dropna()
    )
    metrics = with_post_id.select(
        "post_id", "extracted_time", "line_id", "score", "comments"
    )
    observation = when(
        col("score").isNotNull(),
        struct("extracted_time", "line_id", "score", "comments"),
    )
    latest_by_age = [
        struct(
            lit(age).alias("age_hours"),
            F.max(
                when(
                    col("extracted_time").between(
                        col("created"), add_duration("created", age * HOUR)
                    ),
                    observation,
                )
            ).alias("last"),
        )
        for age in ages
    ]
    return (
        lookup_join(metrics, keep(creation_times, scratch), "post_id", drop_copies=True)
        .groupBy("post_id")
        .agg(array(*latest_by_age).alias("ages"))
        .select("post_id", inline("ages"))
        .select(
            "post_id", "age_hours", "last.extracted_time", "last.score", "last.comments"
        )
    )


def find_text_only_edits(stored_posts: DataFrame, observations: DataFrame) -> DataFrame:
    """Find text edits in each post's latest observation that a merge would skip because the metrics are unchanged."""
    row = struct(*METRICS, *EDITABLE_COLUMNS)
    stored, observed = col("stored"), col("seen")
    unmerged = (
        stored_posts.select("post_id", row.alias("stored"))
        .join(
            latest_observations(observations).select(
                "post_id", "line_id", row.alias("seen")
            ),
            "post_id",
        )
        .where(~OBSERVATIONS.merge_rule.replaces(stored, observed))
    )
    value_pairs = {
        name: {"stored_value": stored[name], "seen_value": observed[name]}
        for name in EDITABLE_COLUMNS
    }
    return (
        stack(unmerged, ["post_id", "line_id"], "column_name", value_pairs)
        .where(~col("stored_value").eqNullSafe(col("seen_value")))
        .select("post_id", "column_name", "stored_value", "seen_value", "line_id")
    )
