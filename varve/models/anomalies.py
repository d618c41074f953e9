"""Detect posts whose vote or comment growth is anomalous compared with posts of a similar age."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    grouping_id,
    hypot,
    lit,
    log2,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from varve.analytics.growth import steps
from varve.functions.columns import log1p_count
from varve.functions.parsing import parse_utc_seconds
from varve.functions.times import hours_between
from varve.runtime.paths import SharedPath

MIN_STEPS_PER_BUCKET = 30
# The standard cutoff for robust z-scores (Iglewicz and Hoaglin, 1993).
SEVERITY_THRESHOLD = 3.5
_BY_AGE_AND_LENGTH, _BY_AGE, _OVERALL = 0, 1, 3
_DELTA_COLUMNS = ("votes", "comments", "imbalance")
# The median and one standard deviation on either side, assuming normally distributed deltas.
_QUANTILES = [0.16, 0.5, 0.84]
_QUANTILE_ACCURACY = 500
# Sites fuzz displayed counts by a few percent, and small counts by a vote or two.
_FUZZ_RATIO = 0.05
_FUZZ_COUNT = 2


def growth_steps(observations: DataFrame, scratch: SharedPath) -> DataFrame:
    """Return the steps between a post's observations, with log-scale deltas and buckets for post age and step duration.

    Buckets are powers of two in minutes, so there are fewer than 40 x 40 of them regardless of data volume.
    """
    with_created = observations.withColumn("created", parse_utc_seconds("created_utc"))
    vote_delta = log1p_count("score") - log1p_count("previous.score")
    has_counts = col("comments").isNotNull() & col("previous.comments").isNotNull()
    comment_delta = when(
        has_counts, log1p_count("comments") - log1p_count("previous.comments")
    )
    age = hours_between(
        coalesce("created", "previous.created"), "previous.extracted_time"
    )
    return steps(with_created, scratch, ["score", "comments", "created"]).select(
        "post_id",
        "extracted_time",
        col("previous.score").alias("score_before"),
        col("score").alias("score_after"),
        col("previous.comments").alias("comments_before"),
        col("comments").alias("comments_after"),
        when(age.isNotNull(), _time_bucket(age)).otherwise(-1).alias("age_band"),
        _time_bucket(hours_between("previous.extracted_time", "extracted_time")).alias(
            "length_band"
        ),
        vote_delta.alias("votes"),
        comment_delta.alias("comments"),
        when(
            has_counts, greatest(vote_delta, lit(0)) - greatest(comment_delta, lit(0))
        ).alias("imbalance"),
    )


def fit_growth_baseline(deltas: DataFrame) -> DataFrame:
    """Compute the median and robust standard deviation of each delta at three rollup levels.

    Level 0 groups by age and duration, level 1 by age, and level 3 covers all steps. Buckets with too few steps are
    dropped and fall back to the next level. Unknown age is treated as its own bucket.
    """

    def robust_stats(delta_col: str) -> Column:
        quantiles = percentile_approx(delta_col, _QUANTILES, _QUANTILE_ACCURACY)
        return struct(
            quantiles[1].alias("middle"),
            ((quantiles[2] - quantiles[0]) / 2).alias("spread"),
        ).alias(delta_col)

    bucket_cols = ["age_band", "length_band"]
    return (
        deltas.rollup(*bucket_cols)
        .agg(
            grouping_id().alias("level"),
            count("*").alias("steps"),
            struct(*map(robust_stats, _DELTA_COLUMNS)).alias("usual"),
        )
        .where((col("steps") >= MIN_STEPS_PER_BUCKET) | (col("level") == _OVERALL))
    )


def flag_posts(
    deltas: DataFrame, baseline: DataFrame, threshold: float = SEVERITY_THRESHOLD
) -> DataFrame:
    """Return each flagged post's anomalous step count and its most severe step, with ``signal`` and ``severity``.

    Severity is a robust z-score against the baseline. Its scale includes small-count noise, so going from 1 point to 3
    is not anomalous, while going from 1,000 to 3,000 may be. A step with a rare duration falls back to the baseline
    for its age, and one with a rare age falls back to the overall baseline.
    """
    by_bucket = baseline.where(col("level") == _BY_AGE_AND_LENGTH)
    by_age = baseline.where(col("level") == _BY_AGE).select(
        "age_band", col("usual").alias("usual_at_age")
    )
    overall = baseline.where(col("level") == _OVERALL).select("usual").scalar()
    vote_noise = _noise_variance("votes", "score_before")
    comment_noise = _noise_variance("comments", "comments_before")
    imbalance = _spike_severity("imbalance", vote_noise + comment_noise)
    severities = {
        "vote_surge": _spike_severity("votes", vote_noise),
        "comment_surge": _spike_severity("comments", comment_noise),
        "votes_without_comments": imbalance,
        "comments_without_votes": -imbalance,
        "vote_drop": _drop_severity("votes", "score_before"),
        "comment_drop": _drop_severity("comments", "comments_before"),
    }
    worst = greatest(
        *(
            struct(col(name).alias("severity"), lit(name).alias("signal"))
            for name in severities
        )
    )
    detail_cols = [
        "extracted_time",
        "score_before",
        "score_after",
        "comments_before",
        "comments_after",
    ]
    return (
        deltas.join(broadcast(by_bucket), ["age_band", "length_band"], "left")
        .join(broadcast(by_age), "age_band", "left")
        .withColumn("usual", coalesce("usual", "usual_at_age", overall))
        .withColumns(severities)
        # Use explode because a filter would inline all the expressions above and be too large for the JVM to compile.
        .withColumn(
            "worst", explode(when(greatest(*severities) >= threshold, array(worst)))
        )
        .groupBy("post_id")
        .agg(
            count("*").alias("unusual_steps"),
            F.max(struct("worst.*", *detail_cols)).alias("step"),
        )
        .select("post_id", "unusual_steps", "step.*")
    )


def _time_bucket(hours: Column) -> Column:
    return floor(log2(1 + greatest(hours * 60, lit(0))))


def _log_increment(count_col: str) -> Column:
    """Approximate the log-scale change caused by one additional vote or comment."""
    return 1 / (1 + greatest(count_col, lit(0.0)))


def _noise_variance(delta_col: str, before_col: str) -> Column:
    """Estimate a delta's variance due to counting noise in the baseline growth and to integer rounding."""
    return (
        F.abs(col("usual")[delta_col]["middle"]) + _log_increment(before_col)
    ) * _log_increment(before_col)


def _spike_severity(delta_col: str, noise_variance: Column) -> Column:
    median = col("usual")[delta_col]["middle"]
    spread = col("usual")[delta_col]["spread"]
    return (col(delta_col) - median) / sqrt(
        spread * spread + noise_variance + _FUZZ_RATIO**2
    )


def _drop_severity(delta_col: str, before_col: str) -> Column:
    return -col(delta_col) / hypot(
        _FUZZ_COUNT * _log_increment(before_col), lit(_FUZZ_RATIO)
    )
