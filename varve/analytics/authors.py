"""Author leaderboard and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct

from varve.functions.columns import most_frequent, sum_or_zero
from varve.functions.times import utc_week
from varve.operators.joins import lookup_join
from varve.operators.quantiles import with_cumulative_counts
from varve.posts import has_known_author
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep


def leaderboard(posts_df: DataFrame, scratch_dir: SharedPath) -> DataFrame:
    """Rank authors by total score and include each author's top-scoring post and most frequent flair.

    Ties share a rank. Ranks are computed from a histogram of the totals to avoid a single-partition sort.
    """
    # Taking the min of this struct selects the highest score (nulls last), breaking ties by the smallest post_id.
    best_post_sort_key = struct(
        col("score").isNull(), -col("score").cast("bigint"), "post_id"
    )
    totals_df = (
        posts_df.where(has_known_author())
        .groupBy("author", "flair")
        .agg(
            count("*").alias("posts"),
            F.sum("score").alias("score"),
            F.sum("comments").alias("comments"),
            F.min(best_post_sort_key).alias("best"),
        )
        .groupBy("author")
        .agg(
            F.sum("posts").alias("posts"),
            sum_or_zero("score").alias("score_sum"),
            sum_or_zero("comments").alias("comments_sum"),
            F.min("best")["post_id"].alias("best_post_id"),
            most_frequent("flair", "posts").alias("top_flair"),
        )
    )
    authors_df = keep(totals_df, scratch_dir).rows
    histogram_df = with_cumulative_counts(
        authors_df.groupBy("score_sum").count(), [], "score_sum", "count", scratch_dir
    )
    rank_lookup = keep(
        histogram_df.select("score_sum", (col("above") + 1).alias("rank")), scratch_dir
    )
    return lookup_join(authors_df, rank_lookup, "score_sum").select(
        "author",
        "posts",
        "score_sum",
        "comments_sum",
        "rank",
        "best_post_id",
        "top_flair",
    )


def weekly_retention(posts_df: DataFrame) -> DataFrame:
    """Compute weekly author retention, with cohorts defined by the week of each author's first post."""
    cohort_week = F.min("week").over(Window.partitionBy("author"))
    # Every author in a cohort is active in its first week, so the maximum active count is the cohort size.
    cohort_size = F.max("active_authors").over(Window.partitionBy("cohort_week"))
    return (
        posts_df.where(has_known_author() & col("created_utc").isNotNull())
        .select("author", utc_week("created_utc").alias("week"))
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_authors"))
        .withColumn("cohort_authors", cohort_size)
        .withColumn("retention", col("active_authors") / col("cohort_authors"))
    )
