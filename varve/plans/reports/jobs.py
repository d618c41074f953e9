"""Reporting jobs over ``stored_posts`` and ``post_extracts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from varve.analytics import authors, dashboard, growth, links, sketches
from varve.runtime.scratch import run_folder
from varve.sources.exports import read_export
from varve.storage.warehouse import Warehouse

# Keys in 0.5% of rows must be reported and keys in 0.4% must not, so use the midpoint.
HEAVY_HITTER_THRESHOLD = 0.0045


def engagement_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the dashboard's engagement metrics by flair and format, including all subtotals."""
    posts_df = read_export(spark, sf_dir, "stored_posts")
    return dashboard.engagement_by_flair_and_format(posts_df, run_folder(spark, "cube"))


def domain_monthly_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each domain's monthly share of link posts."""
    return dashboard.monthly_domain_shares(
        read_export(spark, sf_dir, "stored_posts"), run_folder(spark, "shares")
    )


def top_posts_per_flair_week(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten posts per flair and week."""
    return dashboard.weekly_top_posts(read_export(spark, sf_dir, "stored_posts"))


def posting_heatmap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate post volume and performance by local weekday and hour."""
    return dashboard.posting_hours(
        read_export(spark, sf_dir, "stored_posts"), run_folder(spark, "heatmap")
    )


def daily_flair_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gap-filled daily post counts per flair, with a seven-day moving average and a running total."""
    return dashboard.daily_flair_series(read_export(spark, sf_dir, "stored_posts"))


def flair_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the twenty most distinctive title words for each flair."""
    return dashboard.distinctive_words_by_flair(
        read_export(spark, sf_dir, "stored_posts")
    )


def author_leaderboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all authors by total score, including their top post and most frequent flair."""
    return authors.leaderboard(
        read_export(spark, sf_dir, "stored_posts"), run_folder(spark, "leaderboard")
    )


def author_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the authors in each weekly cohort who post again in later weeks."""
    return authors.weekly_retention(read_export(spark, sf_dir, "stored_posts"))


def reposted_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find links reposted within a week and compare each repost with the link's first post in that window."""
    return links.reposts(
        read_export(spark, sf_dir, "stored_posts"), run_folder(spark, "reposts")
    )


def crosspost_roots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each crosspost to the root post of its chain."""
    return links.crosspost_origins(
        read_export(spark, sf_dir, "stored_posts"), run_folder(spark, "crossposts")
    )


def link_sharing_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find groups of authors connected by shared links, a possible sign of coordinated promotion."""
    return links.sharing_groups(
        read_export(spark, sf_dir, "stored_posts"), run_folder(spark, "sharing-groups")
    )


def domain_authority(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score domains by the reputation of the authors who link to them."""
    return links.site_authority(
        read_export(spark, sf_dir, "stored_posts"), run_folder(spark, "authority")
    )


def score_velocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each post's rate of score change between observations."""
    return growth.velocity(
        read_export(spark, sf_dir, "post_extracts"), run_folder(spark, "velocity")
    )


def score_at_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each post's last known metrics as of 1, 6 and 24 hours after creation, for like-for-like comparison."""
    return growth.metrics_at_ages(
        read_export(spark, sf_dir, "post_extracts"), run_folder(spark, "ages")
    )


def approx_distinct_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct posts and authors per flair, daily and overall, from persisted daily sketches."""
    warehouse = Warehouse(run_folder(spark, "reach"))
    warehouse.write(
        "daily_sketches",
        sketches.daily_reach_sketches(read_export(spark, sf_dir, "post_extracts")),
    )
    return sketches.reach(warehouse.read("daily_sketches"))


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile scores for each domain."""
    return sketches.score_quantiles(read_export(spark, sf_dir, "stored_posts"))


def approx_heavy_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the heavy-hitter posts, authors and domains in the observations that would skew a merge."""
    observations_df = read_export(spark, sf_dir, "post_extracts")
    return sketches.find_heavy_hitters(
        observations_df, ["post_id", "author", "domain"], HEAVY_HITTER_THRESHOLD
    )
