"""Dashboard aggregations over the clean posts table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    desc_nulls_last,
    explode,
    hour,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
)

from varve.functions.columns import sum_or_zero
from varve.functions.text import distinct_words
from varve.functions.times import (
    HOUR,
    add_duration,
    to_utc_ntz,
    utc_day,
    utc_month,
    utc_week,
)
from varve.operators.quantiles import median, percentile, with_cumulative_counts
from varve.operators.ranking import top_per_key
from varve.operators.reshape import stack
from varve.posts import is_link_post, post_format
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep

LOCAL_OFFSET = 8 * HOUR
_HOURS_PER_WEEK = 168


def engagement_by_flair_and_format(posts: DataFrame, scratch: SharedPath) -> DataFrame:
    """Compute totals, distinct authors and the exact median score by flair and format, with all subtotals.

    Posts are pre-aggregated by score and authors are deduplicated before expanding to the four grouping sets.
    """
    group_cols = ["level", "flair", "format"]
    posts_with_format = posts.withColumn("format", post_format())
    by_score = posts_with_format.groupBy("flair", "format", "score").agg(
        count("*").alias("posts"),
        F.sum("comments").alias("comments"),
        F.sum("upvote_ratio").alias("ratio_sum"),
        count("upvote_ratio").alias("ratios"),
    )
    sums = [
        F.sum(name).alias(name) for name in ("posts", "comments", "ratio_sum", "ratios")
    ]
    by_group_and_score = (
        _expand_grouping_sets(by_score).groupBy(*group_cols, "score").agg(*sums)
    )
    histogram = with_cumulative_counts(
        by_group_and_score, group_cols, "score", "posts", scratch
    )
    authors = _expand_grouping_sets(
        posts_with_format.select("flair", "format", "author").distinct()
    ).distinct()
    grand_total = posts.sparkSession.range(1).select(lit("total").alias("level"))
    return (
        histogram.unionByName(authors, allowMissingColumns=True)
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            sum_or_zero("posts").alias("posts"),
            count("author").alias("authors"),
            sum_or_zero(col("score") * col("posts")).alias("score_sum"),
            sum_or_zero("comments").alias("comments_sum"),
            try_divide(F.sum("ratio_sum"), F.sum("ratios")).alias("mean_ratio"),
            median("score").alias("median_score"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    flair_col = col("flair")
    format_col = col("format")
    null_col = lit(None).cast("string")
    grouping_sets = {
        "flair_format": {"flair": flair_col, "format": format_col},
        "flair": {"flair": flair_col, "format": null_col},
        "format": {"flair": null_col, "format": format_col},
        "total": {"flair": null_col, "format": null_col},
    }
    return stack(df, df.drop("flair", "format").columns, "level", grouping_sets)


def monthly_domain_shares(posts: DataFrame, scratch: SharedPath) -> DataFrame:
    """Compute each domain's share of link posts per month, along with its share in the previous month."""
    monthly = (
        posts.dropna(subset=["domain", "created_utc"])
        .where(is_link_post())
        .groupBy(utc_month("created_utc").alias("month_start"), "domain")
        .agg(count("*").alias("posts"), sum_or_zero("score").alias("score_sum"))
    )
    monthly = keep(monthly, scratch).rows
    prev = lag(struct("month_start", "posts")).over(
        Window.partitionBy("domain").orderBy("month_start")
    )
    previous_posts = when(
        add_months(prev["month_start"], 1) == col("month_start"), prev["posts"]
    ).otherwise(0)
    # Safe to broadcast: one row per calendar month, regardless of post volume.
    totals = monthly.groupBy("month_start").agg(F.sum("posts").alias("total"))
    previous_totals = totals.select(add_months("month_start", 1), "total").toDF(
        "month_start", "previous_total"
    )
    return (
        monthly.withColumn("previous_posts", previous_posts)
        .join(broadcast(totals), "month_start", "left")
        .join(broadcast(previous_totals), "month_start", "left")
        .select(
            *monthly.columns,
            (col("posts") / col("total")).alias("share"),
            (col("previous_posts") / col("previous_total")).alias("previous_share"),
        )
    )


def weekly_top_posts(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top posts per flair and week, ranked by score and then comment count."""
    scored = posts.dropna(subset=["created_utc", "score"]).withColumn(
        "week_start", utc_week("created_utc")
    )
    order_by = [desc("score"), desc_nulls_last("comments"), "post_id"]
    return top_per_key(scored, ["week_start", "flair"], order_by, top_n).select(
        "week_start", "flair", "rank", "post_id", "title", "author", "score", "comments"
    )


def posting_hours(
    posts: DataFrame, scratch: SharedPath, utc_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Aggregate post counts and engagement by local weekday and hour, including empty hours. Monday is weekday 1."""
    local_ts = to_utc_ntz(add_duration("created_utc", utc_offset))
    by_score = (
        posts.dropna(subset=["created_utc"])
        .groupBy((weekday(local_ts) * 24 + hour(local_ts)).alias("slot"), "score")
        .agg(
            count("*").alias("posts"),
            F.sum("comments").alias("comments"),
            count("comments").alias("commented"),
        )
    )
    all_slots = posts.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).toDF("slot")
    return (
        with_cumulative_counts(by_score, ["slot"], "score", "posts", scratch)
        .unionByName(all_slots, allowMissingColumns=True)
        .groupBy(
            (col("slot") / 24 + 1).cast("int").alias("weekday"),
            (col("slot") % 24).cast("int").alias("hour"),
        )
        .agg(
            sum_or_zero("posts").alias("posts"),
            try_divide(F.sum(col("score") * col("at")), F.sum("at")).alias(
                "mean_score"
            ),
            try_divide(F.sum("comments"), F.sum("commented")).alias("mean_comments"),
            percentile("score", 90).alias("p90_score"),
        )
    )


def daily_flair_series(posts: DataFrame) -> DataFrame:
    """Build a daily time series of posts per flair, with a seven-day moving average and a running total.

    Missing days between a flair's first and last post are filled with zeros.
    """
    flair_window = Window.partitionBy("flair").orderBy("created_day")
    daily = (
        posts.dropna(subset=["flair", "created_utc"])
        .groupBy("flair", utc_day("created_utc").alias("created_day"))
        .agg(count("*").alias("posts"), sum_or_zero("score").alias("score_sum"))
        .withColumn(
            "quiet_until",
            coalesce(
                date_sub(lead("created_day").over(flair_window), 1), "created_day"
            ),
        )
    )
    days = posexplode(sequence("created_day", "quiet_until")).alias(
        "quiet", "created_day"
    )
    gap_filled = daily.select("flair", days, "posts", "score_sum").withColumns(
        {
            name: when(col("quiet") == 0, col(name)).otherwise(0)
            for name in ("posts", "score_sum")
        }
    )
    return gap_filled.drop("quiet").withColumns(
        {
            "posts_7d_mean": F.sum("posts").over(flair_window.rowsBetween(-6, 0)) / 7,
            "posts_to_date": F.sum("posts").over(
                flair_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def distinctive_words_by_flair(posts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each flair's most frequent title words among those that occur mostly under that flair.

    Only one flair can have the majority of a word's occurrences, so a single aggregation finds both that flair and
    the word's total, avoiding a join.
    """
    distinctive_words = (
        posts.dropna(subset=["flair", "title"])
        .select("flair", explode(distinct_words("title")).alias("word"))
        .groupBy("flair", "word")
        .agg(count("*").alias("posts"))
        .groupBy("word")
        .agg(
            F.max(struct("posts", "flair")).alias("owner"),
            F.sum("posts").alias("all_posts"),
        )
        .select("word", "owner.*", "all_posts")
        .where(col("posts") * 2 > col("all_posts"))
    )
    ranked = top_per_key(distinctive_words, ["flair"], [desc("posts"), "word"], top_n)
    return ranked.select("flair", "rank", "word", "posts", "all_posts")
