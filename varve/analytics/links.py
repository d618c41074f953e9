"""Link analysis for posts, authors and domains."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, substr, when

from varve.functions.columns import any_of
from varve.functions.times import HOUR, add_duration, whole_seconds_between
from varve.operators import graphs
from varve.operators.joins import detect_hot_keys, lookup_join
from varve.operators.running import split_into_range_slices, with_running_aggregates
from varve.posts import has_known_author, is_link_post, normalized_url
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep

POST_URL = "https://forum.example/p/"
REPOST_WINDOW = 168 * HOUR


def reposts(
    posts: DataFrame, scratch: SharedPath, window: timedelta = REPOST_WINDOW
) -> DataFrame:
    """Find posts whose link was already posted within the lookback window and compare each with the earliest match.

    A sweep-line pass per link avoids a self-join. Each post emits a creation event and, one window later, an expiry
    event. At a creation event, the running sum counts the posts in the window, and the next post to expire is the
    oldest of them. The cost stays linear even for very popular links.
    """
    post = struct("created_utc", "post_id", "author", "score")
    link_posts = posts.withColumn("link", normalized_url()).dropna(
        subset=["link", "created_utc"]
    )
    events = (
        link_posts.select("link", "post_id", "created_utc", "author", "score")
        .withColumn("expires", explode(lit([False, True])))
        .withColumn(
            "time",
            when(col("expires"), add_duration("created_utc", window)).otherwise(
                col("created_utc")
            ),
        )
    )
    order_by = ["time", "expires", "post_id"]
    event_stats = with_running_aggregates(
        split_into_range_slices(
            events,
            ["link"],
            order_by,
            scratch,
            only=detect_hot_keys(link_posts, "link"),
        ),
        ["link"],
        order_by,
        before={"earlier_posts": (F.sum, when(col("expires"), -1).otherwise(1))},
        after={"original": (F.min, when(col("expires"), post))},
    )
    original = col("original")
    return event_stats.where(~col("expires") & (col("earlier_posts") > 0)).select(
        "post_id",
        "link",
        "earlier_posts",
        original["post_id"].alias("original_post_id"),
        whole_seconds_between(original["created_utc"], "created_utc").alias(
            "seconds_after"
        ),
        any_of([has_known_author() & (col("author") == original["author"])]).alias(
            "same_author"
        ),
        (col("score").cast("bigint") - original["score"]).alias("score_gain"),
    )


def crosspost_origins(
    posts: DataFrame, scratch: SharedPath, url_prefix: str = POST_URL
) -> DataFrame:
    """Return the parent, root and chain depth of each post that links to another stored post."""
    edges = (
        posts.where(col("url").startswith(url_prefix))
        .select(
            col("post_id").alias("node"),
            substr("url", lit(len(url_prefix) + 1)).alias("parent"),
        )
        .where(col("node") != col("parent"))
    )
    stored_ids = posts.select(col("post_id").alias("parent"))
    parents = keep(
        edges.select("parent").distinct().join(stored_ids, "parent"), scratch
    )
    chains = graphs.find_roots(lookup_join(edges, parents, "parent"), scratch)
    return chains.withColumn("depth", col("depth").cast("int")).toDF(
        "post_id", "parent_id", "root_id", "depth"
    )


def sharing_groups(posts: DataFrame, scratch: SharedPath) -> DataFrame:
    """Group authors who posted the same links into connected components.

    Each author of a link is connected to that link's minimum author rather than to every other author. This gives
    the same components with only one edge per author and link.
    """
    author_links = (
        posts.where(has_known_author())
        .select("author", normalized_url().alias("link"))
        .dropna()
        .distinct()
    )
    author_links = keep(author_links, scratch).rows
    by_link = author_links.groupBy("link").agg(
        F.min("author").alias("other"), count("*").alias("authors")
    )
    shared_links = keep(by_link.where(col("authors") > 1).drop("authors"), scratch)
    edges = keep(
        lookup_join(author_links, shared_links, "link")
        .groupBy(col("author").alias("node"), "other")
        .count(),
        scratch,
    )
    members = graphs.connected_components(edges.rows, scratch)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_author"), count("*").alias("group_size")
    )
    return (
        lookup_join(members, keep(groups, scratch), "component")
        .join(
            edges.rows.groupBy("node").agg(F.sum("count").alias("shared_links")), "node"
        )
        .select(
            col("node").alias("author"), "group_author", "group_size", "shared_links"
        )
    )


def site_authority(
    posts: DataFrame, scratch: SharedPath, iterations: int = 20
) -> DataFrame:
    """Compute each linked domain's HITS authority score, with authors as hubs.

    A domain scores high if the authors linking to it also link to other high-authority domains.
    """
    link_posts = posts.where(
        has_known_author() & is_link_post() & col("domain").isNotNull()
    )
    edges = link_posts.select(
        col("author").alias("hub"), col("domain").alias("target")
    ).distinct()
    return graphs.compute_authority_scores(edges, iterations, scratch).toDF(
        "domain", "authors", "authority"
    )
