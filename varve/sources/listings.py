"""Parse fetched front-page listings: JSON response bodies with posts at ``data.children[].data``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, inline, size, try_variant_get, when

from varve.functions.json_text import json_type, with_json
from varve.functions.parsing import parse_field
from varve.functions.text import clean_text
from varve.functions.times import format_seconds, from_epoch_seconds
from varve.posts import FREE_TEXT_COLUMNS, POST_SCHEMA
from varve.runtime.caching import cached
from varve.runtime.paths import SharedPath
from varve.sources.landing import format_boolean, write_landing_files
from varve.storage.keyed import KeyedTable

# Maps each post column to its source field in the listing.
LISTING_FIELDS = {
    "post_id": "id",
    "title": "title",
    "author": "author",
    "score": "score",
    "upvote_ratio": "upvote_ratio",
    "comments": "num_comments",
    "flair": "link_flair_text",
    "is_video": "is_video",
    "is_self": "is_self",
    "domain": "domain",
    "url": "url",
    "created_utc": "created_utc",
    "selftext": "selftext",
}
_BOOLEAN_FIELDS = ("is_video", "is_self")
# Fields whose JSON type matters stay variants; the others are read as strings.
_POST_TYPE = "struct<{}>".format(
    ", ".join(
        f"{field}: {'variant' if field in (*_BOOLEAN_FIELDS, 'created_utc') else 'string'}"
        for field in LISTING_FIELDS.values()
    )
)

OUTCOME_OK = "ok"
_REPORT_SCHEMA = {
    "fetch_id": "bigint",
    "community": "string",
    "fetched_at": "timestamp",
    "outcome": "string",
}


def with_entries(fetches_df: DataFrame, post_type: str = _POST_TYPE) -> DataFrame:
    """Parse the body into a JSON ``document`` and an ``entries`` array of posts, each null if it cannot be read."""
    children = try_variant_get(
        "document", "$.data.children", f"array<struct<data: {post_type}>>"
    )
    return with_json(fetches_df, "document", "body").withColumn(
        "entries", children["data"]
    )


def with_outcome(fetches_df: DataFrame) -> DataFrame:
    """Replace the body with its ``entries`` and an ``outcome``: ``ok``, or the first reason it yields no posts."""
    has_undated_post = exists(
        "entries", lambda post: ~json_type(post["created_utc"]).eqNullSafe("number")
    )
    outcome = (
        when(col("http_status").isNull() | col("body").isNull(), "no_response")
        .when(~is_successful_fetch(), "http_error")
        .when(col("document").isNull(), "bad_json")
        .when(col("entries").isNull(), "no_listing")
        .when(size("entries") == 0, "empty")
        .when(has_undated_post, "undated_post")
        .otherwise(OUTCOME_OK)
    )
    return (
        with_entries(fetches_df).withColumn("outcome", outcome).drop("body", "document")
    )


def is_successful_fetch() -> Column:
    """Flag fetches that returned a non-error HTTP status."""
    return col("http_status") < 400


def extract_posts(classified_df: DataFrame) -> DataFrame:
    """Flatten the usable fetches from :func:`with_outcome` into one cleaned row of post columns per entry."""
    entries_df = classified_df.select(
        "fetched_at", inline(when(col("outcome") == OUTCOME_OK, col("entries")))
    )
    post_cols = [
        _parse_post_field(name, col(field)).alias(name)
        for name, field in LISTING_FIELDS.items()
    ]
    return entries_df.select(*post_cols, col("fetched_at").alias("extracted_time"))


def _parse_post_field(name: str, field: Column) -> Column:
    if name in FREE_TEXT_COLUMNS:
        return clean_text(field)
    if name in _BOOLEAN_FIELDS:
        return format_boolean(
            when(json_type(field) == "boolean", field.try_cast("boolean"))
        )
    if name == "created_utc":
        return format_seconds(from_epoch_seconds(field.try_cast("double")))
    return parse_field(field, POST_SCHEMA[name])


def unusable_fetches(landing_dir: SharedPath) -> KeyedTable:
    """Return the report table of fetches that produced no posts, with the reason for each."""
    return KeyedTable(
        landing_dir / "_reports" / "unusable_fetches", _REPORT_SCHEMA, ["fetch_id"]
    )


def convert_listings(
    fetches_df: DataFrame, landing_dir: SharedPath, run_name: str
) -> None:
    """Write posts from usable fetches as one batch of CSV landing files, and report the unusable fetches.

    ``run_name`` identifies the scheduled run. Rerunning with the same name does not create duplicates.
    """
    if (landing_dir / run_name).exists():
        return
    with cached(with_outcome(fetches_df)) as classified_df:
        unusable_fetches(landing_dir).put(
            classified_df.where(col("outcome") != OUTCOME_OK)
        )
        write_landing_files(extract_posts(classified_df), landing_dir, run_name)
