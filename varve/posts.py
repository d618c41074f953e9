"""Schemas, validation rules, entity definitions and shared reporting expressions for forum posts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from varve.entity import LOAD_TIME, DerivedColumn, Entity
from varve.functions.columns import Schema
from varve.functions.text import empty_as_null
from varve.operators.merge import MergeRule
from varve.operators.ranking import latest_per_key
from varve.quality.rules import (
    BETWEEN,
    COLUMNS_MATCH,
    IN_SET,
    NOT_NULL,
    TIME_FORMAT,
    Rule,
    Suite,
)

# Source CSV columns, in file order.
POST_SCHEMA = {
    "post_id": "string",
    "title": "string",
    "author": "string",
    "score": "int",
    "upvote_ratio": "double",
    "comments": "int",
    "flair": "string",
    "is_video": "string",
    "is_self": "string",
    "domain": "string",
    "url": "string",
    "created_utc": "string",
    "selftext": "string",
    "extracted_time": "timestamp",
}
POST_COLUMNS = list(POST_SCHEMA)
# An observation is a snapshot of a post as read by a loader, plus its line ID and daily batch number.
OBSERVATION_SCHEMA = {"line_id": "bigint", "batch_no": "bigint", **POST_SCHEMA}

# Fact table columns, in order.
FACT_COLUMNS = [
    "post_id",
    "title",
    "author",
    "score",
    "upvote_ratio",
    "comments",
    "flair",
    "domain",
    "format",
    "url",
    "created_utc",
    "selftext",
    "extracted_time",
]
METRICS = ["score", "comments", "upvote_ratio"]
FREE_TEXT_COLUMNS = ["title", "author", "selftext"]
DELETED_MARKER = "[deleted]"
DELETION_REDACTIONS = {"author": DELETED_MARKER, "selftext": DELETED_MARKER}
_FORMAT_RULE = (
    "CASE WHEN {is_self} THEN 'text' WHEN {is_video} THEN 'video' ELSE 'Others' END"
)
FORMAT = DerivedColumn(
    "string", _FORMAT_RULE.format(is_self="is_self", is_video="is_video")
)

# Row-level rules for raw posts. Quarantine records list violations in this order.
ROW_RULES = [
    Rule(NOT_NULL, "post_id"),
    Rule(NOT_NULL, "title"),
    Rule(TIME_FORMAT, "created_utc", time_format="%Y-%m-%d %H:%M:%S"),
    Rule(IN_SET, "is_video", value_set=["True", "False"]),
    Rule(IN_SET, "is_self", value_set=["True", "False"]),
    Rule(BETWEEN, "upvote_ratio", min_value=0.0, max_value=1.0),
]


def _suite(source_schema: Schema) -> Suite:
    return Suite(
        [Rule(COLUMNS_MATCH, value_set=[*source_schema, LOAD_TIME]), *ROW_RULES]
    )


POSTS = Entity(
    name="posts",
    source_schema=POST_SCHEMA,
    suite=_suite(POST_SCHEMA),
    key=["post_id"],
    event_time="extracted_time",
    tie_breakers=[
        name for name in POST_COLUMNS if name not in ("post_id", "extracted_time")
    ],
    merge_rule=MergeRule(METRICS),
    casts={"is_video": "boolean", "is_self": "boolean", "created_utc": "timestamp"},
    derived={"format": FORMAT},
    fact_columns=FACT_COLUMNS,
    dimensions={
        "dim_authors": "author",
        "dim_flairs": "flair",
        "dim_domains": "domain",
    },
)
"""Posts ingested from CSV files."""

_RAW_FORMAT = _FORMAT_RULE.format(
    is_self="is_self = 'True'", is_video="is_video = 'True'"
)
_NON_TEXT_TIE_BREAKERS = [
    "score",
    "upvote_ratio",
    "comments",
    "flair",
    "domain",
    _RAW_FORMAT,
    "url",
    "created_utc",
]
LISTED_POSTS = replace(
    POSTS, tie_breakers=[*_NON_TEXT_TIE_BREAKERS, *FREE_TEXT_COLUMNS]
)
"""Posts converted from listings. Duplicates within a listing are resolved by metrics first and free text last."""

OBSERVATIONS = replace(
    POSTS,
    name="sightings",
    source_schema=OBSERVATION_SCHEMA,
    suite=_suite(OBSERVATION_SCHEMA),
    tie_breakers=["line_id"],
    raw_only=["line_id", "batch_no"],
)
"""Posts that arrive already parsed, with line IDs and batch numbers."""


def post_format() -> Column:
    """Classify a clean post as text, video or other."""
    return expr(FORMAT.sql)


def is_deleted_post() -> Column:
    """Return whether the row marks its post as deleted."""
    return col("author") == DELETED_MARKER


def has_known_author() -> Column:
    """Return whether the author is neither null nor deleted."""
    return col("author") != DELETED_MARKER


def is_link_post() -> Column:
    """Return whether a clean post is a link post, meaning ``is_self`` is false or null."""
    return ~col("is_self").eqNullSafe(True)


def normalized_url() -> Column:
    """Return a clean post's URL without query, fragment or trailing slashes; null for text posts and empty URLs."""
    base_url = expr(
        "trim(TRAILING '/' FROM substring_index(substring_index(url, '?', 1), '#', 1))"
    )
    return when(is_link_post(), empty_as_null(base_url))


def latest_observations(observations_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest observation per post and any ``extra_keys``, such as the batch number."""
    return latest_per_key(
        observations_df.where(col("post_id").isNotNull()),
        ["post_id", *extra_keys],
        OBSERVATIONS.order,
    )
