"""Pure-Python reference implementations of the library's Spark logic, and test data builders."""

from __future__ import annotations

import csv
import html
import io
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from varve.functions.columns import Schema, to_ddl
from varve.posts import POST_COLUMNS, POSTS

BASE_TIME = datetime(2026, 3, 8, 12, tzinfo=UTC)
CHANGE_FEED_SCHEMA = {
    **POSTS.clean_schema,
    "_change_type": "string",
    "_commit_version": "bigint",
    "_commit_timestamp": "timestamp",
}


def time_at_hour(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def create_df(spark: SparkSession, schema: Schema, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return spark.createDataFrame(
        [tuple(map(row.get, schema)) for row in rows], to_ddl(schema)
    ).coalesce(2)


def post(
    post_id: str | None, score: int | None = 1, at: float = 0, **overrides: object
) -> dict:
    """Build a raw post whose default values pass validation."""
    defaults = {
        "title": "a title",
        "author": "ann",
        "is_self": "True",
        "created_utc": "2026-03-08 00:00:00",
    }
    return {
        "post_id": post_id,
        "score": score,
        "extracted_time": time_at_hour(at),
        **defaults,
        **overrides,
    }


def posts_to_csv(posts: list[dict]) -> str:
    """Serialize posts in the format of an input CSV file."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, POST_COLUMNS, lineterminator="\n")
    writer.writeheader()
    writer.writerows(
        {**row, "extracted_time": row["extracted_time"].replace(tzinfo=None)}
        for row in posts
    )
    return "\N{BYTE ORDER MARK}" + buffer.getvalue()


def reference_clean_text(text: str | None) -> str:
    chars = (
        char
        for char in html.unescape(text or "")
        if char not in "\"'\u2018\u2019\u201c\u201d\\\u200b"
    )
    return " ".join(
        "".join("-" if char == "\N{EM DASH}" else char for char in chars).split()
    )


def is_valid_timestamp(text: str, time_format: str) -> bool:
    try:
        datetime.strptime(text, time_format)
    except ValueError:
        return False
    return True


def metrics_differ(stored: tuple, incoming: tuple) -> bool:
    """Return whether any metric differs where both values are non-null. NaN is treated as equal to NaN."""
    return any(
        None not in pair and repr(pair[0]) != repr(pair[1])
        for pair in zip(stored, incoming, strict=True)
    )
