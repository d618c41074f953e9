"""Reports on listing fetches: outcomes, outages, field profiles and turnover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from varve.functions.json_text import json_type
from varve.functions.times import whole_seconds_between
from varve.operators.running import (
    split_into_range_slices,
    with_previous,
    with_running_aggregates,
)
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep
from varve.sources.listings import (
    LISTING_FIELDS,
    OUTCOME_OK,
    is_successful_fetch,
    with_entries,
    with_outcome,
)

_FETCH_ORDER = ["fetched_at", "fetch_id"]


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Return each fetch's outcome and, if it returned a listing, its entry and distinct post counts."""
    entries = when(is_successful_fetch(), col("entries"))
    return with_outcome(fetches).select(
        "fetch_id",
        "community",
        "outcome",
        array_size(entries).alias("entries"),
        array_size(array_distinct(array_compact(entries["id"]))).alias(
            "distinct_posts"
        ),
    )


def outages(fetches: DataFrame, scratch: SharedPath) -> DataFrame:
    """Group each community's consecutive failed fetches into outages, bounded by the adjacent successful fetches.

    ``blind_seconds`` is the time between those two successful fetches, during which posts may have been missed.
    """
    outcomes = keep(
        with_outcome(fetches).select("fetch_id", "community", "fetched_at", "outcome"),
        scratch,
    ).rows
    successful_fetch = when(col("outcome") == OUTCOME_OK, struct(*_FETCH_ORDER))
    with_bounds = with_running_aggregates(
        split_into_range_slices(outcomes, ["community"], _FETCH_ORDER, scratch),
        ["community"],
        _FETCH_ORDER,
        before={"last_usable": (F.max, successful_fetch)},
        after={"next_usable": (F.min, successful_fetch)},
    )
    return (
        with_bounds.where(col("outcome") != OUTCOME_OK)
        .groupBy("community", "last_usable", "next_usable")
        .agg(
            F.min(struct(*_FETCH_ORDER)).alias("first"),
            count("*").alias("failed_fetches"),
            array_join(sort_array(collect_set("outcome")), ",").alias("outcomes"),
        )
        .select(
            "community",
            col("first.fetch_id").alias("first_fetch_id"),
            col("first.fetched_at").alias("started_at"),
            col("next_usable.fetched_at").alias("recovered_at"),
            "failed_fetches",
            "outcomes",
            whole_seconds_between(
                "last_usable.fetched_at", "next_usable.fetched_at"
            ).alias("blind_seconds"),
        )
    )


def profile_listing_fields(fetches: DataFrame) -> DataFrame:
    """Profile listing entries by field and JSON type: counts, first and last seen, and whether the loader reads it."""
    return (
        with_entries(fetches, "map<string, variant>")
        .select("fetch_id", "fetched_at", explode_outer("entries").alias("post"))
        .select("fetch_id", "fetched_at", explode("post").alias("field", "value"))
        .groupBy("field", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("entries"),
            count_distinct("fetch_id").alias("fetches"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("is_read", col("field").isin(*LISTING_FIELDS.values()))
    )


def turnover(fetches: DataFrame, scratch: SharedPath) -> DataFrame:
    """For each fetch, summarize the posts that entered, left or moved since the community's previous fetch.

    Each page is kept as one row with a sorted array of posts, so consecutive pages can be compared without a join.
    """
    positions = transform(
        "entries",
        lambda post, index: when(post["id"].isNotNull(), struct(post["id"], index)),
    )
    deduplicated_page = F.filter(
        "page",
        lambda entry, index: ~get("page", index - 1)["id"].eqNullSafe(entry["id"]),
    )
    parsed = (
        with_entries(fetches.where(is_successful_fetch()), "struct<id: string>")
        .withColumn(
            "page",
            sort_array(
                array_compact(positions.cast("array<struct<id: string, place: int>>"))
            ),
        )
        .select("fetch_id", "community", "fetched_at", deduplicated_page.alias("page"))
    )
    pages = keep(parsed, scratch).rows.where(size("page") > 0)
    sliced = split_into_range_slices(pages, ["community"], _FETCH_ORDER, scratch)
    page_pairs = with_previous(sliced, ["community"], _FETCH_ORDER, ["page"])

    def position_change(entry: Column, index: Column) -> Column:
        previous_entry = get("both", index - 1)
        return when(
            previous_entry["id"] == entry["id"],
            entry["place"] - previous_entry["place"],
        )

    retained_count = size("moves")
    return (
        page_pairs.where(col("previous").isNotNull())
        .withColumn("both", sort_array(concat("page", "previous.page")))
        .withColumn("moves", array_compact(transform("both", position_change)))
        .select(
            "fetch_id",
            "community",
            col("previous.fetch_id").alias("previous_fetch_id"),
            (size("page") - retained_count).alias("entered"),
            (size("previous.page") - retained_count).alias("dropped"),
            retained_count.alias("stayed"),
            try_divide(
                aggregate("moves", lit(0.0), lambda acc, x: acc + x), retained_count
            ).alias("mean_move"),
        )
    )
