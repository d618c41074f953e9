"""Approximate aggregations using fixed-size sketches, built per task before the shuffle.

Scans run at full parallelism. When a few groups collect the sketches of all tasks, they are merged in two stages.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from varve.functions.columns import as_column
from varve.functions.times import utc_day
from varve.operators.reshape import stack

# 2^14 registers: 8 kB at most, with a standard error of 0.8 %.
HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.1 % at 99 % confidence.
QUANTILE_SKETCH_SIZE = 4_000
# A frequent-items sketch with this many counters has an error of at most 0.025 % of the row count.
TRACKED_ITEMS = 12_000

TASKS_PER_MERGE = 1024

_DISTINCT_COUNT_COLUMNS = {"posts": "post_id", "authors": "author"}


def merge_group_key() -> Column:
    """Return a grouping key shared by adjacent scan partitions, for the first stage of merging their sketches."""
    return floor(spark_partition_id() / TASKS_PER_MERGE)


def frequent_items_sketch(value: Column, max_items_tracked: int) -> Column:
    """Aggregate values into a frequent-items sketch with ``max_items_tracked`` counters."""
    return call_function("approx_top_k_accumulate", value, lit(max_items_tracked))


def most_frequent_items(sketch: Column, k: int, max_items_tracked: int) -> Column:
    """Merge frequent-items sketches into a top-k array of ``item`` and ``count`` structs, most frequent first."""
    merged = call_function("approx_top_k_combine", sketch, lit(max_items_tracked))
    return call_function("approx_top_k_estimate", merged, lit(k))


def daily_reach_sketches(observations: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of posts and authors per flair and day."""

    def build_sketch(name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), HLL_BITS)

    return (
        observations.dropna(subset=["flair", "extracted_time"])
        .groupBy("flair", utc_day("extracted_time").alias("extracted_day"))
        .agg(
            count("*").alias("row_count"),
            *(
                build_sketch(column).alias(name)
                for name, column in _DISTINCT_COUNT_COLUMNS.items()
            ),
        )
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct posts and authors from daily sketches, per flair and day and per flair overall (null day)."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    by_day_and_overall = sketches.groupingSets(
        [["flair", "extracted_day"], ["flair"]], "flair", "extracted_day"
    )
    return by_day_and_overall.agg(F.sum("row_count").alias("row_count"), *estimates)


def score_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the given score percentiles per domain using KLL sketches."""
    scores = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return (
        posts.dropna(subset=["domain", "score"])
        .select("domain", "score", merge_group_key().alias("group"))
        .groupBy("domain", "group")
        .agg(
            count("*").alias("posts"),
            kll_sketch_agg_bigint("score", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("domain")
        .agg(
            F.sum("posts").alias("posts"),
            kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select(
            "domain",
            "posts",
            lit(list(percentiles)).alias("percent"),
            scores.cast("array<int>").alias("score"),
        )
        .select("domain", "posts", inline(arrays_zip("percent", "score")))
        .select("domain", "percent", "posts", "score")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of their column's non-null rows, in a single pass."""
    values = stack(
        df, [], "column_name", {name: {"value": as_column(name)} for name in columns}
    )
    top_items = most_frequent_items(
        col("sketch"), math.ceil(2 / min_share), TRACKED_ITEMS
    )
    return (
        values.dropna()
        .withColumn("group", merge_group_key())
        .groupBy("column_name", "group")
        .agg(
            count("*").alias("rows"),
            frequent_items_sketch(col("value"), TRACKED_ITEMS).alias("sketch"),
        )
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), top_items.alias("top"))
        .select(
            "column_name", inline("top").alias("value", "estimated_rows"), "total_rows"
        )
        .where(col("estimated_rows") >= min_share * col("total_rows"))
    )
