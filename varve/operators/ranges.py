"""Range predicates covering a batch's keys, which Spark pushes down to the scan to skip row groups and pages."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, posexplode, shiftright, substring

from varve.functions.columns import as_column

MAX_RANGES = 16
_MAX_GROUPS = 512


def build_range_filter(keys_df: DataFrame, col_name: str) -> Column:
    """Build a filter that matches null and every value of the column in ``keys_df``, and few others if they cluster.

    Values are grouped by increasingly long prefixes, and ranges are split at the coarsest prefix boundaries first.
    A batch of recent ids and one old pinned post thus yields two narrow ranges rather than one spanning the table.
    """
    value = as_column(col_name)
    prefixes = _prefixes(value, dict(keys_df.dtypes)[col_name])
    if not prefixes:
        return lit(True)
    levels = keys_df.where(value.isNotNull()).select(
        value, posexplode(array(*prefixes))
    )
    groups = levels.toDF("value", "level", "prefix").groupBy("level", "prefix")
    bounds = groups.agg(F.min("value").alias("low"), F.max("value").alias("high"))
    ranges = bounds.orderBy("level", "low").limit(_MAX_GROUPS).toArrow().to_pylist()
    if not ranges:
        return value.isNull()
    adjacent = zip(ranges, ranges[1:], strict=False)
    gaps = dict.fromkeys(
        (left["high"], right["low"])
        for left, right in adjacent
        if left["level"] == right["level"]
    )
    in_bounds = value.between(ranges[0]["low"], ranges[0]["high"])
    return value.isNull() | _exclude_gaps(
        in_bounds, value, sorted(list(gaps)[: MAX_RANGES - 1])
    )


def _prefixes(value: Column, data_type: str) -> list[Column]:
    """Return order-preserving grouping expressions from coarse to fine. The first puts all values in one group."""
    if data_type == "string":
        return [substring(value, 1, length) for length in (0, 1, 2, 3, 4, 6, 8, 12)]
    if data_type in ("int", "bigint", "timestamp"):
        return [
            lit(0),
            *(
                shiftright(value.cast("bigint"), bits)
                for bits in (48, 40, 32, 26, 20, 16, 12)
            ),
        ]
    return []


def _exclude_gaps(
    in_bounds: Column, value: Column, gaps: Sequence[tuple[Any, Any]]
) -> Column:
    """Exclude the gaps using a binary search tree of predicates, so each row takes O(log n) comparisons."""
    if not gaps:
        return in_bounds
    middle = len(gaps) // 2
    gap_start, gap_end = gaps[middle]
    lower = _exclude_gaps(value <= gap_start, value, gaps[:middle])
    upper = _exclude_gaps(value >= gap_end, value, gaps[middle + 1 :])
    return in_bounds & (lower | upper)
