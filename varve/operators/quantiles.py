"""Exact order statistics of integers, computed from histograms instead of sorted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, shiftright, when

from varve.operators.running import SLICE, with_running_aggregates
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep

_SLICE_BITS = 16


def with_cumulative_counts(
    histogram: DataFrame,
    key: Sequence[str],
    value_col: str,
    count_col: str,
    scratch: SharedPath,
) -> DataFrame:
    """Add the row counts ``below``, ``at`` and ``above`` each histogram value, per key. Nulls are not counted.

    The histogram is read twice, so it is materialized to scan its source only once.
    """
    at = col("at")
    sliced = keep(histogram, scratch).rows.withColumns(
        {
            "at": when(col(value_col).isNotNull(), col(count_col)).otherwise(0),
            SLICE: shiftright(value_col, _SLICE_BITS),
        }
    )
    cumulative = with_running_aggregates(
        sliced,
        key,
        [value_col],
        before={"below": (F.sum, at)},
        after={"above": (F.sum, at)},
    )
    return cumulative.fillna(0, ["below", "above"])


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over the output of :func:`with_cumulative_counts`."""
    cumulative_count = col("below") + col("at")
    return F.min(
        when(
            cumulative_count * 100 >= (cumulative_count + col("above")) * percent,
            col(value_col),
        )
    )


def median(value_col: str) -> Column:
    """Return the median as an aggregate over :func:`with_cumulative_counts`; even counts average the middle two."""
    is_middle = F.abs(col("above") - col("below")) <= col("at")
    return avg(when(is_middle, col(value_col)))
