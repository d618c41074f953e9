"""Running aggregates that scale to arbitrarily large groups.

A regular window processes each group in a single task. Here each group is split into ordered range slices. Each slice
is pre-aggregated, a window over the partial aggregates combines the preceding and following slices, and the slices are
then scanned in parallel. Per group, each window partition holds at most one slice's rows, or one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id, struct

from varve.functions.columns import as_column
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep

SLICE = "_slice"
"""Slice ID column. Must be non-decreasing in each key's sort order, and is null for keys that are not split."""

Aggregates = Mapping[str, tuple[Callable[[Column], Column], Column]]
"""Maps output column name to (function, input). The function must also merge its partial results (sum, min, max)."""


def split_into_range_slices(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    scratch_dir: SharedPath,
    only: Column | None = None,
) -> DataFrame:
    """Split all rows, or the keys matching ``only``, into evenly sized slices regardless of skew in the sort order.

    Slices are Spark range partitions. Their boundaries are sampled, so the result is materialized to keep them stable.
    """
    selected_df = df if only is None else df.where(only)
    sliced_df = keep(
        selected_df.repartitionByRange(*key_cols, *order_cols).withColumn(
            SLICE, spark_partition_id()
        ),
        scratch_dir,
    ).rows
    return (
        sliced_df
        if only is None
        else sliced_df.unionByName(df.where(~only), allowMissingColumns=True)
    )


def with_running_aggregates(
    sliced_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    before: Aggregates | None = None,
    after: Aggregates | None = None,
) -> DataFrame:
    """Add per-key aggregates over the rows strictly before or strictly after each row; null if there are none."""
    before, after = before or {}, after or {}
    aggregates = {**before, **after}

    def build_window_exprs(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        return {
            name: agg_func(col(name)).over(
                _preceding_rows_window(
                    partition_cols, sort_cols, backwards=name in after
                )
            )
            for name, (agg_func, _) in aggregates.items()
        }

    values_df = sliced_df.withColumns(
        {name: value for name, (_, value) in aggregates.items()}
    )
    slice_offsets_df = (
        values_df.where(col(SLICE).isNotNull())
        .groupBy(*key_cols, SLICE)
        .agg(
            *(
                agg_func(col(name)).alias(name)
                for name, (agg_func, _) in aggregates.items()
            )
        )
        .withColumns(build_window_exprs(key_cols, [SLICE]))
    )
    # Carry in the aggregates of the other slices as a sentinel row at the start or end of each slice.
    edges = [edge for edge, requested in ((-1, before), (1, after)) if requested]
    sentinel_df = slice_offsets_df.withColumn("_edge", explode(lit(edges)))
    return (
        values_df.withColumn("_edge", lit(0))
        .unionByName(sentinel_df, allowMissingColumns=True)
        .withColumns(build_window_exprs([*key_cols, SLICE], ["_edge", *order_cols]))
        .where(col("_edge") == 0)
        .drop(SLICE, "_edge")
    )


def with_previous(
    sliced_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the order and value columns lagged per key. ``order_cols`` must have no ties."""
    return with_running_aggregates(
        sliced_df,
        key_cols,
        order_cols,
        before={"previous": (F.max, struct(*order_cols, *value_cols))},
    )


def _preceding_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], backwards: bool
) -> WindowSpec:
    # Spark recomputes an unbounded-following frame for every row, so reverse the sort to aggregate following rows.
    sort_exprs = [
        as_column(name).desc() if backwards else as_column(name).asc()
        for name in order_cols
    ]
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*sort_exprs)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
