"""Backfill a full history with row-by-row merge semantics, in parallel even within a single key.

Each row is compared with the stored row rather than the previous row, and null matches any value, so a window
function cannot determine which rows get stored. However, a chunk of history can be summarized without knowing the
stored row at its start: the first row to trigger an update must hold either the first non-null value of some metric
or that metric's first change. Each of these few entry rows starts one update path to the end of the chunk.

The history is therefore sorted globally, update paths are computed per chunk, and each key's paths are chained.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    get,
    sort_array,
    struct,
    when,
)

from varve.functions.columns import to_ddl
from varve.operators.joins import prefilter_by_keys
from varve.operators.merge import MergeRule
from varve.operators.ranking import latest_per_key
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep
from varve.runtime.tasks import CHUNK_ROWS, register_pickle_by_value, rebatch

register_pickle_by_value(__name__)


def merge_history(
    df: DataFrame,
    key: str,
    time_col: str,
    id_col: str,
    metrics: Sequence[str],
    scratch: SharedPath,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each key's final row and ``updates`` count, as if its rows were merged one by one in time and id order.

    A row replaces the stored one if a metric differs with both sides non-null. Rows with the same id are duplicates.
    Only the metrics are carried through the sort; the other columns are joined back for the final rows.
    """
    valid_rows = df.dropna(subset=[key, time_col])
    projected = valid_rows.select(key, time_col, id_col, *metrics).distinct()
    sorted_rows = projected.repartitionByRange(
        key, time_col, id_col
    ).sortWithinPartitions(key, time_col, id_col)
    keyed_rows = sorted_rows.select(
        col(key).alias("key"), struct(time_col, id_col, *metrics).alias("row")
    )
    types = dict(keyed_rows.dtypes)
    paths = keyed_rows.mapInArrow(
        lambda batches: (
            _trace_update_paths(chunk, metrics)
            for chunk in rebatch(batches, chunk_rows)
        ),
        to_ddl(
            {
                "key": types["key"],
                "entry": types["row"],
                "exit": types["row"],
                "updates": "bigint",
            }
        ),
    )
    rule = MergeRule(metrics)

    def chain_paths(acc: Column, path: Column) -> Column:
        continues = (path["entry"] > acc["exit"]) & rule.replaces(
            acc["exit"], path["entry"]
        )
        return when(
            continues, path.withField("updates", acc["updates"] + 1 + path["updates"])
        ).otherwise(acc)

    update_counts = (
        paths.groupBy("key")
        .agg(
            sort_array(collect_list(struct("entry", "exit", "updates"))).alias("paths")
        )
        .select(aggregate("paths", get("paths", 0), chain_paths).alias("whole"))
        .select(col("whole.exit")[id_col].alias(id_col), "whole.updates")
    )
    final_ids = keep(update_counts, scratch)
    candidates = prefilter_by_keys(
        valid_rows, final_ids.rows, [id_col], final_ids.count
    )
    return latest_per_key(candidates, [id_col], [time_col]).join(final_ids.rows, id_col)


def _trace_update_paths(
    chunk: pa.RecordBatch, metrics: Sequence[str]
) -> pa.RecordBatch:
    """Return the last row and update count of the path starting at each entry row of a sorted chunk."""
    keys = chunk["key"]
    rows = chunk["row"]
    num_rows = chunk.num_rows
    is_entry = _differs_from_previous(keys)
    key_number = np.cumsum(is_entry)
    successor = np.full(num_rows, num_rows)
    for name in metrics:
        valid_indices = np.flatnonzero(pc.is_valid(rows.field(name)))
        change_indices = valid_indices[
            _differs_from_previous(pc.drop_null(rows.field(name)))
        ]
        next_change = np.append(change_indices, num_rows)[
            np.searchsorted(change_indices, valid_indices, side="right")
        ]
        successor[valid_indices] = np.minimum(successor[valid_indices], next_change)
        # Only the first key can continue from an earlier chunk.
        is_entry[change_indices[:2]] |= key_number[change_indices[:2]] == 1
    is_replaced = np.append(key_number, 0)[successor] == key_number
    successor = np.where(is_replaced, successor, np.arange(num_rows))
    updates = is_replaced.astype(np.int64)
    while updates[successor].any():
        updates = updates + updates[successor]
        successor = successor[successor]
    entries = np.flatnonzero(is_entry)
    return pa.record_batch(
        {
            "key": keys.take(entries),
            "entry": rows.take(entries),
            "exit": rows.take(successor[entries]),
            "updates": updates[entries],
        }
    )


def _differs_from_previous(values: pa.Array) -> np.ndarray:
    """Return a mask of the first value and every value that differs from the previous one. NaN equals NaN."""
    previous, current = values[:-1], values[1:]
    differs = pc.not_equal(previous, current)
    if pa.types.is_floating(values.type):
        differs = pc.and_not(differs, pc.and_(pc.is_nan(previous), pc.is_nan(current)))
    return np.append(True, differs.to_numpy(zero_copy_only=False))[: len(values)]
