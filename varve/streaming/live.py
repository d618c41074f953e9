"""Stored tables paired with the streams that keep them up to date."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from varve.functions.columns import alias_columns
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import MaterializedResult, keep
from varve.storage.keyed import KeyedTable
from varve.storage.versioned import Origin, VersionedTable
from varve.streaming.runner import Stream


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a stream. Start or drain ``stream`` to update it; ``table`` can be read at any time."""

    stream: Stream
    table: VersionedTable | KeyedTable


def appended(folder: SharedPath, events: DataFrame) -> LiveTable:
    """Build a live table that appends every row the stream emits."""
    table = VersionedTable(folder / "table", dict(events.dtypes))
    return LiveTable(
        Stream(folder.name, events, table.append, folder / "checkpoint"), table
    )


def build_upsert_table(
    folder: SharedPath, aggregated_df: DataFrame, key: Sequence[str]
) -> LiveTable:
    """Build a live table that upserts the latest value of each group in a streaming aggregation."""
    table = KeyedTable(folder / "table", dict(aggregated_df.dtypes), key)
    return LiveTable(
        Stream(folder.name, aggregated_df, table.put, folder / "checkpoint"), table
    )


def build_totals_table(
    folder: SharedPath, df: DataFrame, totals: Mapping[str, Column]
) -> LiveTable:
    """Build a live table of running aggregates, keyed by the columns that are not in ``totals``."""
    table = KeyedTable(
        folder / "table",
        dict(df.dtypes),
        [name for name in df.columns if name not in totals],
    )
    return build_summary_table(
        folder,
        df,
        table,
        summarise=lambda batch: batch.groupBy(*table.key).agg(*alias_columns(totals)),
        apply=lambda summary, origin: table.accumulate(summary, totals, origin),
    )


def build_summary_table(
    folder: SharedPath,
    df: DataFrame,
    table: KeyedTable,
    summarise: Callable[[DataFrame], DataFrame],
    apply: Callable[[MaterializedResult, Origin], object],
) -> LiveTable:
    """Build a live table that aggregates each micro-batch once into shared storage and applies non-empty results."""

    def write_batch(batch: DataFrame, origin: Origin) -> None:
        with folder.temporary_folder("summary") as temp_folder:
            summary = keep(summarise(batch), temp_folder)
            if summary.count:
                apply(summary, origin)

    return LiveTable(Stream(folder.name, df, write_batch, folder / "checkpoint"), table)
