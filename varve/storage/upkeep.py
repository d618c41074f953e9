"""Table maintenance: rewrites that deduplicate rows or erase values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, min_by, when

from varve.functions.columns import (
    Schema,
    any_of,
    as_column,
    alias_columns,
    sum_or_zero,
)
from varve.functions.json_text import json_field, with_json, with_keys_set
from varve.functions.times import utc_day
from varve.operators.changes import VERSION
from varve.operators.joins import lookup_join
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep
from varve.runtime.session import run_concurrently
from varve.storage.versioned import VersionedTable


def compact_by_day(
    df: DataFrame,
    table: VersionedTable,
    dedup_key: Sequence[str],
    id_column: str,
    time_column: str,
) -> None:
    """Replace the table's contents with ``df`` deduplicated on ``dedup_key``, keeping the row with the lowest ID.

    ``df`` may read from the table itself, since the old rows stay readable until the rewrite completes. Output is
    partitioned by UTC day and rebalanced, coalescing small days to limit the file count and splitting large ones
    across tasks. All existing versions are compacted into one, so the table's consumers must have caught up.
    """
    first_values = {
        name: min_by(name, id_column) for name in df.columns if name not in dedup_key
    }
    deduplicated_df = (
        df.groupBy(*dedup_key)
        .agg(*alias_columns(first_values))
        .select(*df.columns, utc_day(time_column).alias("day"))
    )
    latest_version = table.latest_version() or 0
    compacted_df = deduplicated_df.withColumn(
        VERSION, lit(latest_version).cast("bigint")
    )
    table.rewrite(
        compacted_df.hint("rebalance", "day"),
        latest_version,
        fold=latest_version,
        divide_by=["day"],
    )


@dataclass(frozen=True)
class PurgeResult:
    """The audit counts and remaining folders of a purge.

    ``ledger`` has one row per affected key with ``<table>_rows`` and ``<table>_rows_changed``. ``leftovers`` are
    orphaned folders from earlier runs that may still contain the original values; their owner must delete them.
    """

    ledger: DataFrame
    leftovers: list[SharedPath]


@dataclass(frozen=True)
class JsonPayloadTable:
    """A table that stores rows of ``schema`` as JSON objects in one column, such as the quarantine table."""

    table: VersionedTable
    column: str
    schema: Schema

    def read(self) -> DataFrame:
        parsed_df = with_json(self.table.read(), "_captured", self.column)
        return parsed_df.withColumns(
            {
                name: json_field("_captured", name, data_type)
                for name, data_type in self.schema.items()
            }
        )


def purge(
    tables: Mapping[str, VersionedTable | JsonPayloadTable],
    key: str,
    purge_condition: Column,
    replacements: Mapping[str, str],
    scratch: SharedPath,
) -> PurgeResult:
    """Redact columns with ``replacements`` in all rows and versions of keys matching ``purge_condition`` in any table.

    Tables with nothing to redact are not rewritten. Rewritten tables keep their version history, so lagging consumers
    miss nothing, and are read back to verify that no original value remains.
    """
    is_unredacted = any_of(
        ~as_column(name).eqNullSafe(value) for name, value in replacements.items()
    )
    logs = {
        name: table.table if isinstance(table, JsonPayloadTable) else table
        for name, table in tables.items()
    }

    def read_purge_flags(name: str) -> DataFrame:
        return (
            tables[name]
            .read()
            .select(key, lit(name), purge_condition, is_unredacted)
            .toDF(key, "table", "marked", "exposed")
        )

    def redact_table(name: str) -> None:
        table, log = tables[name], logs[name]
        values = (
            {table.column: with_keys_set("_captured", replacements)}
            if isinstance(table, JsonPayloadTable)
            else replacements
        )
        redacted_columns = {
            column: when(col("_affected"), values[column]).otherwise(as_column(column))
            for column in values
        }
        redacted_df = lookup_join(table.read(), affected_keys, key, "left").withColumns(
            redacted_columns
        )
        log.rewrite(redacted_df.select(*log.read().columns), log.latest_version())
        if not lookup_join(
            table.read().where(is_unredacted).select(key).distinct(), affected_keys, key
        ).isEmpty():
            raise RuntimeError(f"erased values are still readable in {log.folder}")

    counts = [
        count_if((col("table") == name) & condition).alias(f"{name}_{suffix}")
        for name in tables
        for suffix, condition in (("rows", lit(True)), ("rows_changed", col("exposed")))
    ]
    flags_by_key = (
        reduce(DataFrame.unionByName, map(read_purge_flags, tables))
        .dropna(subset=[key])
        .groupBy(key)
    )
    ledger = keep(
        flags_by_key.agg(bool_or("marked").alias("marked"), *counts)
        .where("marked")
        .drop("marked"),
        scratch,
        **{name: sum_or_zero(f"{name}_rows_changed") for name in tables},
    )
    affected_keys = replace(
        ledger, rows=ledger.rows.select(key, lit(True).alias("_affected"))
    )
    run_concurrently(
        scratch.spark, redact_table, [name for name in tables if ledger.measures[name]]
    )
    return PurgeResult(
        ledger.rows,
        [
            folder
            for log in logs.values()
            for folder in log.vacuum() + log.unfinished_writes()
        ],
    )
