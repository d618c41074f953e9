"""A merge-on-read table with one row per key, stored as its own change feed.

Writes append only the changed rows, so their cost scales with the batch rather than the table. Reads resolve the
latest change for each key. Every version stays readable until the table is compacted, which is never automatic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, struct, when

from varve.functions.columns import Schema, any_of, as_column, alias_columns
from varve.operators import changes
from varve.operators.changes import (
    CHANGE_TYPE,
    COMMIT_TIME,
    INSERT,
    POST_IMAGE,
    VERSION,
)
from varve.operators.joins import prefilter_by_keys
from varve.operators.merge import MergeRule, merge_step, merge_steps
from varve.operators.ranges import build_range_filter
from varve.operators.ranking import latest_per_key
from varve.runtime.caching import cached
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import MaterializedResult
from varve.storage.versioned import Origin, VersionedTable, VersionUnavailableError

BATCHES_PER_PASS = 64
_BATCH = "_batch"


class KeyedTable:
    """Upserts, deletes, a change feed and time travel on top of a :class:`VersionedTable`.

    The last write for a key wins, unless ``precedence`` is set: then the row with the highest values in those columns
    wins, so writes may be duplicated or out of order. Underscore-prefixed columns are internal and hidden from readers.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: Schema,
        key: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> None:
        self.schema = dict(schema)
        self.columns = [name for name in schema if not name.startswith("_")]
        self.key = list(key)
        self.precedence = list(precedence)
        self.log = VersionedTable(
            folder, {**schema, CHANGE_TYPE: "string", COMMIT_TIME: "timestamp"}
        )

    def rows(self, as_of: int | datetime | None = None) -> DataFrame:
        """Return the current rows, or the rows as of a version or timestamp."""
        if isinstance(as_of, datetime):
            version = changes.version_at(self.log.read(), as_of)
            if version is None and self.log.folded() is not None:
                raise VersionUnavailableError(
                    f"{self.log.folder} has no version as old as {as_of}"
                )
            return self.rows().limit(0) if version is None else self.rows(version)
        return self.last_writes(as_of).select(*map(as_column, self.columns))

    def last_writes(self, version: int | None = None) -> DataFrame:
        """Return the rows as of a version (the latest by default), with the change type and version that wrote each."""
        base_df, changes_df = self.log.read_around_fold(version)
        if base_df is None:
            return changes.snapshot(changes_df, self.key, precedence=self.precedence)
        return changes.snapshot_from_base(
            base_df, changes_df, self.key, self.precedence
        )

    def rows_around(
        self, keys_df: DataFrame, key_count: int, key: Sequence[str] | None = None
    ) -> DataFrame:
        """Look up current rows by full or partial key. The result may include other keys, which callers must ignore.

        Key ranges are pushed down to the scan for data skipping, and only matching rows are shuffled.
        """
        key, feed = key or self.key, self.log.read()
        if self.log.latest_version() is not None:
            feed = prefilter_by_keys(
                feed.where(build_range_filter(keys_df, key[0])), keys_df, key, key_count
            )
        return changes.snapshot(feed, self.key, precedence=self.precedence).select(
            *map(as_column, self.schema)
        )

    def record(self, feed: DataFrame, origin: Origin | None = None) -> list[int]:
        """Commit rows that already have a change type and return the new versions."""
        return self.log.append(
            feed.withColumn(COMMIT_TIME, current_timestamp()), origin
        )

    def load(self, rows: DataFrame) -> None:
        """Bulk load rows with unique keys as the base of an empty table. The change feed starts after this load."""
        if self.log.latest_version() is not None:
            raise ValueError(f"{self.log.folder} already holds rows")
        inserts_df = rows.withColumns(
            {CHANGE_TYPE: lit(INSERT), COMMIT_TIME: current_timestamp()}
        )
        self.log.overwrite(
            inserts_df.select(*self.log.check_columns(inserts_df)).sortWithinPartitions(
                *self.key
            )
        )

    def put(self, rows: DataFrame, origin: Origin | None = None) -> list[int]:
        """Upsert unconditionally, without reading the table. The rows must be unique per key and batch."""
        return self.record(rows.withColumn(CHANGE_TYPE, lit(POST_IMAGE)), origin)

    def merge(
        self,
        rows: DataFrame,
        order: Sequence[str],
        rule: MergeRule,
        origin: Origin | None = None,
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> list[int]:
        """Insert new keys and update existing ones according to ``rule``, committing one version per batch with changes.

        Each batch is deduplicated by key, keeping the highest row by ``order``; rows with a null key are skipped.
        ``prepare`` converts the deduplicated rows to this table's schema.
        """
        valid_df = self.log.not_yet_taken(rows, origin).dropna(subset=self.key)
        batched_df = valid_df.withColumn(_BATCH, origin.number if origin else lit(0))
        commit_origin = Origin(origin.writer, _BATCH) if origin else None
        dedup_key = (
            [*self.key, _BATCH]
            if origin and isinstance(origin.batch, str)
            else self.key
        )
        versions = []
        with cached(
            prepare(latest_per_key(batched_df, dedup_key, order))
        ) as candidates_df:
            batch_sizes = dict(candidates_df.groupBy(_BATCH).count().collect())
            for batch_ids in batched(sorted(batch_sizes), BATCHES_PER_PASS):
                source_df = candidates_df.where(
                    col(_BATCH).between(batch_ids[0], batch_ids[-1])
                )
                target_df = self.rows_around(
                    source_df, sum(batch_sizes[batch_id] for batch_id in batch_ids)
                )
                merged_df = (merge_step if len(batch_ids) == 1 else merge_steps)(
                    target_df, source_df, self.key, _BATCH, rule
                )
                versions += self.record(
                    changes.to_change_feed(merged_df, "before", "after", [_BATCH]),
                    commit_origin,
                )
        return versions

    def accumulate(
        self,
        partials: MaterializedResult,
        aggregations: Mapping[str, Column],
        origin: Origin | None = None,
    ) -> list[int]:
        """Merge partial aggregates into the stored rows by key. ``aggregations`` covers each non-key column."""
        aggregated_df = (
            self.rows_around(partials.rows, partials.count)
            .unionByName(
                partials.rows.withColumn("_touched", lit(True)),
                allowMissingColumns=True,
            )
            .groupBy(*self.key)
            .agg(F.max("_touched").alias("_touched"), *alias_columns(aggregations))
        )
        return self.put(aggregated_df.where("_touched"), origin)

    def restore(
        self, version: int, compare_columns: Sequence[str] | None = None
    ) -> list[int]:
        """Restore an earlier version in one new commit, which change feed consumers process like any other.

        Rows that are equal in ``compare_columns`` (all columns by default) are left unchanged.
        """
        feed = self.log.read(until=version).unionByName(
            self.log.read(since=version + 1)
        )
        diff_df = changes.diff_since_version(
            feed, self.key, version, compare_columns or list(self.schema)
        )
        return self.record(changes.to_change_feed(diff_df, before="new", after="old"))

    def correct(
        self, keys_df: DataFrame, expected_df: DataFrame, compare_columns: Sequence[str]
    ) -> list[int]:
        """Reconcile the given keys with ``expected_df`` in one new commit, deleting those that are missing from it."""
        row_struct = struct(*map(as_column, self.columns))
        old_df, new_df = (
            df.join(keys_df, self.key, "left_semi").select(
                *self.key, row_struct.alias(side)
            )
            for side, df in (("old", self.rows()), ("new", expected_df))
        )
        is_changed = any_of(
            ~col("old")[name].eqNullSafe(col("new")[name])
            for name in [*self.key, *compare_columns]
        )
        return self.record(
            changes.to_change_feed(
                old_df.join(new_df, self.key, "full").where(is_changed), "old", "new"
            )
        )

    def consolidate(self) -> None:
        """Rewrite all versions into a few files sorted by key. History is preserved, and later merges scan less data."""
        if versions := self.log.versions():
            feed = self.log.read(until=versions[-1])
            self.log.rewrite(
                feed.repartitionByRange(*self.key).sortWithinPartitions(*self.key),
                versions[-1],
            )

    def compact(self, horizon: int) -> None:
        """Compact all changes up to version ``horizon`` into one insert per row. Earlier versions become unreadable.

        The base is sorted by key, so a batch of recent or adjacent keys reads only a few of its files.
        """
        latest_version = self.log.latest_version()
        if latest_version is None or horizon > latest_version:
            raise ValueError(f"{self.log.folder} has not reached version {horizon}")
        history_df = self.log.read(until=horizon)
        latest_df = changes.latest_changes(
            history_df.repartitionByRange(*self.key), self.key, self.precedence
        )
        # If writes can arrive out of order, keep deletes as tombstones so a replayed older row cannot restore the key.
        base_df = (
            latest_df if self.precedence else latest_df.where(changes.writes_row())
        ).withColumns(
            {
                CHANGE_TYPE: when(changes.writes_row(), INSERT).otherwise(
                    col(CHANGE_TYPE)
                ),
                VERSION: lit(horizon).cast("bigint"),
                COMMIT_TIME: history_df.agg(F.max(COMMIT_TIME)).scalar(),
            }
        )
        current_horizon = self.log.horizon()
        if current_horizon is not None and current_horizon > horizon:
            self.log.rewrite(
                base_df.unionByName(self.log.read(horizon + 1, current_horizon)),
                current_horizon,
                fold=horizon,
            )
        else:
            self.log.rewrite(base_df, horizon, fold=horizon)

    def compact_all_but(self, recent: int) -> None:
        """Compact history up to the latest version number minus ``recent``."""
        latest_version = self.log.latest_version()
        compacted_version = self.log.folded()
        if latest_version is not None and (
            compacted_version is None or compacted_version < latest_version - recent
        ):
            self.compact(latest_version - recent)
