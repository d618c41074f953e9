"""Orchestration of the raw, clean and star schema layers for one entity."""

from __future__ import annotations

import logging
import operator
import time
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp

from varve.entity import LOAD_TIME, UPDATE_TIME, Entity
from varve.operators import changes
from varve.operators.changes import VERSION
from varve.operators.compare import differences
from varve.operators.joins import prefilter_by_keys
from varve.quality.gate import QUARANTINE_SCHEMA, BatchValidator
from varve.quality.quarantine import reprocess_quarantine
from varve.quality.suites import SuiteStore, suite_name
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep, run_folder
from varve.runtime.session import run_concurrently, create_small_df
from varve.storage.editions import SnapshotStore
from varve.storage.keyed import KeyedTable
from varve.storage.upkeep import JsonPayloadTable, PurgeResult, purge
from varve.storage.versioned import Origin, VersionedTable, VersionUnavailableError
from varve.streaming.clean import build_clean_follower, get_clean_table, merge_raw
from varve.streaming.runner import Follower, Stream
from varve.streaming.star import (
    FactTable,
    get_dimension_tables,
    backfill_empty_tables,
    build_star_follower,
)

logger = logging.getLogger(__name__)

_STATUS_SCHEMA = {
    "table_name": "string",
    "latest_version": "bigint",
    "compacted_to": "bigint",
    "bytes": "bigint",
}


class Lakehouse:
    """Source -> validation -> raw table (or quarantine) -> clean table -> change feed -> fact and dimensions.

    All tables, checkpoints and suites are stored in one folder, and the object holds no other state.

    Batch boundaries are preserved for versioned source tables: each batch becomes one raw version and one merge.
    For other sources, each micro-batch counts as one batch and the clean layer merges all pending data at once.

    New source columns propagate to all layers if the suite accepts them, and are null in existing rows.
    """

    def __init__(
        self,
        folder: SharedPath,
        entity: Entity,
        on_validator_error: Literal["fail", "append"] = "fail",
        strict_columns: bool = False,
    ) -> None:
        self.folder = folder
        self.suites = SuiteStore(folder / "suites")
        self.quarantine = VersionedTable(folder / "quarantine", QUARANTINE_SCHEMA)
        self.editions = SnapshotStore(folder / "editions")
        self._gate_options = on_validator_error, strict_columns
        self._declare(
            entity.with_columns(
                VersionedTable(folder / "raw", entity.raw_schema).schema
            )
        )
        if not self.suites.folder.exists():
            self.suites.save(suite_name(entity.raw_name), entity.suite)

    @property
    def star(self) -> dict[str, KeyedTable]:
        """The fact and dimension tables by name."""
        return {
            "fact": self.fact.table,
            **{name: dimension.table for name, dimension in self.dimensions.items()},
        }

    @property
    def tables(self) -> dict[str, VersionedTable | KeyedTable]:
        """All tables by name."""
        return {
            "raw": self.raw,
            "quarantine": self.quarantine,
            "clean": self.clean,
            **self.star,
        }

    @property
    def logs(self) -> dict[str, VersionedTable]:
        """Underlying storage by table name: the change log for keyed tables, otherwise the table itself."""
        return {
            name: table.log if isinstance(table, KeyedTable) else table
            for name, table in self.tables.items()
        }

    def raw_layer(self, source: DataFrame) -> Stream:
        """Build the stream that validates and ingests the source. Add the batch time as ``load_time`` if absent."""
        is_versioned = VERSION in source.columns

        def ingest_batch(batch_df: DataFrame, origin: Origin) -> None:
            self.gate(batch_df, origin.divided_by(VERSION) if is_versioned else origin)

        input_df = (
            source
            if LOAD_TIME in source.columns
            else source.withColumn(LOAD_TIME, current_timestamp())
        )
        input_schema = dict(input_df.drop(VERSION).dtypes)
        if input_schema.keys() - self.entity.raw_schema.keys():
            # Leave handling of a missing or invalid suite to the batch validator.
            with suppress(FileNotFoundError, ValueError):
                if self.suites.load(suite_name(self.entity.raw_name)).accepts_columns(
                    input_schema
                ):
                    self._declare(self.entity.with_columns(input_schema))
        return Stream(
            self.entity.raw_name, input_df, ingest_batch, self._checkpoint("raw")
        )

    def clean_layer(
        self, version_by_version: bool = False, starting_version: int | None = None
    ) -> Follower:
        """Build the stream that merges the raw table into the clean table."""
        checkpoint = self._checkpoint("clean")
        return build_clean_follower(
            self.raw,
            self.clean,
            self.entity,
            checkpoint,
            version_by_version,
            starting_version,
        )

    def star_layer(self, clock: Column | None = None) -> Follower:
        """Build the stream from the change feed to the star schema, optionally timestamping rows with ``clock``.

        Dimensions added to an existing star schema are backfilled during this call.
        """
        targets = [self.fact, *self.dimensions.values()]
        layer = build_star_follower(
            f"{self.entity.name}_star",
            self.clean.log,
            targets,
            self._checkpoint("star"),
            clock,
        )
        if (last_processed_version := layer.progress()[1]) is not None:
            backfill_empty_tables(
                targets, self.clean.log.read(until=last_processed_version)
            )
        return layer

    def layers(
        self, source: DataFrame | None, starting_version: int | None = None
    ) -> list[Stream]:
        """Return the raw, clean and star streams in dependency order.

        Without a source, the raw stream is omitted and existing raw data is merged version by version. The clean
        layer skips raw versions before ``starting_version`` on its first run; later runs resume from the checkpoint.
        """
        raw_streams = [] if source is None else [self.raw_layer(source)]
        version_by_version = source is None or VERSION in source.columns
        return [
            *raw_streams,
            self.clean_layer(version_by_version, starting_version),
            self.star_layer(),
        ]

    def run(
        self, source: DataFrame | None = None, starting_version: int | None = None
    ) -> None:
        """Drain the :meth:`layers` in order. Each resumes from its checkpoint, and one that fails ends the run."""
        for layer in self.layers(source, starting_version):
            start_time = time.monotonic()
            layer.drain()
            logger.info(
                "%s drained in %.1f s", layer.name, time.monotonic() - start_time
            )

    def release_quarantined(self) -> None:
        """Move quarantined rows that pass the current rules to the raw table. The next run propagates them."""
        suite = self.suites.load(suite_name(self.entity.raw_name))
        reprocess_quarantine(
            self.quarantine, self.raw, self.entity.source_schema, suite
        )

    def publish(self) -> int:
        """Publish the star schema as plain tables at their latest common commit and return the snapshot number."""
        return self.editions.publish(self.star, self.star_layer().progress()[1])

    def purge(self, condition: Column, replacements: Mapping[str, str]) -> PurgeResult:
        """Redact values for every key that has a row matching ``condition``.

        Covers all tables, versions, quarantine records and snapshots. The fact table must contain the columns
        involved. Dimension members referenced only by redacted values are removed. Lagging layers catch up
        afterwards, and the operation is idempotent.
        """
        (key,) = self.entity.key
        quarantine = JsonPayloadTable(
            self.quarantine, "raw_data", self.entity.raw_schema
        )
        tables = {
            "raw": self.raw,
            "quarantine": quarantine,
            "clean": self.clean.log,
            "fact": self.fact.table.log,
        }
        result = purge(
            tables, key, condition, replacements, run_folder(self.folder.spark, "purge")
        )
        leftovers = list(result.leftovers)
        for dimension in self.dimensions.values():
            column = dimension.column
            log = dimension.table.log
            if column in replacements and log.latest_version() is not None:
                referenced_df = self.clean.log.read().select(column).distinct()
                members_df = referenced_df.join(
                    dimension.table.rows(), column, "left_semi"
                )
                dimension.reset_to(
                    members_df.union(
                        referenced_df.where(col(column) == replacements[column])
                    )
                )
                leftovers += log.vacuum() + log.unfinished_writes()
        if self.editions.numbers():
            self.publish()
        return replace(result, leftovers=leftovers + self.editions.vacuum())

    def retract(self, version: int) -> None:
        """Roll back a bad raw version, leaving every layer as if only the other versions had been merged one by one.

        Replays the history of the affected keys and corrects the clean table in a single new version. The raw table
        is updated last, so an interrupted retraction can be completed by retrying. Quarantine records are
        retained.
        """
        if self.raw.folded() is not None or self.clean.log.folded() is not None:
            raise VersionUnavailableError(
                "a retraction needs the whole history of the raw and the clean table"
            )
        bad_version_df = self.raw.read(version, version)
        key = list(self.entity.key)
        if bad_version_df.isEmpty():
            return
        self.run()
        # Retracted rows remain in the change feed, so replay the keys from earlier retractions too.
        retracted_keys = VersionedTable(
            self.folder / "retracted_keys", dict(bad_version_df.select(*key).dtypes)
        )
        retracted_keys.append(
            bad_version_df.select(*key).dropna().distinct(),
            Origin(f"version {version}", 0),
        )
        with self.folder.temporary_folder("_retraction") as temp_dir:
            keys = keep(retracted_keys.rows().distinct(), temp_dir)
            remaining_df = self.raw.read(since=self.clean_layer().progress()[0]).where(
                col(VERSION) != version
            )
            replayed = get_clean_table(temp_dir / "clean", self.entity)
            merge_raw(
                replayed,
                prefilter_by_keys(remaining_df, keys.rows, key, keys.count),
                self.entity,
                Origin("raw", VERSION),
            )
            self.clean.correct(
                keys.rows,
                replayed.rows(),
                [name for name in self.clean.columns if name != UPDATE_TIME],
            )
            self.star_layer().drain()
            upserts_df = replayed.log.read().where(changes.writes_row())
            history_df = (
                self.clean.log.read()
                .join(keys.rows, key, "left_anti")
                .unionByName(upserts_df)
            )
            resets = [
                partial(dimension.reset_to, history_df)
                for dimension in self.dimensions.values()
            ]
            run_concurrently(
                temp_dir.spark,
                operator.call,
                [partial(self.fact.redo, keys.rows, upserts_df), *resets],
            )
        self.raw.withdraw(version)

    def audit(self) -> DataFrame:
        """Reconcile the fact table against the current clean table and return the keys that differ."""
        fact_df = self.fact.table.rows().drop(UPDATE_TIME)
        expected_df = (
            self.clean.rows()
            .withColumns(self.entity.derived_columns())
            .select(*fact_df.columns)
        )
        return differences(expected_df, fact_df, self.entity.key)

    def status(self) -> DataFrame:
        """Return each table's latest version, last compacted version and size without scanning any rows."""
        table_stats = [
            dict(
                zip(
                    _STATUS_SCHEMA,
                    (name, log.latest_version(), log.horizon(), log.folder.size()),
                    strict=True,
                )
            )
            for name, log in self.logs.items()
        ]
        return create_small_df(self.folder.spark, table_stats, _STATUS_SCHEMA)

    def _declare(self, entity: Entity) -> None:
        self.entity = entity
        self.raw = VersionedTable(self.folder / "raw", entity.raw_schema)
        self.clean = get_clean_table(self.folder / "clean", entity)
        self.fact = FactTable(self.folder / "fact", entity, entity.mirror)
        self.dimensions = get_dimension_tables(self.folder, entity)
        self.gate = BatchValidator(
            entity.raw_name, self.suites, self.raw, self.quarantine, *self._gate_options
        )

    def _checkpoint(self, layer: str) -> SharedPath:
        return self.folder / "checkpoints" / layer
