"""Plain Parquet snapshots of keyed tables, for readers such as dashboards that should not have to resolve versions."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from varve.runtime.paths import SharedPath
from varve.runtime.session import run_concurrently
from varve.storage.keyed import KeyedTable
from varve.storage.versioned import write_parquet_files

_MANIFEST_FILE = "_edition.json"


@dataclass(frozen=True)
class SnapshotStore:
    """A folder of snapshots, numbered from 1. Each has a subfolder per table and is published by one atomic rename."""

    folder: SharedPath

    def numbers(self) -> list[int]:
        return [int(name) for name in self.folder.names() if name.isdigit()]

    def tables(self, snapshot_id: int | None = None) -> dict[str, SharedPath]:
        """Return each table's folder in a snapshot (the latest by default). Empty until the first one is published."""
        folder = self._folder(
            max(self.numbers(), default=0) if snapshot_id is None else snapshot_id
        )
        return {
            name: folder / name for name in folder.names() if name != _MANIFEST_FILE
        }

    def read(self, name: str, snapshot_id: int | None = None) -> DataFrame:
        return self.folder.spark.read.parquet(str(self.tables(snapshot_id)[name]))

    def publish(self, tables: Mapping[str, KeyedTable], version: int | None) -> int:
        """Write each table as of ``version``, with one row per key, and return the snapshot ID.

        The write is skipped if the latest snapshot is already at that version and no table has been rewritten since.
        """
        bases = {
            name: base.name if (base := table.log.base_folder()) else None
            for name, table in tables.items()
        }
        manifest = json.dumps({"commit": version, "bases": bases})
        latest_id = max(self.numbers(), default=0)
        if (
            latest_id
            and (self._folder(latest_id) / _MANIFEST_FILE).read_text() == manifest
        ):
            return latest_id
        with self.folder.temporary_folder("_draft") as staging_folder:

            def write_table(name: str) -> None:
                table = tables[name]
                write_parquet_files(
                    table.rows().limit(0) if version is None else table.rows(version),
                    staging_folder / name,
                )

            run_concurrently(self.folder.spark, write_table, tables)
            (staging_folder / _MANIFEST_FILE).write_text(manifest)
            staging_folder.publish_as(self._folder(latest_id + 1))
        return latest_id + 1

    def replaced_folders(self) -> list[SharedPath]:
        """Return the folders of all snapshots except the latest."""
        return [self._folder(snapshot_id) for snapshot_id in self.numbers()[:-1]]

    def vacuum(self) -> list[SharedPath]:
        """Delete old snapshots written by this process and return the rest for their owner to delete."""
        return [folder for folder in self.replaced_folders() if not folder.discard()]

    def _folder(self, snapshot_id: int) -> SharedPath:
        return self.folder / f"{snapshot_id:012d}"
