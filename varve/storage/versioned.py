"""An append-only Parquet table with atomic, idempotent batch commits.

::

    <table>/log/_commit_version=<n>/   the rows of one version
    <table>/base/<n>/                  a rewrite that replaces all versions up to a given one (its horizon)
    <table>/staging/                   writes in progress

Spark writes to ``staging`` and a single rename publishes the folder, so the file system must support atomic folder
renames, which streaming checkpoints also require. A table supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from varve.functions.columns import Schema, as_column, to_ddl, quoted
from varve.operators.changes import VERSION, from_version
from varve.runtime.paths import SharedPath, require_atomic_renames
from varve.runtime.session import file_stream, create_small_df

ROWS_PER_FILE = 2_000_000
_COMMIT_METADATA_FILE = "_commit.json"
_DELIVERY_SEPARATOR = "#"

BatchMetadata = Mapping[int, Mapping[str, Any]]
"""User metadata to store with each batch's commit, keyed by batch ID."""


class VersionUnavailableError(LookupError):
    """The version was compacted into a base or removed by retention."""


@dataclass(frozen=True)
class Origin:
    """The writer and batch ID that make a write idempotent. Each writer's batches commit once, in ascending order.

    ``batch`` is a batch ID, or the name of the batch ID column when the rows span several batches.
    """

    writer: str
    batch: int | str

    @property
    def number(self) -> Column:
        """The batch ID of each row."""
        return (
            as_column(self.batch) if isinstance(self.batch, str) else lit(self.batch)
        ).cast("bigint")

    def divided_by(self, column: str) -> Origin:
        """Return an origin that splits this batch into sub-batches identified by ``column``.

        Only retries of the same parent batch are skipped. Late rows for an earlier sub-batch commit as a new version.
        """
        return Origin(f"{self.writer}{_DELIVERY_SEPARATOR}{self.batch}", column)


@dataclass(frozen=True)
class CommitMetadata:
    """Metadata stored in each published folder. ``positions`` holds the last committed batch ID of each writer.

    For a base, ``version`` is its horizon, and history up to ``folded`` has been compacted.
    """

    version: int
    schema: Schema
    positions: Mapping[str, int] = field(default_factory=dict)
    note: Mapping[str, Any] = field(default_factory=dict)
    folded: int | None = None


@dataclass(frozen=True)
class _TableSnapshot:
    """A point-in-time listing of a table: its base, the versions after it, and the latest commit metadata."""

    base_folder: SharedPath | None
    base: CommitMetadata | None
    versions: list[int]
    head: CommitMetadata | None

    @property
    def folded(self) -> int | None:
        return self.base.folded if self.base else None


class VersionedTable:
    """A table of numbered versions that supports batch and streaming reads.

    Declaring additional columns evolves the schema; the new columns are null in earlier versions.
    """

    def __init__(self, folder: SharedPath, schema: Schema | None = None) -> None:
        require_atomic_renames(folder)
        self.spark = folder.spark
        self.folder = folder
        self.log_folder = folder / "log"
        self.staging = folder / "staging"
        self._bases = folder / "base"
        self._declared = schema or {}

    @property
    def schema(self) -> Schema:
        """The last committed schema, followed by any newly declared columns."""
        return self._schema(self._list())

    def versions(self) -> list[int]:
        """Return the versions after the base, in ascending order."""
        return self._list().versions

    def latest_version(self) -> int | None:
        head = self._list().head
        return head.version if head else None

    def latest_note(self) -> Mapping[str, Any]:
        """Return the user metadata committed with the latest version."""
        head = self._list().head
        return head.note if head else {}

    def horizon(self) -> int | None:
        """Return the last version covered by the base, or None if there is no base."""
        base = self._list().base
        return base.version if base else None

    def folded(self) -> int | None:
        """Return the version up to which history was discarded, or None if all history is readable."""
        return self._list().folded

    def base_folder(self) -> SharedPath | None:
        names = self._bases.names()
        return self._bases / names[-1] if names else None

    def receipts(self) -> list[CommitMetadata]:
        """Return the commit metadata of each version after the base."""
        return [
            _read_commit_metadata(self.version_folder(version))
            for version in self.versions()
        ]

    def version_folder(self, version: int) -> SharedPath:
        # Zero-pad so that lexicographic order matches commit order.
        return self.log_folder / f"{VERSION}={version:012d}"

    def position(self, writer: str) -> int | None:
        """Return the writer's last committed batch ID."""
        head = self._list().head
        return head.positions.get(writer) if head else None

    def not_yet_taken(self, df: DataFrame, origin: Origin | None) -> DataFrame:
        """Filter out rows from batches that are already committed."""
        last_batch_id = self.position(origin.writer) if origin else None
        return df if last_batch_id is None else df.where(origin.number > last_batch_id)

    def read(self, since: int | None = None, until: int | None = None) -> DataFrame:
        """Read versions ``since`` to ``until``, both inclusive, with the version column."""
        return self._read(self._list(), since, until)

    def read_around_fold(
        self, until: int | None = None
    ) -> tuple[DataFrame | None, DataFrame]:
        """Return the result of :meth:`read` in two parts: the compacted rows, if any, and the rows of later versions."""
        snapshot = self._list()
        if snapshot.folded is None:
            return None, self._read(snapshot, until=until)
        return self._read(snapshot, until=snapshot.folded), self._read(
            snapshot, snapshot.folded + 1, until
        )

    def rows(self) -> DataFrame:
        """Return all committed rows."""
        return self.read().drop(VERSION)

    def stream(self, starting_version: int | None = None) -> DataFrame:
        """Stream the log from ``starting_version`` (the first by default), never splitting a version across micro-batches.

        The stream must start after the horizon, and version folders must be retained until it has read them. Use
        :class:`varve.streaming.runner.Follower` for a consumer that may lag behind a rewrite.
        """
        horizon = self.horizon()
        if horizon is not None and (
            starting_version is None or starting_version <= horizon
        ):
            raise VersionUnavailableError(
                f"a new stream of {self.folder} must start after version {horizon}"
            )
        return from_version(self.arrivals(), starting_version)

    def arrivals(self) -> DataFrame:
        """Stream the rows of all existing and future version folders."""
        reader = file_stream(self.spark).schema(
            to_ddl({**self.schema, VERSION: "bigint"})
        )
        return reader.parquet(str(self.log_folder.ensure_folder()))

    def check_columns(self, df: DataFrame) -> list[Column]:
        """Return the table's columns, raising if any is missing from ``df`` or has a different type."""
        input_schema = dict(df.dtypes)
        schema = self.schema
        if mismatched := {
            name: data_type
            for name, data_type in schema.items()
            if input_schema.get(name) != data_type
        }:
            raise ValueError(f"the rows lack the table's columns {to_ddl(mismatched)}")
        return [as_column(name) for name in schema]

    def append(
        self,
        df: DataFrame,
        origin: Origin | None = None,
        batch_metadata: BatchMetadata | None = None,
    ) -> list[int]:
        """Commit one version for each new, non-empty batch and return the versions.

        ``df`` is evaluated exactly once, by one Spark job, even if all of its batches are already committed.
        """
        batch_id = origin.number if origin else lit(0)
        with self.staging.temporary_folder("attempt") as staging_folder:
            write_parquet_files(
                df.select(*self.check_columns(df), batch_id.alias(VERSION)),
                staging_folder,
                [VERSION],
            )
            return self.commit(
                list_staged_batches(staging_folder),
                origin.writer if origin else None,
                batch_metadata,
            )

    def commit(
        self,
        staged_batches: Mapping[int, SharedPath],
        writer: str | None = None,
        batch_metadata: BatchMetadata | None = None,
    ) -> list[int]:
        """Publish the new staged batches in order. Each version is the batch ID or, if higher, the next version number."""
        snapshot = self._list()
        head = snapshot.head
        schema = self._schema(snapshot)
        versions = []
        self.log_folder.ensure_folder()
        for batch_id, folder in sorted(staged_batches.items()):
            positions = head.positions if head else {}
            if writer in positions and batch_id <= positions[writer]:
                continue
            head = CommitMetadata(
                version=max(batch_id, head.version + 1) if head else batch_id,
                schema=schema,
                positions=(
                    _advance_positions(positions, writer, batch_id)
                    if writer
                    else positions
                ),
                note=(batch_metadata or {}).get(batch_id, {}),
            )
            _publish(folder, head, self.version_folder(head.version))
            versions.append(head.version)
        return versions

    def overwrite(self, df: DataFrame, divide_by: Sequence[str] = ()) -> int:
        """Replace the table's data and schema with one new version."""
        latest_version = self.latest_version()
        version = 0 if latest_version is None else latest_version + 1
        self.rewrite(
            df.withColumn(VERSION, lit(version).cast("bigint")),
            version,
            version,
            divide_by,
        )
        return version

    def rewrite(
        self,
        df: DataFrame,
        horizon: int,
        fold: int | None = None,
        divide_by: Sequence[str] = (),
    ) -> None:
        """Write ``df``, which must include the version column, as a new base replacing all versions up to ``horizon``.

        ``fold`` is the version up to which history is discarded. ``divide_by`` columns partition the files but are not
        part of the schema. Readers use the old folders until the new base is complete; :meth:`vacuum` removes them.
        """
        snapshot = self._list()
        if snapshot.base and horizon < snapshot.base.version:
            raise VersionUnavailableError(
                f"{self.folder} is already rewritten up to version {snapshot.base.version}"
            )
        schema = {
            name: data_type
            for name, data_type in df.dtypes
            if name not in (VERSION, *divide_by)
        }
        compacted_version = max(
            (version for version in (fold, snapshot.folded) if version is not None),
            default=None,
        )
        metadata = replace(
            snapshot.head or CommitMetadata(horizon, schema),
            version=horizon,
            schema=schema,
            folded=compacted_version,
        )
        base_id = int(snapshot.base_folder.name) + 1 if snapshot.base_folder else 0
        with self.staging.temporary_folder("attempt") as staging_folder:
            write_parquet_files(df, staging_folder, divide_by)
            _publish(
                staging_folder,
                metadata,
                self._bases.ensure_folder() / f"{base_id:012d}",
            )

    def expire(self, before: int) -> None:
        """Apply retention by removing the rows of all versions below ``before``."""
        latest_version = self.latest_version()
        horizon = self.horizon()
        if latest_version is None:
            return
        last_expired = min(before - 1, latest_version)
        horizon = last_expired if horizon is None else max(horizon, last_expired)
        self.rewrite(
            self.read(until=horizon).where(col(VERSION) >= before),
            horizon,
            fold=last_expired,
        )

    def withdraw(self, version: int) -> None:
        """Remove the rows of one version, leaving all other versions unchanged."""
        horizon = self.horizon()
        horizon = version if horizon is None else max(horizon, version)
        self.rewrite(self.read(until=horizon).where(col(VERSION) != version), horizon)

    def replaced_folders(self) -> list[SharedPath]:
        """Return the folders superseded by the base. They are safe to delete once no running query reads them."""
        horizon = self.horizon()
        if horizon is None:
            return []
        version_folders = [
            self.version_folder(version)
            for version in _list_folder_numbers(self.log_folder)
            if version <= horizon
        ]
        return version_folders + [
            self._bases / name for name in self._bases.names()[:-1]
        ]

    def unfinished_writes(self) -> list[SharedPath]:
        """Return the staging folders of writes that are in progress or were abandoned by a crashed process."""
        folders = [self.staging / name for name in self.staging.names()]
        return [
            folder
            for folder in folders
            if any(name != "_SUCCESS" for name in folder.names())
        ]

    def vacuum(self) -> list[SharedPath]:
        """Delete superseded folders written by this process and return the rest for their owner to delete."""
        return [folder for folder in self.replaced_folders() if not folder.discard()]

    def _list(self) -> _TableSnapshot:
        base_folder = self.base_folder()
        base = _read_commit_metadata(base_folder) if base_folder else None
        versions = [
            version
            for version in _list_folder_numbers(self.log_folder)
            if base is None or version > base.version
        ]
        head = (
            _read_commit_metadata(self.version_folder(versions[-1]))
            if versions
            else base
        )
        return _TableSnapshot(base_folder, base, versions, head)

    def _schema(self, snapshot: _TableSnapshot) -> Schema:
        stored_schema = snapshot.head.schema if snapshot.head else {}
        if not stored_schema and not self._declared:
            raise FileNotFoundError(f"there is no table at {self.folder}")
        if mismatched := [
            name
            for name, data_type in self._declared.items()
            if stored_schema.get(name, data_type) != data_type
        ]:
            raise ValueError(
                f"the columns {mismatched} of {self.folder} have other types; overwrite it to change them"
            )
        return {**stored_schema, **self._declared}

    def _read(
        self,
        snapshot: _TableSnapshot,
        since: int | None = None,
        until: int | None = None,
    ) -> DataFrame:
        min_version = -math.inf if since is None else since
        max_version = math.inf if until is None else until
        if snapshot.folded is not None and (
            -math.inf < min_version <= snapshot.folded or max_version < snapshot.folded
        ):
            raise VersionUnavailableError(
                f"the versions of {self.folder} up to {snapshot.folded} are no longer kept apart"
            )
        schema = {**self._schema(snapshot), VERSION: "bigint"}

        def read_parquet(*folders: SharedPath, **options: str) -> DataFrame:
            df = (
                self.spark.read.schema(to_ddl(schema))
                .options(**options)
                .parquet(*map(str, folders))
            )
            return df.select(*map(quoted, schema))

        dfs = []
        if versions := [
            version
            for version in snapshot.versions
            if min_version <= version <= max_version
        ]:
            dfs.append(
                read_parquet(
                    *map(self.version_folder, versions), basePath=str(self.log_folder)
                )
            )
        if snapshot.base and min_version <= snapshot.base.version:
            base_df = from_version(read_parquet(snapshot.base_folder), since)
            dfs.append(
                base_df if until is None else base_df.where(col(VERSION) <= until)
            )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_small_df(self.spark, [], schema)
        )


def write_parquet_files(
    df: DataFrame, folder: SharedPath, divide_by: Sequence[str] = ()
) -> None:
    """Write Parquet files of at most ``ROWS_PER_FILE`` rows, partitioned by the ``divide_by`` columns."""
    df.write.mode("append").option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
        *divide_by
    ).parquet(str(folder))


def list_staged_batches(folder: SharedPath) -> dict[int, SharedPath]:
    """Map each batch ID to its subfolder in a staged write partitioned by version."""
    return {
        batch_id: folder / f"{VERSION}={batch_id}"
        for batch_id in _list_folder_numbers(folder)
    }


def _advance_positions(
    positions: Mapping[str, int], writer: str, batch_id: int
) -> dict[str, int]:
    """Return the positions with the writer's new batch ID, dropping the entries for its earlier parent batches."""
    writer_prefix = writer.partition(_DELIVERY_SEPARATOR)[0]
    other_positions = {
        name: position
        for name, position in positions.items()
        if name.partition(_DELIVERY_SEPARATOR)[0] != writer_prefix
    }
    return {**other_positions, writer: batch_id}


def _list_folder_numbers(folder: SharedPath) -> list[int]:
    prefix = f"{VERSION}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in folder.names()
        if name.startswith(prefix)
    )


def _publish(folder: SharedPath, metadata: CommitMetadata, target: SharedPath) -> None:
    (folder / _COMMIT_METADATA_FILE).write_text(json.dumps(asdict(metadata)))
    folder.publish_as(target)


def _read_commit_metadata(folder: SharedPath) -> CommitMetadata:
    return CommitMetadata(**json.loads((folder / _COMMIT_METADATA_FILE).read_text()))
