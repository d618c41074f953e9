"""Helpers for replaying exported history into streaming source tables and managing per-job installations."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from varve.installation import Installation
from varve.operators.changes import CHANGE_TYPE, VERSION
from varve.posts import POSTS
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import run_folder
from varve.sources.exports import Replay, read_export
from varve.storage.keyed import KeyedTable
from varve.storage.versioned import Origin
from varve.streaming.runner import Stream

_installations: WeakKeyDictionary[SparkSession, dict[str, tuple[str, str]]] = (
    WeakKeyDictionary()
)


def reset_installation(spark: SparkSession, job_name: str) -> Installation:
    """Return the job's session-scoped installation after tearing down any state from its previous run."""
    locations_by_job = _installations.setdefault(spark, {})
    if job_name not in locations_by_job:
        base_dir = run_folder(spark, job_name)
        locations_by_job[job_name] = str(base_dir), base_dir.name.replace("-", "_")
    base_dir, database = locations_by_job[job_name]
    installation = Installation(SharedPath(spark, base_dir), database, POSTS)
    installation.tear_down()
    return installation


def replay_observations(
    sf_dir: str, work_dir: SharedPath, columns: Sequence[str] = ()
) -> Replay:
    """Return a replay of ``post_extracts`` with one table version per daily batch, optionally selecting ``columns``."""
    observations_df = read_export(work_dir.spark, sf_dir, "post_extracts")
    return Replay(
        observations_df.select("batch_no", *columns) if columns else observations_df,
        "batch_no",
        work_dir / "arrivals",
    )


def import_changes(
    sf_dir: str, table: KeyedTable, end_version: int | None = None
) -> KeyedTable:
    """Append new, deduplicated ``post_changes`` records to the table's change log, through ``end_version`` if given."""
    origin = Origin("post_changes", VERSION)
    pending_df = table.log.not_yet_taken(
        read_export(table.log.spark, sf_dir, "post_changes"), origin
    )
    changes_df = (
        pending_df
        if end_version is None
        else pending_df.where(origin.number <= end_version)
    )
    table.log.append(
        changes_df.dropDuplicates([*table.key, CHANGE_TYPE, VERSION]), origin
    )
    return table


def drain_in_two_runs(replay: Replay, stream: Stream) -> None:
    """Deliver half of the history and drain the stream, then deliver the rest and resume it from its checkpoint."""
    for deliver in (replay.deliver_half, replay.deliver):
        deliver()
        stream.drain()
