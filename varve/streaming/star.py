"""The star schema layer: a fact table and its dimensions, maintained from the clean table's change feed.

Each table keeps the highest-precedence row per key. A micro-batch can therefore be written without reading the
table, and neither duplicate rows nor micro-batch boundaries affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit

from varve.entity import UPDATE_TIME, Entity
from varve.functions.columns import as_column
from varve.operators import changes
from varve.operators.changes import CHANGE_TYPE, COMMIT_TIME, INSERT, VERSION
from varve.runtime.caching import cached
from varve.runtime.paths import SharedPath
from varve.runtime.session import run_concurrently
from varve.storage.keyed import KeyedTable
from varve.storage.versioned import Origin, VersionedTable
from varve.streaming.runner import Follower, Stream

_FEED_ORDER_SCHEMA = {"_source_version": "bigint", "_source_step": "int"}


class StarTable(Protocol):
    """A star schema table that consumes change feed rows with an update timestamp."""

    table: KeyedTable

    def apply(self, feed: DataFrame, origin: Origin | None) -> None: ...


class FactTable:
    """Stores, for each key, the row with the latest event time in the clean table's history.

    With ``mirror`` set, it replicates the clean table in commit order instead, including deletes.
    """

    def __init__(
        self, folder: SharedPath, entity: Entity, mirror: bool = False
    ) -> None:
        self.entity = entity
        self.mirror = mirror
        precedence = [*([] if mirror else [entity.event_time]), *_FEED_ORDER_SCHEMA]
        self.table = KeyedTable(
            folder, {**entity.fact_schema, **_FEED_ORDER_SCHEMA}, entity.key, precedence
        )

    def apply(self, feed: DataFrame, origin: Origin | None) -> None:
        self.table.record(self._deciding(feed), origin)

    def redo(self, keys_df: DataFrame, feed: DataFrame) -> None:
        """Purge all history for the given keys and rebuild their rows from ``feed``."""
        log, key = self.table.log, self.table.key
        if (latest_version := log.latest_version()) is not None:
            retained_df = log.read().join(keys_df, key, "left_anti")
            rebuilt_df = self._deciding(
                _with_update_time(feed.join(keys_df, key, "left_semi"))
            ).withColumn(VERSION, lit(latest_version))
            log.rewrite(
                retained_df.unionByName(rebuilt_df.select(*retained_df.columns)).select(
                    *log.schema, VERSION
                ),
                latest_version,
            )

    def _deciding(self, feed: DataFrame) -> DataFrame:
        eligible_df = (
            feed if self.mirror else feed.where(changes.writes_row())
        ).withColumns(
            {
                "_source_version": col(VERSION),
                "_source_step": changes.change_type_order(),
            }
        )
        latest_df = changes.latest_changes(
            eligible_df, self.table.key, self.table.precedence
        )
        return latest_df.withColumns(self.entity.derived_columns())


class DimensionTable:
    """Stores a column's distinct non-null values and when each was last seen. Loads never remove members."""

    def __init__(self, folder: SharedPath, column: str, data_type: str) -> None:
        self.column = column
        self.table = KeyedTable(
            folder,
            {column: data_type, UPDATE_TIME: "timestamp"},
            [column],
            [UPDATE_TIME],
        )

    def apply(self, feed: DataFrame, origin: Origin | None) -> None:
        upserts_df = feed.where(
            changes.writes_row() & as_column(self.column).isNotNull()
        )
        self.table.put(
            upserts_df.groupBy(self.column).agg(F.max(UPDATE_TIME).alias(UPDATE_TIME)),
            origin,
        )

    def reset_to(self, df: DataFrame) -> None:
        """Replace the members in all versions with the values in ``df``. Retained members keep their update time."""
        log = self.table.log
        desired_df = (
            df.select(self.column).dropna().distinct().withColumn("_wanted", lit(True))
        )
        with cached(
            desired_df.join(
                self.table.rows().withColumn("_held", lit(True)), self.column, "full"
            )
        ) as members_df:
            if members_df.where("_wanted IS NULL OR _held IS NULL").isEmpty():
                return
            latest_version = log.latest_version() or 0
            now = current_timestamp()
            inserts_df = members_df.where("_wanted").withColumns(
                {
                    UPDATE_TIME: coalesce(UPDATE_TIME, now),
                    CHANGE_TYPE: lit(INSERT),
                    COMMIT_TIME: now,
                }
            )
            log.rewrite(
                inserts_df.select(
                    *log.schema, lit(latest_version).cast("bigint").alias(VERSION)
                ),
                latest_version,
                fold=latest_version,
            )


def get_dimension_tables(
    folder: SharedPath, entity: Entity
) -> dict[str, DimensionTable]:
    """Return the entity's dimension tables by name, each stored in its own subfolder."""
    schema = entity.clean_schema
    return {
        name: DimensionTable(folder / name, column, schema[column])
        for name, column in entity.dimensions.items()
    }


def build_star_stream(
    name: str,
    feed: DataFrame,
    targets: Sequence[StarTable],
    checkpoint: SharedPath,
    clock: Column | None = None,
) -> Stream:
    """Build a stream that reads each micro-batch once and writes it to all target tables concurrently.

    ``clock`` supplies each row's update time and defaults to the micro-batch timestamp.
    """

    def fan_out(batch: DataFrame, origin: Origin) -> None:
        if len(targets) == 1:
            targets[0].apply(batch, origin)
            return
        with cached(batch):
            if not batch.isEmpty():
                run_concurrently(
                    batch.sparkSession,
                    lambda target: target.apply(batch, origin),
                    targets,
                )

    return Stream(name, _with_update_time(feed, clock), fan_out, checkpoint)


def build_star_follower(
    name: str,
    feed: VersionedTable,
    targets: Sequence[StarTable],
    checkpoint: SharedPath,
    clock: Column | None = None,
) -> Follower:
    """Like :func:`build_star_stream`, but for a stored feed, from which each target scans only the columns it needs.

    Targets reuse the feed's version numbers, so reading them all as of one version gives a consistent snapshot.
    """

    def fan_out(batch: DataFrame, origin: Origin) -> None:
        timestamped_df = _with_update_time(
            batch, lit(datetime.now(UTC)) if clock is None else clock
        )
        run_concurrently(
            batch.sparkSession,
            lambda target: target.apply(timestamped_df, origin),
            targets,
        )

    return Follower.of(name, feed, fan_out, checkpoint)


def backfill_empty_tables(targets: Sequence[StarTable], history: DataFrame) -> None:
    """Backfill empty target tables with the feed history that their stream will not deliver."""
    empty_targets = [
        target for target in targets if target.table.log.latest_version() is None
    ]
    run_concurrently(
        history.sparkSession,
        lambda target: target.apply(_with_update_time(history), None),
        empty_targets,
    )


def _with_update_time(feed: DataFrame, clock: Column | None = None) -> DataFrame:
    return feed.where(changes.determines_state()).withColumn(
        UPDATE_TIME, current_timestamp() if clock is None else clock
    )
