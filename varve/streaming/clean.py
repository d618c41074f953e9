"""The clean layer: one typed row per key, updated only when its metrics change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp

from varve.entity import UPDATE_TIME, Entity
from varve.operators.changes import VERSION
from varve.runtime.paths import SharedPath
from varve.storage.keyed import KeyedTable
from varve.storage.versioned import Origin, VersionedTable
from varve.streaming.runner import Follower, Stream


def get_clean_table(folder: SharedPath, entity: Entity) -> KeyedTable:
    return KeyedTable(folder, entity.clean_schema, entity.key)


def to_clean_rows(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Cast raw columns to their clean types and add the update timestamp."""
    return raw_df.withColumns(
        {**entity.typed_columns(), UPDATE_TIME: current_timestamp()}
    )


def merge_raw(
    clean_table: KeyedTable,
    raw_df: DataFrame,
    entity: Entity,
    origin: Origin | None = None,
) -> list[int]:
    """Merge raw rows into the clean table, casting only the latest row for each key."""
    return clean_table.merge(
        raw_df,
        entity.order,
        entity.merge_rule,
        origin,
        prepare=lambda df: to_clean_rows(df, entity),
    )


def build_clean_stream(
    raw_df: DataFrame, clean_table: KeyedTable, entity: Entity, checkpoint: SharedPath
) -> Stream:
    """Build a stream that merges versioned raw rows into the clean table, with one merge per version in a micro-batch.

    If a version spans micro-batches, its later rows are merged on arrival and committed as an additional version.
    """

    def merge_batch(batch_df: DataFrame, origin: Origin) -> None:
        merge_raw(clean_table, batch_df, entity, origin.divided_by(VERSION))

    return Stream(f"{entity.name}_clean", raw_df, merge_batch, checkpoint)


def build_clean_follower(
    raw_table: VersionedTable,
    clean_table: KeyedTable,
    entity: Entity,
    checkpoint: SharedPath,
    version_by_version: bool,
    starting_version: int | None = None,
) -> Follower:
    """Build a follower that incrementally merges the raw table's versions into the clean table.

    With ``version_by_version``, each raw version is merged and committed separately, so the result does not depend
    on micro-batch boundaries. Otherwise each micro-batch is a single merge, which writes less data.
    """

    def merge_batch(batch_df: DataFrame, origin: Origin) -> None:
        per_version_origin = Origin(origin.writer, VERSION)
        unprocessed_df = clean_table.log.not_yet_taken(batch_df, per_version_origin)
        merge_raw(
            clean_table,
            unprocessed_df,
            entity,
            per_version_origin if version_by_version else origin,
        )

    return Follower.of(
        f"{entity.name}_clean", raw_table, merge_batch, checkpoint, starting_version
    )
