"""Operators for change data feeds, which record the row-level changes in each version of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from varve.functions.columns import any_of, as_column
from varve.operators.joins import fits_broadcast
from varve.operators.ranking import latest_per_key
from varve.runtime.scratch import measure_size_bytes

VERSION = "_commit_version"
CHANGE_TYPE = "_change_type"
COMMIT_TIME = "_commit_timestamp"
FEED_COLUMNS = (CHANGE_TYPE, VERSION, COMMIT_TIME)

INSERT = "insert"
PRE_IMAGE = "update_preimage"
POST_IMAGE = "update_postimage"
DELETE = "delete"


def is_change(*change_types: str) -> Column:
    return col(CHANGE_TYPE).isin(*change_types)


def writes_row() -> Column:
    """Return whether the change writes its values to the table."""
    return is_change(INSERT, POST_IMAGE)


def determines_state() -> Column:
    """Return whether the change determines its key's state, which pre-images do not."""
    return is_change(DELETE, INSERT, POST_IMAGE)


def change_type_order() -> Column:
    """Return the order in which a key's changes apply within one version: delete, insert, post-image."""
    return (
        when(is_change(DELETE), 0)
        .when(is_change(INSERT), 1)
        .when(is_change(POST_IMAGE), 2)
    )


def from_version(df: DataFrame, version: int | None) -> DataFrame:
    """Return the rows at or after ``version``, or all rows if it is None."""
    return df if version is None else df.where(col(VERSION) >= version)


def latest_changes(
    changes: DataFrame, key: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Return the latest change per key, ordered by ``precedence`` and then commit order. It may be a delete."""
    return latest_per_key(
        changes.where(determines_state()),
        key,
        [*precedence, VERSION, change_type_order()],
    )


def version_at(changes: DataFrame, timestamp: datetime) -> int | None:
    """Return the highest version committed at or before the timestamp."""
    return (
        changes.where(col(COMMIT_TIME) <= lit(timestamp)).agg(F.max(VERSION)).first()[0]
    )


def snapshot(
    changes: DataFrame,
    key: Sequence[str],
    as_of: int | datetime | None = None,
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Rebuild the table as of a version, a timestamp or the end of the feed. Each row is the change that wrote it."""
    if isinstance(as_of, datetime):
        changes = changes.where(col(VERSION) <= lit(version_at(changes, as_of)))
    elif as_of is not None:
        changes = changes.where(col(VERSION) <= as_of)
    return latest_changes(changes, key, precedence).where(writes_row())


def snapshot_from_base(
    base: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Build a :func:`snapshot` by applying later changes to a base that has one change per key.

    If the changed keys fit in a broadcast, unchanged base rows pass through without a shuffle.
    """
    changed_keys = changes.where(determines_state()).select(
        struct(*map(as_column, key)).alias("_changed")
    )
    if not fits_broadcast(
        base.sparkSession, measure_size_bytes(changed_keys.select("_changed.*"))
    ):
        return snapshot(base.unionByName(changes), key, precedence=precedence)

    def filter_base(how: str) -> DataFrame:
        return base.join(
            broadcast(changed_keys),
            struct(*map(as_column, key)) == col("_changed"),
            how,
        )

    candidates = (
        filter_base("left_semi").unionByName(changes) if precedence else changes
    )
    return (
        filter_base("left_anti")
        .where(writes_row())
        .unionByName(snapshot(candidates, key, precedence=precedence))
    )


def diff_since_version(
    changes: DataFrame, key: Sequence[str], version: int, compare_cols: Sequence[str]
) -> DataFrame:
    """Return the keys whose row differs between ``version`` and the end of the feed, using a single aggregation.

    ``old`` and ``new`` hold the row at either point and are null where the key is absent.
    """
    row = when(
        writes_row(),
        struct(
            *(as_column(name) for name in changes.columns if name not in FEED_COLUMNS)
        ),
    )
    commit_order = struct(VERSION, change_type_order())
    states = (
        changes.where(determines_state())
        .groupBy(*key)
        .agg(
            max_by(row, when(col(VERSION) <= version, commit_order)).alias("old"),
            max_by(row, commit_order).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    is_updated = any_of(~old[name].eqNullSafe(new[name]) for name in compare_cols)
    return states.where((old.isNull() != new.isNull()) | is_updated)


def to_change_feed(
    df: DataFrame, before: str, after: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each before/after pair of row structs to an insert, a delete, or a pre-image and a post-image."""
    old, new = col(before), col(after)
    old_image = struct(
        old.alias("_row"),
        when(new.isNull(), DELETE).otherwise(PRE_IMAGE).alias(CHANGE_TYPE),
    )
    new_image = struct(
        new.alias("_row"),
        when(old.isNull(), INSERT).otherwise(POST_IMAGE).alias(CHANGE_TYPE),
    )
    images = df.select(inline(array(old_image, new_image)), *passthrough_cols)
    return images.where(col("_row").isNotNull()).select(
        "_row.*", CHANGE_TYPE, *passthrough_cols
    )
