"""Conditional upserts, computed for multiple batches in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from varve.functions.columns import any_of, as_column


@dataclass(frozen=True)
class MergeRule:
    """Update condition for an upsert: an incoming row replaces the stored row only if one of the ``metrics`` differs.

    A metric with a null on either side counts as unchanged unless ``null_safe`` is set. If ``not_older`` names a
    column, a row never replaces one with a greater value in that column; nulls sort lowest.
    """

    metrics: Sequence[str]
    null_safe: bool = False
    not_older: str | None = None

    @property
    def columns(self) -> list[str]:
        """The columns referenced by the rule."""
        return [*self.metrics, self.not_older] if self.not_older else list(self.metrics)

    def replaces(self, stored: Column, incoming: Column) -> Column:
        """Return whether the ``incoming`` row struct should replace the ``stored`` one."""
        if self.null_safe:
            has_changed = any_of(
                ~stored[name].eqNullSafe(incoming[name]) for name in self.metrics
            )
        else:
            has_changed = any_of(
                stored[name] != incoming[name] for name in self.metrics
            )
        if self.not_older is None:
            return has_changed
        stored_time = stored[self.not_older]
        incoming_time = incoming[self.not_older]
        return has_changed & any_of(
            [stored_time.isNull(), incoming_time >= stored_time]
        )


def merge_step(
    stored: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    batch: str,
    rule: MergeRule,
) -> DataFrame:
    """Return the upserts for one batch: the batch column, the row ``before`` (null for inserts) and the row ``after``.

    Both inputs must have one row per key.
    """
    row = struct(*map(as_column, stored.columns))
    before = col("before")
    return (
        candidates.select(*key, batch, row.alias("after"))
        .join(stored.select(*key, row.alias("before")), list(key), "left")
        .where(before.isNull() | rule.replaces(before, col("after")))
        .select(batch, "before", "after")
    )


def merge_steps(
    stored: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    batch: str,
    rule: MergeRule,
) -> DataFrame:
    """Return the upserts that :func:`merge_step` would produce for several batches merged in order.

    ``stored`` has one row per key and ``candidates`` one per key and batch, so the array collected for a key is
    bounded by the number of batches. The stored rows are joined once, not once per batch.
    """
    row = struct(*map(as_column, stored.columns))
    pending = candidates.groupBy(*key).agg(
        sort_array(
            collect_list(struct(col(batch).alias("batch"), row.alias("row")))
        ).alias("_waiting")
    )
    joined = pending.join(stored.select(*key, row.alias("_stored")), list(key), "left")

    def apply_candidate(acc: Column, candidate: Column) -> Column:
        current = element_at(acc, -1)["row"]
        should_upsert = current.isNull() | rule.replaces(current, candidate["row"])
        return when(should_upsert, array_append(acc, candidate)).otherwise(acc)

    initial = array(struct(lit(None).alias("batch"), col("_stored").alias("row")))
    history = aggregate(
        "_waiting",
        initial.cast(pending.schema["_waiting"].dataType.toNullable()),
        apply_candidate,
    )

    def to_upsert(entry: Column, index: Column) -> Column:
        before = get("_history", index - 1)["row"]
        return struct(
            entry["batch"].alias(batch),
            before.alias("before"),
            entry["row"].alias("after"),
        )

    upserts = joined.select(history.alias("_history")).select(
        inline(transform("_history", to_upsert))
    )
    return upserts.where(col(batch).isNotNull())
