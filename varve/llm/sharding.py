"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's slot is a hash of its text and is independent of the shard layout, so rebalancing updates a few map entries
and moves only those slots. Identical texts hash to the same slot, which co-locates duplicates in one shard. A skewed
slot that exceeds the mean shard size is salted (listed in ``spread``): its records are rehashed with their ids.

Only per-slot byte totals are collected to the driver, a few thousand values regardless of corpus size.
"""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from varve.operators.joins import lookup_join
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep, run_folder

_MAP_FILE = "map.json"
_SCHEMA_FILE = "_schema.json"
_WRITTEN_MAP_FILE = "_map.json"


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard assignment. ``spread`` lists the skewed slots whose records are salted by id."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread: list[int]

    def slot(self) -> Column:
        """Return a record's virtual slot. Null text is treated as empty, and a null id is hashed like any other."""
        num_slots = lit(len(self.shard_of_slot))
        text = coalesce("text", lit(""))
        base_slot = pmod(xxhash64(text), num_slots)
        return (
            when(base_slot.isin(self.spread), pmod(xxhash64("doc_id", text), num_slots))
            .otherwise(base_slot)
            .cast("int")
        )

    def shard(self, slot: Column | str) -> Column:
        """Look up the shard assigned to a virtual slot."""
        return get(from_json(lit(json.dumps(self.shard_of_slot)), "array<int>"), slot)

    def moved_since(self, previous: SlotMap) -> list[int]:
        """Return the slots reassigned to a different shard since a previous version of this map."""
        if (len(self.shard_of_slot), self.spread) != (
            len(previous.shard_of_slot),
            previous.spread,
        ):
            raise ValueError("the two maps hash records into different slots")
        return np.flatnonzero(
            np.not_equal(self.shard_of_slot, previous.shard_of_slot)
        ).tolist()


class SlotMaps:
    """Versioned store of a corpus's slot maps. Each version is immutable and published atomically by a rename."""

    def __init__(self, folder: SharedPath) -> None:
        self.folder = folder

    def versions(self) -> list[int]:
        return sorted(
            int(match[1])
            for name in self.folder.names()
            if (match := re.fullmatch(r"version=(\d+)", name))
        )

    def read(self, version: int | None = None) -> SlotMap:
        """Read the given version, defaulting to the latest."""
        version = max(self.versions(), default=0) if version is None else version
        if version not in self.versions():
            raise FileNotFoundError(f"{self.folder} has no version {version}")
        return SlotMap(
            **json.loads((self.folder / f"version={version}" / _MAP_FILE).read_text())
        )

    def create(self, docs: DataFrame, shards: int, slots: int = 4096) -> SlotMap:
        """Compute slot sizes and publish version 0. This fixes the set of salted slots for all later versions."""
        initial_map = SlotMap(
            version=0, shards=shards, shard_of_slot=[-1] * slots, spread=[]
        )
        sizes = slot_bytes(docs, initial_map)
        if len(skewed_slots := np.flatnonzero(sizes * shards > sizes.sum())):
            initial_map = replace(initial_map, spread=skewed_slots.tolist())
            sizes = slot_bytes(docs, initial_map)
        return self._publish(
            replace(
                initial_map,
                shard_of_slot=balance_slots(
                    initial_map.shard_of_slot, sizes, shards, 0
                ),
            )
        )

    def rebalance(
        self, docs: DataFrame, shards: int | None = None, tolerance: float = 0.01
    ) -> SlotMap:
        """Rebalance the latest map for the current documents or a new shard count, publishing only if it changes.

        Slots move until no two shards differ by more than ``tolerance`` times the mean size, or no move reduces skew.
        """
        latest = self.read()
        shards = latest.shards if shards is None else shards
        assignments = balance_slots(
            latest.shard_of_slot, slot_bytes(docs, latest), shards, tolerance
        )
        updated = replace(latest, shards=shards, shard_of_slot=assignments)
        return (
            latest
            if updated == latest
            else self._publish(replace(updated, version=latest.version + 1))
        )

    def _publish(self, slot_map: SlotMap) -> SlotMap:
        with self.folder.temporary_folder("_draft") as staging_dir:
            (staging_dir / _MAP_FILE).write_text(json.dumps(asdict(slot_map)))
            staging_dir.publish_as(self.folder / f"version={slot_map.version}")
        return self.read(slot_map.version)


def record_bytes() -> Column:
    """Return a record's size: the UTF-8 byte length of its text (0 if null) plus one separator byte."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


def slot_bytes(docs: DataFrame, slot_map: SlotMap) -> np.ndarray:
    """Return the total size in bytes of the records in each slot."""
    totals = docs.groupBy(slot_map.slot()).agg(F.sum(record_bytes())).toArrow()
    sizes = np.zeros(len(slot_map.shard_of_slot), np.int64)
    sizes[totals[0].to_numpy()] = totals[1].to_numpy()
    return sizes


def balance_slots(
    shard_of_slot: list[int], sizes: np.ndarray, shards: int, tolerance: float
) -> list[int]:
    """Place unassigned slots, largest first, on the least-loaded shard, then greedily move slots to reduce skew."""
    if not 1 <= shards <= len(sizes):
        raise ValueError(f"{len(sizes)} slots make 1 to {len(sizes)} shards")
    assignments = np.array(shard_of_slot)
    is_assigned = (assignments >= 0) & (assignments < shards)
    loads = np.zeros(shards, np.int64)
    np.add.at(loads, assignments[is_assigned], sizes[is_assigned])
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -sizes[slot]):
        # Assign empty slots round-robin so that future records are distributed across all shards.
        assignments[slot] = loads.argmin() if sizes[slot] else slot % shards
        loads[assignments[slot]] += sizes[slot]
    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        # Moving a slot to the least-loaded shard reduces the sum of squared loads by twice this gain.
        gains = sizes * (loads[assignments] - loads[least_loaded] - sizes).astype(float)
        slot = gains.argmax()
        if gains[slot] <= 0:
            break
        loads[assignments[slot]] -= sizes[slot]
        loads[least_loaded] += sizes[slot]
        assignments[slot] = least_loaded
    return assignments.tolist()


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add or replace the ``virtual_slot`` and ``shard`` columns without a shuffle."""
    return docs.withColumn("virtual_slot", slot_map.slot()).withColumn(
        "shard", slot_map.shard("virtual_slot")
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: SharedPath) -> None:
    """Write all rows, including duplicates, to a new folder as Parquet partitioned by ``shard``.

    Rows are sorted by slot and id, so a reassigned slot is a contiguous range. Multiple tasks write each shard.
    """
    sort_cols = ["shard", "virtual_slot", "doc_id"]
    assigned = assign_shards(docs, slot_map)
    assigned.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    ).write.partitionBy("shard").parquet(str(folder))
    (folder / _SCHEMA_FILE).write_text(assigned.schema.json())
    (folder / _WRITTEN_MAP_FILE).write_text(json.dumps(asdict(slot_map)))


def records_to_move(folder: SharedPath, slot_map: SlotMap) -> DataFrame:
    """Return the stored rows that a rebalanced ``slot_map`` assigns to a different shard.

    ``shard`` is the target and ``from_shard`` the source, replacing any column of that name. The scan is pruned to the
    source shards and filtered on the moved slots, with no rehashing or shuffle.
    """
    stored_map = SlotMap(**json.loads((folder / _WRITTEN_MAP_FILE).read_text()))
    moved_slots = slot_map.moved_since(stored_map)
    source_shards = sorted({stored_map.shard_of_slot[slot] for slot in moved_slots})
    moved_rows = _read_written_rows(folder).where(
        col("shard").isin(source_shards) & col("virtual_slot").isin(moved_slots)
    )
    return moved_rows.withColumn("from_shard", col("shard")).withColumn(
        "shard", slot_map.shard("virtual_slot")
    )


def _read_written_rows(folder: SharedPath) -> DataFrame:
    schema = StructType.fromJson(json.loads((folder / _SCHEMA_FILE).read_text()))
    return folder.spark.read.schema(schema).parquet(str(folder))


def read_shards(folder: SharedPath) -> DataFrame:
    """Read the shards and add or replace ``position``, each row's gapless, zero-based index within its shard."""
    stored = _read_written_rows(folder)
    metadata = stored.metadataColumn("_metadata")
    rows = stored.select(
        struct("*"), metadata["file_path"], metadata["row_index"]
    ).toDF("row", "file", "index")
    preceding_files = (
        Window.partitionBy("shard")
        .orderBy("file")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_counts = rows.groupBy("row.shard", "file").count()
    offsets = file_counts.select(
        "file", coalesce(F.sum("count").over(preceding_files), lit(0)).alias("offset")
    )
    joined = lookup_join(
        rows, keep(offsets, run_folder(folder.spark, "shard-files")), "file"
    )
    return joined.select(
        col("row").withField("position", col("offset") + col("index")).alias("row")
    ).select("row.*")
