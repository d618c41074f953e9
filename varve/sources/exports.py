"""Batch reads, streaming reads and incremental replay of Parquet table exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from varve.functions.columns import as_column
from varve.operators.changes import VERSION
from varve.runtime.paths import SharedPath
from varve.runtime.session import file_stream
from varve.storage.versioned import (
    VersionedTable,
    list_staged_batches,
    write_parquet_files,
)

_MIN_BYTES_PER_TASK = 128 << 10
_TARGET_BYTES_PER_CORE = 32 << 20
_MICRO_BATCH_BYTES_PER_CORE = 512 << 20


def read_export(spark: SparkSession, export_dir: str, table_name: str) -> DataFrame:
    """Read ``<export_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{export_dir}/{table_name}.parquet")


def read_for_parsing(
    spark: SparkSession, export_dir: str, table_name: str
) -> DataFrame:
    """Read a table with :func:`read_export`, partitioned for a job dominated by text parsing.

    Text compresses so well that one Parquet row group, read by a single task, can take minutes to parse. Tables too
    small to saturate the cluster are therefore repartitioned across its cores. Larger tables are not shuffled.
    """
    df = read_export(spark, export_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = (SharedPath(spark, export_dir) / f"{table_name}.parquet").size()
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * _TARGET_BYTES_PER_CORE
        else df
    )


def stream_export(
    spark: SparkSession, export_dir: str, table_name: str, all_waiting: bool = False
) -> DataFrame:
    """Stream an exported table, splitting any backlog into micro-batches sized for the cluster.

    A batch may span files, which can arrive in any order. If that matters, set ``all_waiting`` to read all pending
    files in one micro-batch.
    """
    reader = file_stream(spark).schema(
        read_export(spark, export_dir, table_name).schema
    )
    if not all_waiting:
        reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _MICRO_BATCH_BYTES_PER_CORE,
        )
    table_path = SharedPath(spark, export_dir) / f"{table_name}.parquet"
    # File streams require a directory or a glob, so match a single file using a glob with one alternative.
    return reader.parquet(
        str(table_path)
        if table_path.is_folder()
        else f"{export_dir}/{{{table_path.name}}}"
    )


class Replay:
    """Incrementally replay exported history into a versioned table, with one version per batch.

    A single job stages all batches up front, so committing them later only renames their directories.
    """

    def __init__(
        self, rows: DataFrame, batch: Column | str, table_dir: SharedPath
    ) -> None:
        self.table = VersionedTable(table_dir, dict(rows.drop(VERSION).dtypes))
        staging_dir = self.table.staging.new_folder("history")
        write_parquet_files(
            rows.withColumn(VERSION, as_column(batch).cast("bigint")),
            staging_dir,
            [VERSION],
        )
        self._waiting = list_staged_batches(staging_dir)

    @property
    def waiting(self) -> list[int]:
        """The pending batch IDs, in ascending order."""
        return sorted(self._waiting)

    def deliver(self, below: int | None = None) -> VersionedTable:
        """Commit pending batches with IDs less than ``below``, or all of them if it is ``None``."""
        batch_ids = [
            batch_id for batch_id in self.waiting if below is None or batch_id < below
        ]
        self.table.commit(
            {batch_id: self._waiting.pop(batch_id) for batch_id in batch_ids}
        )
        return self.table

    def deliver_half(self) -> VersionedTable:
        """Commit the first half of the pending batches."""
        pending_ids = self.waiting
        return self.deliver(
            below=pending_ids[len(pending_ids) // 2] if pending_ids else None
        )
