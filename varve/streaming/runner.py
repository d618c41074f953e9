"""Start, drain and monitor streaming queries."""

from __future__ import annotations

import json
import math
import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from varve.operators.changes import VERSION
from varve.runtime.paths import SharedPath
from varve.runtime.session import default_settings, runs_locally
from varve.storage.versioned import Origin, VersionedTable

TRIGGER_INTERVAL = "5 seconds"
_PROGRESS_FILE = "delivered.json"
_SCHEDULER_POOL_KEY = "spark.scheduler.pool"
_QUERY_ID_KEY = "sql.streaming.queryId"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# State grows with the data, so keep it on disk in RocksDB and upload only the changelog for each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, Spark's default checkpoint file manager spawns several processes for each file it renames.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}

Sink = Callable[[DataFrame, Origin], object]
"""Writes one micro-batch. A retried batch has the same origin, which lets tables detect the retry."""


@dataclass(frozen=True)
class Stream:
    """A named stream that writes a DataFrame to a sink, with its own checkpoint and scheduler pool.

    Spark commits streaming state when the micro-batch is evaluated, so the sink of a stateful stream must evaluate
    each batch exactly once and in full.
    """

    name: str
    rows: DataFrame
    sink: Sink
    checkpoint: SharedPath

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query in the background with trigger interval ``every``, or with ``availableNow`` if omitted."""
        writer = self.rows.writeStream.outputMode("update").foreachBatch(self._write)
        return _start_query(
            self.rows.sparkSession, writer, self.name, self.checkpoint, every
        )

    def drain(self) -> None:
        """Process all available input and stop. Raise if the query fails."""
        spark = self.rows.sparkSession
        # A backlog may be thousands of small files. By default, Spark lists each in its own task and reads 32 per task.
        small_file_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.files.openCostInBytes": "256k",
        }
        with default_settings(spark, small_file_settings):
            self.start().awaitTermination()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it survives restarts and changes when batch ids reset.
        self.sink(
            batch,
            Origin(
                batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_KEY),
                batch_id,
            ),
        )


@dataclass(frozen=True)
class Follower(Stream):
    """A consumer that receives every version of a table, even if the table is rewritten in the meantime.

    The stream only signals new versions; their rows are read from the table's current files. The checkpoint records
    the last delivered version, and it is an error if later versions are no longer available. The origin passed to the
    sink holds the table name and the last version in the batch; a retry may include additional versions.
    """

    table: VersionedTable
    starting_version: int | None

    @classmethod
    def of(
        cls,
        name: str,
        table: VersionedTable,
        sink: Sink,
        checkpoint: SharedPath,
        starting_version: int | None = None,
    ) -> Follower:
        """Create a follower from the table's first version, or from ``starting_version`` (first run only)."""
        return cls(
            name,
            table.arrivals().select(VERSION),
            sink,
            checkpoint,
            table,
            starting_version,
        )

    def progress(self) -> tuple[int | None, int | None]:
        """Return this consumer's starting version and last delivered version."""
        progress_file = self.checkpoint / _PROGRESS_FILE
        return (
            tuple(json.loads(progress_file.read_text()))
            if progress_file.exists()
            else (self.starting_version, None)
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        if (
            not (self.checkpoint / _PROGRESS_FILE).exists()
            and self.starting_version is not None
        ):
            self._note(self.starting_version, None)
        self._deliver(self.table.horizon())
        return super().start(every)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        for (latest_version,) in batch.orderBy(desc(VERSION)).take(1):
            self._deliver(latest_version)

    def _deliver(self, to_version: int | None) -> None:
        starting_version, last_delivered = self.progress()
        from_version = (
            starting_version if last_delivered is None else last_delivered + 1
        )
        if to_version is not None and (
            from_version is None or from_version <= to_version
        ):
            self.sink(
                self.table.read(from_version, to_version),
                Origin(self.table.folder.name, to_version),
            )
            self._note(starting_version, to_version)

    def _note(self, starting_version: int | None, last_delivered: int | None) -> None:
        temp_file = self.checkpoint / f"{_PROGRESS_FILE}.draft"
        temp_file.write_text(json.dumps([starting_version, last_delivered]))
        temp_file.publish_over(self.checkpoint / _PROGRESS_FILE)


def append_to_files(
    df: DataFrame, folder: SharedPath, checkpoint: SharedPath, every: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once semantics. Spark readers see only committed batches."""
    writer = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("path", str(folder))
    )
    return _start_query(df.sparkSession, writer, "append", checkpoint, every)


@contextmanager
def running(
    streams: Sequence[Stream], every: str = TRIGGER_INTERVAL
) -> Iterator[list[StreamingQuery]]:
    """Run the streams concurrently within the context and stop all of them on exit, even after an error."""
    queries = []
    try:
        for stream in streams:
            queries.append(stream.start(every))
        yield queries
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if error := query.exception():
            raise error


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Wait for each query, upstream first, to process all available input. Raise if a query fails."""
    for query in queries:
        query.processAllAvailable()


def await_any_termination(
    queries: Sequence[StreamingQuery], timeout_seconds: float = math.inf
) -> bool:
    """Wait for any of the queries to terminate. Return whether one did before the timeout, or raise if it failed.

    Other queries in the session are ignored.
    """
    deadline = time.monotonic() + timeout_seconds
    while time.monotonic() < deadline:
        if any(query.awaitTermination(1) for query in queries):
            return True
    return False


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    name: str,
    checkpoint: SharedPath,
    every: str | None,
) -> StreamingQuery:
    # Query names must be unique within a session, which may serve several lakehouses.
    writer = writer.queryName(f"{name}-{zlib.crc32(str(checkpoint).encode()):08x}")
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    settings = _STATE_SETTINGS | (
        _LOCAL_DISK_SETTINGS if checkpoint.is_on_local_disk else {}
    )
    sc = spark.sparkContext
    if runs_locally(spark):
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    previous_pool = sc.getLocalProperty(_SCHEDULER_POOL_KEY)
    sc.setLocalProperty(_SCHEDULER_POOL_KEY, name)
    try:
        with default_settings(spark, settings):
            return writer.option("checkpointLocation", str(checkpoint)).start()
    finally:
        sc.setLocalProperty(_SCHEDULER_POOL_KEY, previous_pool)
