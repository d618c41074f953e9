"""Batch validation that routes each row to either the raw table or the quarantine table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit, when

from varve.functions.columns import is_in_integers
from varve.functions.json_text import row_as_json
from varve.operators.changes import VERSION
from varve.quality.rules import Suite
from varve.quality.suites import SuiteStore, suite_name
from varve.runtime.paths import SharedPath
from varve.storage.versioned import (
    BatchMetadata,
    Origin,
    VersionedTable,
    list_staged_batches,
    write_parquet_files,
)

logger = logging.getLogger(__name__)

REASONS_COLUMN = "violated_rules"
TABLE_LEVEL_ERROR = "Table-level Error"
QUARANTINE_SCHEMA = {
    "table_name": "string",
    "batch_id": "string",
    REASONS_COLUMN: "string",
    "raw_data": "string",
    "ingestion_time": "timestamp",
}
_FAILS_COLUMN = "_fails"


def is_rejected() -> Column:
    """Return whether a validated row has any rule violations."""
    return col(REASONS_COLUMN) != ""


def quarantine_records(
    rejected_df: DataFrame,
    table_name: str,
    batch_id: Column,
    payload_columns: list[str],
) -> DataFrame:
    """Add the remaining quarantine columns to rows that already have their rejection reasons."""
    return rejected_df.withColumns(
        {
            "table_name": lit(table_name),
            "batch_id": batch_id.cast("string"),
            "raw_data": row_as_json(payload_columns),
            "ingestion_time": current_timestamp(),
        }
    )


@dataclass(frozen=True)
class _BoundSuite:
    """A rule suite bound to a batch's schema."""

    suite: Suite
    reasons: Column
    columns_match: bool


@dataclass(frozen=True)
class BatchValidator:
    """Validates batches against the rule suite for ``table_name``, which is reloaded on every call.

    Valid and invalid rows are staged in separate partitions in a single pass, without a shuffle or cache. The valid
    files are committed as is, and only the few invalid rows are reread to build quarantine records.

    A batch whose only failure is a column mismatch is quarantined in full. If it also has row-level violations,
    only the failing rows are quarantined, unless ``strict_columns`` is set. If the suite cannot be loaded or
    applied, ``on_error`` selects whether to fail without writing or to append the batch unvalidated and record
    the error in the commit metadata. A write error always fails the batch; retries are idempotent and complete
    the batch under the same rules.
    """

    table_name: str
    suites: SuiteStore
    accepted: VersionedTable
    quarantine: VersionedTable
    on_error: Literal["fail", "append"] = "fail"
    strict_columns: bool = False

    def __call__(self, rows: DataFrame, origin: Origin) -> None:
        rows = self.accepted.not_yet_taken(rows, origin)
        schema = {name: data_type for name, data_type in rows.dtypes if name != VERSION}
        has_partial_write = self._partly_quarantined(rows, origin)
        try:
            suite = self.suites.load(suite_name(self.table_name))
            if has_partial_write and (
                original_suite_json := self.quarantine.latest_note().get("suite")
            ):
                suite = Suite.from_json(original_suite_json)
            bound_suite = _BoundSuite(
                suite, suite.reasons(schema), suite.accepts_columns(schema)
            )
        except Exception as error:
            if self.on_error != "append" or has_partial_write:
                raise
            self._append_unvalidated(rows, origin, error)
        else:
            with self.accepted.staging.temporary_folder("attempt") as staging_dir:
                self._split(rows, origin, bound_suite, staging_dir)

    def _split(
        self,
        rows: DataFrame,
        origin: Origin,
        bound_suite: _BoundSuite,
        staging_dir: SharedPath,
    ) -> None:
        validated_df = rows.withColumns(
            {VERSION: origin.number, _FAILS_COLUMN: bound_suite.reasons != ""}
        )
        write_parquet_files(validated_df, staging_dir, [_FAILS_COLUMN, VERSION])
        staged_df = rows.sparkSession.read.schema(validated_df.schema).parquet(
            str(staging_dir)
        )
        batch_metadata = self._verdicts(staged_df, bound_suite.columns_match)
        accepted_batches = [
            batch_id
            for batch_id, metadata in batch_metadata.items()
            if metadata["appended"]
        ]
        # Write the raw table last, so that a commit there means the batch is fully processed.
        if quarantined_batches := [
            batch_id
            for batch_id, metadata in batch_metadata.items()
            if metadata["quarantined"]
        ]:
            quarantine_df = self._records(
                staged_df.where(
                    col(_FAILS_COLUMN) | ~is_in_integers(VERSION, accepted_batches)
                ),
                bound_suite.reasons,
            )
            suite_metadata = dict.fromkeys(
                quarantined_batches, {"suite": bound_suite.suite.to_json()}
            )
            self.quarantine.append(
                quarantine_df, Origin(origin.writer, VERSION), suite_metadata
            )
        if accepted_batches:
            self.accepted.check_columns(self._completed(rows))
            staged_batches = list_staged_batches(staging_dir / f"{_FAILS_COLUMN}=false")
            self.accepted.commit(
                {batch_id: staged_batches[batch_id] for batch_id in accepted_batches},
                origin.writer,
                batch_metadata,
            )
        logger.info("%s: rows by batch %s", self.table_name, batch_metadata)

    def _verdicts(self, staged_df: DataFrame, columns_match: bool) -> BatchMetadata:
        """Count the rows to append and to quarantine for each batch."""
        batch_metadata = {}
        for batch_id, row_count, failed_count in (
            staged_df.groupBy(VERSION)
            .agg(count("*"), count_if(_FAILS_COLUMN))
            .collect()
        ):
            is_batch_rejected = not columns_match and (
                self.strict_columns or not failed_count
            )
            quarantined_count = row_count if is_batch_rejected else failed_count
            batch_metadata[batch_id] = {
                "validated": True,
                "appended": row_count - quarantined_count,
                "quarantined": quarantined_count,
            }
        return batch_metadata

    def _records(self, staged_df: DataFrame, reasons: Column) -> DataFrame:
        rejected_df = staged_df.withColumn(
            REASONS_COLUMN,
            when(col(_FAILS_COLUMN), reasons).otherwise(TABLE_LEVEL_ERROR),
        )
        return quarantine_records(
            rejected_df,
            self.table_name,
            col(VERSION),
            staged_df.drop(_FAILS_COLUMN, VERSION).columns,
        )

    def _append_unvalidated(
        self, rows: DataFrame, origin: Origin, error: Exception
    ) -> None:
        batch_ids = [
            batch_id for (batch_id,) in rows.select(origin.number).distinct().collect()
        ]
        logger.warning(
            "%s: appending batches %s unvalidated: %s",
            self.table_name,
            batch_ids,
            error,
        )
        metadata = {"validated": False, "error": f"{type(error).__name__}: {error}"}
        self.accepted.append(
            self._completed(rows), origin, dict.fromkeys(batch_ids, metadata)
        )

    def _partly_quarantined(self, rows: DataFrame, origin: Origin) -> bool:
        """Return whether a previous attempt quarantined some rows but stopped before appending the rest."""
        last_quarantined = self.quarantine.position(origin.writer)
        last_accepted = self.accepted.position(origin.writer)
        if last_quarantined is None or (
            last_accepted is not None and last_accepted >= last_quarantined
        ):
            return False
        return not rows.where(origin.number <= last_quarantined).isEmpty()

    def _completed(self, rows: DataFrame) -> DataFrame:
        missing_columns = {
            name: data_type
            for name, data_type in self.accepted.schema.items()
            if name not in rows.columns
        }
        return rows.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in missing_columns.items()
            }
        )
