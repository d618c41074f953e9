"""Triage and reprocessing of quarantined records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    explode,
    lit,
    regexp_extract,
    size,
    split,
    when,
)

from varve.functions.columns import Schema
from varve.functions.json_text import json_field, json_type, with_json
from varve.functions.times import utc_day
from varve.quality.gate import REASONS_COLUMN, is_rejected
from varve.quality.rules import MESSAGE_SEPARATOR, Suite
from varve.runtime.caching import cached
from varve.storage.versioned import Origin, VersionedTable

UNREADABLE = "Unreadable raw_data"
_COLUMN_MESSAGE_PATTERN = r"(?s)\A\[([^\]]*)\] (.*)\z"


def triage(quarantine_df: DataFrame, key_column: str) -> DataFrame:
    """Count distinct records, single-violation records and affected keys per table, day, column and rule."""
    messages = array_distinct(
        array_remove(split(REASONS_COLUMN, MESSAGE_SEPARATOR), "")
    )
    violations_df = with_json(quarantine_df.distinct(), "row", "raw_data").select(
        "table_name",
        utc_day("ingestion_time").alias("ingestion_day"),
        json_field("row", key_column, "string").alias("key"),
        when(size(messages) > 0, messages)
        .otherwise(lit(["unknown"]))
        .alias("messages"),
    )
    message = col("message")
    has_column_prefix = message.rlike(_COLUMN_MESSAGE_PATTERN)
    return (
        violations_df.withColumn("message", explode("messages"))
        .groupBy(
            "table_name",
            "ingestion_day",
            when(
                has_column_prefix, regexp_extract(message, _COLUMN_MESSAGE_PATTERN, 1)
            ).alias("column_name"),
            when(has_column_prefix, regexp_extract(message, _COLUMN_MESSAGE_PATTERN, 2))
            .otherwise(message)
            .alias("rule"),
        )
        .agg(
            count("*").alias("row_count"),
            count_if(size("messages") == 1).alias("sole_cause_rows"),
            count_distinct("key").alias("keys"),
        )
    )


def reprocess_quarantine(
    quarantine_table: VersionedTable,
    raw_table: VersionedTable,
    schema: Schema,
    suite: Suite,
) -> None:
    """Revalidate quarantined rows, deduplicating those that now pass and moving them to the raw table.

    Values are not repaired. Rows that still fail stay in quarantine with updated reasons. If the job stops between
    its two writes, rerunning it before the next load completes it without appending duplicates.
    """
    version = quarantine_table.latest_version()
    if version is None:
        return
    quarantine_df = quarantine_table.rows()
    parsed_df = with_json(quarantine_df, "_row", "raw_data").withColumns(
        {
            name: json_field("_row", name, data_type)
            for name, data_type in schema.items()
        }
    )
    reasons = when(json_type("_row") == "object", suite.reasons(schema)).otherwise(
        UNREADABLE
    )
    with cached(
        parsed_df.withColumn(REASONS_COLUMN, reasons).drop("_row")
    ) as validated_df:
        accepted_df = (
            validated_df.where(~is_rejected()).select("table_name", *schema).distinct()
        )
        raw_table.append(
            accepted_df.withColumn("load_time", current_timestamp()),
            Origin("quarantine", version),
        )
        quarantine_table.overwrite(
            validated_df.where(is_rejected()).select(*quarantine_df.columns)
        )
