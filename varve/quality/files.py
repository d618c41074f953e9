"""File-level data quality checks for archived CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    sha2,
    struct,
    when,
)

from varve.entity import LOAD_TIME
from varve.functions.columns import Schema, alias_columns, sum_or_zero
from varve.functions.times import whole_seconds_between
from varve.operators.joins import lookup_join
from varve.quality.gate import (
    REASONS_COLUMN,
    TABLE_LEVEL_ERROR,
    BatchValidator,
    is_rejected,
    quarantine_records,
)
from varve.quality.suites import suite_name
from varve.runtime.caching import cached
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep
from varve.sources import archive
from varve.storage.versioned import Origin

_SECOND_LINE_PATTERN = r"[^\r\n\ufeff]\r?\n[\r\n]*+[^\r\n]"


def find_malformed(
    files_df: DataFrame, schema: Schema, scratch_dir: SharedPath
) -> tuple[DataFrame, DataFrame]:
    """Return the records that a permissive read would silently corrupt, with reasons, and their counts per file.

    Files are parsed once: well-formed records are aggregated to a count per file and malformed ones are retained.
    """
    malformed_record = when(col("reason").isNotNull(), struct("record_no", "record"))
    counts_df = (
        archive.parse_archived_records(files_df)
        .withColumn(
            "reason", when(archive.is_data_record(), archive.malformed_reason(schema))
        )
        .groupBy("drop_id", "reason", malformed_record.alias("malformed"))
        .agg(count_if(archive.is_data_record()).alias("records"))
    )
    counts_df = keep(counts_df, scratch_dir).rows
    reason_counts = {
        f"{reason}_records": sum_or_zero(when(col("reason") == reason, col("records")))
        for reason in ("short", "long", "bad_value")
    }
    malformed_df = counts_df.dropna(subset=["reason"]).select(
        "drop_id", "reason", "malformed.*"
    )
    return malformed_df, counts_df.groupBy("drop_id").agg(
        F.sum("records").alias("records"), *alias_columns(reason_counts)
    )


def validate_files(
    files_df: DataFrame,
    validator: BatchValidator,
    origin: Origin,
    scratch_dir: SharedPath,
) -> DataFrame:
    """Validate each file as a separate batch, append or quarantine its records, and return per-file outcomes.

    Fields are mapped by header name, and each header must contain exactly the source columns. All files are
    validated together and committed as one version. Writes are idempotent for a given origin.
    """
    schema = {
        name: data_type
        for name, data_type in validator.accepted.schema.items()
        if name != LOAD_TIME
    }
    suite = validator.suites.load(suite_name(validator.table_name))
    records_df = archive.parse_archived_records(files_df).dropna(subset=["record_no"])
    validated_df = archive.with_named_fields(records_df, schema).select(
        "drop_id",
        "record_no",
        *schema,
        archive.header_matches(schema).alias("columns_match"),
        when(archive.is_data_record(), suite.reasons(schema)).alias(REASONS_COLUMN),
    )
    with cached(validated_df):
        outcomes = keep(
            _file_outcomes(validated_df, validator.strict_columns), scratch_dir
        )
        routed_df = lookup_join(
            validated_df.where(archive.is_data_record()).drop("columns_match"),
            outcomes,
            "drop_id",
        ).withColumns(
            {
                REASONS_COLUMN: when(
                    ~is_rejected() & (col("appended") == 0), TABLE_LEVEL_ERROR
                ).otherwise(col(REASONS_COLUMN)),
                LOAD_TIME: current_timestamp(),
            }
        )
        rejected_df = routed_df.where(is_rejected())
        payload_columns = [*schema, LOAD_TIME]
        validator.quarantine.append(
            quarantine_records(
                rejected_df, validator.table_name, col("drop_id"), payload_columns
            ),
            origin,
        )
        validator.accepted.append(routed_df.where(~is_rejected()), origin)
    return outcomes.rows


def _file_outcomes(validated_df: DataFrame, strict_columns: bool) -> DataFrame:
    row_count = count(REASONS_COLUMN)
    failed_count = count_if(is_rejected())
    columns_match = col("columns_match")
    outcome = (
        when(failed_count > 0, "row_errors")
        .when(columns_match, "passed")
        .otherwise("table_error")
    )
    quarantined_count = when(
        ~columns_match & ((failed_count == 0) | lit(strict_columns)), row_count
    ).otherwise(failed_count)
    return validated_df.groupBy("drop_id", "columns_match").agg(
        outcome.alias("outcome"),
        (row_count - quarantined_count).alias("appended"),
        quarantined_count.alias("quarantined"),
    )


def find_duplicate_files(files_df: DataFrame, scratch_dir: SharedPath) -> DataFrame:
    """Return files with duplicate content, each with its first delivery. Only hashes are shuffled, not content.

    Files with no line after the header are excluded, since they can be identical without being redeliveries.
    """
    digest = when(col("content").rlike(_SECOND_LINE_PATTERN), sha2("content", 256))
    digests_df = files_df.select(
        "drop_id", "file_path", "landed_at", digest.alias("digest")
    )
    non_empty_files_df = keep(digests_df, scratch_dir).rows.dropna(subset=["digest"])
    first_deliveries_df = non_empty_files_df.groupBy("digest").agg(
        F.min(struct("landed_at", "drop_id")).alias("first"),
        count("*").alias("deliveries"),
    )
    return (
        lookup_join(
            non_empty_files_df,
            keep(first_deliveries_df.where(col("deliveries") > 1), scratch_dir),
            "digest",
        )
        .where(col("drop_id") != col("first.drop_id"))
        .select(
            "drop_id",
            "file_path",
            col("first.drop_id").alias("first_drop_id"),
            whole_seconds_between("first.landed_at", "landed_at").alias(
                "seconds_after"
            ),
            "deliveries",
        )
    )
