"""Parse the landing file archive: a table with one row per CSV file and its full text in ``content``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from varve.functions.columns import Schema, any_of
from varve.functions.csv_text import csv_fields, csv_records
from varve.functions.parsing import parse_field
from varve.functions.text import empty_as_null


def parse_archived_records(archive_df: DataFrame) -> DataFrame:
    """Explode each ``.csv`` file into one row per record, with ``drop_id``, ``header``, ``record_no`` and ``fields``.

    Record 0 is the header. A file with no records yields a single row of nulls, so that every file is represented.
    """
    files_df = archive_df.where(col("file_path").endswith(".csv")).select(
        "drop_id", csv_records("content").alias("records")
    )
    return (
        files_df.withColumn("header", csv_fields(get("records", 0)))
        .select(
            "drop_id",
            "header",
            posexplode_outer("records").alias("record_no", "record"),
        )
        .withColumn("fields", csv_fields("record"))
    )


def is_data_record() -> Column:
    """Flag archived records that come after the header."""
    return col("record_no") > 0


def malformed_reason(schema: Schema) -> Column:
    """Return the error that permissive positional parsing would hide (short, long or bad_value), or null if none."""
    raw_values = [empty_as_null(get("fields", index)) for index in range(len(schema))]
    has_parse_error = any_of(
        raw_value.isNotNull() & parse_field(raw_value, data_type).isNull()
        for raw_value, data_type in zip(raw_values, schema.values(), strict=True)
        if data_type != "string"
    )
    num_fields = size("fields")
    return (
        when(num_fields < len(schema), "short")
        .when(num_fields > len(schema), "long")
        .when(has_parse_error, "bad_value")
    )


def with_named_fields(df: DataFrame, schema: Schema) -> DataFrame:
    """Add each schema column using its first matching header. Missing, empty or unparsable values become null."""

    def get_field_by_name(name: Column) -> Column:
        return get("fields", array_position("header", name).cast("int") - 1)

    raw_values = col("_texts")
    typed_cols = {
        name: parse_field(empty_as_null(raw_values[index]), schema[name])
        for index, name in enumerate(schema)
    }
    return (
        df.withColumn("_texts", transform(lit(list(schema)), get_field_by_name))
        .withColumns(typed_cols)
        .drop("_texts")
    )


def extra_fields(schema: Schema) -> Column:
    """Format non-empty fields whose headers are not in the schema as ``name=value;...``, or null if there are none."""

    def format_extra_field(name: Column, value: Column) -> Column:
        return when(
            ~name.isin(list(schema)) & (value != ""), concat(name, lit("="), value)
        )

    return empty_as_null(
        array_join(zip_with("header", "fields", format_extra_field), ";")
    )


def header_matches(schema: Schema) -> Column:
    """Check whether the header matches the schema's column names, ignoring order and duplicates."""
    return sort_array(array_distinct("header")) == lit(sorted(schema))
