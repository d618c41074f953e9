"""Strict JSON parsing and lossless serialisation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    regexp_extract,
    schema_of_variant,
    struct,
    to_json,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from varve.functions.columns import as_column
from varve.functions.parsing import parse_field, parse_iso_timestamp
from varve.runtime.session import LENIENT_JSON, default_settings

_JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_as_json(columns: Iterable[str]) -> Column:
    """Serialise columns to a JSON object, omitting nulls and keeping microsecond timestamp precision."""
    return to_json(struct(*map(as_column, columns)), _JSON_TIMESTAMP_OPTIONS)


def with_json(df: DataFrame, name: str, text: Column | str) -> DataFrame:
    """Parse text into a variant column, which is null unless the text is exactly one complete JSON value.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array with its hash as a sentinel, which is parsed as the second element only if nothing else precedes it.
    JSON allows duplicate object keys, with the last value taking precedence. Spark reads the setting for this at
    analysis time, so it is applied only while the column is analysed.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_complete = try_variant_get(name, "$[1]", "bigint") == sentinel
    with default_settings(df.sparkSession, LENIENT_JSON):
        parsed_df = df.withColumn(name, wrapped)
    return parsed_df.withColumn(
        name, when(is_complete, try_variant_get(name, "$[0]", "variant"))
    )


def json_type(value: Column | str) -> Column:
    """Return a variant's JSON type name: "string", "number", "boolean", "array", "object" or "null"."""
    sql_type = regexp_extract(schema_of_variant(value), r"\A[A-Z]+", 0)
    type_map = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
        "VOID": "null",
    }
    type_name = try_element_at(
        map_from_arrays(lit(list(type_map)), lit(list(type_map.values()))), sql_type
    )
    return when(as_column(value).isNotNull(), coalesce(type_name, lit("number")))


def json_field(document: Column | str, name: str, data_type: str) -> Column:
    """Extract a variant field as the given type, or null if missing or invalid. Timestamps must be ISO 8601."""
    text = try_variant_get(document, f'$["{name}"]', "string")
    return (
        parse_iso_timestamp(text)
        if data_type == "timestamp"
        else parse_field(text, data_type)
    )


def with_keys_set(document: Column | str, updates: Mapping[str, str]) -> Column:
    """Serialise a variant object to JSON, adding or overwriting the string fields in ``updates``."""
    unchanged = map_filter(
        as_column(document).try_cast("map<string, variant>"),
        lambda key, _: ~key.isin(*updates),
    )
    updated = map_from_arrays(
        lit(list(updates)), lit(list(updates.values())).cast("array<variant>")
    )
    return to_json(map_concat(unchanged, updated))
