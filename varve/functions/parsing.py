"""Strict string parsers. Invalid values become null regardless of ANSI mode.

A plain cast trims its input and accepts partial timestamps, so each parser validates the full string first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, when

from varve.functions.columns import as_column

_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = (
    r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?|(?i:nan|[+-]?inf(?:inity)?)"
)
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d+)?"
_ISO_TIMESTAMP_PATTERN = _DATE_PATTERN + rf"[T ]\d\d:\d\d:\d\d{_FRACTION_PATTERN}"
_ISO_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Accepted boolean literals, matched case-insensitively.
_TRUE_PATTERN = "true|t|yes|y|1"
_FALSE_PATTERN = "false|f|no|n|0"


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    return when(is_full_match(text, pattern), as_column(text))


def _to_utc_timestamp(text: Column) -> Column:
    return concat(text, lit("Z")).try_cast("timestamp")


def parse_flag(text: Column | str) -> Column:
    """Parse common boolean literals, ignoring case and surrounding ASCII whitespace."""
    text = as_column(text)
    regex_fallback = when(
        is_full_match(text, rf"\s*(?i:{_FALSE_PATTERN})\s*"), False
    ).when(is_full_match(text, rf"\s*(?i:{_TRUE_PATTERN})\s*"), True)
    # Fast path: nearly all values are one of these two literals and can skip the regex.
    return (
        when(text == "False", False)
        .when(text == "True", True)
        .otherwise(regex_fallback)
    )


def parse_utc_seconds(text: Column | str) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return _to_utc_timestamp(_null_unless_matches(text, _TIMESTAMP_PATTERN))


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    with_time = regexp_replace(text, rf"\A({_DATE_PATTERN})\z", "$1T00:00")
    padded = regexp_replace(
        with_time, rf"\A({_DATE_PATTERN}[T ]\d\d:\d\d)(?!:)", "$1:00"
    )
    with_offset = _null_unless_matches(
        padded, _ISO_TIMESTAMP_PATTERN + _ISO_OFFSET_PATTERN
    ).try_cast("timestamp")
    return coalesce(
        with_offset,
        _to_utc_timestamp(_null_unless_matches(padded, _ISO_TIMESTAMP_PATTERN)),
    )


def parse_field(text: Column | str, data_type: str) -> Column:
    """Parse text as the given type. Integers reject ``12.0``; timestamps are UTC with optional fractional seconds."""
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return _null_unless_matches(text, _INTEGER_PATTERN).try_cast(data_type)
    if data_type in ("float", "double"):
        return _null_unless_matches(text, _NUMBER_PATTERN).try_cast(data_type)
    if data_type == "timestamp":
        return _to_utc_timestamp(
            _null_unless_matches(text, _TIMESTAMP_PATTERN + _FRACTION_PATTERN)
        )
    return as_column(text).try_cast(data_type)
