"""Checking text against a strftime pattern with built-in expressions."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    left,
    lit,
    lower,
    regexp_extract,
    try_make_timestamp_ntz,
    when,
)

from varve.functions.parsing import is_full_match

_MONTHS = "january february march april may june july august september october november december".split()
_WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

# What each directive accepts. The year has four digits; elsewhere zero padding is optional.
_DIRECTIVES = {
    "%Y": r"(?!0000)\d{4}",
    "%y": r"\d\d",
    "%m": r"1[0-2]|0?[1-9]",
    "%b": f"(?i:{'|'.join(name[:3] for name in _MONTHS)})",
    "%B": f"(?i:{'|'.join(_MONTHS)})",
    "%d": r"3[01]|[12]\d|0?[1-9]",
    "%j": r"36[0-6]|3[0-5]\d|[12]\d\d|0?[1-9]\d|0{0,2}[1-9]",
    "%a": f"(?i:{'|'.join(name[:3] for name in _WEEKDAYS)})",
    "%A": f"(?i:{'|'.join(_WEEKDAYS)})",
    "%H": r"2[0-3]|[01]?\d",
    "%I": r"1[0-2]|0?[1-9]",
    "%p": r"(?i:am|pm)",
    "%M": r"[0-5]?\d",
    "%S": r"[0-5]?\d",
    "%f": r"\d{1,6}",
    "%z": r"Z|[+-](?:2[0-3]|[01]\d):?[0-5]\d",
    "%Z": r"(?i:utc|gmt)",
    "%%": "%",
}
# The days that exist in every month or year, for which the calendar need not be asked.
_ALWAYS_VALID_DAYS = {"%d": r"2[0-8]|1\d|0[1-9]", "%j": r"[12]\d\d"}
_LEAP_YEAR = 2000


def matches_strftime(text: Column, time_format: str) -> Column:
    """Whether the whole text is a real time in the format; a space in the format stands for one or more.

    Raises ``ValueError`` for a directive that is not known.
    """
    pieces = re.findall(r"%.?| +|.", time_format, flags=re.DOTALL)
    directives = [piece for piece in pieces if piece.startswith("%")]
    if unknown := sorted(set(directives) - set(_DIRECTIVES)):
        raise ValueError(
            f"unknown directives {unknown} in the time format {time_format!r}"
        )
    pattern = "".join(_token_to_regex(piece, _DIRECTIVES) for piece in pieces)
    certain = "".join(
        _token_to_regex(piece, _DIRECTIVES | _ALWAYS_VALID_DAYS) for piece in pieces
    )
    parts = {
        directive: regexp_extract(text, rf"\A{pattern}\z", group)
        for group, directive in enumerate(directives, 1)
    }
    return when(is_full_match(text, certain), True).otherwise(
        is_full_match(text, pattern) & _is_valid_date(parts)
    )


def _token_to_regex(piece: str, directives: Mapping[str, str]) -> str:
    if piece in directives:
        return f"({directives[piece]})"
    return " +" if piece.startswith(" ") else re.escape(piece)


def _is_valid_date(parts: dict[str, Column]) -> Column:
    """Whether the calendar has the day; the pattern alone would accept the 30th of February."""
    year = lit(_LEAP_YEAR)
    if "%Y" in parts:
        year = parts["%Y"].try_cast("int")
    elif "%y" in parts:
        year = year + parts["%y"].try_cast("int")

    def exists(month: Column, day: Column) -> Column:
        return try_make_timestamp_ntz(
            year, month, day, lit(0), lit(0), lit(0)
        ).isNotNull()

    if "%j" in parts:
        return (parts["%j"] != "366") | exists(lit(2), lit(29))
    if "%d" not in parts:
        return lit(True)
    month_name = parts.get("%b", parts.get("%B"))
    if month_name is not None:
        short_names = lit([name[:3] for name in _MONTHS])
        month = array_position(short_names, lower(left(month_name, lit(3))))
    else:
        month = parts.get("%m", lit(1))
    day = parts["%d"].try_cast("int")
    return (day <= 28) | exists(month.try_cast("int"), day)
