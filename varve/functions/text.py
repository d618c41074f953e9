"""Text normalisation and tokenisation."""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    replace,
    trim,
    when,
)

from varve.functions.columns import as_column

# Characters removed during cleaning: straight and curly quotes, backslashes and zero-width spaces.
DELETED_CHARACTERS = r"""["'\u2018\u2019\u201c\u201d\\\u200b]"""
EM_DASH = "\u2014"
# Unicode whitespace and the four ASCII separators.
WHITESPACE_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]"
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def decode_entities(text: Column | str) -> Column:
    """Decode HTML5 character references in a single pass.

    Spark has no built-in for this. Only values containing an ampersand are sent to the pandas UDF, in Arrow batches.
    """
    # Python rejects integers with thousands of digits; eight significant digits already exceed the Unicode range.
    long_ref_pattern = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

    @pandas_udf("string")
    def unescape(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: html.unescape(long_ref_pattern.sub(r"&#\1", value)),
            na_action="ignore",
        )

    text = as_column(text)
    return coalesce(unescape(when(text.contains("&"), text)), text)


def clean_text(text: Column | str) -> Column:
    """Normalise text to a single line that is safe in any CSV dialect. Null becomes an empty string.

    Decodes HTML entities, removes quotes and backslashes, replaces em dashes with hyphens and collapses whitespace.
    """
    unquoted = regexp_replace(decode_entities(text), DELETED_CHARACTERS, "")
    with_hyphens = replace(unquoted, lit(EM_DASH), lit("-"))
    # Excluding printable ASCII first and skipping single spaces makes this three times as fast on prose.
    normalised = regexp_replace(with_hyphens, f"[[^ -~]&&{WHITESPACE_PATTERN}]", " ")
    return coalesce(trim(regexp_replace(normalised, "  +", " ")), lit(""))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct alphanumeric tokens in the lowercased text."""
    return array_distinct(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0))


def empty_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))
