"""Split RFC 4180 CSV text in a string column into records and fields.

``from_csv`` parses one record with a fixed field count, but audits need whole files and each record's actual count.
All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

from varve.functions.columns import as_column

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'


def csv_records(content: Column | str) -> Column:
    """Split file content into records, including the header. Drop the BOM, line terminators and empty lines."""
    content = as_column(content)
    without_bom = when(
        content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)
    return array_remove(
        regexp_extract_all(
            without_bom, lit(rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n)?"), 1
        ),
        "",
    )


def csv_fields(record: Column | str) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    record = as_column(record)
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner, rest = (
        regexp_extract(field, rf'(?s)"({_QUOTED_TEXT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(inner, lit('""'), lit('"')), rest)
    ).otherwise(field)
