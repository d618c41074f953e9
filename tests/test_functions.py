"""Tests for column expressions against Python's standard library parsers. Malformed inputs are synthetic."""

import csv
import io
import json
from datetime import UTC, date, datetime
from random import Random

import pytest
from pyspark.sql.functions import array, col, transform

from tests import by_hand
from tests.comparing import records
from varve.functions import parsing, times
from varve.functions.csv_text import csv_fields, csv_records
from varve.functions.json_text import json_type, row_as_json, with_json
from varve.functions.strftime import matches_strftime
from varve.functions.text import clean_text, distinct_words


def evaluate(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def test_clean_text_matches_reference_implementation(spark):
    fragments = [
        *"ab&;# \t\r\n\"'\\\x1c\x85\xa0\u2003\u2028\u3000\u200b\u2014\u2019\u201c\ufeff\x00"
    ]
    fragments += ["&amp;", "quot;", "&copy", "&nbsp;", "&#39;", "&#x1F600;"]
    fragments += ["&#8212;", "&nope;", "&#0000000065;", "&#xD800;"]
    rng = Random(1)
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)),
    ]
    assert evaluate(spark, clean_text("value"), texts) == [
        by_hand.reference_clean_text(text) for text in texts
    ]


def test_clean_text_handles_long_texts_and_oversized_numeric_entities(spark):
    texts = ["word  " * 200_000 + "&lt;end", "&#" + "9" * 10_000 + ";"]
    assert evaluate(spark, clean_text("value"), texts) == [
        "word " * 200_000 + "<end",
        "\ufffd",
    ]


def test_distinct_words_returns_lowercase_alphanumeric_tokens(spark):
    assert evaluate(
        spark, distinct_words("value"), ["Caf\xc9, caf\xe9_no7 \xb2 x"]
    ) == [["caf\xe9", "no7", "x"]]


@pytest.mark.parametrize(
    "time_format",
    [
        "%Y-%m-%d %H:%M:%S",
        "%d/%m/%y %I:%M %p",
        "%a, %d %b %Y",
        "%B %d (%Y)",
        "%Y.%j",
        "%Y%m%dT%H",
        "%S.%f%%",
    ],
)
def test_time_format_validation_matches_strptime(spark, time_format):
    rng, texts = Random(2), []
    for timestamp in (
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2023, 12, 31, 1, 2, 3),
        datetime(1900, 2, 28, 12, 30),
    ):
        for _ in range(400):
            text = timestamp.strftime(time_format)
            position = rng.randrange(len(text) + 1)
            texts.append(
                text[:position]
                + rng.choice([*"0123469 x", ""])
                + text[position + rng.randrange(2) :]
            )
    # Exclude space-padded days, which strptime accepts but the validation rule rejects.
    texts = [
        text
        for text in texts
        if text.count(" ") <= time_format.count(" ") or "  " in text
    ]
    actual = evaluate(spark, matches_strftime(col("value"), time_format), texts)
    # Day 366 is invalid in a non-leap year, but strptime rolls it over into the next year.
    expected = {
        text: by_hand.is_valid_timestamp(text, time_format) and text != "2023.366"
        for text in texts
    }
    assert dict(zip(texts, actual, strict=True)) == expected


def test_rejects_unknown_strftime_directive(spark):
    with pytest.raises(ValueError, match="%Q"):
        matches_strftime(col("value"), "%Y %Q")


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            "int",
            {
                "+12": 12,
                "-0012": -12,
                "12.0": None,
                " 12": None,
                "12\n": None,
                "2147483648": None,
                "\u0663": None,
            },
        ),
        (
            "double",
            {
                "1e-3": 0.001,
                ".5": 0.5,
                "5.": 5.0,
                "-inf": -float("inf"),
                "1d": None,
                "0x1p3": None,
                "9%": None,
            },
        ),
        (
            "timestamp",
            {
                "2026-03-08 02:30:00.000001": datetime(2026, 3, 8, 2, 30, 0, 1, UTC),
                "2026-03-08": None,
                "2026-02-29 00:00:00": None,
                "2026-03-08 23:59:60": None,
            },
        ),
    ],
)
def test_fields_parse_strictly(spark, data_type, expected):
    assert evaluate(
        spark, parsing.parse_field("value", data_type), list(expected)
    ) == list(expected.values())


def test_parse_flag_ignores_case_and_surrounding_ascii_whitespace(spark):
    expected = {
        " TRUE\t": True,
        "y": True,
        "No": False,
        "0\n": False,
        **dict.fromkeys(["\xa0true", "2", "", None]),
    }
    assert evaluate(spark, parsing.parse_flag("value"), list(expected)) == list(
        expected.values()
    )


def test_iso_timestamps_default_to_utc(spark):
    texts = ["2026-03-08", "2026-03-08T00:00"]
    texts += [
        "2026-03-08T08:00+08:00",
        "2026-03-07T23:00:00.000-0100",
        "2026-03-08 00:00:00Z",
    ]
    parsed = evaluate(
        spark, parsing.parse_iso_timestamp("value"), [*texts, "2026", "now"]
    )
    assert parsed == [datetime(2026, 3, 8, tzinfo=UTC)] * len(texts) + [None, None]


def test_timestamp_truncation_and_formatting_use_utc(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 0, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    truncated = array(
        times.utc_day("value"), times.utc_week("value"), times.utc_month("value")
    )
    assert evaluate(spark, truncated, timestamps, "timestamp") == [
        [date(2026, 3, 8), date(2026, 3, 2), date(2026, 3, 1)],
        [date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)],
    ]
    formatted = array(
        times.format_seconds("value"),
        times.format_seconds(times.period_start("value", times.HOUR)),
    )
    assert evaluate(spark, formatted, timestamps, "timestamp") == [
        ["2026-03-08 02:30:00", "2026-03-08 02:00:00"],
        ["1969-12-31 23:59:59", "1969-12-31 23:00:00"],
    ]


def test_csv_parsing_matches_csv_module(spark):
    rng = Random(3)
    texts = [
        "".join(rng.choices(["a", " ", ",", '"', '""', "\n", "\r\n", "\\"], k=14))
        for _ in range(3000)
    ]
    texts.append('"' + 'long ""text"",\n' * 5_000 + '",end')
    parsed = evaluate(
        spark, transform(csv_records("value"), lambda record: csv_fields(record)), texts
    )
    assert parsed == [
        [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    ]


def test_json_must_be_one_complete_value(spark):
    expected = {
        '{"a": 1, "a": 2}': "object",
        " [1] ": "array",
        "null": "null",
        "1e3": "number",
        '"x"': "string",
        "true": "boolean",
        **dict.fromkeys(
            [None, "", "{} x", "{}]", "{},{}", "{},0]", "{'a': 1}", '{"a": 1', "NaN"]
        ),
    }
    parsed_df = with_json(
        spark.createDataFrame([(text,) for text in expected], "text string"),
        "json",
        "text",
    )
    assert dict(parsed_df.select("text", json_type("json")).collect()) == expected


def test_row_as_json_preserves_microseconds_and_omits_nulls(spark):
    serialized = evaluate(
        spark,
        row_as_json(["value"]),
        [datetime(2026, 3, 8, 2, 30, 0, 74_637, UTC), None],
        "timestamp",
    )
    assert list(map(json.loads, serialized)) == [
        {"value": "2026-03-08T02:30:00.074637Z"},
        {},
    ]
