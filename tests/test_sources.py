"""Tests for listing and CSV landing file sources. The malformed files are synthetic test data."""

import csv
import io
import json
from datetime import UTC, datetime
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.by_hand import reference_clean_text
from tests.comparing import assert_same_rows, records, to_sorted_tuples
from varve.functions.columns import to_ddl
from varve.plans.ingest import jobs
from varve.posts import FREE_TEXT_COLUMNS, POST_SCHEMA
from varve.sources.exports import read_export
from varve.sources.landing import (
    restore_landing_files,
    read_landing_files,
    write_landing_files,
)
from varve.sources.listings import LISTING_FIELDS, convert_listings, unusable_fetches


def reference_parse_listing(fetch: dict) -> list[dict]:
    try:
        posts = [
            child["data"] for child in json.loads(fetch["body"])["data"]["children"]
        ]
        is_valid = fetch["http_status"] < 400 and all(
            type(post["created_utc"]) in (int, float) for post in posts
        )
    except (TypeError, ValueError, KeyError):
        return []

    def parse_value(name, raw_value):
        if name in FREE_TEXT_COLUMNS:
            return reference_clean_text(raw_value) or None
        if raw_value is None or raw_value == "":
            return None
        if name == "created_utc":
            return f"{datetime.fromtimestamp(raw_value, UTC):%Y-%m-%d %H:%M:%S}"
        if POST_SCHEMA[name] == "int":
            return (
                raw_value
                if type(raw_value) is int and -(2**31) <= raw_value < 2**31
                else None
            )
        return float(raw_value) if POST_SCHEMA[name] == "double" else str(raw_value)

    rows = [
        {
            name: parse_value(name, post.get(field))
            for name, field in LISTING_FIELDS.items()
        }
        for post in posts
        if is_valid
    ]
    return [{**row, "extracted_time": fetch["fetched_at"]} for row in rows]


@pytest.mark.parametrize("tables", ["medium", "hostile", "empty"])
def test_listing_parsing_matches_reference(spark, table_folders, tables):
    fetches = pq.read_table(
        f"{table_folders[tables]}/listing_fetches.parquet"
    ).to_pylist()
    expected = [row for fetch in fetches for row in reference_parse_listing(fetch)]
    assert_same_rows(
        records(jobs.listing_to_csv_drops(spark, table_folders[tables])), expected
    )


@pytest.mark.parametrize("tables", ["medium", "hostile"])
def test_text_clean_backfill_matches_reference(spark, table_folders, tables):
    expected = [
        {
            "post_id": post["post_id"],
            **{name: reference_clean_text(post[name]) for name in FREE_TEXT_COLUMNS},
            "changed": any(
                reference_clean_text(post[name]) != (post[name] or "")
                for name in FREE_TEXT_COLUMNS
            ),
        }
        for post in pq.read_table(
            f"{table_folders[tables]}/stored_posts.parquet"
        ).to_pylist()
    ]
    assert_same_rows(
        records(jobs.text_clean_backfill(spark, table_folders[tables])), expected
    )


def test_convert_listings_is_idempotent_and_reports_unusable_fetches(
    spark, folder, table_folders
):
    fetches_df = read_export(spark, table_folders["hostile"], "listing_fetches")
    row_counts = {
        fetch["fetch_id"]: len(reference_parse_listing(fetch))
        for fetch in records(fetches_df)
    }
    for _ in range(2):
        convert_listings(fetches_df, folder, "monday")
    assert read_landing_files(folder, POST_SCHEMA).count() == sum(row_counts.values())
    reported_ids = to_sorted_tuples(unusable_fetches(folder).rows(), "fetch_id")
    assert reported_ids == sorted(
        (fetch_id,) for fetch_id in row_counts if not row_counts[fetch_id]
    )


def test_every_landing_file_has_bom_and_header(spark, folder, tmp_path):
    write_landing_files(
        spark.range(3, numPartitions=3).selectExpr("id", "id = 1 AS flag"),
        folder,
        "today",
    )
    assert sorted(file.read_bytes() for file in tmp_path.rglob("*.csv")) == [
        b"\xef\xbb\xbfid,flag\n" + record
        for record in (b"0,False\n", b"1,True\n", b"2,False\n")
    ]


def test_restore_landing_files_is_idempotent_and_stays_in_target_directory(
    spark, folder, table_folders, tmp_path
):
    files_df = read_export(spark, table_folders["hostile"], "csv_drops")
    assert (
        restore_landing_files(files_df, folder)
        == restore_landing_files(files_df, folder)
        == files_df.count()
    )
    restored_contents = [
        file.read_bytes().decode()
        for file in (tmp_path / folder.name).rglob("*")
        if file.is_file()
    ]
    assert sorted(restored_contents) == [
        content for (content,) in to_sorted_tuples(files_df, "content")
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reader_matches_csv_module_on_large_ragged_files(folder, line_end):
    rng, columns = Random(1), ["a", "b", "c", "n"]
    values = ["", "x", " ", '"', "\\", ",", "\r", "\n", "\r\n", "x\r", "#", "y" * 300]
    lines = [",".join(columns)]
    for _ in range(30_000):
        buffer, fields = io.StringIO(), [
            *rng.choices(values, k=3),
            rng.choice(["", "7"]),
            "more",
        ]
        csv.writer(buffer).writerow(fields[: rng.randrange(6)])
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    (folder / "drop.csv").write_text(line_end.join(lines))
    parsed_rows = [
        fields
        for fields in csv.reader(io.StringIO(line_end.join(lines), newline=""))
        if fields
    ][1:]
    expected = [
        {name: value or None for name, value in zip(columns, fields + [""] * 4)}
        for fields in parsed_rows
    ]
    assert_same_rows(
        records(read_landing_files(folder, dict.fromkeys(columns, "string"))), expected
    )


def test_csv_round_trip_preserves_special_characters(spark, folder):
    rng = Random(1)
    schema = {"first": "string", "second": "string", "number": "int"}
    characters = [*map(chr, range(40)), *",\\a\x7f\x85\u2028\ufeff\uffff\U0001f600"]
    texts = [*characters, *("".join(rng.choices(characters, k=3)) for _ in range(5000))]
    rows = [(text, rng.choice(texts), index) for index, text in enumerate(texts)]
    write_landing_files(spark.createDataFrame(rows, to_ddl(schema)), folder, "today")
    assert to_sorted_tuples(read_landing_files(folder, schema)) == sorted(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reader_uses_first_non_blank_line_as_header_and_ignores_extra_fields(
    folder, line_end
):
    lines = [
        "\N{BYTE ORDER MARK}",
        "",
        "a,b",
        "1,2",
        "3,4" + ",more" * 30_000,
        '5,"6"' + ',""' * 30_000,
    ]
    (folder / "drop.csv").write_text(line_end.join(lines))
    assert to_sorted_tuples(
        read_landing_files(folder, {"a": "string", "b": "int"})
    ) == [("1", 2), ("3", 4), ("5", 6)]
