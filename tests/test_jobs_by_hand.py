"""Test jobs on small synthetic inputs with hand-computed results, using roughly one row per rule."""

import json
from pathlib import Path

import pytest

from tests.by_hand import (
    CHANGE_FEED_SCHEMA,
    posts_to_csv,
    create_df,
    time_at_hour,
    post,
)
from tests.comparing import to_sorted_tuples
from varve.plans.index import all_jobs
from varve.posts import POSTS, OBSERVATIONS, DELETED_MARKER
from varve.runtime.paths import SharedPath
from varve.storage.warehouse import Warehouse

SCHEMAS = {
    "post_changes": CHANGE_FEED_SCHEMA,
    "post_extracts": OBSERVATIONS.raw_schema,
    "stored_posts": POSTS.clean_schema,
    "csv_drops": {
        "drop_id": "bigint",
        "file_path": "string",
        "landed_at": "timestamp",
        "content": "string",
    },
    "listing_fetches": {
        "fetch_id": "bigint",
        "community": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
}
CHANGE_TYPES = {
    "+": "insert",
    "-": "delete",
    "<": "update_preimage",
    ">": "update_postimage",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name, table_name, rows):
        create_df(spark, SCHEMAS[table_name], rows).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
        return to_sorted_tuples(all_jobs()[job_name](spark, str(tmp_path)))

    return run_job


def make_change(post_id, version, op, score=1, at=0, **overrides):
    commit = {
        "_change_type": CHANGE_TYPES[op],
        "_commit_version": version,
        "_commit_timestamp": time_at_hour(version),
    }
    return {
        "post_id": post_id,
        "score": score,
        "extracted_time": time_at_hour(at),
        **commit,
        **overrides,
    }


def make_fetch(fetch_id, post_ids=(), community="x", status=200, body=None):
    listing = {
        "data": {
            "children": [
                {"data": {"id": post_id, "created_utc": 1}} for post_id in post_ids
            ]
        }
    }
    body = json.dumps(listing) if body is None else body
    return dict(
        zip(
            SCHEMAS["listing_fetches"],
            (fetch_id, community, time_at_hour(fetch_id), status, body),
            strict=True,
        )
    )


def drop(drop_id, content, at=0, suffix="csv"):
    return {
        "drop_id": drop_id,
        "file_path": f"{drop_id}.{suffix}",
        "landed_at": time_at_hour(at),
        "content": content,
    }


def test_change_feed_integrity(run):
    rows = [
        make_change(post_id, 0, "+")
        for post_id in (
            "sound",
            "twice",
            "twice",
            "half",
            "again",
            "other",
            "back",
            "reborn",
        )
    ]
    rows += [
        make_change("sound", 1, "<"),
        make_change("sound", 1, ">", 2, at=1),
        make_change("sound", 2, "-", 2, at=1),
    ]
    rows += [
        make_change("half", 1, ">", 2),
        make_change("again", 1, "+"),
        make_change("stranger", 1, "-"),
    ]
    rows += [make_change("other", 1, "<", None), make_change("other", 1, ">", 2)]
    rows += [make_change("back", 1, "<"), make_change("back", 1, ">", 2, at=-1)]
    rows += [make_change("reborn", 1, "-"), make_change("reborn", 1, "+")]
    assert run("change_feed_integrity", "post_changes", rows) == [
        ("again", 1, "double_insert"),
        ("back", 1, "went_back"),
        ("half", 1, "unpaired_update"),
        ("other", 1, "preimage_mismatch"),
        ("stranger", 1, "unknown_post"),
        ("twice", 0, "repeated_row"),
    ]


def test_post_history_scd2(run):
    rows = [make_change("a", 0, "+", title="one")] * 2 + [
        make_change("a", 1, ">", 9, title="one")
    ]
    rows += [
        make_change("a", 2, "<", title="ignored"),
        make_change("a", 2, ">", title="One"),
        make_change("a", 3, "-", title="One"),
    ]
    rows += [make_change("a", 5, "+", title="One"), make_change("never there", 1, "-")]
    assert run("post_history_scd2", "post_changes", rows) == [
        ("a", 1, "one", None, None, time_at_hour(0), time_at_hour(2), False),
        ("a", 2, "One", None, None, time_at_hour(2), time_at_hour(3), False),
        ("a", 3, "One", None, None, time_at_hour(5), None, True),
    ]


def test_layer_reconciliation(run):
    batches = [
        [
            post("a", at=1),
            post("a", 2, at=5),
            post("b"),
            post("c", None),
            post(None),
            post("a", 9, at=9, title=None),
        ],
        [post("a", 3, at=4), post("b", 2, at=1), post("c", 7), post("d")],
    ]
    rows = [
        {**row, "batch_no": batch_no}
        for batch_no, posts in enumerate(batches)
        for row in posts
    ]
    numbered_rows = [{**row, "line_id": line_id} for line_id, row in enumerate(rows)]
    assert run(
        "layer_reconciliation", "post_extracts", [*numbered_rows, numbered_rows[-1]]
    ) == [
        (0, 6, 2, 1, 3, 0, 0, 0),
        (1, 5, 0, 1, 1, 2, 1, 1),
    ]


def test_reposted_links(run):
    def make_link_post(post_id, at, url_suffix="", **overrides):
        defaults = {
            "author": "ann",
            "score": 10,
            "url": f"https://a.example/x{url_suffix}",
        }
        return {
            "post_id": post_id,
            "created_utc": None if at is None else time_at_hour(at),
            **defaults,
            **overrides,
        }

    rows = [make_link_post("first", 0), make_link_post("tied", 0, "/?q#f", score=None)]
    rows += [make_link_post("week", 168, "#f", author="Ann", score=3)]
    rows += [
        make_link_post("late", 400, author=DELETED_MARKER),
        make_link_post("later", 401, "//", author=DELETED_MARKER),
    ]
    rows += [
        make_link_post("text", 1, is_self=True),
        make_link_post("undated", None),
        make_link_post("else", 1, "y"),
    ]
    assert run("reposted_links", "stored_posts", rows) == [
        ("later", "https://a.example/x", 1, "late", 3600, False, 0),
        ("tied", "https://a.example/x", 1, "first", 0, True, None),
        ("week", "https://a.example/x", 2, "first", 168 * 3600, False, -7),
    ]


def test_listing_turnover(run):
    rows = [
        make_fetch(1, "abc"),
        make_fetch(2, "z", status=500),
        make_fetch(3, [None]),
        make_fetch(4, [None, "c", "d", "a", "c"]),
    ]
    rows += [make_fetch(5, "q"), make_fetch(6, "abc", community="y")]
    assert run("listing_turnover", "listing_fetches", rows) == [
        (4, "x", 1, 1, 1, 2, 2.0),
        (5, "x", 4, 1, 3, 0, None),
    ]


def test_fetch_outages(run):
    rows = [
        make_fetch(1, "a"),
        make_fetch(2, status=503),
        make_fetch(3, body="<html>"),
        make_fetch(4, "a"),
        make_fetch(5),
    ]
    assert run(
        "fetch_outages", "listing_fetches", [*rows, make_fetch(6, "a", community="y")]
    ) == [
        ("x", 2, time_at_hour(2), time_at_hour(4), 2, "bad_json,http_error", 3 * 3600),
        ("x", 5, time_at_hour(5), None, 1, "empty", None),
    ]


def test_listing_fetch_audit_accepts_duplicate_json_keys(run):
    body = '{"data": null, ' + make_fetch(1, "aab")["body"][1:]
    assert run(
        "listing_fetch_audit", "listing_fetches", [make_fetch(1, body=body)]
    ) == [(1, "x", "ok", 3, 2)]


def test_resent_drops(run):
    csv_text = posts_to_csv([post("a")])
    rows = [
        drop(1, csv_text, at=2),
        drop(2, csv_text),
        drop(3, csv_text + "\n"),
        drop(4, posts_to_csv([])),
        drop(5, posts_to_csv([])),
    ]
    assert run("resent_drops", "csv_drops", rows) == [(1, "1.csv", 2, 7200, 2)]


def test_csv_malformed_records_are_counted_and_written_to_reject_table(spark, run):
    header, valid_record, invalid_record = posts_to_csv(
        [post("a"), post("b", "12.0")]
    ).splitlines()
    csv_text = "\r\n".join(
        [
            header,
            valid_record,
            "",
            invalid_record,
            '"short\nrecord",1',
            f"{valid_record},surplus",
        ]
    )
    rows = [drop(1, csv_text), drop(2, ""), drop(3, csv_text, suffix="CSV")]
    assert run("csv_malformed_records", "csv_drops", rows) == [
        (1, 4, 1, 1, 1),
        (2, 0, 0, 0, 0),
    ]
    run_dirs = Path(spark.conf.get("spark.checkpoint.dir")).glob("malformed-records-*")
    rejects_df = Warehouse(
        SharedPath(spark, str(max(run_dirs, key=lambda path: path.stat().st_mtime)))
    ).read("rejects")
    assert to_sorted_tuples(rejects_df, "drop_id", "reason", "record") == [
        (1, "bad_value", invalid_record),
        (1, "long", f"{valid_record},surplus"),
        (1, "short", '"short\nrecord",1'),
    ]
