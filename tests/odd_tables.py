"""Small edge-case input tables that satisfy only the constraints guaranteed by the real tables.

All data is synthetic, including the corrupt files and response bodies. Values are sampled from small domains so
that ties, duplicates, nulls and boundary cases occur frequently.
"""

from __future__ import annotations

import csv
import io
import json
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from varve.posts import POST_COLUMNS
from varve.quality.rules import BETWEEN, COLUMNS_MATCH, IN_SET, NOT_NULL, TIME_FORMAT

START_TIME = datetime(2026, 3, 6, tzinfo=UTC)
INT_MAX = 2**31 - 1
POST_IDS = ["hot"] * 12 + [f"p{i}" for i in range(24)] + ["P1", "p1 ", "", "\U0001f600"]
TEXTS = [None, "", " ", "plain words", "Plain WORDS 7"]
TEXTS += ['a "b", c', "two\nlines", "cr\r\nlf", "end\r", "back\\", "caf\u00e9 &amp;"]
AUTHORS = [
    None,
    "[deleted]",
    "",
    "ann",
    "Ann",
    "bo",
    "cy",
    "di",
    "ed",
    "\uff5e",
    "\U0001f600",
]
FLAIRS = [None, "", "News", "news", "News ", "Caf\u00e9", "Cafe\u0301"]
DOMAINS = [None, "", "self.x", *(f"{letter}.example" for letter in "abcdefA")]
SCORES = [None, None, -INT_MAX - 1, -3, 0, 0, 1, 1, 100, 1000, INT_MAX]
RATIOS = [None, None, 0.0, 0.5, 0.5, 0.5, 1.0, 1.01, float("nan")]
FLAGS = (
    ["True"] * 6 + ["False"] * 12 + [None, "true", " YES\t", "0", "maybe", "", "True\n"]
)
CREATED_TIMES = ["2026-03-06 00:00:00", "2026-03-08 02:30:00"] * 8 + [
    None,
    "2026-3-6 1:2:3",
    "2026-03-06  00:00:00",
    "2026-02-29 00:00:00",
    "2026-03-06 24:00:00",
    "2026-03-06 00:00:60",
    "2026-03-06T00:00:00",
    "2026-03-06 00:00:00\n",
    "0000-01-01 00:00:00",
    "",
]


def write(output_dir: Path, like: Path, empty: bool = False, seed: int = 1) -> None:
    """Write each input table as Parquet, using the schema of the table with the same name in ``like``."""
    builders = {
        "post_extracts": _make_extracts,
        "evolving_extracts": _make_evolving_extracts,
        "stored_posts": _make_stored_posts,
        "post_changes": _changes,
        "csv_drops": _make_csv_drops,
        "listing_fetches": _make_fetches,
        "quarantine_log": _make_quarantine_rows,
        "quality_rules": _make_rules,
        "events": _make_events,
    }
    for name, build in builders.items():
        random = Random(f"{seed} {name}")
        rows = [] if empty else build(random)
        random.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(like / f"{name}.parquet")),
            output_dir / f"{name}.parquet",
        )


def _random_timestamp(random: Random) -> datetime | None:
    offset = timedelta(
        hours=random.choice([0, 1, *range(0, 96, 6)]),
        microseconds=random.choice([0, 0, 0, 1, -1]),
    )
    return None if random.random() < 0.1 else START_TIME + offset


def _make_raw_post(random: Random) -> dict:
    return {
        "post_id": random.choice([*POST_IDS, None]),
        "title": random.choice(TEXTS),
        "author": random.choice(AUTHORS),
        "score": random.choice(SCORES),
        "upvote_ratio": random.choice(RATIOS),
        "comments": random.choice([None, 0, 0, 0, INT_MAX]),
        "flair": random.choice(FLAIRS),
        "is_video": random.choice(FLAGS),
        "is_self": random.choice(FLAGS),
        "domain": random.choice(DOMAINS),
        "url": random.choice([None, "", "https://a.example/x"]),
        "created_utc": random.choice(CREATED_TIMES),
        "selftext": random.choice([*TEXTS, "[deleted]"]),
        "extracted_time": _random_timestamp(random),
    }


def _make_clean_post(random: Random, post_id: str) -> dict:
    age = timedelta(
        days=random.choice([0, 1, 7, 14, 15, 40, 130]),
        microseconds=random.choice([0, 0, 1]),
    )
    link = f"https://a.example/{random.choice([0, 0, *range(60)])}{random.choice(['', '//', '?q=/#', '/#top'])}"
    crosspost = f"https://forum.example/p/p{random.randrange(10, 130)}"
    return {
        **_make_raw_post(random),
        "post_id": post_id,
        "is_video": random.choice([None, True, False]),
        "is_self": random.choice([None, True, False, False]),
        "url": random.choice(
            [None, "/?x", link, link, link, crosspost, crosspost, crosspost]
        ),
        "created_utc": None if random.random() < 0.1 else START_TIME - age,
        "load_time": _random_timestamp(random),
        "update_time": _random_timestamp(random),
    }


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    return rows + random.choices(rows, k=len(rows) // 5)


def _make_extracts(random: Random) -> list[dict]:
    batches = [random.choice([-2, 0, 1, 3, 4, 7, 2**40]) for _ in range(500)]
    rows = [
        {
            **_make_raw_post(random),
            "line_id": line_id,
            "batch_no": batch,
            "load_time": START_TIME + timedelta(days=batch % 5),
        }
        for line_id, batch in enumerate(batches)
    ]
    redelivered = [
        {**row, "line_id": -row["line_id"] - 1, "batch_no": 7}
        for row in random.sample(rows, 30)
    ]
    return _with_duplicates(random, rows + redelivered)


def _make_evolving_extracts(random: Random) -> list[dict]:
    badges = [None, [], [None], ["", "gold", "gold"]]
    added_fields = defaultdict(
        lambda: {"awards": random.choice([None, 0, 2]), "badges": random.choice(badges)}
    )
    return [{**row, **added_fields[row["line_id"]]} for row in _make_extracts(random)]


def _make_stored_posts(random: Random) -> list[dict]:
    posts = [_make_clean_post(random, f"p{i}") for i in range(12, 120)]
    cyclic_graph = {
        "l1": "l2",
        "l2": "l3",
        "l3": "l1",
        "into": "l1",
        "own": "own",
        "on_own": "own",
    }
    return posts + [
        {**_make_clean_post(random, src), "url": f"https://forum.example/p/{dst}"}
        for src, dst in cyclic_graph.items()
    ]


def _changes(random: Random) -> list[dict]:
    rows = []
    for post_id in sorted(set(POST_IDS)):
        first = _make_clean_post(random, post_id)
        second = _make_clean_post(random, post_id)
        variants = [
            first,
            second,
            {**first, "score": 5},
            {**first, "load_time": START_TIME},
        ]
        for version in (0, 1, 4, 5, 7, 8, 12):
            for change in (
                "insert",
                "update_preimage",
                "update_postimage",
                "delete",
                "truncate",
            ):
                if random.random() < 0.3:
                    commit_time = START_TIME + timedelta(
                        hours=12 * version + random.choice([0, 1])
                    )
                    cdf_fields = {
                        "_change_type": change,
                        "_commit_version": version,
                        "_commit_timestamp": commit_time,
                    }
                    rows.append({**random.choice(variants), **cdf_fields})
    return _with_duplicates(random, rows)


def _make_csv_content(random: Random) -> str:
    header = random.choice(
        [POST_COLUMNS] * 4
        + [
            [*POST_COLUMNS, "awards"],
            [*POST_COLUMNS, "title"],
            POST_COLUMNS[:-2],
            POST_COLUMNS[::-1],
            ["x", "y"],
        ]
    )
    records = [header]
    for _ in range(random.choice([0, 1, 1, 2, 12, 25])):
        post = _make_raw_post(random)
        post["extracted_time"] = random.choice(
            [str(post["extracted_time"])[:-6]] * 9 + ["2026-02-30 00:00:00"]
        )
        post["score"] = random.choice(
            [post["score"]] * 9 + ["12.0", "+7", " 7", "2147483648"]
        )
        fields = [post.get(name, random.choice(["", "a;b"])) for name in header] + [
            "surplus"
        ]
        records.append(
            fields[: random.choice([len(header)] * 12 + [0, 2, 7, 13, len(header) + 1])]
        )
    line_end = random.choice(["\n", "\r\n"])
    text = line_end.join(
        _format_csv_line(record) for record in records
    ) + random.choice(["", line_end, line_end * 2])
    return random.choice(["", "\ufeff"]) + text


def _format_csv_line(fields: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _make_csv_drops(random: Random) -> list[dict]:
    paths = ["a.csv", "a.csv", "x/y/z.csv", "../up.csv"]
    paths += ["/abs/_hidden/.b.csv", "k=v/[1] %20:*.csv", ".csv", "a.CSV", "a.csv.tmp"]
    contents = ["", "\ufeff", "\n\n", *(_make_csv_content(random) for _ in range(45))]
    return [
        {
            "drop_id": drop_id,
            "file_path": random.choice(paths),
            "landed_at": _random_timestamp(random) or START_TIME,
            "content": content,
        }
        for drop_id, content in enumerate(contents + contents[:12] + contents[6:9], -2)
    ]


def _make_listing(random: Random) -> str:
    children = []
    for _ in range(random.choice([0, 1, 6, 15])):
        post = _make_raw_post(random)
        data = {
            **{
                name: post[name]
                for name in ("title", "author", "score", "domain", "url", "selftext")
            },
            "id": post["post_id"],
            "num_comments": random.choice([post["comments"], 3, "many", 2**40]),
            "link_flair_text": post["flair"],
            "upvote_ratio": random.choice([None, 1, 0.25, 1e-7, 1.5]),
            "is_video": random.choice([None, True, False]),
            "is_self": random.choice([None, True, False]),
            "ID": random.choice([[], {"id": 1}, "x", None]),
        }
        data = {name: value for name, value in data.items() if random.random() < 0.9}
        created = random.choice([1772937000, 1772937000.9] * 40 + [None, "1772937000"])
        children.append(
            random.choice(
                [{"data": {**data, "created_utc": created}}] * 99
                + [None, 5, {"data": []}]
            )
        )
    return json.dumps(
        {"data": {"children": children}}, ensure_ascii=random.random() < 0.5
    )


def _make_listing_with_ties() -> str:
    """Build a listing with each post twice, where the entry that deduplication should drop has the greater title."""
    pairs = {
        "by_score": ({"score": 2}, {"score": 1}),
        "by_format": ({"is_video": True}, {"is_video": True, "is_self": True}),
        "by_url": ({"url": "b"}, {"url": "a", "is_self": False}),
    }
    children = [
        {"data": {"id": post_id, "title": title, "created_utc": 1, **values}}
        for post_id, pair in pairs.items()
        for title, values in zip("az", pair, strict=True)
    ]
    return json.dumps({"data": {"children": children}})


def _make_fetches(random: Random) -> list[dict]:
    valid = '{"data": {"children": [{"data": {"id": "hot", "title": "t", "created_utc": 1}}]}}'
    malformed = [None, "", "null", "[]", "<html>"]
    malformed += [
        valid[:-2],
        valid + " x",
        valid + "]",
        valid + "," + valid,
        valid.replace('"', "'"),
    ]
    edge_cases = [
        *malformed,
        '{"data": {"children": {}}}',
        f" {valid}\n",
        _make_listing_with_ties(),
    ]
    bodies = [*edge_cases, *(_make_listing(random) for _ in range(50))]
    return [
        {
            "fetch_id": fetch_id,
            "community": random.choice(["a", "A"]),
            "fetched_at": _random_timestamp(random) or START_TIME,
            "http_status": (
                200
                if fetch_id < len(edge_cases)
                else random.choice([200] * 6 + [None, 399, 400])
            ),
            "body": body,
        }
        for fetch_id, body in enumerate(bodies)
    ]


def _make_quarantine_rows(random: Random) -> list[dict]:
    messages = [
        f"[title] {NOT_NULL}",
        f"[is_self] {IN_SET}",
        "Table-level Error",
        "",
        "[a]b] c",
        "[] ",
        "[x] y] z",
    ]
    rows = []
    for _ in range(120):
        post = {
            name: value
            for name, value in _make_raw_post(random).items()
            if value is not None and value == value
        }
        post |= {"comments": random.choice([1, "many", 2**40]), "more": 1}
        payload = json.dumps(post, default=datetime.isoformat)
        table_name = random.choice(["raw", "Raw"])
        violations = "; ".join(random.choices(messages, k=random.randrange(4)))
        rows.append(
            {
                "table_name": table_name,
                "batch_id": "0",
                "violated_rules": random.choice([None, *[violations] * 5]),
                "raw_data": random.choice(
                    [payload] * 8 + [None, payload[:-1], payload + "}", f"[{payload}]"]
                ),
                "ingestion_time": _random_timestamp(random),
            }
        )
    return _with_duplicates(random, rows)


def _make_rules(random: Random) -> list[dict]:
    all_columns = [*POST_COLUMNS, "line_id", "batch_no", "load_time", None]
    rules = [
        {
            "table_name": random.choice(
                ["post_extracts"] * 4
                + ["stored_posts", "post_changes", "../else where"]
            ),
            "rule_type": random.choice(
                [
                    COLUMNS_MATCH,
                    NOT_NULL,
                    IN_SET,
                    BETWEEN,
                    BETWEEN,
                    TIME_FORMAT,
                    "be_nice",
                ]
            ),
            "column_name": random.choice(
                [
                    None,
                    "Title",
                    "score",
                    "upvote_ratio",
                    "is_self",
                    "created_utc",
                    "flair",
                ]
            ),
            "value_set": random.choice(
                [None, [], ["True", None, "False"], all_columns]
            ),
            "min_value": random.choice([None, 0.0, 0.5]),
            "max_value": random.choice([None, 1.0, float("inf")]),
            "time_format": random.choice(
                [None, "%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S"]
            ),
        }
        for _ in range(80)
    ]
    return [
        {"rule_id": rule_id, **rule}
        for rule_id, rule in enumerate(_with_duplicates(random, rules))
    ]


def _make_events(random: Random) -> list[dict]:
    return [
        {
            "event_id": random.randrange(4),
            "ts": random.choice(
                [
                    None,
                    datetime(2024, 1, 15, 23),
                    datetime(2024, 1, 16),
                    datetime(2024, 3, 10, 2, 30),
                ]
            ),
            "user_id": random.choice([None, *range(25)]),
            "event_type": random.choice([None, "view", "View"]),
            "value": random.choice([None, 0.0, 7.0, 200.0, 200.5, float("nan")]),
            "props": None,
        }
        for _ in range(200)
    ]
