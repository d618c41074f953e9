"""Test winnowing-based decontamination against a brute-force comparison of all windows."""

import random
import re
from collections import defaultdict

import pytest

from tests.comparing import records, to_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_overlapping_texts,
    with_conflicting_columns,
    words,
)
from varve.llm.decontamination import drop_contaminated, find_contamination
from varve.operators.joins import BROADCAST_LIMIT_SETTING
from varve.runtime.scratch import keep
from varve.runtime.session import default_settings


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def create_benchmark_df(spark, items):
    return with_conflicting_columns(documents(spark, items)).withColumnRenamed(
        "doc_id", "item_id"
    )


def brute_force(rows, items):
    windows = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(split(text)) - 9, bool(split(text)))):
            windows[split(text)[start : start + 10]].add(item_id)
    sizes = set(map(len, windows))
    for doc_id, text in rows:
        doc_words = split(text)
        hits = set()
        item_ids = set()
        for size in sizes:
            for start in range(len(doc_words) - size + 1):
                if doc_words[start : start + size] in windows:
                    hits.update(range(start, start + size))
                    item_ids |= windows[doc_words[start : start + size]]
        yield doc_id, len(doc_words), len(hits), sorted(hits), sorted(
            map(str, item_ids - {None})
        )


def assert_matches_brute_force(spark, rows, items):
    result = records(
        find_contamination(
            with_conflicting_columns(documents(spark, rows)),
            create_benchmark_df(spark, items),
        )
    )
    actual = []
    for row in result:
        assert all(
            left["end"] < right["start"]
            for left, right in zip(row["spans"], row["spans"][1:])
        )
        hits = [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ]
        actual.append(
            (row["doc_id"], row["n_words"], row["n_hit"], hits, row["item_ids"])
        )
    assert sorted(actual, key=repr) == sorted(brute_force(rows, items), key=repr)


def make_mixed_corpus(vocab_size):
    texts = make_overlapping_texts(vocab_size, 200, 30, vocab_size)
    short_items = [
        (1, "X"),
        (1, "NUL"),
        (None, "12345, 67!"),
        (2, "ODD3-odd4_odd5 odd6 odd7 odd8 odd9"),
        (3, "?"),
        (4, None),
    ]
    long_text = (
        " ".join(words(random.Random(1), 200_000))
        + " "
        + max((text for _, text in texts[:50]), key=len).upper()
    )
    return (
        texts[50:] + make_edge_case_rows() + [(7000, long_text)],
        texts[:50] + short_items,
    )


@pytest.mark.parametrize("vocabulary", [2, 5000])
def test_matches_brute_force_on_mixed_item_lengths_and_edge_cases(spark, vocabulary):
    assert_matches_brute_force(spark, *make_mixed_corpus(vocabulary))


def test_matches_brute_force_without_broadcast(spark, without_broadcasts):
    rows, items = make_mixed_corpus(5000)
    assert_matches_brute_force(
        spark, rows + [(10_000 + i, f"x {i} X") for i in range(700)], items
    )


def test_drops_only_documents_matching_a_full_window(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = with_conflicting_columns(
        documents(spark, [(1, item[4:].title()), (2, item[8:]), (3, None), (3, None)])
    )
    assert (
        to_sorted_tuples(
            drop_contaminated(docs, create_benchmark_df(spark, [(1, item)]))
        )
        == to_sorted_tuples(docs)[1:]
    )


@pytest.mark.parametrize(("limit", "shuffles"), [(1 << 20, False), (1, True)])
def test_shuffles_texts_only_when_matched_keys_exceed_broadcast_limit(
    spark, folder, capsys, limit, shuffles
):
    rows = [
        (None, "a LEAKED answer"),
        (None, "clean"),
        (1, "leaked answer"),
        (1, "leaked"),
        (2, None),
    ]
    docs = keep(documents(spark, rows), folder).rows
    with default_settings(
        spark,
        {
            BROADCAST_LIMIT_SETTING: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        clean_docs = drop_contaminated(
            docs, create_benchmark_df(spark, [(1, "leaked answer")])
        )
        clean_docs.explain()
        assert to_sorted_tuples(clean_docs, "doc_id", "text") == [
            (None, "clean"),
            (1, "leaked"),
            (2, None),
        ]
    assert ("Exchange hashpartitioning" in capsys.readouterr().out) == shuffles


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "a text")], [])]
)
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)
