"""Tests for repeated passage removal against a brute-force index of all sliding windows."""

import math
import random
import re

import pytest

from tests.comparing import records, to_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_overlapping_texts,
    with_conflicting_columns,
    words,
)
from varve.llm import substrings
from varve.llm.hashing import xxh64
from varve.llm.substrings import remove_repeated_passages, repeated_spans


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force(rows, window):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, split(text)) for doc_id, text in rows
    ]
    min_rank = {}
    for rank, tokens in sorted(ranked_docs, reverse=True):
        min_rank |= {
            tuple(tokens[i : i + window]): rank for i in range(len(tokens) - window + 1)
        }
    for (doc_id, _), (rank, tokens) in zip(rows, ranked_docs, strict=True):
        starts = [
            i
            for i in range(len(tokens) - window + 1)
            if min_rank[tuple(tokens[i : i + window])] < rank
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        yield doc_id, len(tokens), len(removed), [
            word for i, word in enumerate(tokens) if i not in removed
        ]


def assert_matches_brute_force(docs, rows, window):
    result_rows = records(remove_repeated_passages(docs, window))
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], split(row["text"]))
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, window), key=repr)


@pytest.mark.parametrize(
    ("window", "longest", "vocabulary"), [(50, 200, 5000), (7, 30, 2), (2, 6, 30)]
)
def test_overlapping_texts_and_edge_cases(spark, window, longest, vocabulary):
    rows = (
        make_overlapping_texts(window, 150, longest, vocabulary) + make_edge_case_rows()
    )
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, window
    )


def test_frequent_passages_and_long_periodic_texts(spark):
    rng = random.Random(1)
    passage = words(rng, 60)
    long_doc = words(rng, 200_000)
    rows = [
        (doc_id, " ".join(words(rng, doc_id % 9) + passage + words(rng, 5)))
        for doc_id in range(700)
    ]
    rows += [
        (800, "la " * 3000),
        (801, "la " * 2000 + "di"),
        (802, " ".join(long_doc[-77:])),
        (803, " ".join(long_doc)),
    ]
    assert_matches_brute_force(documents(spark, rows), rows, 50)


def test_shared_passage_is_one_span_until_documents_diverge(spark):
    tokens = [f"w{i}" for i in range(400)]
    rows = [
        (1, " ".join(["before", *tokens])),
        (2, " ".join(tokens)),
        (3, " ".join([*tokens[:150], "other"])),
    ]
    spans = to_sorted_tuples(
        repeated_spans(documents(spark, rows)),
        "doc",
        "start",
        "end",
        "source_id",
        "source_start",
    )
    assert spans == [(2, 0, 150, 1, 1), (2, 101, 400, 1, 102), (3, 0, 150, 1, 1)]


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b c\n"),
        (2, "x\n\na\tb  c y\n"),
        (3, " x \t y\na b c "),
        (4, "\na b c"),
        (5, None),
    ]
    actual = to_sorted_tuples(
        remove_repeated_passages(documents(spark, rows), window=3), "doc_id", "text"
    )
    assert actual == [
        (1, " a b c\n"),
        (2, "x\n\ny\n"),
        (3, " x \t y"),
        (4, ""),
        (5, None),
    ]


def test_distinguishes_words_with_colliding_hashes(spark, monkeypatch):
    def hash_first_byte_if_seed_zero(data, starts, ends, seed):
        return xxh64(data, starts, ends if seed else starts + 1, seed)

    monkeypatch.setattr(substrings, "xxh64", hash_first_byte_if_seed_zero)
    rows = [(1, "ant bee cat dog"), (2, "ape bat cow doe"), (3, "ant bee cat")]
    assert_matches_brute_force(documents(spark, rows), rows, 3)


def test_empty_input(spark):
    assert_matches_brute_force(documents(spark, []), [], 50)
