"""Tests for suffix sorting against ``sorted`` and for repeated byte removal against brute-force window counts."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tests.comparing import records
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_overlapping_texts,
    with_conflicting_columns,
    words,
)
from varve.llm.suffix_sort import exact_extension, hashed_extension, sort_suffixes
from varve.llm.suffixes import remove_repeated_bytes, repeated_ranges


def assert_sorted(text, starts, group_bounds):
    suffixes = [text[start:] for start in starts]
    result = sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        len(text) - starts,
        np.array(group_bounds),
    )
    for group_start, group_end in zip(group_bounds, group_bounds[1:]):
        expected = sorted(suffixes[group_start:group_end])
        assert [suffixes[i] for i in result.order[group_start:group_end]] == expected
        lcp_lengths = [
            len(os.path.commonprefix(pair)) for pair in zip(expected, expected[1:])
        ]
        assert result.common[group_start:group_end].tolist() == [-1, *lcp_lengths]


def test_suffixes_are_sorted_within_their_groups():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 2, 300, np.uint8).tobytes() * 3
    assert_sorted(text, rng.integers(0, 901, 700), [0, 1, 3, 10, 138, 700])


def test_hashed_extension_matches_exact_extension():
    rng = np.random.default_rng(2)
    data = np.tile(rng.integers(0, 2, 40, np.uint8), 20)
    left, right = rng.integers(0, 801, (2, 5000))
    limit = 800 - np.maximum(left, right)
    assert (
        hashed_extension(data)(left, right, limit)
        == exact_extension(data)(left, right, limit)
    ).all()


def test_sort_recovers_from_hash_collision():
    # A long Thue-Morse word and its complement have the same polynomial hash modulo 2**64.
    word = bytes(i.bit_count() % 2 for i in range(2048))
    text = word + b"z" + bytes(1 - byte for byte in word) + b"a"
    starts = np.array([0, 2049])
    assert (
        hashed_extension(np.frombuffer(text, np.uint8))(
            starts[:1], starts[1:], starts[1:]
        )
        == 2048
    )
    assert_sorted(text, starts, [0, 2])


def brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, np.frombuffer(text, np.uint8)[~removed_mask].tobytes(), spans


def assert_matches_brute_force(docs, rows, length, part_size=512):
    result_rows = records(remove_repeated_bytes(docs, length, part_size))
    actual = [(row["doc_id"], row["kept"], row["removed"]) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(brute_force(rows, length), key=repr)


@pytest.mark.parametrize(
    ("length", "longest", "vocabulary", "part_size"),
    [(200, 120, 5000, 512), (40, 30, 2, 16)],
)
def test_overlapping_texts_and_edge_cases(
    spark, length, longest, vocabulary, part_size
):
    rows = (
        make_overlapping_texts(length, 120, longest, vocabulary) + make_edge_case_rows()
    )
    assert_matches_brute_force(
        with_conflicting_columns(documents(spark, rows)), rows, length, part_size
    )


def test_finds_pairs_across_partitions_of_skewed_bucket(spark):
    rng = random.Random(1)
    line = " ".join(words(rng, 60)).replace("é", "e")[:190]
    affixes = [
        (f"{rng.getrandbits(40):x}", f"{rng.getrandbits(40):x}") for _ in range(300)
    ]
    texts = [line.join(pair) for pair in affixes + affixes[:20]] + [line * 2] * 300
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(spark, rows), rows, 200, part_size=16)


def test_periodic_and_long_texts(spark):
    rng = random.Random(2)
    long_text = " ".join(words(rng, 170_000))
    texts = [
        "a" * 200,
        "b" * 201,
        "x" + "c" * 5000 + "y",
        "c" * 199 + "y",
        "de" * 100 + "d",
        "fg" * 101,
        long_text,
    ]
    texts += [
        "<" + f"{period:03}".ljust(period, "-") * 4 + ">"
        for period in range(50, 140, 7)
    ] + [long_text[-300:]]
    rows = list(enumerate(texts))
    assert_matches_brute_force(documents(spark, rows), rows, 200)


def test_single_byte_run_yields_one_range(spark):
    ranges = repeated_ranges(documents(spark, [(1, "a" * 2_000_000)]))
    assert [(row["start"], row["end"]) for row in records(ranges)] == [(0, 2_000_000)]


def test_empty_input(spark):
    assert_matches_brute_force(documents(spark, []), [], 200)
