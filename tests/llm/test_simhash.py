"""Tests for SimHash grouping and the Gray-code index against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
    words,
)
from varve.llm.gray_index import find_near_pairs
from varve.llm.simhash import drop_near_duplicates, near_duplicate_groups


def fingerprint(text):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [
        b" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = []
    for simhash in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((simhash ^ other).bit_count() <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {simhash}.union(*matching_groups)
        ]
    for (doc_id, _), simhash in zip(rows, fingerprints, strict=True):
        (group,) = (group for group in groups if simhash in group)
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints, strict=True)
            if other in group and row[0] is not None
        ]
        yield doc_id, simhash, min(ids, default=None)


def make_near_duplicates():
    rng, texts = random.Random(1), []
    for _ in range(6):
        tokens = words(rng, 900)
        for _ in range(25):
            tokens[rng.randrange(len(tokens))] = "Edited"
            texts.append(" ".join(tokens))
    texts += [texts[0].upper().replace("É", "é").replace(" ", "\n ")] * 300 + [
        " ".join(words(rng, 200_000))
    ]
    return (
        list(zip(rng.sample(range(1000), len(texts)), texts, strict=True))
        + make_edge_case_rows()
    )


def test_groups_match_brute_force(spark):
    rows = make_near_duplicates()
    groups_df = near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    signed_rows = to_sorted_tuples(groups_df, "doc_id", "fingerprint", "component_id")
    actual = [
        (doc_id, simhash % 2**64, component_id)
        for doc_id, simhash, component_id in signed_rows
    ]
    assert sorted(actual, key=repr) == sorted(brute_force(rows), key=repr)
    assert len({component_id for _, _, component_id in actual}) < len(
        {simhash for _, simhash, _ in actual}
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = make_near_duplicates()
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = to_sorted_tuples(deduplicated_df)
    assert len(set(actual)) == len(actual) and set(actual) <= set(
        to_sorted_tuples(docs)
    )
    assert {row[0] for row in actual} == {
        component_id for _, _, component_id in brute_force(rows)
    }


@pytest.mark.parametrize(("distance", "page_size"), [(2, 16), (3, 1000), (0, 1000)])
def test_index_finds_all_near_pairs_in_clustered_fingerprints(
    spark, folder, distance, page_size
):
    rng = np.random.default_rng(distance)
    centres = np.append(
        rng.integers(0, 2**64, 150, np.uint64),
        np.array([0, 2**63, 2**64 - 1] * 30, np.uint64),
    )
    flip_masks = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(0, 90, (3, 2400), np.uint64)
    )
    fingerprints = np.unique(np.tile(centres, 10) ^ flip_masks)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1)
    )
    signed = fingerprints.view(np.int64)
    pairs_df = find_near_pairs(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        distance,
        folder,
        page_size,
    )
    assert set(map(frozenset, to_sorted_tuples(pairs_df))) == set(
        map(frozenset, zip(signed[left].tolist(), signed[right].tolist()))
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
