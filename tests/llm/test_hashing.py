"""Test the vectorised hash functions and winnowing against their definitions."""

import numpy as np
import pytest
import xxhash

from varve.llm.arrays import lengths_to_bounds, spread
from varve.llm.hashing import POLYNOMIAL_BASE, rolling_hash, winnow, xxh64


@pytest.mark.parametrize("seed", [0, 42])
def test_xxh64_matches_xxhash_at_every_length(seed):
    data = np.random.default_rng(1).integers(0, 256, 100, np.uint8)
    starts, ends = np.triu_indices(101)
    expected = [
        xxhash.xxh64_intdigest(data[start:end].tobytes(), seed)
        for start, end in zip(starts, ends)
    ]
    assert xxh64(data, starts, ends, seed).tolist() == expected


@pytest.mark.parametrize("width", [1, 2, 3, 7, 12, 13, 20])
def test_rolling_hash_matches_polynomial_definition(width):
    values = np.random.default_rng(2).integers(0, 2**63, 12, np.uint64)
    expected = [
        sum(
            int(value) * POLYNOMIAL_BASE**power
            for power, value in enumerate(values[i : i + width][::-1])
        )
        % 2**64
        for i in range(len(values) - width + 1)
    ]
    assert rolling_hash(values, width).tolist() == expected


def test_winnowing_covers_each_window_once_with_consistent_anchors():
    bounds = lengths_to_bounds([0, 11, 12, 70_000, 3, 0, 70_000])
    tokens = np.random.default_rng(3).integers(0, 2, bounds[-1], np.uint8)
    runs = winnow(tokens, bounds, gram=4, window=12)
    starts = spread(runs.start, runs.count)
    assert starts.tolist() == [
        i for lower, upper in zip(bounds, bounds[1:]) for i in range(lower, upper - 11)
    ]
    offset_by_window = {}
    for start, offset in zip(
        starts, np.repeat(runs.anchor, runs.count) - starts, strict=True
    ):
        assert 0 <= offset <= 8
        assert (
            offset_by_window.setdefault(tokens[start : start + 12].tobytes(), offset)
            == offset
        )
