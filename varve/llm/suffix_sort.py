"""Sparse suffix sorting using mergesort with logarithmic-time comparisons.

Polynomial prefix hashes test two ranges for equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. Hashes can collide, so the result is verified
against the raw bytes, falling back to a sort with exact comparisons if verification fails.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from varve.llm.arrays import sliding_uint64, bounds_to_row_indices
from varve.llm.hashing import POLYNOMIAL_BASE

CommonExtensionFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
"""Computes the longest common extension (LCP length in bytes) for pairs of positions, up to a per-pair limit."""


def hashed_extension(data: np.ndarray) -> CommonExtensionFn:
    """Build an LCP function that binary-searches prefix hashes modulo 2**64. Collisions overestimate the length."""
    powers = np.cumprod(np.full(len(data) + 1, POLYNOMIAL_BASE, np.uint64))
    prefixes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[:-1], out=prefixes[1:])

    def compute_lcp(
        left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        # A range's hash is scaled by the power at its start position, so cross-multiply before comparing.
        left_base = prefixes[left]
        right_base = prefixes[right]
        left_factor = powers[right]
        right_factor = powers[left]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(int(limit.max(initial=0)).bit_length())):
            probe = np.minimum(lcp + (1 << bit), limit)
            matches = (prefixes[left + probe] - left_base) * left_factor == (
                prefixes[right + probe] - right_base
            ) * right_factor
            lcp = np.where(matches, probe, lcp)
        return lcp

    return compute_lcp


def exact_extension(data: np.ndarray) -> CommonExtensionFn:
    """Build an exact LCP function that compares eight bytes at a time."""
    lanes = sliding_uint64(data)

    def compute_lcp(
        left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        lcp = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            difference = lanes[left[active] + offset] ^ lanes[right[active] + offset]
            lcp[active] += np.bitwise_count(~difference & difference - 1) >> 3
            offset += 8
            active = active[(difference == 0) & (limit[active] > offset)]
        return np.minimum(lcp, limit)

    return compute_lcp


@dataclass(frozen=True)
class SuffixArray:
    """Suffix indices in sorted ``order``, and the LCP array ``common`` (bytes shared with the previous suffix)."""

    order: np.ndarray
    common: np.ndarray

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return each suffix's equivalence class id, determined by its group and its first ``prefix_length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < prefix_length)
        return class_ids


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group_bounds: np.ndarray
) -> SuffixArray:
    """Sort the suffixes within each group delimited by ``group_bounds``. A group's first suffix has an LCP of -1."""

    def compare(
        lcp_fn: CommonExtensionFn, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's LCP length and whether suffix ``left`` is less than or equal to suffix ``right``."""
        lcp = lcp_fn(
            starts[left], starts[right], np.minimum(lengths[left], lengths[right])
        )
        is_smaller = data.take(starts[left] + lcp, mode="clip") < data.take(
            starts[right] + lcp, mode="clip"
        )
        return lcp, (lcp == lengths[left]) | ((lcp < lengths[right]) & is_smaller)

    positions = (
        np.arange(len(starts)) - group_bounds[bounds_to_row_indices(group_bounds)]
    )
    successors = np.flatnonzero(positions)
    exact_lcp_fn = exact_extension(data)
    for lcp_fn in (hashed_extension(data), exact_lcp_fn):
        order = _mergesort(
            positions,
            lambda left, right, lcp_fn=lcp_fn: compare(lcp_fn, left, right)[1],
        )
        verified_lcp, in_order = compare(
            exact_lcp_fn, order[successors - 1], order[successors]
        )
        if in_order.all():
            break
    lcp = np.full(len(starts), -1)
    lcp[successors] = verified_lcp
    return SuffixArray(order, lcp)


def _mergesort(
    positions: np.ndarray, precedes: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run a bottom-up mergesort on all groups at once. ``positions`` holds each item's index within its group.

    Two runs are merged by binary-searching the left run for the insertion point of each item in the right run.
    """
    order = np.arange(len(positions))
    for width in (
        1 << level for level in range(int(positions.max(initial=0)).bit_length())
    ):
        right = np.flatnonzero(positions & width)
        high = right - positions[right] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_after = precedes(order[middle], order[right[active]])
            low[active[is_after]], high[active[~is_after]] = (
                middle[is_after] + 1,
                middle[~is_after],
            )
        sort_keys = 2 * np.arange(len(positions)) + 1
        sort_keys[right] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
    return order
