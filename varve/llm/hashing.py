"""Vectorised byte-range hashing, rolling hashes, and winnowing."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

from varve.llm.arrays import lengths_to_bounds, sliding_uint64, run_bounds

# The five primes of the XXH64 specification.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32

POLYNOMIAL_BASE = 0xD1342543DE82EF95
_WINDOW_BATCH_SIZE = 1 << 16


def xxh64(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute XXH64 of each byte range. Short ranges are vectorised by length; rare long ones are hashed in a loop."""
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    counts = np.bincount(lengths, minlength=_STRIPE_BYTES + 1)
    *short_groups, long_rows = np.split(
        np.argsort(lengths, kind="stable"), lengths_to_bounds(counts)[1:-1]
    )
    hashes = np.empty(len(starts), np.uint64)
    lanes = sliding_uint64(data)
    raw = data.tobytes()
    for length, rows in enumerate(short_groups):
        if len(rows):
            hashes[rows] = _short_xxh64(lanes, starts[rows], length, seed)
    ranges = zip(starts[long_rows].tolist(), ends[long_rows].tolist(), strict=True)
    hashes[long_rows] = np.array(
        [xxhash.xxh64_intdigest(raw[start:end], seed) for start, end in ranges],
        np.uint64,
    )
    return hashes


def _short_xxh64(
    lanes: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), (seed + _P5 + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        state = (
            rotate_left(state ^ rotate_left(lanes[starts + offset] * _P2, 31) * _P1, 27)
            * _P1
            + _P4
        )
    if length & 4:
        state = (
            rotate_left(state ^ (lanes[starts + (length & ~7)] & 0xFFFFFFFF) * _P1, 23)
            * _P2
            + _P3
        )
    tail = lanes[starts + (length & ~3)]
    for offset in range(length & 3):
        state = rotate_left(state ^ (tail >> 8 * offset & 0xFF) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    """Rotate unsigned 64-bit values left by ``bits``."""
    return values << bits % 64 | values >> -bits % 64


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each window of ``width`` unsigned values in log(width) passes, keeping dtype."""
    if width == 1 or len(values) < width:
        return values[: max(0, len(values) - width + 1)]
    modulus, half = 256**values.itemsize, width // 2
    half_hashes = rolling_hash(values, half)
    even_hashes = (
        half_hashes[:-half] * pow(POLYNOMIAL_BASE, half, modulus) + half_hashes[half:]
    )
    return (
        even_hashes[:-1] * (POLYNOMIAL_BASE % modulus) + values[width - 1 :]
        if width % 2
        else even_hashes
    )


@dataclass(frozen=True)
class MinimizerRuns:
    """Runs of ``count`` consecutive windows from ``start`` in text ``row`` that share the minimizer at ``anchor``."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def winnow(
    tokens: np.ndarray, bounds: np.ndarray, gram: int, window: int
) -> MinimizerRuns:
    """Select the minimum-hash n-gram of ``gram`` tokens in every ``window`` tokens of a text (Schleimer et al., 2003).

    Ties go to the leftmost n-gram, so the minimizer depends only on the window's content: identical windows select the
    same n-gram at the same offset wherever they occur. Positions are relative to the start of ``tokens``.
    """
    empty = np.empty(0, np.int64)
    starts, anchors = [empty], [empty]
    for offset in range(0, len(tokens) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = rolling_hash(
            tokens[offset : offset + _WINDOW_BATCH_SIZE + window - 1].astype(np.uint32),
            gram,
        )
        minimizers = _sliding_argmin(
            (hashes ^ hashes >> 15) * (_P1 % 2**32), window - gram + 1
        )
        run_starts = run_bounds(minimizers)[:-1]
        starts.append(offset + run_starts)
        anchors.append(offset + minimizers[run_starts].astype(np.int64))
    start = np.concatenate([*starts, [len(tokens)]])
    anchor = np.concatenate(anchors)
    edges = run_bounds(anchor)
    anchor = anchor[edges[:-1]]
    row = np.searchsorted(bounds, anchor, "right") - 1
    begin = np.maximum(start[edges[:-1]], bounds[row])
    end = np.minimum(start[edges[1:]], bounds[row + 1] - window + 1)
    non_empty = begin < end
    return MinimizerRuns(
        row[non_empty], begin[non_empty], (end - begin)[non_empty], anchor[non_empty]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    minima = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)
