"""NumPy helpers for ragged arrays: flat values with ``bounds``. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to bounds (cumulative offsets starting at zero)."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand each range into its indices and concatenate the results."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of consecutive runs in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each row along the first axis. Empty rows sum to zero."""
    nonempty_rows = np.flatnonzero(np.diff(bounds))
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    sums[nonempty_rows] = np.add.reduceat(
        values, bounds[nonempty_rows], axis=0, dtype=sums.dtype
    )
    return sums


def merge_intervals(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping intervals per row. They must be sorted by row and start, and end below 2**32."""
    row_offsets = rows.astype(np.int64) << 32
    running_max_end = np.maximum.accumulate(row_offsets + ends)
    is_start = np.ones(len(rows), bool)
    is_start[1:] = (row_offsets + starts)[1:] > running_max_end[:-1]
    return (
        rows[is_start],
        starts[is_start],
        (running_max_end - row_offsets)[np.roll(is_start, -1)],
    )


def batch_slices(bounds: np.ndarray, size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most ``size`` values in total. An oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset from 0 to ``len(data)`` inclusive, padding with zeros."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    """Return the bounds of Arrow lists within their flattened values. Null lists are treated as empty."""
    return lengths_to_bounds(lists.value_lengths().fill_null(0).to_numpy())


def flatten_struct_lists(lists: pa.ListArray, *fields: str) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into an array of row indices followed by one array per requested field."""
    structs = lists.flatten()
    return bounds_to_row_indices(list_bounds(lists)), *(
        structs.field(name).to_numpy(zero_copy_only=False) for name in fields
    )
