"""Text batches stored in one byte array, with vectorized word and character access and no per-item Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from varve.llm.arrays import lengths_to_bounds, row_sums, spread

WHITE_SPACE = b" \t\n\v\f\r"
CODE_POINTS = 0x110000
_SHORT_RANGE = 64


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> Texts:
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        _, offsets, data = (
            filled := values.cast(pa.large_binary()).fill_null(b"")
        ).buffers()
        bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def cut_from(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Copy possibly overlapping byte ranges. Long ranges are sliced individually to avoid a per-byte index."""
        bounds = lengths_to_bounds(ends - starts)
        if bounds[-1] <= _SHORT_RANGE * len(starts):
            return cls(data[spread(starts, ends - starts)], bounds)
        ranges = zip(starts.tolist(), ends.tolist(), strict=True)
        return cls(np.concatenate([data[start:end] for start, end in ranges]), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def ascii_lower(self) -> Texts:
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def without(self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return a copy with sorted, disjoint ``data`` ranges removed. Range ``i`` must lie within text ``rows[i]``."""
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        removed_lengths = row_sums(
            ends - starts, np.searchsorted(rows, np.arange(len(self) + 1))
        )
        return Texts(
            self.data[keep_mask], self.bounds - lengths_to_bounds(removed_lengths)
        )

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Tokenize the texts into runs of non-separator bytes."""
        table = bytes(byte not in separators for byte in range(256))
        starts, ends = find_class_runs(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.bounds
        )
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def characters(self) -> Characters:
        """Decode the texts into code points. The texts must be valid UTF-8."""
        codes = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")
        offsets = np.flatnonzero(np.append(self.data & 0xC0 != 0x80, True))
        return Characters(codes, offsets, np.searchsorted(offsets, self.bounds))


@dataclass(frozen=True)
class Characters:
    """Text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``. ``offsets`` holds character byte offsets plus the end offset."""

    codes: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``, and text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> pa.Array:
        segments = Texts(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return segments.to_arrow().take(np.arange(0, len(segments), 2))

    def spaced(self) -> Words:
        """Normalize separators to one space after each word, so word sequences can be compared as byte ranges."""
        offsets = lengths_to_bounds(self.ends - self.starts + 1)
        in_word = np.ones(offsets[-1], bool)
        in_word[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[in_word] = Texts.of(self.to_arrow()).data
        return Words(data, offsets[:-1], offsets[1:] - 1, self.bounds)

    def phrases(self, first_words: np.ndarray, counts: np.ndarray | int) -> Texts:
        """Extract the text spanning ``counts`` words from each word index in ``first_words``."""
        return Texts.cut_from(
            self.data, self.starts[first_words], self.ends[first_words + counts - 1]
        )


def find_class_runs(
    class_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of the same nonzero class. Runs never cross text boundaries."""
    is_boundary = np.zeros(len(class_ids) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[bounds] = True
    is_nonzero = class_ids != 0
    return (
        np.flatnonzero(is_boundary[:-1] & is_nonzero),
        np.flatnonzero(is_boundary[1:] & is_nonzero) + 1,
    )
