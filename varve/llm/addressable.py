"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer encoding with random access.

Each value is split into chunks, least significant bits first. Level 0 stores every value's first chunk and a
continuation bitmap marking the values that have more chunks. Level 1 stores the second chunks of those values, and so
on. A value's position in the next level is the number of set bits before its own, which a rank directory provides in
constant time.

The storage format is a sequence of little-endian 64-bit words: the number of levels; each level's chunk width and
count; then each level's packed chunks, followed by its bitmap and rank directory (both omitted for the last level).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from varve.llm.arrays import lengths_to_bounds
from varve.llm.paged import WORD_DTYPE, PagedWords

_CHUNK_BATCH_SIZE = 64 * 2000
_WORDS_PER_RANK = 8
_BITS_PER_FLAG = 1 + 1 / _WORDS_PER_RANK


def encode_integers(values: np.ndarray) -> np.ndarray:
    """Encode integers from 0 to 2**32 - 1 as 64-bit words, using the chunk widths that minimize the encoded size."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)
    widths = optimal_chunk_widths(values)
    header, sections = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        sections += _pack_bits(values, width)
        if level < len(widths):
            has_next = values >= 1 << width
            flags = np.pad(
                has_next, (0, 64 * _bitmap_word_count(len(values)) - len(values))
            )
            bitmap = np.packbits(flags, bitorder="little").view(WORD_DTYPE)
            sections += [
                bitmap,
                lengths_to_bounds(np.bitwise_count(bitmap))[:-1:_WORDS_PER_RANK].astype(
                    WORD_DTYPE
                ),
            ]
            values = values[has_next] >> width
    return np.concatenate([np.array(header, WORD_DTYPE), *sections])


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Choose each level's chunk width by dynamic programming over the number of values exceeding each bit length."""
    max_bits = max(1, int(values.max(initial=0)).bit_length())
    plans = {max_bits: (0.0, [])}
    for start in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << start) if start else len(values)
        plans[start] = min(
            (
                count * (end - start + _BITS_PER_FLAG * (end < max_bits))
                + plans[end][0],
                [end - start, *plans[end][1]],
            )
            for end in range(start + 1, max_bits + 1)
        )
    return plans[0][1]


def _chunk_word_count(count: int, width: int) -> int:
    return -(-count // 64) * width + 1


def _bitmap_word_count(count: int) -> int:
    return (count // (64 * _WORDS_PER_RANK) + 1) * _WORDS_PER_RANK


def _pack_bits(values: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Bit-pack each value's lowest chunk. Every 64 chunks fill ``width`` words; one padding word ends the output."""
    for start in range(0, len(values), _CHUNK_BATCH_SIZE):
        chunks = values[start : start + _CHUNK_BATCH_SIZE] & (1 << width) - 1
        columns = (
            np.pad(chunks, (0, -len(chunks) % 64))
            .reshape(-1, 64)
            .T.astype(WORD_DTYPE, order="C")
        )
        words = np.zeros((width, columns.shape[1]), WORD_DTYPE)
        for index, column in enumerate(columns):
            word_index, shift = divmod(index * width, 64)
            words[word_index] |= column << shift
            if shift + width > 64:
                words[word_index + 1] |= column >> 64 - shift
        yield words.T.ravel()
    yield np.zeros(1, WORD_DTYPE)


@dataclass(frozen=True)
class _Level:
    """One level of the encoding. ``packed``, ``bitmap``, ``ranks`` and ``end`` are offsets into ``words``."""

    words: np.ndarray | PagedWords
    width: int
    packed: int
    bitmap: int
    ranks: int
    end: int

    @property
    def is_last(self) -> bool:
        return self.bitmap == self.end

    def chunks(self, positions: np.ndarray) -> np.ndarray:
        offsets = positions * self.width
        (low, high), shifts = self.words[
            self.packed + (offsets >> 6) + np.arange(2)[:, None]
        ], (offsets & 63).astype(WORD_DTYPE)
        return (
            (low >> shifts | high << 1 << 63 - shifts) & (1 << self.width) - 1
        ).astype(np.uint32)

    def chunks_between(self, start: int, stop: int) -> np.ndarray:
        """Unpack a range of chunks in eight strided reads, since every eighth chunk has the same bit alignment."""
        start_block = start // 64
        stop_block = -(-stop // 64)
        words = self.words[
            self.packed
            + start_block * self.width : self.packed
            + stop_block * self.width
            + 1
        ]
        chunks = np.empty((8 * (stop_block - start_block), 8), np.uint32)
        for index in range(8):
            byte_offset, shift = divmod(index * self.width, 8)
            lanes = np.ndarray(
                len(chunks), WORD_DTYPE, words, byte_offset, (self.width,)
            )
            chunks[:, index] = lanes >> shift & (1 << self.width) - 1
        return chunks.ravel()[start - 64 * start_block : stop - 64 * start_block]

    def goes_on(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[self.bitmap + (positions >> 6)]
            >> (positions & 63).astype(WORD_DTYPE)
            & 1
            == 1
        )

    def goes_on_between(self, start: int, stop: int) -> np.ndarray:
        words = self.words[self.bitmap + start // 64 : self.bitmap + stop // 64 + 1]
        return np.unpackbits(words.view(np.uint8), bitorder="little")[start % 64 :][
            : stop - start
        ].view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position: a rank directory entry plus the popcount of at most eight words."""
        entries, bit_offsets = np.divmod(positions, 64 * _WORDS_PER_RANK)
        mask_widths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_WORDS_PER_RANK), 0, 64
        )
        masks = np.array([(1 << bits) - 1 for bits in range(65)], WORD_DTYPE)[
            mask_widths
        ]
        words = self.words[
            self.bitmap
            + entries[:, None] * _WORDS_PER_RANK
            + np.arange(_WORDS_PER_RANK)
        ]
        rank_in_block = np.bitwise_count(words & masks).sum(axis=1, dtype=np.int64)
        return self.words[self.ranks + entries].astype(np.int64) + rank_in_block


class AddressableCodes:
    """A random-access view of encoded integers, in memory or in a file. Lookups read only the words they need."""

    def __init__(self, words: np.ndarray | PagedWords) -> None:
        offset = 1 + 2 * words[:1].item()
        level_headers = words[1:offset].reshape(-1, 2).tolist()
        self._count = level_headers[0][1]
        self._levels = []
        for level, (width, count) in enumerate(level_headers, start=1):
            bitmap_words = (
                _bitmap_word_count(count) if level < len(level_headers) else 0
            )
            bounds = offset + lengths_to_bounds(
                [
                    _chunk_word_count(count, width),
                    bitmap_words,
                    bitmap_words // _WORDS_PER_RANK,
                ]
            )
            self._levels.append(_Level(words, width, *bounds.tolist()))
            offset = self._levels[-1].end
        if offset != len(words):
            raise ValueError(
                f"the codes take {offset} words, but there are {len(words)}"
            )

    def __len__(self) -> int:
        return self._count

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Decode only the values at ``positions``, taking one step per chunk."""
        indices = np.asarray(positions, np.int64)
        if ((indices < 0) | (indices >= len(self))).any():
            raise IndexError(f"there are {len(self)} values")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self._levels:
            values[pending] |= level.chunks(indices) << shift
            if not level.is_last:
                has_next = level.goes_on(indices)
                pending = pending[has_next]
                indices = level.rank(indices[has_next])
                shift = shift + level.width
        return values

    def between(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode a range of values. Their chunks are contiguous, so each level needs only two rank queries."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError(f"there are {len(self)} values")
        if start == stop:
            return np.empty(0, np.uint32)
        level = self._levels[depth]
        values = level.chunks_between(start, stop)
        if not level.is_last:
            pending = np.flatnonzero(level.goes_on_between(start, stop))
            values[pending] |= (
                self.between(*level.rank(np.array([start, stop])), depth + 1)
                << level.width
            )
        return values
