"""A byte range of a file exposed as an array of 64-bit words, with pages loaded on demand."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from varve.llm.arrays import run_bounds

WORD_DTYPE = np.dtype("<u8")


class PagedWords:
    """A lazy view of ``size`` bytes at ``offset`` in an open file, indexed by a slice or an array of word positions.

    Each page is read once, and adjacent pages are coalesced into one request, which suits both object stores and disks.
    """

    def __init__(
        self, source: pa.NativeFile, offset: int, size: int, page_words: int = 512
    ) -> None:
        self._source = source
        self._offset = offset
        self._page_words = page_words
        self._words = np.empty(size // WORD_DTYPE.itemsize, WORD_DTYPE)
        self._is_missing = np.ones(-(-len(self._words) // page_words), bool)

    def __len__(self) -> int:
        return len(self._words)

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        is_requested = np.zeros_like(self._is_missing)
        if isinstance(index, slice):
            start, stop, _ = index.indices(len(self))
            is_requested[start // self._page_words : -(-stop // self._page_words)] = (
                True
            )
        else:
            is_requested[index // self._page_words] = True
        pages = np.flatnonzero(is_requested & self._is_missing)
        for run_start, run_stop in pairwise(run_bounds(pages - np.arange(len(pages)))):
            self._fetch(int(pages[run_start]), int(pages[run_stop - 1]) + 1)
        return self._words[index]

    def _fetch(self, start_page: int, stop_page: int) -> None:
        words = self._words[
            start_page * self._page_words : stop_page * self._page_words
        ]
        data = self._source.read_at(
            words.nbytes,
            self._offset + start_page * self._page_words * WORD_DTYPE.itemsize,
        )
        if len(data) < words.nbytes:
            raise EOFError(
                f"the file ends before byte {self._offset + self._words.nbytes}"
            )
        words[:] = np.frombuffer(data, WORD_DTYPE)
        self._is_missing[start_page:stop_page] = False
