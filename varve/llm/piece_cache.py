"""A token id cache for pre-tokenized pieces of text, most of which repeat frequently."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from varve.llm.texts import Texts

_MAX_CACHED_PIECE_LENGTH = 48
_ID_BYTES = 4

TokenIds = tuple[np.ndarray, np.ndarray]
"""Token ids as 32-bit integers, and their bounds per piece or text."""


class PieceCache:
    """Caches up to ``capacity`` short pieces. On overflow it evicts the newest half, as frequent pieces appear early.

    When held in a broadcast variable, the cache lives as long as the Python worker and is reused across tasks.
    """

    def __init__(self, capacity: int = 1 << 20) -> None:
        self._capacity = capacity
        self._ids: dict[bytes, bytes] = {}

    def encode(
        self, texts: Texts, pieces: Texts, encode_fn: Callable[[list[bytes]], TokenIds]
    ) -> TokenIds:
        """Return the token ids of texts split into ``pieces``, calling ``encode_fn`` only on distinct cache misses."""
        # The system pool reuses memory that numpy has just freed, whereas Arrow's default pool would map new pages.
        pool = pa.system_memory_pool()
        encoded = pc.dictionary_encode(pieces.to_arrow(), memory_pool=pool)
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._ids.get, distinct))
        misses = [index for index, ids in enumerate(packed) if ids is None]
        if misses:
            ids, bounds = encode_fn([distinct[index] for index in misses])
            computed = (
                Texts(ids.view(np.uint8), bounds * _ID_BYTES)
                .to_arrow()
                .to_numpy(zero_copy_only=False)
            )
            for index, ids in zip(misses, computed.tolist(), strict=True):
                packed[index] = ids
                if len(distinct[index]) <= _MAX_CACHED_PIECE_LENGTH:
                    self._ids[distinct[index]] = ids
            if len(self._ids) > self._capacity:
                self._ids = dict(islice(self._ids.items(), self._capacity // 2))
        ids_by_piece = pa.array(packed, pa.large_binary(), memory_pool=pool)
        gathered = Texts.of(pc.take(ids_by_piece, encoded.indices, memory_pool=pool))
        return (
            gathered.data.view(np.int32),
            gathered.bounds[np.searchsorted(pieces.bounds, texts.bounds)] // _ID_BYTES,
        )
