"""Test that the piece cache avoids recomputation without changing results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from varve.llm.arrays import lengths_to_bounds
from varve.llm.piece_cache import PieceCache
from varve.llm.texts import Texts


def ids_of(piece):
    return [
        int.from_bytes(b"\1" + piece[start : start + 3])
        for start in range(0, len(piece), 3)
    ]


def encode_with_cache(cache, pieces):
    """Return the token ids for each piece and the list of cache misses."""
    misses = []

    def encode_uncached(uncached):
        misses.extend(uncached)
        token_ids = list(map(ids_of, misses))
        return np.array(sum(token_ids, []), np.int32), lengths_to_bounds(
            list(map(len, token_ids))
        )

    texts = Texts.of(pa.array(pieces, pa.binary()))
    ids, bounds = cache.encode(texts, texts, encode_uncached)
    return [ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])], misses


@pytest.mark.parametrize("capacity", [1, 7, 1 << 16])
def test_pieces_with_common_prefix_do_not_collide(capacity):
    rng = random.Random(capacity)
    cache = PieceCache(capacity)
    candidates = [
        filler * size + suffix
        for filler in (b"a", b"\0")
        for size in range(52)
        for suffix in (b"", b"!")
    ]
    for count in (0, *[50] * 20):
        pieces = rng.choices(candidates, k=count)
        assert encode_with_cache(cache, pieces)[0] == list(map(ids_of, pieces))


def test_only_oversized_pieces_are_recomputed():
    cache = PieceCache()
    cacheable = [b"word", b"a" * 48]
    oversized = [b"a" * 49]
    assert (
        encode_with_cache(cache, (cacheable + oversized) * 2)[1]
        == cacheable + oversized
    )
    assert encode_with_cache(cache, (cacheable + oversized) * 2)[1] == oversized
