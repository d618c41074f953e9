"""Byte-level BPE encoding and decoding using a token rank file. Both are map-only operations with no shuffle."""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from varve.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    list_bounds,
    bounds_to_row_indices,
    batch_slices,
)
from varve.llm.frames import (
    CHUNK_BYTES,
    Columns,
    broadcast,
    valid_utf8_text,
    with_computed_columns,
)
from varve.llm.piece_cache import TokenIds, PieceCache
from varve.llm.pretokens import PreTokenizer
from varve.llm.texts import Texts

_NO_MERGE = np.iinfo(np.int32).max
_MAX_MATRIX_PIECE_LENGTH = 48
# Re-merging a piece on a cache miss is cheap, so about 50 MB per worker is enough.
_PIECE_CACHE_CAPACITY = 1 << 18


class Vocabulary:
    """A ranked BPE vocabulary. The adjacent pair whose concatenation ranks lowest merges first, leftmost on ties."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merged_ids = np.array(
            [*merges, (np.iinfo(np.int64).max, _NO_MERGE)]
        ).T
        self._pairs = pair_keys.copy()
        self._merged = merged_ids.astype(np.int32)
        self._splitter = PreTokenizer()
        self._cache = PieceCache(_PIECE_CACHE_CAPACITY)

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a file with one Base64 token and its rank per line. Only the calling process reads the file."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )

    def encode(self, texts: Texts) -> TokenIds:
        return self._cache.encode(texts, self._splitter.pieces(texts), self._merge)

    def spell(self, ids: np.ndarray | pa.Array) -> Texts:
        """Look up the bytes of each token. Raise ``IndexError`` if an id is null or not in the vocabulary."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("an id is null or names no token")
        return Texts.of(tokens)

    def _merge(self, pieces: list[bytes]) -> TokenIds:
        """Apply vectorized BPE merges. Equal-length pieces form a matrix; a merge moves a piece to the next shorter."""
        texts = Texts.of(pa.array(pieces, pa.large_binary()))
        vocab_ids = np.array([self._ranks.get(piece, -1) for piece in pieces], np.int32)
        lengths = np.diff(texts.bounds) * (vocab_ids < 0)
        results = [(np.flatnonzero(vocab_ids >= 0), vocab_ids[vocab_ids >= 0, None])]
        for row in np.flatnonzero(lengths > _MAX_MATRIX_PIECE_LENGTH):
            results.append(
                (np.array([row]), np.array([self._merge_long(pieces[row])], np.int32))
            )

        max_length = lengths.max(where=lengths <= _MAX_MATRIX_PIECE_LENGTH, initial=1)
        rows, (ids, ranks) = np.empty(0, np.int64), np.empty(
            (2, 0, max_length), np.int32
        )
        for length in range(max_length, 0, -1):
            new_rows = np.flatnonzero(lengths == length)
            new_ids = self._byte_ids[
                texts.data[texts.bounds[new_rows, None] + np.arange(length)]
            ]
            new_ranks = np.full_like(new_ids, _NO_MERGE)
            new_ranks[:, :-1] = self._pair_ranks(new_ids[:, :-1], new_ids[:, 1:])
            rows, ids, ranks = (
                np.append(rows, new_rows),
                np.vstack([ids, new_ids]),
                np.vstack([ranks, new_ranks]),
            )
            can_merge = ranks.min(axis=1) < _NO_MERGE
            results.append((rows[~can_merge], ids[~can_merge]))
            rows, (ids, ranks) = rows[can_merge], self._merge_once(
                ids[can_merge], ranks[can_merge]
            )

        token_rows = np.concatenate(
            [np.repeat(rows, ids.shape[1]) for rows, ids in results]
        )
        ids = np.concatenate([ids.ravel() for _, ids in results])
        return ids[np.argsort(token_rows, kind="stable")], lengths_to_bounds(
            np.bincount(token_rows, minlength=len(pieces))
        )

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each row's lowest-ranked merge. ``ranks`` holds the rank of each token merged with the next."""
        (num_rows, length), merge_pos = ids.shape, ranks.argmin(axis=1)
        rows = np.arange(num_rows)
        ids[rows, merge_pos], ranks[rows, merge_pos] = ranks[rows, merge_pos], _NO_MERGE
        keep_mask = np.arange(length) != merge_pos[:, None] + 1
        ids = ids[keep_mask].reshape(num_rows, length - 1)
        ranks = ranks[keep_mask].reshape(num_rows, length - 1)
        for left in (merge_pos - 1, merge_pos):
            valid = np.flatnonzero((left >= 0) & (left < length - 2))
            ranks[valid, left[valid]] = self._pair_ranks(
                ids[valid, left[valid]], ids[valid, left[valid] + 1]
            )
        return ids, ranks

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], _NO_MERGE
        )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one long piece in O(n log n), using a linked list of tokens and a heap of pairs."""
        size = len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < size:
                end = ends[ends[start]]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < size and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full, adding token ``ids`` and ``offsets`` (each token's starting byte in the text).

    With ``round_trip``, the same task also decodes the ids into the binary column ``decoded``. Existing columns with
    these names are replaced. Null text is treated as empty, and invalid UTF-8 is read as replacement characters. There
    are no special tokens. Each row is encoded independently, regardless of its other columns.
    """
    broadcast_vocab = broadcast(docs.sparkSession, vocabulary)

    def encode_batch(texts: Texts, _: pa.RecordBatch) -> Columns:
        ids, bounds = broadcast_vocab.value.encode(texts)
        tokens = broadcast_vocab.value.spell(ids)
        text_bounds = tokens.bounds[bounds]
        return {
            "ids": to_list_array(bounds, ids),
            "offsets": to_list_array(
                bounds,
                (
                    tokens.bounds[:-1] - text_bounds[bounds_to_row_indices(bounds)]
                ).astype(np.int32),
            ),
            "decoded": Texts(tokens.data, text_bounds).to_arrow(),
        }

    schema_ddl = "ids array<int>, offsets array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return with_computed_columns(docs, encode_batch, schema_ddl, valid_utf8_text())


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` column to bytes, adding or replacing ``decoded``. Null lists are treated as empty.

    The result is binary because a slice of a text's ids may end inside a multi-byte character.
    """
    broadcast_vocab = broadcast(df.sparkSession, vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded_chunks = []
        for chunk in (
            id_lists[row_slice]
            for row_slice in batch_slices(list_bounds(id_lists), CHUNK_BYTES)
        ):
            tokens = broadcast_vocab.value.spell(chunk.flatten())
            decoded_chunks.append(
                Texts(tokens.data, tokens.bounds[list_bounds(chunk)])
                .to_arrow()
                .cast(pa.binary())
            )
        return pa.concat_arrays(decoded_chunks)

    return df.withColumn("decoded", arrow_udf(decode_batch, "binary")("ids"))
