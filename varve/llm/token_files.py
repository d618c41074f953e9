"""Store a corpus as a single sequence of token ids in binary files that support random access to any token.

A folder contains one ``.dac`` file per writer task and a Parquet ``manifest``. Each file is a series of segments, and
the manifest records each segment's offset in its file and in the sequence. A segment consists of little-endian 64-bit
words: a magic number, the document count, the document ids, their token offsets, and the tokens as directly
addressable codes (:mod:`varve.llm.addressable`).

Each task writes a uniquely named file through Arrow's file systems. The manifest lists only the files of committed
tasks, and readers rely on the manifest, so failed or retried tasks are harmless and no rename is needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer, pre_tokenizers

from varve.llm.addressable import AddressableCodes, encode_integers
from varve.llm.arrays import to_list_array, lengths_to_bounds, batch_slices, run_bounds
from varve.llm.frames import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    Columns,
    broadcast,
    split_batches,
    keyed,
    map_batches,
    materialize,
    valid_utf8_text,
)
from varve.llm.paged import WORD_DTYPE, PagedWords
from varve.llm.piece_cache import TokenIds, PieceCache
from varve.llm.texts import Texts
from varve.llm.unicode import LETTER, SPACE, character_classes
from varve.operators.joins import lookup_join
from varve.operators.running import SLICE, with_running_aggregates
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep, run_folder

_MAGIC_NUMBER = int.from_bytes(b"VRVDAC01", "little")
_MANIFEST = "manifest"
_PUNCTUATION = '.,;:!?)"'
# Bit flags for the two split types: before a space and before punctuation.
_AT_BLANK, _AT_MARK = 1, 2
_SPLIT_BEFORE = {" ": _AT_BLANK, **dict.fromkeys(_PUNCTUATION, _AT_MARK)}
# Covers Latin, Greek and Cyrillic, whose letters are classified the same in all recent Unicode versions.
_STABLE_CODE_POINTS = 0x500
_BYTES_PER_CALL = 1 << 10
_TOKENS_PER_BATCH = 1 << 18
_POSITIONS_PER_PAGE = 1 << 22
_LOOKUP_PAGE_WORDS = 1 << 10
_SCAN_PAGE_WORDS = 1 << 17

_Documents = list[tuple[np.ndarray, np.ndarray, np.ndarray]]
"""Batches of documents, each a tuple of document ids, token counts and token ids."""


class CachedTokenizer:
    """Wrapper around a ``tokenizers`` tokenizer that encodes each distinct word only once.

    A plain byte-level tokenizer always splits before a space that follows a non-whitespace character, and between a
    letter and punctuation, so texts can be pre-split at those points. Any other tokenizer receives the full texts.
    In both cases the ids match the library's, which also encodes the text of a special token as that token.
    """

    def __init__(self, path: str | Path) -> None:
        self._library = tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.content.isascii()
                and set(token.content).isdisjoint(f" {_PUNCTUATION}")
                for token in added
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word for token in added
            )
            and tokenizer.get_vocab().keys() >= set(pre_tokenizers.ByteLevel.alphabet())
            and not any(
                getattr(tokenizer.model, name, True)
                for name in ("end_of_word_suffix", "dropout")
            )
            and not tokenizer.model.continuing_subword_prefix
        )
        # A byte-level token has one character per byte, so its string length is its byte length.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(id_) or "")
                for id_ in range(tokenizer.get_vocab_size())
            ]
        )
        self._may_end = _build_byte_pair_split_table()
        self._may_begin = bytes(_SPLIT_BEFORE.get(chr(byte), 0) for byte in range(256))
        self._cache = PieceCache()

    def encode(self, texts: Texts) -> TokenIds:
        if not self._by_word:
            return self._ask(texts)
        candidates = np.flatnonzero(
            np.frombuffer(texts.data.tobytes().translate(self._may_begin), np.uint8)
            != 0
        )
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[candidates] = self._splits(texts.data, candidates)
        is_boundary[texts.bounds] = True
        return self._cache.encode(
            texts, Texts(texts.data, np.flatnonzero(is_boundary)), self._encode_words
        )

    def _splits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return whether the tokenizer is guaranteed to split before each byte offset."""
        prev_pair = data.take(offsets - 2, mode="clip").astype(
            np.uint16
        ) << 8 | data.take(offsets - 1, mode="clip")
        return (
            self._may_end[prev_pair]
            & np.frombuffer(self._may_begin, np.uint8)[data.take(offsets)]
            != 0
        )

    def _encode_words(self, words: list[bytes]) -> TokenIds:
        """Encode words, concatenating them at guaranteed split points because tokenizer calls are expensive."""
        texts = Texts.of(pa.array(words, pa.large_binary()))
        is_split = self._splits(texts.data, texts.bounds[1:-1])
        call_bounds = run_bounds(
            lengths_to_bounds(~is_split), texts.bounds[:-1] // _BYTES_PER_CALL
        )
        ids, _ = self._ask(Texts(texts.data, texts.bounds[call_bounds]))
        return ids, np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), texts.bounds
        )

    def _ask(self, texts: Texts) -> TokenIds:
        strings = texts.to_arrow().cast(pa.large_string()).to_pylist()
        # Encode one text per call so the library does not start threads that compete with Spark tasks.
        id_lists = [
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in strings
        ]
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_bounds(
            np.fromiter(map(len, id_lists), np.int64)
        )


def _build_byte_pair_split_table() -> np.ndarray:
    """Build a lookup table of the split types allowed after each byte pair, to avoid decoding the texts.

    A pair identifies a character of up to two bytes. For a longer character, no split is allowed if any whitespace
    character ends in the same two bytes.
    """
    classes = character_classes()
    table = np.full((256, 256), _AT_BLANK, np.uint8)
    for mask, flags in (
        (classes[:_STABLE_CODE_POINTS] == LETTER, _AT_BLANK | _AT_MARK),
        (classes == SPACE, 0),
    ):
        for *leading_bytes, last_byte in (
            chr(code).encode() for code in np.flatnonzero(mask)
        ):
            table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = (
                flags
            )
    return table.ravel()


class Segment:
    """Reader for a manifest entry's segment in an open file. Pages of ``tokens`` are read on demand."""

    def __init__(
        self, source: pa.NativeFile, entry: Mapping[str, Any], page_words: int
    ) -> None:
        self._count = entry["n_docs"]
        header_size = WORD_DTYPE.itemsize * (3 + 2 * self._count)
        self._head = PagedWords(source, entry["offset"], header_size, page_words)
        if self._head[:2].tolist() != [_MAGIC_NUMBER, self._count]:
            raise ValueError(
                f"{entry['file']} has no token ids at byte {entry['offset']}"
            )
        codes = PagedWords(
            source,
            entry["offset"] + header_size,
            entry["size"] - header_size,
            page_words,
        )
        self.tokens = AddressableCodes(codes)

    def documents(self) -> list[np.ndarray]:
        """Return the document ids and their token offsets."""
        return np.split(self._head[2:].view("<i8"), [self._count])


def _open_file(folder_uri: str, entry: Mapping[str, Any]) -> pa.NativeFile:
    filesystem, path = pyarrow.fs.FileSystem.from_uri(f"{folder_uri}/{entry['file']}")
    return filesystem.open_input_file(path)


def write_token_files(
    docs: DataFrame,
    tokenizer: CachedTokenizer,
    folder: SharedPath,
    end_id: int = 0,
    segment_tokens: int = 1 << 22,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    A task holds one segment in memory at a time. Segments contain whole documents and are flushed soon after reaching
    ``segment_tokens`` ids. Null text is treated as empty. Every row is written, including duplicates; rows with the
    same id are ordered by text hash, and null ids sort last. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    if (folder / _MANIFEST).exists():
        raise FileExistsError(f"{folder} holds token files already")
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)
    uri = folder.ensure_folder().uri

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[_Documents]:
        buffer = []
        for texts, batch in split_batches(batches):
            ids, bounds = tokenizer_bc.value.encode(texts)
            terminated_ids = np.insert(
                ids.astype(np.min_scalar_type(ids.max(initial=end_id))),
                bounds[1:],
                end_id,
            )
            buffer.append(
                (batch["doc"].to_numpy().copy(), np.diff(bounds) + 1, terminated_ids)
            )
            if sum(len(tokens) for _, _, tokens in buffer) >= segment_tokens:
                yield buffer
                buffer = []
        if buffer:
            yield buffer

    sorted_docs = (
        keyed(docs.withColumns(valid_utf8_text()))
        .repartitionByRange(*DOC_KEY)
        .sortWithinPartitions(*DOC_KEY)
    )
    entries = map_batches(
        sorted_docs.select("doc", "text"),
        lambda batches: _write_file(uri, build_segments(batches)),
        "file string, offset long, size long, n_docs long, n_tokens long",
    )
    with folder.temporary_folder("_segments") as scratch:
        staged = materialize(
            entries.withColumn(SLICE, spark_partition_id()), scratch
        ).rows
        manifest = with_running_aggregates(
            staged, [], ["offset"], before={"start": (F.sum, col("n_tokens"))}
        )
        manifest.fillna({"start": 0}).write.parquet(str(folder / _MANIFEST))


def _write_file(folder_uri: str, segments: Iterator[_Documents]) -> Iterator[Columns]:
    """Write a task's segments, if any, to a single file and yield a manifest entry for each."""
    if (first := next(segments, None)) is None:
        return
    file_name = f"{uuid.uuid4().hex}.dac"
    filesystem, path = pyarrow.fs.FileSystem.from_uri(f"{folder_uri}/{file_name}")
    with filesystem.open_output_stream(path) as sink:
        for batches in chain([first], segments):
            (doc_ids, lengths, tokens), offset = (
                map(np.concatenate, zip(*batches, strict=True)),
                sink.tell(),
            )
            for section in (
                np.array([_MAGIC_NUMBER, len(doc_ids)]),
                doc_ids,
                lengths_to_bounds(lengths),
                encode_integers(tokens),
            ):
                sink.write(section.astype(WORD_DTYPE, copy=False).data)
            location = {
                "file": [file_name],
                "offset": [offset],
                "size": [sink.tell() - offset],
            }
            yield {**location, "n_docs": [len(doc_ids)], "n_tokens": [len(tokens)]}


def read_manifest(folder: SharedPath) -> DataFrame:
    """Read each segment's ``file``, ``offset``, ``size``, ``n_docs``, ``n_tokens`` and ``start`` in the sequence."""
    return folder.spark.read.parquet(str(folder / _MANIFEST))


def read_token_files(folder: SharedPath, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the sequence and token ``ids``, including the end id.

    ``ids`` is an array or, if ``packed``, a binary of little-endian 32-bit integers suitable for building tensors.
    """
    uri, manifest = folder.uri, read_manifest(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _open_file(uri, entry) as source:
                yield from _read_documents(
                    Segment(source, entry, _SCAN_PAGE_WORDS), entry["start"], packed
                )

    num_partitions = int(folder.spark.conf.get("spark.sql.shuffle.partitions"))
    output_schema = (
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    )
    return map_batches(
        manifest.repartition(num_partitions, "start"), read_partition, output_schema
    )


def _read_documents(segment: Segment, start: int, packed: bool) -> Iterator[Columns]:
    all_doc_ids, all_bounds = segment.documents()
    for row_slice in batch_slices(all_bounds, _TOKENS_PER_BATCH):
        doc_ids = all_doc_ids[row_slice]
        bounds = all_bounds[row_slice.start : row_slice.stop + 1]
        ids = segment.tokens.between(bounds[0], bounds[-1]).astype("<i4")
        offsets = bounds - bounds[0]
        yield {
            "doc_id": pa.array(doc_ids, mask=doc_ids == NULL_ID_SENTINEL),
            "start": start + bounds[:-1],
            "ids": (
                Texts(ids.view(np.uint8), 4 * offsets).to_arrow()
                if packed
                else to_list_array(offsets, ids)
            ),
        }


def lookup_tokens(folder: SharedPath, positions: DataFrame) -> DataFrame:
    """Return the ``token`` at each distinct ``position`` in the sequence, dropping null and out-of-range positions.

    Positions are matched to segments with an equi-join on the sequence page, where each page lists the few segments
    that overlap it. Reading a single token takes a few small reads per chunk of its code, on any file system.
    """
    uri, page_size = folder.uri, _POSITIONS_PER_PAGE

    def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        runs = (
            batch[slice(*run)]
            for batch in batches
            for run in pairwise(run_bounds(batch["start"].to_numpy()))
        )
        for entry, segment_runs in groupby(
            runs, lambda rows: rows.drop_columns("position")[:1].to_pylist()[0]
        ):
            with _open_file(uri, entry) as source:
                tokens = Segment(source, entry, _LOOKUP_PAGE_WORDS).tokens
                for run_positions in (
                    rows["position"].to_numpy() for rows in segment_runs
                ):
                    yield {
                        "position": run_positions,
                        "token": tokens.at(run_positions - entry["start"]),
                    }

    page = expr(
        f"explode(sequence(start div {page_size}, (start + n_tokens) div {page_size}))"
    )
    entries = read_manifest(folder).select(page, struct("*")).toDF("page", "entry")
    pages = keep(
        entries.groupBy("page").agg(collect_list("entry").alias("near")),
        run_folder(folder.spark, "pages"),
    )
    distinct_positions = positions.select(col("position").cast("bigint")).distinct()
    joined = lookup_join(
        distinct_positions.withColumn("page", expr(f"position div {page_size}")),
        pages,
        "page",
    )
    matched = joined.select("position", inline("near")).where(
        "position >= start AND position < start + n_tokens"
    )
    sorted_positions = matched.repartition("start").sortWithinPartitions("position")
    return map_batches(sorted_positions, read_tokens, "position long, token int")
