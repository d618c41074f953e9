"""Exact deduplication of long byte substrings using a sparse suffix sort with hash-based comparisons.

1. Select a content-defined anchor within each byte window, so equal windows have the same anchor bytes at the same
   offset. The anchors are the sampled suffixes, and their bytes determine their bucket.
2. For each anchor that shares its bucket with another, extract a *chunk*: the bytes of all windows that selected it.
3. Sort each bucket's suffixes forward from the anchor, and its prefixes backward from the anchor. A window that starts
   ``j`` bytes before its anchor is a duplicate if and only if another chunk matches it for ``j`` bytes backward and
   for the remaining bytes forward, which is determined from the two suffix arrays and their LCP arrays.
4. Split skewed buckets into salted parts and sort them separately. One copy of each distinct window per part goes to
   the next pass, where chunks contain fewer windows and are bucketed by all the bytes those windows share. This bounds
   each sort to one part, however often a passage occurs, without missing any duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, lit, pmod, xxhash64

from varve.llm.arrays import (
    to_list_array,
    to_struct_array,
    run_bounds,
    merge_intervals,
    flatten_struct_lists,
)
from varve.llm.frames import (
    DOC_KEY,
    Columns,
    join_on_doc_key,
    collect_sorted_structs,
    split_batches,
    keyed,
    take_doc_keys,
    map_batches,
    map_texts,
    salted_join,
    materialize,
    with_computed_columns,
)
from varve.llm.hashing import winnow, xxh64
from varve.llm.suffix_sort import exact_extension, sort_suffixes
from varve.llm.texts import Texts
from varve.runtime.scratch import run_folder

_WIDTH_REDUCTION_FACTOR = 12
_RANGE_SCHEMA = "doc long, text_hash long, start int, end int"
_CHUNK_SCHEMA = f"{_RANGE_SCHEMA}, anchor int, bucket long"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, part_size: int = 512
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or share a document, but never span documents,
    and are matched against the original input. Adds or replaces ``kept`` (binary, since removal may split a character)
    and ``removed`` (the merged ranges, as ``start`` and ``end`` byte offsets). ``part_size`` is the approximate number
    of a bucket's suffixes sorted together and does not affect the result.

    All rows are returned. Null text is treated as empty. Ids may be null or non-unique; duplicate rows match each other.
    """
    ranges = collect_sorted_structs(
        repeated_ranges(docs, length, part_size), DOC_KEY, removed=["start", "end"]
    )
    inputs = {"text": col("text").cast("binary"), "removed": col("removed")}
    output_schema = "kept binary, removed array<struct<start: int, end: int>>"
    return with_computed_columns(
        join_on_doc_key(docs, ranges), _remove_ranges, output_schema, inputs
    )


def repeated_ranges(
    docs: DataFrame, length: int = 200, part_size: int = 512
) -> DataFrame:
    """Find per-document byte ranges (``start`` to ``end``) that cover all duplicate substrings. Ranges may overlap."""
    if length < 1 or part_size < 2:
        raise ValueError("strings have one byte at least, and parts two suffixes")
    texts = keyed(docs)
    scratch_dir = run_folder(docs.sparkSession, "repeated-ranges")
    gram = -(-length // 3)
    width = length - gram + 1

    with scratch_dir.temporary_folder("anchors") as temp_dir:
        anchors = map_texts(
            texts,
            partial(_find_anchors, gram=gram, length=length),
            f"{_CHUNK_SCHEMA}, echo int",
        )
        anchors = materialize(anchors, temp_dir).rows
        periodic_ranges = anchors.where(col("echo") > 0).select(
            *DOC_KEY, "start", (col("end") + col("echo")).alias("end")
        )
        range_dfs = [materialize(periodic_ranges, scratch_dir).rows]
        candidates = salted_join(
            anchors, materialize(_shared_buckets(anchors), temp_dir).rows, ["bucket"]
        )
        candidates_by_doc = materialize(
            collect_sorted_structs(
                candidates, DOC_KEY, pieces=["start", "end", "anchor", "bucket", "uses"]
            ),
            scratch_dir,
        ).rows

    chunks = map_texts(
        texts.join(candidates_by_doc, DOC_KEY),
        _extract_chunks,
        f"{_CHUNK_SCHEMA}, uses long, text binary",
    )
    while True:
        width = max(1, width // _WIDTH_REDUCTION_FACTOR)
        pass_result = materialize(
            _run_sort_pass(chunks, length, part_size, width, seed=len(range_dfs)),
            scratch_dir,
        ).rows
        range_dfs.append(
            pass_result.where(col("bucket").isNull()).select(*DOC_KEY, "start", "end")
        )
        unresolved = pass_result.where(col("bucket").isNotNull())
        buckets = materialize(_shared_buckets(unresolved), scratch_dir)
        if not buckets.count:
            return reduce(DataFrame.union, range_dfs)
        chunks = salted_join(unresolved, buckets.rows, ["bucket"])


def _find_anchors(
    texts: Texts, batch: pa.RecordBatch, gram: int, length: int
) -> Columns:
    """Return each chunk's range, anchor and bucket, without its text.

    Periodic text has one anchor per period, which produces a run of identical chunks. The run is already known to be
    a duplicate, so only its first chunk is emitted, with ``echo`` set to the number of bytes the run extends past it.
    """
    runs = winnow(texts.data, texts.bounds, gram, length)
    ends = runs.start + runs.count + length - 1
    candidates = np.flatnonzero((np.diff(runs.row) == 0) & (np.diff(runs.count) == 0))
    sizes = (ends - runs.start)[candidates]
    is_repeat = np.zeros(len(ends) + 1, bool)
    is_repeat[candidates + 1] = (
        exact_extension(texts.data)(
            runs.start[candidates], runs.start[candidates + 1], sizes
        )
        == sizes
    )
    group_bounds = np.flatnonzero(~is_repeat)
    first_chunks = group_bounds[:-1]
    anchors = runs.anchor[first_chunks]
    text_starts = texts.bounds[runs.row[first_chunks]]
    return {
        **take_doc_keys(batch, runs.row[first_chunks]),
        "start": runs.start[first_chunks] - text_starts,
        "end": ends[first_chunks] - text_starts,
        "anchor": anchors - text_starts,
        "bucket": xxh64(texts.data, anchors, anchors + gram).view(np.int64),
        "echo": ends[group_bounds[1:] - 1] - ends[first_chunks],
    }


def _shared_buckets(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("bucket").agg(count("*").alias("uses")).where(col("uses") > 1)


def _extract_chunks(texts: Texts, batch: pa.RecordBatch) -> Columns:
    names = batch["pieces"].type.value_type.names
    rows, *fields = flatten_struct_lists(batch["pieces"], *names)
    chunks = dict(zip(names, fields, strict=True))
    text_starts = texts.bounds[rows]
    chunk_texts = Texts.cut_from(
        texts.data, text_starts + chunks["start"], text_starts + chunks["end"]
    )
    return {**take_doc_keys(batch, rows), **chunks, "text": chunk_texts.to_arrow()}


def _run_sort_pass(
    chunks: DataFrame, length: int, part_size: int, next_width: int, seed: int
) -> DataFrame:
    """Run one sort pass. Rows with a null ``bucket`` are duplicate ranges; the rest are chunks for the next pass."""
    num_parts: Column = ceil(col("uses") / part_size)
    salted = chunks.withColumns(
        {
            "part": pmod(xxhash64(*DOC_KEY, "start", lit(seed)), num_parts),
            "crowded": num_parts > 1,
        }
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _batch_by_bucket(batches):
            yield from _resolve_buckets(batch, length, next_width, seed)

    partitioned = (
        salted.drop("uses")
        .repartition("bucket", "part")
        .sortWithinPartitions("bucket", "part")
    )
    return map_batches(partitioned, process_partition, f"{_CHUNK_SCHEMA}, text binary")


def _batch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted chunks on bucket boundaries. Skewed buckets may be split, since they get another pass anyway."""
    pending = []
    for _, sub_batch in split_batches(batches):
        batch = pa.concat_batches([*pending, sub_batch])
        split_index = (
            len(batch)
            if batch["crowded"][-1].as_py()
            else run_bounds(batch["bucket"].to_numpy())[-2]
        )
        pending = [batch[split_index:]]
        if split_index:
            yield batch[:split_index]
    yield from filter(len, pending)


def _resolve_buckets(
    batch: pa.RecordBatch, length: int, next_width: int, seed: int
) -> Iterator[Columns]:
    """Sort each bucket and yield the duplicate ranges, then narrower chunks from skewed buckets for the next pass."""
    chunks = Texts.of(batch["text"])
    anchors = batch["anchor"].to_numpy().astype(np.int64)
    prefix_lengths = anchors - batch["start"].to_numpy()
    suffix_lengths = batch["end"].to_numpy() - anchors
    buffer_anchors = chunks.bounds[:-1] + prefix_lengths
    bucket_bounds = run_bounds(batch["bucket"].to_numpy())
    forward = sort_suffixes(chunks.data, buffer_anchors, suffix_lengths, bucket_bounds)
    backward = sort_suffixes(
        chunks.data[::-1].copy(),
        len(chunks.data) - buffer_anchors,
        prefix_lengths,
        bucket_bounds,
    )

    is_duplicate, is_representative = np.zeros(
        (2, prefix_lengths.max() + 1, len(batch)), bool
    )
    for offset in range(len(is_duplicate)):
        candidates = np.flatnonzero(
            (prefix_lengths >= offset) & (suffix_lengths >= length - offset)
        )
        window_keys = (
            backward.classes(offset)[candidates] << 32
            | forward.classes(length - offset)[candidates]
        )
        order = np.argsort(window_keys, kind="stable")
        key_bounds = run_bounds(window_keys[order])
        is_duplicate[offset, candidates[order]] = np.repeat(
            np.diff(key_bounds) > 1, np.diff(key_bounds)
        )
        is_representative[offset, candidates[order[key_bounds[:-1]]]] = True

    def build_ranges(
        rows: np.ndarray, min_offsets: np.ndarray, max_offsets: np.ndarray
    ) -> Columns:
        return {
            **take_doc_keys(batch, rows),
            "start": anchors[rows] - max_offsets,
            "end": anchors[rows] - min_offsets + length,
        }

    rows, min_offsets, max_offsets = _offset_runs(is_duplicate, length)
    yield {
        **build_ranges(rows, min_offsets, max_offsets),
        **dict.fromkeys(["anchor", "bucket", "text"], pa.nulls(len(rows))),
    }

    rows, min_offsets, max_offsets = _offset_runs(
        is_representative & batch["crowded"].to_numpy(zero_copy_only=False), next_width
    )
    shift = min_offsets - min_offsets % next_width
    anchor_pos = buffer_anchors[rows]
    yield {
        **build_ranges(rows, min_offsets, max_offsets),
        "anchor": anchors[rows] - shift,
        "bucket": xxh64(
            chunks.data,
            anchor_pos - shift,
            anchor_pos - shift + length - next_width + 1,
            seed,
        ).view(np.int64),
        "text": Texts.cut_from(
            chunks.data, anchor_pos - max_offsets, anchor_pos - min_offsets + length
        ).to_arrow(),
    }


def _offset_runs(
    mask: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index and min and max offset of each run in ``mask``, split at multiples of ``width``."""
    continues_run = np.zeros((len(mask) + 1, mask.shape[1]), bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[::width] = False
    rows, min_offsets = np.divmod(
        np.flatnonzero((mask & ~continues_run[:-1]).T), len(mask)
    )
    return rows, min_offsets, np.flatnonzero((mask & ~continues_run[1:]).T) % len(mask)


def _remove_ranges(texts: Texts, batch: pa.RecordBatch) -> Columns:
    rows, starts, ends = merge_intervals(
        *flatten_struct_lists(batch["removed"], "start", "end")
    )
    return {
        "kept": texts.without(
            rows, texts.bounds[rows] + starts, texts.bounds[rows] + ends
        ).to_arrow(),
        "removed": to_list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            to_struct_array(start=starts, end=ends),
        ),
    }
