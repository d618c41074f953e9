"""Cross-document deduplication of long passages using a compacted word-level De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a walk in the graph.

1. Prune the graph with minimizers, as in genome assembly (Chikhi et al., 2016). Equal windows have equal minimizers, so
   only excerpts whose minimizers occur in multiple documents can contain duplicate edges. Consecutive edges with the
   same minimizer are shuffled as one step, unless the minimizer is ``contested``: it occurs in different contexts.
2. Aggregate the steps into edges shared by multiple documents, each with its source (its first occurrence).
3. Join on the nodes to link edges with no branch between them, and compact the linked edges into paths.
4. Look up the text of every occurrence of a path and compare its digest with that of the path's source. A span of
   thousands of windows is verified only once, and no word is removed based on a short hash alone.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from varve.functions.columns import as_column
from varve.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    bounds_to_row_indices,
    run_bounds,
    spread,
    merge_intervals,
    flatten_struct_lists,
)
from varve.llm.frames import (
    DOC_KEY,
    Columns,
    MaterializedResult,
    join_on_doc_key,
    collect_sorted_structs,
    keyed,
    take_doc_keys,
    map_texts,
    salted_join,
    materialize,
    with_computed_columns,
)
from varve.llm.hashing import MinimizerRuns, rolling_hash, rotate_left, winnow, xxh64
from varve.llm.texts import Texts
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import run_folder

_SEEDS = range(3)
_EDGE_KEY = ["minimizer", "tail", "head", "length"]


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from ``text`` every window of words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input. A passage
    is removed with its trailing whitespace, and its leading whitespace too if it ends the text; the rest is unchanged.
    Adds or replaces ``n_words`` (before removal), ``n_removed`` and ``passages`` (see :func:`repeated_spans`).

    All rows are returned. Null text stays null and has no words. Rows with the same id, such as duplicate rows, are
    not deduplicated against each other, and null ids sort last.
    """
    spans = collect_sorted_structs(
        repeated_spans(docs, window),
        DOC_KEY,
        passages=["start", "end", "source_id", "source_start"],
    )
    inputs = {"text": col("text").cast("binary"), "passages": col("passages")}
    deduped = with_computed_columns(
        join_on_doc_key(docs, spans),
        _remove_passages,
        "text binary, n_words long, n_removed long",
        inputs,
    )
    output_cols = dict.fromkeys(
        [*(name for name in docs.columns if name in deduped.columns), *deduped.columns]
    )
    return deduped.select(*map(as_column, output_cols)).withColumn(
        "text", col("text").cast("string")
    )


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find verified duplicate spans: words ``start`` to ``end`` first occur in ``source_id`` at ``source_start``.

    Word offsets are zero-based and ``end`` is exclusive. A document's spans may overlap. If verification detects a
    hash collision, the search is retried with a different seed.
    """
    if window < 2:
        raise ValueError("a window has two words at least")
    scratch_dir = run_folder(docs.sparkSession, "repeated-spans")
    for seed in _SEEDS:
        with scratch_dir.temporary_folder("graph") as temp_dir:
            excerpts = _candidate_excerpts(keyed(docs), window, seed, temp_dir).rows
            steps = map_texts(
                excerpts,
                partial(_walk_steps, window=window, seed=seed),
                "minimizer long, tail long, head long, length int, doc long, excerpt long, at int",
            )
            paths = materialize(
                _compact_paths(materialize(_repeated_edges(steps), temp_dir).rows),
                temp_dir,
            ).rows
            walks = materialize(
                _hash_path_spans(
                    salted_join(steps, paths, _EDGE_KEY), excerpts, window
                ),
                scratch_dir,
            ).rows
        digest_checks = walks.groupBy("source_excerpt", "source_start").agg(
            F.min("digest") != F.max("digest")
        )
        if digest_checks.toDF("excerpt", "start", "differ").where("differ").isEmpty():
            return walks.where(col("doc") > col("source_id")).drop(
                "source_excerpt", "digest"
            )
    raise RuntimeError(
        f"different passages shared a hash under each of {len(_SEEDS)} seeds"
    )


@dataclass(frozen=True)
class _Walks:
    """Texts encoded as graph walks: the node hash at each position, runs of edges by minimizer, and text bounds."""

    nodes: np.ndarray
    runs: MinimizerRuns
    minimizers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, window: int, seed: int) -> _Walks:
        words = texts.words()
        tokens = xxh64(words.data, words.starts, words.ends, seed)
        runs = winnow(tokens, words.bounds, window // 2, window)
        minimizers = rolling_hash(tokens, window // 2)[runs.anchor].view(np.int64)
        return cls(rolling_hash(tokens, window - 1), runs, minimizers, words.bounds)


def _candidate_excerpts(
    texts: DataFrame, window: int, seed: int, scratch_dir: SharedPath
) -> MaterializedResult:
    """Extract runs of windows whose minimizers also occur in another document, giving each excerpt a unique id."""
    with scratch_dir.temporary_folder("minimizers") as temp_dir:
        schema = (
            "doc long, text_hash long, start int, count int, minimizer long, shape long"
        )
        runs = materialize(
            map_texts(
                texts, partial(_minimizer_runs, window=window, seed=seed), schema
            ),
            temp_dir,
        ).rows
        minimizers = runs.groupBy("minimizer").agg(
            count("*").alias("uses"),
            (F.min("doc") < F.max("doc")).alias("shared"),
            (F.min("shape") < F.max("shape")).alias("contested"),
        )
        candidates = salted_join(
            runs, materialize(minimizers.where("shared"), temp_dir).rows, ["minimizer"]
        )
        excerpts = map_texts(
            texts.join(
                collect_sorted_structs(
                    candidates, DOC_KEY, runs=["start", "count", "contested"]
                ),
                DOC_KEY,
            ),
            partial(_extract_excerpts, window=window),
            "doc long, text_hash long, origin int, text binary, contested array<boolean>",
        )
        return materialize(
            excerpts.withColumn("excerpt", monotonically_increasing_id()), scratch_dir
        )


def _minimizer_runs(
    texts: Texts, batch: pa.RecordBatch, window: int, seed: int
) -> Columns:
    walks = _Walks.of(texts, window, seed)
    runs = walks.runs
    # A run has fewer edges than a node has words, so its first and last nodes together cover all of its words.
    context_hash = walks.nodes[runs.start] ^ rotate_left(
        walks.nodes[runs.start + runs.count], 32
    )
    return {
        **take_doc_keys(batch, runs.row),
        "start": runs.start - walks.bounds[runs.row],
        "count": runs.count,
        "minimizer": walks.minimizers,
        "shape": context_hash.view(np.int64) ^ runs.count,
    }


def _extract_excerpts(texts: Texts, batch: pa.RecordBatch, window: int) -> Columns:
    rows, starts, counts, contested = flatten_struct_lists(
        batch["runs"], "start", "count", "contested"
    )
    window_bounds = lengths_to_bounds(counts)
    excerpt_bounds = run_bounds(rows, starts - window_bounds[:-1])
    rows = rows[excerpt_bounds[:-1]]
    excerpt_starts = starts[excerpt_bounds[:-1]]
    words = texts.words().spaced()
    return {
        **take_doc_keys(batch, rows),
        "origin": excerpt_starts,
        "text": words.phrases(
            words.bounds[rows] + excerpt_starts,
            np.diff(window_bounds[excerpt_bounds]) + window - 1,
        ).to_arrow(),
        "contested": to_list_array(excerpt_bounds, contested),
    }


def _walk_steps(
    excerpts: Texts, batch: pa.RecordBatch, window: int, seed: int
) -> Columns:
    """Split each excerpt's walk into steps: one per uncontested run, and one per edge of a contested run."""
    walks = _Walks.of(excerpts, window, seed)
    contested = batch["contested"].flatten().to_numpy(zero_copy_only=False)
    step_counts = np.where(contested, walks.runs.count, 1)
    run_indices = bounds_to_row_indices(lengths_to_bounds(step_counts))
    starts = spread(walks.runs.start, step_counts)
    rows = walks.runs.row[run_indices]
    lengths = (walks.runs.count // step_counts)[run_indices]
    return {
        "minimizer": walks.minimizers[run_indices],
        "tail": walks.nodes[starts].view(np.int64),
        "head": walks.nodes[starts + lengths].view(np.int64),
        "length": lengths,
        "doc": batch["doc"].take(rows),
        "excerpt": batch["excerpt"].take(rows),
        "at": starts - walks.bounds[rows] + batch["origin"].to_numpy()[rows],
    }


def _repeated_edges(steps: DataFrame) -> DataFrame:
    """Return edges shared by multiple documents, with checksums of the positions where walks enter and leave them."""
    edges = steps.groupBy(*_EDGE_KEY).agg(
        F.min(struct("doc", "excerpt", "at")).alias("source"),
        F.max("doc").alias("last_doc"),
        count("*").alias("uses"),
        bit_xor(xxhash64("excerpt", "at")).alias("entering"),
        bit_xor(xxhash64("excerpt", col("at") + col("length"))).alias("leaving"),
    )
    return edges.where(col("source.doc") < col("last_doc")).select(
        *_EDGE_KEY,
        "uses",
        "entering",
        "leaving",
        col("source.doc").alias("source_id"),
        col("source.excerpt").alias("source_excerpt"),
        col("source.at").alias("source_start"),
    )


def _compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first edge of each maximal nonbranching path, with the path length in ``windows``.

    A node is nonbranching if exactly the same walks enter by one edge and leave by another. A path's edges therefore
    have consecutive source positions and the path ends at the first dead end after its start, so no iteration is needed.
    """
    join_keys = ["node", "walks", "source_excerpt", "at"]
    outgoing = edges.select(
        "tail",
        "entering",
        "source_excerpt",
        "source_start",
        struct(*_EDGE_KEY, "uses", "source_id"),
    )
    incoming = edges.select(
        "head",
        "leaving",
        "source_excerpt",
        col("source_start") + col("length"),
        lit(True),
    )
    nodes = outgoing.toDF(*join_keys, "edge").join(
        incoming.toDF(*join_keys, "reached"), join_keys, "full"
    )
    is_path_start = col("reached").isNull()
    source_window = Window.partitionBy("source_excerpt").orderBy("at", is_path_start)
    endpoints = nodes.where(is_path_start | col("edge").isNull()).withColumn(
        "until", lead("at").over(source_window)
    )
    return endpoints.where(is_path_start).select(
        "edge.*",
        "source_excerpt",
        col("at").alias("source_start"),
        (col("until") - col("at")).alias("windows"),
    )


def _hash_path_spans(walks: DataFrame, excerpts: DataFrame, window: int) -> DataFrame:
    """Map each occurrence of a full path to a document span, with the SHA-256 digest of the span's text."""
    source_cols = ["source_id", "source_excerpt", "source_start"]

    def hash_spans(texts: Texts, batch: pa.RecordBatch) -> Columns:
        rows, starts, windows, *source_values = flatten_struct_lists(
            batch["walks"], "at", "windows", *source_cols
        )
        words = texts.words()
        counts = windows + window - 1
        first_words = words.bounds[rows] + starts - batch["origin"].to_numpy()[rows]
        ranges = zip(
            words.starts[first_words].tolist(),
            words.ends[first_words + counts - 1].tolist(),
            strict=True,
        )
        return {
            **take_doc_keys(batch, rows),
            **dict(zip(source_cols, source_values, strict=True)),
            "start": starts,
            "end": starts + counts,
            "digest": [
                hashlib.sha256(texts.data[start:end]).digest() for start, end in ranges
            ],
        }

    return map_texts(
        excerpts.drop("contested").join(
            collect_sorted_structs(
                walks, ["excerpt"], walks=["at", "windows", *source_cols]
            ),
            "excerpt",
        ),
        hash_spans,
        "doc long, text_hash long, start int, end int, source_id long, source_excerpt long, source_start int,"
        " digest binary",
    )


def _remove_passages(texts: Texts, batch: pa.RecordBatch) -> Columns:
    rows, starts, ends = merge_intervals(
        *flatten_struct_lists(batch["passages"], "start", "end")
    )
    words = texts.words()
    first_words = words.bounds[rows] + starts
    next_words = words.bounds[rows] + ends
    at_text_end = next_words == words.bounds[rows + 1]
    whitespace_starts = np.where(
        starts == 0, texts.bounds[rows], words.ends[first_words - 1]
    )
    remaining = texts.without(
        rows,
        np.where(at_text_end, whitespace_starts, words.starts[first_words]),
        np.where(
            at_text_end, texts.bounds[rows + 1], words.starts[next_words - at_text_end]
        ),
    )
    return {
        "text": pc.if_else(batch["text"].is_valid(), remaining.to_arrow(), None),
        "n_words": np.diff(words.bounds),
        "n_removed": np.bincount(rows, ends - starts, len(texts)),
    }
