"""Detect benchmark contamination in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words uses its minimum k-gram hash as a fingerprint. Identical windows have the same fingerprint, so
joining document and benchmark fingerprints finds every shared window-length span. Each hit is expanded to the windows
that selected it, which are then verified against the benchmark word for word. Verification is also a join, so a
phrase common to many items and documents does not produce their cross product.

A bounded-size bitmap of the benchmark's fingerprints filters out nearly all non-matching fingerprints before the join.
The texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
)

from varve.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_bounds,
    bounds_to_row_indices,
    spread,
)
from varve.llm.frames import (
    DOC_KEY,
    Columns,
    MaterializedResult,
    join_on_doc_key,
    broadcast,
    keyed,
    map_texts,
    materialize,
)
from varve.llm.hashing import MinimizerRuns, rolling_hash, winnow, xxh64
from varve.llm.texts import Texts, Words
from varve.operators.joins import fits_broadcast, lookup_join
from varve.runtime.paths import SharedPath
from varve.runtime.scratch import keep, run_folder

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_BITS_PER_FINGERPRINT = 1 << 10
_MAX_BITMAP_BITS = 1 << 27


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Return one row per row of ``docs``, reporting which words fall in a window shared with a ``benchmark`` item.

    Words are runs of ASCII letters (case-insensitive), ASCII digits and any non-ASCII characters. An item (``item_id``,
    ``text``) with fewer than ``window`` words forms a single window; an item with no words has no windows. ``gram``
    affects only performance. The output columns are ``doc_id``, ``n_words``, ``n_hit``, ``spans`` (maximal runs of
    matched words, with zero-based ``start`` and exclusive ``end``) and ``item_ids`` (distinct, sorted as strings).

    Null text has no words. An item with a null id still matches but is omitted from ``item_ids``. Each document is
    evaluated independently, so ids may be null or duplicated. Other columns of either table are ignored.
    """
    word_counts, matches = _find_matching_windows(
        docs, benchmark, window, gram, run_folder(docs.sparkSession, "contamination")
    )
    spans = coalesce("spans", array())
    return word_counts.join(
        _merge_matches_by_document(matches), DOC_KEY, "left"
    ).select(
        *DOC_KEY,
        "doc_id",
        "n_words",
        aggregate(
            spans,
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        ).alias("n_hit"),
        spans.alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` matches any word, leaving the rest unchanged.

    The contaminated keys are broadcast if their measured size allows it. Only otherwise are the texts shuffled.
    """
    scratch = run_folder(docs.sparkSession, "decontamination")
    with scratch.temporary_folder("search") as work_dir:
        _, matches = _find_matching_windows(docs, benchmark, window, gram, work_dir)
        hit_keys = keep(matches.select(*DOC_KEY).distinct(), scratch)
    return join_on_doc_key(
        docs,
        (
            F.broadcast(hit_keys.rows)
            if fits_broadcast(docs.sparkSession, hit_keys.size)
            else hit_keys.rows
        ),
        "left_anti",
    )


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, scratch: SharedPath
) -> tuple[DataFrame, DataFrame]:
    """Return per-document word counts and the document windows that match the benchmark, with their ``item_ids``."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    extract_windows = partial(_item_windows, window=window, gram=gram)
    windows = materialize(
        map_texts(
            items,
            extract_windows,
            "item_id string, fingerprint long, size int, words binary",
        ),
        scratch,
    )
    fingerprints = keep(windows.rows.select("fingerprint").distinct(), scratch)
    phrases = keep(
        windows.rows.groupBy("words").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        ),
        scratch,
    )
    broadcast_filter = broadcast(docs.sparkSession, _FingerprintFilter.of(windows))

    scanned = map_texts(
        keyed(docs),
        lambda texts, batch: _scan(texts, batch, broadcast_filter.value, gram),
        "doc long, text_hash long, doc_id long, n_words long,"
        " kept array<struct<fingerprint: long, start: int, size: int, context: binary>>",
    )
    scanned = materialize(scanned, scratch).rows
    hits = lookup_join(
        scanned.select(*DOC_KEY, inline("kept")), fingerprints, "fingerprint"
    )
    return scanned.drop("kept"), lookup_join(
        _expand_hits_to_windows(hits), phrases, "words"
    )


@dataclass(frozen=True)
class _FingerprintFilter:
    """A prefilter: the benchmark's window ``sizes`` and a bitmap of at most 16 MiB with a bit set per fingerprint."""

    sizes: list[int]
    bitmap: np.ndarray

    @classmethod
    def of(cls, windows: MaterializedResult) -> _FingerprintFilter:
        bitmap_words = (
            min(_MAX_BITMAP_BITS, _BITS_PER_FINGERPRINT << windows.count.bit_length())
            // 64
        )
        word_index = (
            shiftright("fingerprint", 6).bitwiseAND(bitmap_words - 1).alias("word")
        )
        word_masks = (
            windows.rows.groupBy(word_index)
            .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63)))"))
            .toArrow()
        )
        bitmap = np.zeros(bitmap_words, np.int64)
        bitmap[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
        return cls(
            [row[0] for row in windows.rows.select("size").distinct().collect()], bitmap
        )

    def passes(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            self.bitmap[fingerprints >> 6 & len(self.bitmap) - 1] >> (fingerprints & 63)
            & 1
            == 1
        )


def _read(texts: Texts) -> tuple[Words, np.ndarray]:
    words = texts.ascii_lower().words(_SEPARATORS)
    return words, xxh64(words.data, words.starts, words.ends)


def _compute_fingerprints(
    tokens: np.ndarray, bounds: np.ndarray, gram: int, size: int
) -> tuple[MinimizerRuns, np.ndarray]:
    """Return the runs of ``size``-word windows that share a fingerprint, and the fingerprint of each run."""
    runs = winnow(tokens, bounds, min(gram, size), size)
    return (
        runs,
        rolling_hash(tokens, min(gram, size))[runs.anchor].view(np.int64) ^ size,
    )


def _join_word_spans(words: Words, starts: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Join the words of each span with single spaces."""
    word_indices = spread(starts, counts)
    bounds = lengths_to_bounds(counts)
    selected = Texts.cut_from(
        words.data, words.starts[word_indices], words.ends[word_indices]
    )
    spaced = Words(
        selected.data, selected.bounds[:-1], selected.bounds[1:], bounds
    ).spaced()
    return spaced.phrases(bounds[:-1], counts).to_arrow()


def _item_windows(
    texts: Texts, batch: pa.RecordBatch, window: int, gram: int
) -> Columns:
    words, tokens = _read(texts)
    sizes = np.minimum(np.diff(words.bounds), window)
    results = [np.empty((3, 0), np.int64)]
    for size in np.unique(sizes[sizes > 0]).tolist():
        runs, fingerprints = _compute_fingerprints(tokens, words.bounds, gram, size)
        counts = runs.count * (sizes[runs.row] == size)
        run_indices = bounds_to_row_indices(lengths_to_bounds(counts))
        results.append(
            np.stack(
                [
                    runs.row[run_indices],
                    spread(runs.start, counts),
                    fingerprints[run_indices],
                ]
            )
        )
    rows, starts, fingerprints = np.hstack(results)
    return {
        "item_id": batch["item_id"].take(rows),
        "fingerprint": fingerprints,
        "size": sizes[rows],
        "words": _join_word_spans(words, starts, sizes[rows]),
    }


def _scan(
    texts: Texts, batch: pa.RecordBatch, prefilter: _FingerprintFilter, gram: int
) -> Columns:
    """Find each text's fingerprints that pass the prefilter, with the words of all windows that selected each one."""
    words, tokens = _read(texts)
    results = [np.empty((5, 0), np.int64)]
    for size in prefilter.sizes:
        runs, fingerprints = _compute_fingerprints(tokens, words.bounds, gram, size)
        hits = np.flatnonzero(prefilter.passes(fingerprints))
        fields = (
            runs.row[hits],
            runs.start[hits],
            runs.count[hits],
            fingerprints[hits],
            np.full(len(hits), size),
        )
        results.append(np.stack(fields))
    table = np.hstack(results)
    rows, starts, counts, fingerprints, sizes = table[
        :, np.argsort(table[0], kind="stable")
    ]
    context = _join_word_spans(words, starts, counts + sizes - 1)
    candidates = to_struct_array(
        fingerprint=fingerprints,
        start=starts - words.bounds[rows],
        size=sizes,
        context=context,
    )
    return {
        **{name: batch[name] for name in (*DOC_KEY, "doc_id")},
        "n_words": np.diff(words.bounds),
        "kept": to_list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)), candidates
        ),
    }


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Explode each fingerprint hit into one row per window, with its ``start``, ``end`` and ``words``."""
    tokenized = hits.withColumn("context", split(col("context").cast("string"), " "))
    exploded = tokenized.withColumn(
        "shift", explode(sequence(lit(0), F.size("context") - col("size")))
    )
    start: Column = col("start") + col("shift")
    words = array_join(F.slice("context", col("shift") + 1, col("size")), " ").cast(
        "binary"
    )
    return exploded.select(
        *DOC_KEY,
        start.alias("start"),
        (start + col("size")).alias("end"),
        words.alias("words"),
    )


def _merge_matches_by_document(matches: DataFrame) -> DataFrame:
    """Merge each document's matching windows into maximal ``spans`` and collect their distinct ``item_ids``."""
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = (
        matches.select(*DOC_KEY, "start", "end", "item_ids")
        .distinct()
        .withColumn("opens", col("start") > prev_max_end)
    )
    with_span_ids = flagged.withColumn("span", count_if("opens").over(window_spec))
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
        "item_ids"
    )
    spans = with_span_ids.groupBy(*DOC_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), item_ids
    )
    return spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans"), item_ids
    )
