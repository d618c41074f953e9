"""Near-duplicate clustering with SimHash (Charikar, 2002), using the index in :mod:`varve.llm.gray_index`."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json

from varve.llm.arrays import lengths_to_bounds, bounds_to_row_indices, row_sums, spread
from varve.llm.frames import (
    DOC_KEY,
    Columns,
    doc_key_columns,
    keyed,
    map_texts,
    salted_join,
    materialize,
)
from varve.llm.gray_index import find_near_pairs
from varve.llm.hashing import xxh64
from varve.llm.texts import Texts
from varve.operators.graphs import connected_components
from varve.operators.joins import BROADCAST_LIMIT_SETTING
from varve.operators.ranking import top_per_key
from varve.runtime.scratch import run_folder
from varve.runtime.session import default_settings

_SHINGLE_SEED = 42
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint``, ``component_id`` and whether it ``represents`` its group.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in more than half
    of the XXH64 shingle hashes, counting duplicates. Text shorter than ``shingle`` words forms a single shingle; null
    text or text with no words has fingerprint 0. Fingerprints within Hamming distance ``distance`` are connected, and
    ``component_id`` is the minimum id in the connected component. Null ids sort last, so it is null only if all are.
    If different texts tie for the minimum id, only one is the representative. Other columns of ``docs`` are ignored.

    Fingerprints are deduplicated before the search, so exact duplicates generate no pairs, however many there are.
    """
    spark = docs.sparkSession
    scratch_dir = run_folder(spark, "near-duplicates")
    schema = "doc long, text_hash long, doc_id long, fingerprint long"
    fingerprints = materialize(
        map_texts(keyed(docs), partial(_compute_simhash, shingle=shingle), schema),
        scratch_dir,
    ).rows
    min_doc = F.min("first").alias("first")

    # Disable broadcast joins because the edges and labels grow with the corpus.
    with scratch_dir.temporary_folder("links") as temp_dir, default_settings(
        spark, {BROADCAST_LIMIT_SETTING: "-1"}
    ):
        by_fingerprint = fingerprints.withColumn(
            "first", struct(*DOC_KEY, "doc_id")
        ).groupBy("fingerprint")
        nodes = materialize(
            by_fingerprint.agg(min_doc, count("*").alias("uses")), temp_dir
        ).rows
        edges = materialize(find_near_pairs(nodes, distance, temp_dir), temp_dir)
        components = connected_components(
            edges.rows, temp_dir, edges.count
        ).withColumnRenamed("node", "fingerprint")
        members = materialize(
            components.join(nodes.drop("uses"), "fingerprint"), temp_dir
        ).rows
        groups = materialize(
            members.groupBy("component").agg(min_doc, count("*").alias("uses")),
            temp_dir,
        ).rows
        member_labels = salted_join(
            members.drop("first"), groups, ["component"]
        ).select("fingerprint", "first")
        labels = nodes.unionByName(member_labels, allowMissingColumns=True).groupBy(
            "fingerprint"
        )
        labels = materialize(
            labels.agg(min_doc, F.max("uses").alias("uses")), scratch_dir
        ).rows

    return salted_join(fingerprints, labels, ["fingerprint"]).select(
        *DOC_KEY,
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (
            (col("doc") == col("first.doc"))
            & (col("text_hash") == col("first.text_hash"))
        ).alias("represents"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2
) -> DataFrame:
    """Keep one unchanged representative row per group from :func:`near_duplicate_groups`, even if it is duplicated."""
    representatives = (
        near_duplicate_groups(docs, shingle, distance)
        .where("represents")
        .select(*DOC_KEY)
    )
    keyed_rows = docs.select(struct("*"), *doc_key_columns(docs)).toDF("row", *DOC_KEY)
    tiebreaker = to_json(col("row").dropFields("text"))
    return (
        top_per_key(keyed_rows, DOC_KEY, [tiebreaker], 1)
        .join(representatives, DOC_KEY, "left_semi")
        .select("row.*")
    )


def _compute_simhash(texts: Texts, batch: pa.RecordBatch, shingle: int) -> Columns:
    words = texts.ascii_lower().words().spaced()
    sizes = np.minimum(np.diff(words.bounds), shingle)
    counts = (np.diff(words.bounds) - sizes + 1) * (sizes > 0)
    first_words = spread(words.bounds[:-1], counts)
    bounds = lengths_to_bounds(counts)
    hashes = xxh64(
        words.data,
        words.starts[first_words],
        words.ends[first_words + sizes[bounds_to_row_indices(bounds)] - 1],
        _SHINGLE_SEED,
    )
    majority_bits = np.packbits(
        2 * _bit_counts(hashes, bounds) > counts[:, None], axis=1, bitorder="little"
    )
    return {
        **{name: batch[name] for name in (*DOC_KEY, "doc_id")},
        "fingerprint": majority_bits.view("<i8").ravel(),
    }


def _bit_counts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the hashes with each bit set, per row. Sums at most 255 at a time so one-byte counters cannot overflow."""
    block_bounds = np.union1d(bounds, np.arange(0, len(hashes), 255))
    block_sums = [
        row_sums(hashes >> bit & _LOW_BIT_OF_EACH_BYTE, block_bounds)
        .astype("<u8")
        .view(np.uint8)
        for bit in range(8)
    ]
    return row_sums(
        np.column_stack(block_sums).reshape(-1, 64),
        np.searchsorted(block_bounds, bounds),
        np.int64,
    )
