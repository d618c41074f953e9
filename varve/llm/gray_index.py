"""A Hamming-distance self-join of 64-bit fingerprints on a Gray-order hierarchical index (Tang et al., 2015).

Fingerprints that are adjacent in Gray order share most of their leading bits. Each node of a tree over that order
stores the mask and pattern of the bits common to all its descendants. If two nodes differ in a bit that is fixed in
both, so does every pair of their descendants. These differences accumulate during traversal, and a pair of subtrees
is pruned once they exceed the distance threshold.

The upper levels are DataFrames traversed with joins. Their leaves are pages of fingerprints, whose subtrees are built
and traversed within a task. When split into ``distance + 1`` blocks of bits, fingerprints within the threshold match in
at least one block. Each block has its own tree, with the bits rotated to put that block first, and any difference in
the block also prunes the pair. This keeps the number of page pairs proportional to the number of pages at any scale.
Pages are equally sized regardless of skew in the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    bitwise_not,
    col,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    spark_partition_id,
)

from varve.llm.arrays import run_bounds
from varve.llm.frames import Columns, map_batches, materialize
from varve.llm.hashing import rotate_left
from varve.operators.running import SLICE, with_running_aggregates
from varve.runtime.paths import SharedPath
from varve.runtime.tasks import rebatch

_UPPER_FAN_OUT = 64
_PAGE_FAN_OUT = 4
_PAIR_BATCH_SIZE = 1 << 15


def find_near_pairs(
    fingerprints: DataFrame,
    distance: int,
    scratch: SharedPath,
    page_size: int = 1 << 14,
) -> DataFrame:
    """Find all pairs (``node``, ``other``) of distinct ``fingerprint`` values within the given Hamming distance.

    A pair is returned once for each block in which its fingerprints match.
    """
    if not 0 <= distance < 64:
        raise ValueError("the distance is from 0 to 63 bits")
    block_bits = 64 // (distance + 1)
    rotations = list(range(0, block_bits * (distance + 1), block_bits))
    leading = -1 << 64 - block_bits

    bits = expr(
        "shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, 64 - turn)"
    )
    rotated_df = fingerprints.withColumn("turn", explode(lit(rotations))).select(
        "turn", bits.alias("bits")
    )
    sorted_df = (
        _with_gray_rank(rotated_df)
        .repartitionByRange("turn", "rank")
        .sortWithinPartitions("turn", "rank")
    )
    pages_df = map_batches(
        sorted_df,
        partial(_build_pages, size=page_size),
        "turn int, rank long, all long, any long, page binary",
    )
    pages = materialize(pages_df.withColumn(SLICE, spark_partition_id()), scratch)
    numbered_df = with_running_aggregates(
        pages.rows, ["turn"], ["rank"], before={"node": (F.sum, lit(1))}
    )
    leaves = materialize(numbered_df.fillna({"node": 0}), scratch).rows
    pages.folder.discard()

    pairs = _candidate_page_pairs(leaves, pages.count, distance, leading)
    for side in ("a", "b"):
        pairs = pairs.join(
            leaves.select("turn", "node", "page").toDF("turn", side, f"page_{side}"),
            ["turn", side],
        )
    return map_batches(
        pairs,
        partial(_search_page_pairs, distance=distance, leading=leading % 2**64),
        "node long, other long",
    )


def _with_gray_rank(df: DataFrame) -> DataFrame:
    """Add the Gray-code ``rank``, the prefix XOR of ``bits``. Sorting it as signed only rotates the cyclic order."""
    df = df.withColumn("rank", col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return df


def _build_pages(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Columns]:
    """Split sorted fingerprints into pages, each with its first rank, bitwise AND (``all``) and OR (``any``)."""
    for batch in rebatch(batches):
        rotations, bits = batch["turn"].to_numpy(), batch["bits"].to_numpy()
        starts = run_bounds(rotations, np.arange(len(bits)) // size)[:-1]
        yield {
            "turn": rotations[starts],
            "rank": batch["rank"].take(starts),
            "all": np.bitwise_and.reduceat(bits, starts),
            "any": np.bitwise_or.reduceat(bits, starts),
            "page": [page.tobytes() for page in np.split(bits, starts[1:])],
        }


def _candidate_page_pairs(
    leaves: DataFrame, num_pages: int, distance: int, leading: int
) -> DataFrame:
    """Return the page pairs (``a``, ``b``) that remain after pruning with the upper index levels."""
    parent: Column = expr(f"node div {_UPPER_FAN_OUT}")
    levels = [leaves.select("turn", "node", "all", "any")]
    while _UPPER_FAN_OUT ** len(levels) < num_pages:
        children = levels[-1].groupBy("turn", parent.alias("node"))
        levels.append(
            children.agg(bit_and("all").alias("all"), bit_or("any").alias("any"))
        )

    initial_state = dict.fromkeys(
        ["a", "b", "settled", "differences"], lit(0).cast("bigint")
    )
    pairs = leaves.select("turn").distinct().withColumns(initial_state)
    for level in reversed(levels):
        nodes = level.select(
            "turn",
            parent,
            "node",
            bitwise_not(col("all").bitwiseXOR(col("any"))),
            "all",
        )
        for side in ("a", "b"):
            children = nodes.toDF(
                "turn", side, f"child_{side}", f"mask_{side}", f"pattern_{side}"
            )
            pairs = pairs.join(children, ["turn", side])
        new_diff_bits = "(pattern_a ^ pattern_b) & mask_a & mask_b & ~settled"
        pairs = pairs.where(
            f"child_a <= child_b AND ({new_diff_bits} & {leading}) = 0"
        ).selectExpr(
            "turn",
            "child_a AS a",
            "child_b AS b",
            "mask_a & mask_b AS settled",
            f"differences + bit_count({new_diff_bits}) AS differences",
        )
        pairs = pairs.where(col("differences") <= distance)
    return pairs.select("turn", "a", "b")


def _search_page_pairs(
    batches: Iterator[pa.RecordBatch], distance: int, leading: int
) -> Iterator[Columns]:
    for batch in batches:
        for pair in (row.as_py() for row in batch.to_struct_array()):
            page_a = np.frombuffer(pair["page_a"], np.uint64)
            page_b = np.frombuffer(pair["page_b"], np.uint64)
            for matches in _traverse_page_pair(
                page_a, page_b, pair["a"] == pair["b"], distance, leading
            ):
                fingerprints = (
                    rotate_left(bits, -pair["turn"]).view(np.int64) for bits in matches
                )
                yield dict(zip(("node", "other"), fingerprints, strict=True))


def _levels(page: np.ndarray, height: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the node masks and patterns for each level of a page's tree, bottom-up from individual fingerprints."""
    levels, and_bits, or_bits = [], page, page
    for _ in range(height):
        levels.append((~(and_bits ^ or_bits), and_bits))
        starts = np.arange(0, len(and_bits), _PAGE_FAN_OUT)
        and_bits = np.bitwise_and.reduceat(and_bits, starts)
        or_bits = np.bitwise_or.reduceat(or_bits, starts)
    return levels


def _traverse_page_pair(
    page_a: np.ndarray, page_b: np.ndarray, same_page: bool, distance: int, leading: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield two pages' fingerprint pairs within ``distance``, traversing node pairs depth-first in bounded batches."""
    height = 1
    while _PAGE_FAN_OUT**height < max(len(page_a), len(page_b)):
        height += 1
    trees = _levels(page_a, height), _levels(page_b, height)
    child_a, child_b = np.divmod(np.arange(_PAGE_FAN_OUT**2), _PAGE_FAN_OUT)
    root = np.zeros(1, np.int64)
    stack = [(height, root, root, root.view(np.uint64), root)]
    while stack:
        level, a, b, compared_mask, diff_counts = stack.pop()
        if level == 0:
            yield page_a[a[diff_counts > 0]], page_b[b[diff_counts > 0]]
            continue
        (mask_a, pattern_a), (mask_b, pattern_b) = (tree[level - 1] for tree in trees)
        a = (a[:, None] * _PAGE_FAN_OUT + child_a).ravel()
        b = (b[:, None] * _PAGE_FAN_OUT + child_b).ravel()
        valid = np.flatnonzero(
            (a < len(mask_a)) & (b < len(mask_b)) & ((a <= b) | (not same_page))
        )
        a = a[valid]
        b = b[valid]
        parents = valid // len(child_a)
        shared_mask = mask_a[a] & mask_b[b]
        new_diff_bits = (
            (pattern_a[a] ^ pattern_b[b]) & shared_mask & ~compared_mask[parents]
        )
        total_diffs = diff_counts[parents] + np.bitwise_count(new_diff_bits)
        candidates = np.flatnonzero(
            (total_diffs <= distance) & (new_diff_bits & leading == 0)
        )
        for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
            batch = candidates[start : start + _PAIR_BATCH_SIZE]
            stack.append(
                (level - 1, a[batch], b[batch], shared_mask[batch], total_diffs[batch])
            )
