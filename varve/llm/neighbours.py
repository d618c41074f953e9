"""Nearest neighbours by inner product, computed as a block matrix join over int8 codes.

Queries and candidates are hash-partitioned into blocks, and each task multiplies the int8 codes of a block pair tile
by tile. The quantisation error of each vector bounds the error of each product, so pairs whose upper bound is below
the query's k-th best lower bound are pruned. The remaining pairs are rescored from the original vectors and merged with
top-k heaps, first within the task and then across blocks. The bounds are rigorous, so the result matches brute force.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from varve.llm.arrays import bounds_to_row_indices, run_bounds
from varve.llm.frames import Columns, map_batches, materialize
from varve.operators.ranking import top_per_key
from varve.runtime.scratch import run_folder

_MAX_QUANTISED_CODE = 127
_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_VALUE_BATCH_SIZE = 1 << 20
_ROW_BATCH_SIZE = 1 << 14
_ROUNDING_TOLERANCE = 1e-9

_Heap = list[tuple[float, int]]
"""Min-heap of a query's current top-k ``(score, -vec_id)`` entries."""


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_values: int = 1 << 20
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are summed in double precision, and
    ties go to the smaller id. A query never matches its own id or a vector of a different dimension. Rows are dropped
    if the id is null or the vector is null, empty, all zeros, or contains a null or non-finite value. Duplicate ids
    keep only their smallest vector. ``block_values`` is the approximate number of vector elements per block and does
    not affect the result.
    """
    spark = queries.sparkSession
    scratch = run_folder(spark, "neighbours")
    query_side = materialize(_clean_vectors(queries), scratch)
    # Only the first k duplicates of a vector can rank, or k + 1 if the query is one of them. The hash speeds up sorting.
    keys = [xxhash64("embedding"), "embedding"]
    candidate_side = materialize(
        top_per_key(_clean_vectors(candidates), keys, ["vec_id"], k + 1).drop("rank"),
        scratch,
    )
    n_rows, n_cols = (
        _block_count(side.rows, block_values) for side in (query_side, candidate_side)
    )

    block_keys = ["block_row", "block_column", "dimension"]
    n_partitions = min(
        n_rows * n_cols,
        max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_rows, n_cols),
    )

    def partition_by_block(
        vectors: DataFrame, block_row: Column, block_column: Column
    ) -> DataFrame:
        with_blocks = vectors.select(
            "vec_id", "embedding", block_row, block_column, F.size("embedding")
        )
        return with_blocks.toDF("vec_id", "embedding", *block_keys).repartition(
            n_partitions, *block_keys
        )

    left = partition_by_block(
        query_side.rows, _assign_block(n_rows), _explode_blocks(n_cols)
    ).groupBy(*block_keys)
    right = partition_by_block(
        candidate_side.rows, _explode_blocks(n_rows), _assign_block(n_cols)
    ).groupBy(*block_keys)
    block_results = left.cogroup(right).applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, k
        ),
        "query_id long, vec_ids array<long>, scores array<double>",
    )
    by_query = block_results.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(
        by_query,
        partial(_merge_blocks, k=k),
        "query_id long, rank int, vec_id long, score double",
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid = vectors.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _block_count(vectors: DataFrame, block_values: int) -> int:
    return (vectors.agg(F.sum(F.size("embedding"))).first()[0] or 0) // block_values + 1


def _assign_block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as ``scale * codes``, with their ``norm`` and a bound on the quantisation error's norm."""

    codes: np.ndarray
    scale: np.ndarray
    norm: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scale = np.abs(vectors).max(axis=1) / _MAX_QUANTISED_CODE
        scaled = vectors / scale[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norm = np.linalg.norm(scaled, axis=1) * scale
        return cls(
            codes,
            scale,
            norm,
            np.linalg.norm(scaled - codes, axis=1) * scale + _ROUNDING_TOLERANCE * norm,
        )

    def products(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner products with ``other`` and their Cauchy-Schwarz error bounds."""
        # BLAS has no integer matrix multiply, but floats represent these sums of small integers exactly.
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTISED_CODE**2 < 2**24
            else np.float64
        )
        estimates = (self.codes.astype(dtype) @ other.codes.astype(dtype).T) * np.outer(
            self.scale, other.scale
        )
        return estimates, np.column_stack(
            [self.norm + self.error, self.error]
        ) @ np.stack([other.error, other.norm])


def _split_into_tiles(
    block: pa.Table, size: int
) -> list[tuple[np.ndarray, np.ndarray, QuantisedVectors]]:
    """Split a block into tiles of up to ``size`` rows, each holding ids, original vectors and quantised vectors."""
    tiles = []
    for batch in block.combine_chunks().to_batches(size) if len(block) else []:
        vectors = (
            batch["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(batch), -1)
        )
        tiles.append(
            (batch["vec_id"].to_numpy(), vectors, QuantisedVectors.of(vectors))
        )
    return tiles


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    all_heaps: list[_Heap] = []
    candidate_tiles = _split_into_tiles(candidates, _TILE_CANDIDATES)
    for query_ids, query_vectors, query_codes in _split_into_tiles(
        queries, _TILE_QUERIES
    ):
        heaps: list[_Heap] = [[] for _ in query_ids]
        for ids, vectors, codes in candidate_tiles:
            estimates, errors = query_codes.products(codes)
            not_self = query_ids[:, None] != ids
            thresholds = np.array(
                [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
            )
            if len(ids) >= k and np.isneginf(thresholds).any():
                lower_bounds = np.where(not_self, estimates - errors, -np.inf)
                thresholds = np.maximum(
                    thresholds, np.partition(lower_bounds, -k, axis=1)[:, -k]
                )
            rows, columns = np.nonzero(
                not_self & (estimates + errors >= thresholds[:, None])
            )
            _push_top_k(
                heaps,
                rows,
                ids[columns],
                _inner_products(query_vectors, vectors, rows, columns),
                k,
            )
        all_heaps += heaps
    ranked = [sorted(heap, reverse=True) for heap in all_heaps]
    return pa.table(
        {
            "query_id": queries["vec_id"],
            "vec_ids": pa.array(
                [[-neg_id for _, neg_id in top_k] for top_k in ranked],
                pa.list_(pa.int64()),
            ),
            "scores": pa.array(
                [[score for score, _ in top_k] for top_k in ranked],
                pa.list_(pa.float64()),
            ),
        }
    )


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute inner products by sequential summation, so a pair's score does not depend on the tiling."""
    scores = np.empty(len(rows))
    batch_size = max(1, _VALUE_BATCH_SIZE // queries.shape[1])
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        scores[batch] = np.cumsum(
            queries[rows[batch]] * vectors[columns[batch]], axis=1
        )[:, -1]
    return scores


def _push_top_k(
    heaps: list[_Heap], rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> None:
    """Push each query's top ``k`` unpruned candidates from a tile onto its heap."""
    order = np.lexsort((ids, -scores, rows))
    bounds = run_bounds(rows)
    order = order[np.arange(len(rows)) - bounds[bounds_to_row_indices(bounds)] < k]
    for row, vec_id, score in zip(
        rows[order].tolist(), ids[order].tolist(), scores[order].tolist(), strict=True
    ):
        (heapq.heappush if len(heaps[row]) < k else heapq.heappushpop)(
            heaps[row], (score, -vec_id)
        )


def _merge_blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[Columns]:
    """Stream per-block results through a heap to get each query's top ``k``. The input must be sorted by query."""

    def iter_entries(group: Iterable[dict]) -> Iterator[tuple[float, int]]:
        for result in group:
            yield from zip(
                result["scores"], (-vec_id for vec_id in result["vec_ids"]), strict=True
            )

    ranked = (
        (query_id, rank, -neg_id, score)
        for query_id, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("query_id"),
        )
        for rank, (score, neg_id) in enumerate(
            heapq.nlargest(k, iter_entries(group)), start=1
        )
    )
    while rows := list(islice(ranked, _ROW_BATCH_SIZE)):
        yield dict(
            zip(
                ("query_id", "rank", "vec_id", "score"),
                map(list, zip(*rows, strict=True)),
                strict=True,
            )
        )
