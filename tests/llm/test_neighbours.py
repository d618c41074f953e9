"""Test the int8 block join against a brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import to_sorted_tuples
from tests.llm.corpora import with_conflicting_columns
from varve.llm.neighbours import QuantisedVectors, nearest_neighbours


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force(matrix, query_ids, k):
    for query_id in query_ids:
        scores = np.cumsum(
            matrix.astype(float) * matrix[query_id].astype(float), axis=1
        )[:, -1].tolist()
        ranked = sorted(
            (vec_id for vec_id in range(len(matrix)) if vec_id != query_id),
            key=lambda i: -scores[i],
        )
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked[:k], start=1)
        )


def test_quantisation_error_bound_is_valid_and_tight():
    rng = np.random.default_rng(1)
    left, right = rng.normal(size=(2, 200, 64)) * 10.0 ** rng.integers(
        -30, 30, (2, 200, 1)
    )
    estimates, error_bounds = QuantisedVectors.of(left).products(
        QuantisedVectors.of(right)
    )
    assert (np.abs(estimates - left @ right.T) <= error_bounds).all()
    assert (
        error_bounds
        < 0.03 * np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    ).all()


@pytest.mark.parametrize("block_values", [1 << 20, 1500])
def test_matches_brute_force_with_duplicates_ties_and_varying_norms(
    spark, block_values
):
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(5000, 16)) * rng.lognormal(size=(5000, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    matrix[1::10] = np.sign(matrix[1::10]) * 9
    matrix[2::30] = matrix[2] + rng.normal(size=matrix[2::30].shape) * 1e-5
    embeddings = with_conflicting_columns(
        create_embeddings_df(spark, list(enumerate(matrix.tolist())))
    )
    actual = nearest_neighbours(
        embeddings.where("vec_id % 31 = 0"), embeddings, 20, block_values
    )
    assert to_sorted_tuples(actual) == list(brute_force(matrix, range(0, 5000, 31), 20))


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings = create_embeddings_df(
        spark, rows + list(enumerate(invalid_vectors, 10))
    )
    assert to_sorted_tuples(nearest_neighbours(embeddings, embeddings)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty = create_embeddings_df(spark, [(1, [1.0])])
    empty = create_embeddings_df(spark, [])
    assert (
        nearest_neighbours(non_empty, empty).count()
        == nearest_neighbours(empty, non_empty).count()
        == 0
    )
