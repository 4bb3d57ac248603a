"""Tests for binary quantization and vector search against exact inner products."""

import numpy as np
import pytest

from playtally.llm.bit_codes import Quantizer
from playtally.llm.vector_search import build_index, measure_recall, search
from tests.llm.brute_force import find_nearest_neighbors
from tests.support import assert_rows_equal, frame

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, score string"


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(3)
    vectors = 2 + rng.normal(size=(4_000, 48)) * rng.uniform(0.1, 5, (4_000, 1))
    quantizer = Quantizer.around(vectors.mean(axis=0), 200, seed=1)
    query = rng.normal(size=48)
    codes = quantizer.encode(vectors)
    estimates, error_bounds = quantizer.estimate(query, codes)
    normalized_errors = (estimates - vectors @ query) / error_bounds
    assert codes.words.shape == (4, len(vectors))
    assert abs(normalized_errors.mean()) < 0.1 and 0.6 < normalized_errors.std() < 1
    is_rerank_candidate = (
        estimates + 2.5 * error_bounds >= np.sort(vectors @ query)[-20]
    )
    assert is_rerank_candidate.mean() < 0.05


def test_recall_is_high_and_scores_are_exact(spark):
    rng = np.random.default_rng(4)
    vectors = np.float32(rng.normal(size=(2_000, 64)) * rng.uniform(0.5, 2, (2_000, 1)))
    vectors[::3] = vectors[0]
    vectors_df = frame(
        spark, VECTOR_SCHEMA, [(*row, "extra") for row in enumerate(vectors.tolist())]
    )
    index = build_index(vectors_df)
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    actual = search(index, queries_df, block_rows=600).collect()

    expected = {
        query_id: find_nearest_neighbors(dict(enumerate(vectors)), query_id, 20)
        for query_id in range(0, 2_000, 40)
    }
    hits = [row for row in actual if row.vec_id in dict(expected[row.query_id])]
    assert len(actual) == 20 * len(expected) and len(hits) >= 0.98 * len(actual)
    assert all(
        row.score == pytest.approx(dict(expected[row.query_id])[row.vec_id])
        for row in hits
    )
    duplicates = sorted((row.rank, row.vec_id) for row in actual if row.query_id == 0)
    assert duplicates == [(rank, 3 * rank) for rank in range(1, 21)]
    assert (
        measure_recall(index, queries_df, confidence=0)
        < measure_recall(index, queries_df)
        > 0.98
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1, 1]),
        (9, [2, 0]),
        (9, [2, 0]),
        (8, [0, 2]),
        (7, [-1]),
        (6, [3e38, -3e38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 20), (None, [5, 5])]
    vectors_df = frame(spark, VECTOR_SCHEMA, [(*row, None) for row in rows])
    result = search(
        build_index(vectors_df),
        vectors_df.filter("vec_id = 0 OR vec_id >= 20"),
        block_rows=2,
    )
    assert_rows_equal(
        result, [(0, 1, 8, 2.0), (0, 2, 9, 2.0), (0, 3, 6, 0.0), (0, 4, 7, -1.0)]
    )
