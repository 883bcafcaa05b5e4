"""Tests for collision-counting nearest neighbour search, checked against exact pairwise cosine similarity."""

import math

import duckdb
import numpy as np
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.neighbours import (
    BlockIndex,
    CollisionCountingConfig,
    find_nearest_neighbours,
)
from tests.helpers import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_recall_and_exact_scores(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        exact_rows = connection.sql(queries.EXACT_NEIGHBOURS_SQL).fetchall()
    expected = {(query_id, vec_id): score for query_id, _, vec_id, score in exact_rows}
    embeddings = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    multi_block_result = find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), block_rows=100
    )
    for result in (queries.embedding_neighbours(spark, sample_dir), multi_block_result):
        actual = {
            (query_id, vec_id): score for query_id, _, vec_id, score in rows(result)
        }
        hits = actual.keys() & expected.keys()
        assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
        assert [actual[pair] for pair in hits] == pytest.approx(
            [expected[pair] for pair in hits], rel=1e-12
        )


def test_search_verifies_few_candidates():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(300, 32)), 10, axis=0) + 0.3 * rng.normal(
        size=(3000, 32)
    )
    verified, _ = BlockIndex(vectors, CollisionCountingConfig()).search(
        vectors[0], 5, np.arange(3000) == 0
    )
    assert 5 <= len(verified) and set(verified) <= set(range(1, 10))


@pytest.mark.parametrize("clusters", [40, 3000])
def test_recall_across_three_search_rounds(frame, clusters):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(clusters, 32))
    matrix = centroids[rng.integers(clusters, size=3000)] + 0.2 * rng.normal(
        size=(3000, 32)
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 25)
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    vectors = frame(VECTORS_SCHEMA, *enumerate(matrix.tolist()))
    actual = rows(
        find_nearest_neighbours(
            vectors, vectors.filter("vec_id % 25 = 0"), block_rows=100
        )
    )
    assert len(actual) == len(expected)
    assert len(
        {(query_id, vec_id) for query_id, _, vec_id, _ in actual} & expected
    ) >= 0.9 * len(expected)


def test_similarity_bound_from_other_blocks_prunes_candidates():
    vectors = np.random.default_rng(0).normal(size=(3000, 32))
    index = BlockIndex(vectors, CollisionCountingConfig())
    exclude_mask = np.zeros(3000, bool)
    assert len(index.search(vectors[7], 5, exclude_mask)[0]) >= 5
    assert [
        index.search(vectors[7], 5, exclude_mask, lower_bound)[0].tolist()
        for lower_bound in (0.95, 1.0)
    ] == [[7], [7]]


def test_narrow_and_wide_window_counting_give_same_results(monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(500, 16))
    results = []
    for wide_fraction in (0, 1):
        monkeypatch.setattr(neighbours, "_WIDE_SHARE", wide_fraction)
        results.append(
            BlockIndex(vectors, CollisionCountingConfig())
            .search(vectors[0], 5, np.arange(500) == 0)[0]
            .tolist()
        )
    assert results[0] == results[1]


def test_ties_invalid_vectors_and_fewer_than_k_candidates(frame):
    valid_rows = [
        (0, [1.0, 0.0]),
        (7, [2.0, 0.0]),
        (3, [1e200, 0.0]),
        *[(4, [-3.0, 4.0])] * 2,
        (5, [1.0, 0.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    all_rows = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_embeddings, 10)]
    vectors = frame(f"{VECTORS_SCHEMA}, size int", *((*row, 1) for row in all_rows))
    result = find_nearest_neighbours(
        vectors,
        vectors.filter("vec_id IS NULL OR vec_id NOT IN (3, 4, 7)"),
        block_rows=4,
    )
    assert_same_rows(result, [(0, 1, 3, 1.0), (0, 2, 7, 1.0), (0, 3, 4, -0.6)])


def test_identical_vectors_are_ranked_by_id(frame):
    vectors = frame(
        VECTORS_SCHEMA, *((vec_id, [0.1, 0.7, 0.3]) for vec_id in range(700))
    )
    result = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 2"), k=3, block_rows=300
    )
    assert sorted(rows(result.select("rank", "vec_id"))) == [(1, 0), (2, 1), (3, 3)]


def test_empty_input(frame):
    assert (
        rows(find_nearest_neighbours(frame(VECTORS_SCHEMA), frame(VECTORS_SCHEMA)))
        == []
    )
