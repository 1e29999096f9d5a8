"""Tests for projection forest approximate nearest neighbour search against brute force."""

from collections import defaultdict

import numpy as np
import pytest

from payatlas.llm.neighbours import (
    ForestSettings,
    nearest_neighbours,
    limit_duplicate_vectors,
)
from payatlas.llm.projection_forest import ProjectionForest
from payatlas.llm.scratch import ScratchSpace
from tests.llm.support import make_embeddings, sort_rows

NAN, INF = float("nan"), float("inf")


def test_recall_holds_for_out_of_sample_queries_and_rows(spark):
    points = np.random.default_rng(1).normal(size=(3000, 16))
    points[2000:] = points[2000]
    vectors = make_embeddings(spark, [(i, point, 0) for i, point in enumerate(points)])
    settings = ForestSettings(sample_size=600, recall_queries=80, block_rows=256)
    neighbours_by_query = defaultdict(list)
    queries = vectors.filter("vec_id % 10 = 0")
    for row in nearest_neighbours(vectors, queries, 10, settings).collect():
        neighbours_by_query[row.query_id].append(row[1:])

    recalls = []
    for query_id in range(0, 3000, 10):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        expected_ids = [
            i for i in np.argsort(distances, kind="stable")[:11] if i != query_id
        ][:10]
        ranks, ids, scores = zip(*sorted(neighbours_by_query[query_id]))
        assert ranks == tuple(range(1, 11)) and query_id not in ids
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        assert scores == pytest.approx(distances[list(ids)], abs=1e-12)
        recalls.append(len(set(ids) & set(expected_ids)) / 10)
    assert np.mean(recalls[:200]) >= 0.9
    assert recalls[200:] == [1] * 100


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (1, [1.0, 3.0]),
        (1, [9.0, 0.0]),
        (2, [1.0, -3.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INF, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid, (None, [1.0, 0.0]), *enumerate(invalid, 10)]
    vectors = make_embeddings(spark, [(*row, None) for row in rows])
    result = nearest_neighbours(vectors, vectors.filter("vec_id NOT IN (1, 2)"))
    assert sort_rows(result.collect()) == [(0, 1, 1, 3.0), (0, 2, 2, 3.0)]


def test_duplicate_vectors_are_limited_to_lowest_ids_before_search(spark):
    vectors = make_embeddings(
        spark, [(i, [1.0, float(i >= 100)], 0) for i in range(102)]
    )
    with ScratchSpace(spark) as scratch:
        candidates = limit_duplicate_vectors(
            vectors.select("vec_id", "embedding"), 3, scratch
        ).collect()
    assert sorted(row.vec_id for row in candidates) == [0, 1, 2, 3, 100, 101]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        nearest_neighbours(
            make_embeddings(spark, []), make_embeddings(spark, [])
        ).collect()
        == []
    )


def test_search_order_starts_at_query_leaves_and_visits_all_leaves():
    points = np.random.default_rng(2).normal(size=(200, 5))
    forest = ProjectionForest.fit(points[1:], trees=3, depth=4)
    order = list(forest.search_order(points[0]))
    assert order[:3] == forest.leaves_of(points[:1])[0].tolist()
    assert sorted(order) == list(range(3 * 16))
