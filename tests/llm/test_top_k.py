"""Test the dual-tree top-k search against brute-force all-pairs scoring."""

from __future__ import annotations

import numpy as np
import pytest

from farehouse.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    euclidean_distances,
)
from farehouse.llm.top_k import quantise

VECTORS_SCHEMA = "vec_id long, vector array<long>, cell string, score string"


def generate_clustered_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.random.default_rng(0).integers(-300, 300, (25, 8))
    return centres[rng.integers(25, size=count)] + rng.integers(-6, 7, (count, 8))


def brute_force_top_k(queries: list[tuple], data: list[tuple], k: int) -> list[tuple]:
    result = []
    for query_id, query in queries:
        candidates = [(vec_id, vector) for vec_id, vector in data if vec_id != query_id]
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )[:k]
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(result)


def table(spark, vectors: list[tuple]):
    return spark.createDataFrame(
        [(*row, "extra", "extra") for row in vectors], VECTORS_SCHEMA
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(600, 1)
    tree = CoverTree(points)
    for node in np.arange(len(tree.radius))[:, None]:
        assert (
            euclidean_distances(points[tree.points(node)], tree.centre[node]).max()
            <= tree.radius[node]
        )
        children = tree.children(node)
        if len(children):
            assert sorted(tree.points(children)) == sorted(tree.points(node))
            assert (tree.centre[children[0]] == tree.centre[node]).all()
            sibling_distances = [
                euclidean_distances(tree.centre[children], centre)
                for centre in tree.centre[children]
            ]
            assert np.sort(sibling_distances)[:, 1].min() > tree.radius[children].max()


def test_search_is_exact_and_prunes_most_pairs_on_clustered_data():
    queries = generate_clustered_vectors(300, 2)
    data = generate_clustered_vectors(3000, 3)
    lower_bounds = np.full(300, NO_SCORE)
    search = DualTreeSearch(
        -1 - np.arange(300), queries, lower_bounds, np.arange(3000), data, 5
    )
    assert (
        search.ids == np.argsort(-queries @ data.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert search.pairs_scored < 300 * 3000 / 3


def test_quantise_rounds_down_and_returns_null_for_invalid_values(spark):
    values = [0.5, -0.001, float("nan"), float("-inf"), None, 1e30]
    embeddings_df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert embeddings_df.select(quantise("embedding", 256)).first()[0] == [
        128,
        -1,
        *[None] * 4,
    ]
