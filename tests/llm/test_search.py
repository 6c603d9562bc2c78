"""Tests for M-tree invariants and pruning, and for top-k results against brute force."""

import math

import numpy as np
import pytest

from advertide.llm.mtree import LEAF, BestFirstSearch, MTree
from advertide.llm.search import VectorIndex, quantise_embeddings
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(
    vectors: list[tuple[int, list[int]]], queries: list, k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return sorted(results)


def make_vectors(distribution: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(2000, 8))
    centroids = rng.normal(size=(40, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    datasets = {
        "clustered": centroids.repeat(50, axis=0) + 10 * noise,
        "uneven lengths": noise * rng.lognormal(4, 1, size=(2000, 1)),
        "full of ties": noise.clip(-1, 0.5),
        "all equal": np.ones((2000, 8)),
        "beyond doubles": 5e8 + 3 * noise,
    }
    return np.floor(datasets[distribution])


@pytest.mark.parametrize(
    "shape",
    ["clustered", "uneven lengths", "full of ties", "all equal", "beyond doubles"],
)
def test_single_tree_search_matches_brute_force(shape):
    vectors = make_vectors(shape)
    ids = np.arange(2000)
    search = BestFirstSearch(MTree.of(ids, vectors, 16), ids[::100], vectors[::100], 10)
    query_indices, neighbour_ids, scores = (column.tolist() for column in search.run())
    rows = list(enumerate(vectors.astype(int).tolist()))
    ranked = zip(
        [100 * i for i in query_indices], [*range(1, 11)] * 20, neighbour_ids, scores
    )
    assert list(ranked) == brute_force_knn(rows, rows[::100], 10)


def test_page_sizes_are_bounded_and_radii_cover_subtrees():
    tree = MTree.of(np.arange(2000), make_vectors("uneven lengths"), 16)
    squared_norms = (tree.vector**2).sum(axis=1)
    augmented = np.column_stack(
        [tree.vector, np.sqrt(squared_norms.max() - squared_norms)]
    )
    routing_entries = {child: entry for entry, child in enumerate(tree.child)}
    assert np.bincount(tree.page).max() <= 16
    assert sorted(tree.vec_id[tree.child == LEAF]) == list(range(2000))
    for entry in np.flatnonzero(tree.page > 0):
        ancestor = routing_entries[tree.page[entry]]
        parent_distance = math.dist(augmented[entry], augmented[ancestor])
        assert tree.parent_distance[entry] == pytest.approx(parent_distance)
        while ancestor is not None:
            assert (
                math.dist(augmented[entry], augmented[ancestor])
                <= tree.radius[ancestor] + 1e-9
            )
            ancestor = routing_entries.get(tree.page[ancestor])


def test_pruning_skips_most_dot_products_on_clustered_vectors():
    vectors = make_vectors("clustered")
    ids = np.arange(2000)
    search = BestFirstSearch(MTree.of(ids, vectors, 16), ids[::10], vectors[::10], 10)
    search.run()
    assert search.computed < 0.15 * 200 * 2000


def test_multiple_trees_and_query_blocks_match_brute_force(spark):
    rows = list(enumerate(make_vectors("full of ties")[:500].astype(int).tolist()))
    vectors_df = quantise_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA), scale=1)
    index = VectorIndex.build(vectors_df, vectors_per_tree=120, page_size=8)
    result = index.top_k(
        vectors_df.filter("vec_id % 20 = 0"), k=7, queries_per_block=10
    ).collect()
    assert index.trees == 5 and sorted(map(tuple, result)) == brute_force_knn(
        rows, rows[::20], 7
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [0.5, -0.0001]),
        (0, [0.5, -0.0001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
    ]
    valid_rows += [(-100, [-0.25, 2.0, *[1.0] * 5000]), (3, [1e7, 1.0])]
    invalid_rows = [
        (None, [9.0]),
        (100, None),
        (4, [None, 9.0]),
        (200, [math.nan]),
        (5, [math.inf]),
    ]
    vectors_df = quantise_embeddings(
        with_conflicting_columns(
            table(spark, valid_rows + invalid_rows, EMBEDDINGS_SCHEMA)
        )
    )
    index = VectorIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 100 = 0")
    rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    expected = brute_force_knn(rows, [rows[0], rows[5]], 10)
    assert sorted(map(tuple, index.top_k(queries_df).collect())) == expected
    assert index.top_k(queries_df.limit(0)).isEmpty()
    assert VectorIndex.build(vectors_df.limit(0)).top_k(queries_df).isEmpty()


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = quantise_embeddings(
        table(spark, [(0, [1e30]), (1, [3e38]), (2, [-1e30])], EMBEDDINGS_SCHEMA)
    )
    result = (
        VectorIndex.build(vectors_df).top_k(vectors_df.filter("vec_id = 0")).collect()
    )
    assert sorted(map(tuple, result)) == [(0, 1, 1, 2**63 - 1), (0, 2, 2, 1 - 2**63)]
