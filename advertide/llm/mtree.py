"""An M-tree for best-first maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so each vector is augmented with one component that raises its
norm to the shard's maximum. The nearest augmented vectors then have the highest inner products. A
page holds vectors or routing entries, each with its covering radius and its distance to the page's
routing vector (Ciaccia, Patella and Zezula, "M-tree", 1997). Distances are used only for pruning,
with a rounding tolerance; the remaining candidates are ranked by exact inner product.
"""

import math
from dataclasses import dataclass

import numpy as np

LEAF = -1

_INT64_MAX = 2**63 - 1
_NO_SCORE = -(2**63)
_ROUNDING_TOLERANCE = 1e-5


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer vectors stored as doubles, clamped to int64."""
    if _squared_norms(queries).max() * _squared_norms(vectors).max() < 2.0**104:
        return (queries @ vectors.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return (
        (to_int(queries) @ to_int(vectors).T)
        .clip(-_INT64_MAX, _INT64_MAX)
        .astype(np.int64)
    )


@dataclass(frozen=True)
class MTree:
    """The entries of all pages, in page order. Page 0 is the root; ``child`` is a page or LEAF."""

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, page_size: int) -> "MTree":
        """Bulk-load a tree top-down, splitting overflowing pages around random pivots."""
        squared_norms = _squared_norms(vectors)
        augmented = np.column_stack(
            [vectors, np.sqrt(squared_norms.max() - squared_norms)]
        )

        def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
            return np.sqrt(_squared_norms(augmented[rows] - point))

        rng = np.random.default_rng(0)
        subtrees = [(np.arange(len(ids)), None)]
        pages = []
        for page_id, (members, routing_row) in enumerate(subtrees):
            rows, children, radii = (
                members,
                np.full(len(members), LEAF),
                np.zeros(len(members)),
            )
            if len(members) > page_size:
                groups = [
                    members[group]
                    for group in _cluster_points(augmented[members], page_size, rng)
                ]
                rows = np.array(
                    [
                        g[distances(g, augmented[g].mean(axis=0)).argmin()]
                        for g in groups
                    ]
                )
                children = len(subtrees) + np.arange(len(groups))
                child_subtrees = list(zip(groups, rows, strict=True))
                radii = np.array(
                    [
                        distances(group, augmented[row]).max()
                        for group, row in child_subtrees
                    ]
                )
                subtrees += child_subtrees
            parent_dists = (
                np.zeros(len(rows))
                if routing_row is None
                else distances(rows, augmented[routing_row])
            )
            pages.append(
                (np.full(len(rows), page_id), children, radii, parent_dists, rows)
            )
        *structure, rows = map(np.concatenate, zip(*pages, strict=True))
        return cls(*structure, ids[rows], vectors[rows])


def _cluster_points(
    points: np.ndarray, page_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    num_pivots = min(page_size, math.ceil(2 * len(points) / page_size))
    nearest_pivot = (points @ rng.choice(points, num_pivots, replace=False).T).argmax(
        axis=1
    )
    order = np.argsort(nearest_pivot, kind="stable")
    sizes = np.bincount(nearest_pivot)
    if sizes.max() > 0.9 * len(points):
        # Duplicate vectors all map to one pivot; split evenly to keep the tree shallow.
        return np.array_split(order, num_pivots)
    return np.split(order, sizes[sizes > 0].cumsum()[:-1])


class BestFirstSearch:
    """Find the top ``k`` vectors for each query in a batch, excluding the query's own id.

    Each query has a priority queue of pages, keyed by a lower bound on the distance to their
    entries. Queries pop their nearest pages in batches of doubling size, so that all queries
    visiting a page in the same iteration share one read.
    """

    def __init__(
        self, tree: MTree, ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self.tree = tree
        self.own_ids = ids
        self.queries = queries
        self.page_starts = tree.page.searchsorted(np.arange(tree.page[-1] + 2))
        # Squared distance = self.squares - 2 * inner product.
        self.squares = _squared_norms(queries) + _squared_norms(tree.vector).max()

        self.scores = np.full((len(ids), k), _NO_SCORE)
        self.ids = np.zeros((len(ids), k), np.int64)
        self.reach = np.full(len(ids), np.inf)
        self.queues = np.full((len(ids), len(self.page_starts) - 1), np.inf)
        self.queues[:, 0] = 0
        self.to_router = np.zeros(self.queues.shape)
        self.computed = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run the search and return the query index, vector id and score of every result."""
        batch_size = 1
        while np.isfinite(self.queues).any():
            nearest_pages = np.argpartition(self.queues, batch_size - 1)[:, :batch_size]
            visit_mask = np.zeros(self.queues.shape, bool)
            np.put_along_axis(visit_mask, nearest_pages, True, axis=1)
            visit_mask &= np.isfinite(self.queues)
            for page in np.flatnonzero(visit_mask.any(axis=0)):
                self._read(page, np.flatnonzero(visit_mask[:, page]))
            self.queues[visit_mask | (self.queues > self.reach[:, None])] = np.inf
            batch_size = min(2 * batch_size, self.queues.shape[1])
        has_result = self.scores > _NO_SCORE
        return has_result.nonzero()[0], self.ids[has_result], self.scores[has_result]

    def _read(self, page: int, query_idx: np.ndarray) -> None:
        tree = self.tree
        query_idx = query_idx[self.queues[query_idx, page] <= self.reach[query_idx]]
        entries = np.arange(self.page_starts[page], self.page_starts[page + 1])
        lower_bounds = np.abs(
            self.to_router[query_idx, page, None] - tree.parent_distance[entries]
        )
        is_candidate = (
            lower_bounds - tree.radius[entries] <= self.reach[query_idx, None]
        )
        query_idx = query_idx[is_candidate.any(axis=1)]
        entries = entries[is_candidate.any(axis=0)]
        if not len(entries):
            return
        self.computed += len(query_idx) * len(entries)
        if tree.child[entries[0]] == LEAF:
            self._offer(query_idx, entries)
        else:
            distances = self._distances(
                query_idx, self.queries[query_idx] @ tree.vector[entries].T
            )
            children = np.ix_(query_idx, tree.child[entries])
            self.to_router[children] = distances
            self.queues[children] = distances - tree.radius[entries]

    def _distances(self, query_idx: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squares[query_idx, None] - 2.0 * products, 0))

    def _offer(self, query_idx: np.ndarray, entries: np.ndarray) -> None:
        ids = self.tree.vec_id[entries]
        scores = inner_products(self.queries[query_idx], self.tree.vector[entries])
        scores[self.own_ids[query_idx, None] == ids] = _NO_SCORE
        can_improve = (scores >= self.scores[query_idx, -1:]).any(axis=1)
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]

        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        top_k = np.lexsort((ids, ~scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)

        full_idx = query_idx[self.scores[query_idx, -1] > -_INT64_MAX]
        tolerance = _ROUNDING_TOLERANCE * np.sqrt(self.squares[full_idx])
        self.reach[full_idx] = (
            self._distances(full_idx, self.scores[full_idx, -1:])[:, 0] + tolerance
        )
