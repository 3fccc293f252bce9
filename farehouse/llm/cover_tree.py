"""Cover trees and dual-tree maximum inner product search over blocks of integer vectors."""

from __future__ import annotations

import numpy as np

from farehouse.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

NO_SCORE = np.iinfo(np.int64).min

# The radius shrinks by this factor at each level; small bases give better balanced trees.
_BASE = 1.3
_LEAF_SIZE = 16
_SCORE_BATCH_SIZE = 1 << 20


def compute_score_upper_bounds(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """For each pair of balls, return an upper bound on the inner products of their points."""
    norms = np.linalg.norm(centres, axis=1)
    other_norms = np.linalg.norm(other_centres, axis=1)
    max_norm_products = np.outer(norms + radii, other_norms + other_radii)
    # The last factor allows for rounding error, so that pruning never drops a tie.
    return (
        centres @ other_centres.T
        - np.outer(norms, other_norms)
        + max_norm_products * (1 + 1e-9)
    )


def euclidean_distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    offsets = points - centre
    return np.sqrt(np.einsum("ij,ij->i", offsets, offsets))


class CoverTree:
    """A tree of nested balls centred on data points, stored in flat arrays; node 0 is the root.

    A node's children cover its points with a smaller radius, their centres are farther apart than
    that radius, and the first child shares its parent's centre. A node is a leaf if it has at most
    `_LEAF_SIZE` points or all its points are identical.
    """

    def __init__(self, vectors: np.ndarray):
        points = vectors.astype(np.float64)
        self.order = np.arange(len(points))
        spans = [(0, len(points))]
        radii = []
        children = []
        for start, size in spans:
            members = self.order[start : start + size]
            radii.append(euclidean_distances(points[members], points[members[0]]).max())
            is_leaf = size <= _LEAF_SIZE or radii[-1] == 0
            balls = (
                []
                if is_leaf
                else _build_greedy_cover(points[members], radii[-1] / _BASE)
            )
            children.append((len(spans), len(balls)))
            if balls:
                members[:] = members[np.concatenate(balls)]
                sizes = [len(ball) for ball in balls]
                spans.extend(zip(start + lengths_to_offsets(sizes), sizes))
        self.start, self.size = np.array(spans).T
        self.first_child, self.child_count = np.array(children).T
        self.radius, self.centre = np.array(radii), points[self.order[self.start]]

    def points(self, nodes: np.ndarray) -> np.ndarray:
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.child_count[nodes])


def _build_greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Partition point indices into balls of `radius`, each centred on the first uncovered point."""
    points = points - points[0]
    squared_norms = np.einsum("ij,ij->i", points, points)
    uncovered, balls = np.ones(len(points), bool), []
    for centre in range(len(points)):
        if uncovered[centre]:
            squared_distances = (
                squared_norms[centre:]
                + squared_norms[centre]
                - 2 * (points[centre:] @ points[centre])
            )
            balls.append(
                centre
                + np.flatnonzero(uncovered[centre:] & (squared_distances <= radius**2))
            )
            uncovered[balls[-1]] = False
    return balls


class DualTreeSearch:
    """Find each query's top-k inner products, breaking ties by smaller id (Curtin and Ram, 2014).

    Both trees are traversed together. A node pair is pruned if its upper bound is below the lowest
    k-th score among the query node's points. `kth_lower_bounds` are lower bounds on each query's
    k-th best score, known from other blocks. A query never matches a vector with its own id.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        kth_lower_bounds: np.ndarray,
        data_ids: np.ndarray,
        data: np.ndarray,
        k: int,
    ):
        self._query_ids = query_ids
        self._data_ids = data_ids
        self._k = k
        self._query_tree = CoverTree(queries)
        self._data_tree = CoverTree(data)
        score_bound = np.prod(
            [np.linalg.norm(vectors, axis=1).max() for vectors in (queries, data)]
        )
        exact_dtype = np.float64 if score_bound < 2**52 else np.int64
        self._queries = queries.astype(exact_dtype)
        self._data = data.astype(exact_dtype)
        self._kth = kth_lower_bounds.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.pairs_scored = 0
        root = np.zeros(1, np.int64)
        self._descend(root, root)

    def _descend(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        """Recursively search `data_nodes` for the best matches of the points in `query_nodes`."""
        query_tree = self._query_tree
        data_tree = self._data_tree
        bounds = compute_score_upper_bounds(
            query_tree.centre[query_nodes],
            query_tree.radius[query_nodes],
            data_tree.centre[data_nodes],
            data_tree.radius[data_nodes],
        )
        is_leaf = data_tree.child_count[data_nodes] == 0
        internal_indices = np.flatnonzero(~is_leaf)
        for index in internal_indices[
            np.argsort(-bounds[:, internal_indices].max(axis=0))
        ]:
            candidates = query_nodes[bounds[:, index] >= self._worst(query_nodes)]
            if len(candidates):
                node = data_nodes[index : index + 1]
                self._descend(
                    self._refine(candidates, data_tree.radius[node] / _BASE),
                    data_tree.children(node),
                )
        leaf_indices = np.flatnonzero(is_leaf)
        is_candidate = bounds[:, leaf_indices] >= self._worst(query_nodes)[:, None]
        if is_candidate.any():
            query_indices = query_tree.points(query_nodes[is_candidate.any(axis=1)])
            data_indices = data_tree.points(
                data_nodes[leaf_indices[is_candidate.any(axis=0)]]
            )
            batch_size = max(_SCORE_BATCH_SIZE // len(query_indices), 1)
            for start in range(0, len(data_indices), batch_size):
                self._score(query_indices, data_indices[start : start + batch_size])

    def _refine(self, query_nodes: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Replace internal query nodes whose radius exceeds `radius` with their descendants."""
        tree = self._query_tree
        while (
            should_split := (tree.radius[query_nodes] > radius)
            & (tree.child_count[query_nodes] > 0)
        ).any():
            query_nodes = np.concatenate(
                (query_nodes[~should_split], tree.children(query_nodes[should_split]))
            )
        return query_nodes

    def _worst(self, query_nodes: np.ndarray) -> np.ndarray:
        tree = self._query_tree
        starts = lengths_to_offsets(tree.size[query_nodes])[:-1]
        return np.minimum.reduceat(self._kth[tree.points(query_nodes)], starts)

    def _score(self, query_indices: np.ndarray, data_indices: np.ndarray) -> None:
        k = self._k
        scores = (self._queries[query_indices] @ self._data[data_indices].T).astype(
            np.int64
        )
        scores[self._query_ids[query_indices, None] == self._data_ids[data_indices]] = (
            NO_SCORE
        )
        self.pairs_scored += scores.size
        thresholds = self._kth[query_indices]
        if len(data_indices) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= thresholds[:, None])

        merged_rows = np.concatenate(
            (np.repeat(np.arange(len(query_indices)), k), rows)
        )
        merged_scores = np.concatenate(
            (self.scores[query_indices].ravel(), scores[rows, columns])
        )
        merged_ids = np.concatenate(
            (self.ids[query_indices].ravel(), self._data_ids[data_indices[columns]])
        )
        order = np.lexsort((merged_ids, ~merged_scores, merged_rows))
        top_k = order[find_runs(merged_rows[order])[0][:, None] + np.arange(k)]
        self.scores[query_indices], self.ids[query_indices] = (
            merged_scores[top_k],
            merged_ids[top_k],
        )
        self._kth[query_indices] = np.maximum(
            self._kth[query_indices], self.scores[query_indices, -1]
        )
