"""Maximum inner product search using branch and bound on a ball tree.

No vector in a ball with centre c and radius r scores more than q.c + r|q| for a query q (Ram and
Gray, "Maximum Inner-Product Search Using Cone Trees", 2012). Scores are exact integers; floating
point only affects traversal and pruning, using bounds that are rounded up.
"""

import heapq
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 64
LOWEST_SCORE = -(2**63) + 1
HIGHEST_SCORE = 2**63 - 1

_ROUNDING_TOLERANCE = 1e-9
_MAX_EXACT_DOUBLE = 2.0**52


class SearchResult(NamedTuple):
    """Matches as parallel arrays, plus the number of inner products computed."""

    queries: np.ndarray  # indices into the input queries
    vector_ids: np.ndarray
    scores: np.ndarray
    products: int


class BallTree:
    """A ball tree over one or more integer vectors. Node n has children 2n + 1 and 2n + 2."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._depth = ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        self._first_leaf = (1 << self._depth) - 1
        self._members = [np.arange(len(ids))]
        centres, radii = [], []
        for node, members in enumerate(self._members):
            points = self._vectors[members].astype(float)
            centres.append(points.mean(axis=0))
            distances = np.linalg.norm(points - centres[-1], axis=1)
            radii.append(distances.max())
            if node < self._first_leaf:
                pivot_a = points[distances.argmax()]
                pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
                self._members += np.array_split(
                    members[np.argsort(points @ (pivot_b - pivot_a))], 2
                )
        self._centres = np.array(centres)
        self._radii = radii + _ROUNDING_TOLERANCE * (
            radii + np.linalg.norm(self._centres, axis=1)
        )

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> SearchResult:
        """Return each query's top `k` vectors that meet its minimum score, excluding its own id.

        Queries traverse the tree as a batch. Each first scans a greedily chosen leaf to seed its
        kth-best score; nodes are then visited in descending order of upper bound.
        """
        points = queries.astype(float)
        norms = np.linalg.norm(points, axis=1)
        all_rows = np.arange(len(ids))
        sentinel = len(self._ids)
        scores = np.repeat(min_scores[:, None], k, axis=1)
        indices = np.full((len(ids), k), sentinel)

        def compute_bounds(nodes: np.ndarray | int, rows: np.ndarray) -> np.ndarray:
            centre_scores = np.vecdot(points[rows], self._centres[nodes])
            return np.maximum(
                centre_scores + self._radii[nodes] * norms[rows], LOWEST_SCORE
            )

        def scan_leaf(leaf: int, rows: np.ndarray) -> int:
            members = self._members[leaf]
            leaf_scores = _inner_products(queries[rows], self._vectors[members])
            is_candidate = (leaf_scores >= scores[rows, -1:]) & (
                ids[rows, None] != self._ids[members]
            )
            has_candidate = is_candidate.any(axis=1)
            rows = rows[has_candidate]
            is_candidate = is_candidate[has_candidate]
            all_scores = np.hstack(
                [
                    scores[rows],
                    np.where(is_candidate, leaf_scores[has_candidate], LOWEST_SCORE),
                ]
            )
            all_indices = np.hstack(
                [indices[rows], np.where(is_candidate, members, sentinel)]
            )
            top_k = np.lexsort((all_indices, -all_scores))[:, :k]
            scores[rows] = np.take_along_axis(all_scores, top_k, axis=1)
            indices[rows] = np.take_along_axis(all_indices, top_k, axis=1)
            return leaf_scores.size

        seed_nodes = np.zeros(len(ids), int)
        for _ in range(self._depth):
            left = 2 * seed_nodes + 1
            seed_nodes = left + (
                compute_bounds(left + 1, all_rows) > compute_bounds(left, all_rows)
            )
        num_products = sum(
            scan_leaf(leaf, np.flatnonzero(seed_nodes == leaf))
            for leaf in np.unique(seed_nodes)
        )

        heap = [(0.0, 0, all_rows, compute_bounds(0, all_rows))]
        while heap:
            _, node, rows, upper_bounds = heapq.heappop(heap)
            rows = rows[(upper_bounds >= scores[rows, -1]) & (seed_nodes[rows] != node)]
            if len(rows) and node >= self._first_leaf:
                num_products += scan_leaf(node, rows)
            elif len(rows):
                for child in (2 * node + 1, 2 * node + 2):
                    upper_bounds = compute_bounds(child, rows)
                    heapq.heappush(
                        heap, (-upper_bounds.max(), child, rows, upper_bounds)
                    )

        is_match = indices != sentinel
        return SearchResult(
            np.nonzero(is_match)[0],
            self._ids[indices[is_match]],
            scores[is_match],
            num_products,
        )


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products of the rows of `a` and `b`, clipped to int64 range."""
    x, y = a.astype(float), b.astype(float)
    if (
        np.abs(x).max(initial=0) * np.abs(y).max(initial=0) * a.shape[1]
        < _MAX_EXACT_DOUBLE
    ):
        return (x @ y.T).astype(np.int64)
    exact = a.astype(object) @ b.astype(object).T
    return exact.clip(LOWEST_SCORE, HIGHEST_SCORE).astype(np.int64)
