"""A hierarchical index of 64-bit codes for Hamming-distance search.

Codes sorted in Gray order share many bits with their neighbours. Each node covers a contiguous
range of codes and stores the bits common to that range, excluding those stored by its ancestors. A
search accumulates the distance as it descends and prunes a node once the limit is exceeded (Tang et
al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce").
"""

from collections.abc import Iterator

import numpy as np

FAN_OUT = 4
# Maximum number of (query, node) pairs evaluated at a time.
_PAIRS_PER_CHUNK = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned code in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """An index over unsigned codes. Results are correct in any order; Gray order prunes best."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        and_bits, or_bits = codes, codes
        while len(and_bits) > 1:
            starts = np.arange(0, len(and_bits), FAN_OUT)
            parent_and = np.bitwise_and.reduceat(and_bits, starts)
            parent_or = np.bitwise_or.reduceat(or_bits, starts)
            unresolved_bits = np.repeat(parent_and ^ parent_or, FAN_OUT)[
                : len(and_bits)
            ]
            self._levels.append((~(and_bits ^ or_bits) & unresolved_bits, and_bits))
            and_bits, or_bits = parent_and, parent_or
        self._levels.append((~(and_bits ^ or_bits), and_bits))

    def near_pairs(
        self, lower_bounds: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of index pairs (i, j) within `max_distance`, with lower_bounds[i] <= j < i."""
        queries = np.flatnonzero(lower_bounds < np.arange(len(lower_bounds)))
        root_state = np.zeros_like(queries), np.zeros(len(queries), np.uint8)
        stack = _split_into_chunks(len(self._levels) - 1, queries, *root_state)
        while stack:
            height, queries, nodes, distances = stack.pop()
            masks, patterns = self._levels[height]
            diff_bits = (self._codes[queries] ^ patterns[nodes]) & masks[nodes]
            distances = distances + np.bitwise_count(diff_bits)
            is_near = distances <= max_distance
            queries = queries[is_near]
            nodes = nodes[is_near]
            distances = distances[is_near]
            if height == 0:
                yield queries, nodes
                continue

            children = nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)
            width = FAN_OUT ** (height - 1)
            in_range = (children * width < queries[:, None]) & (
                (children + 1) * width > lower_bounds[queries, None]
            )
            parents = np.nonzero(in_range)[0]
            stack += _split_into_chunks(
                height - 1, queries[parents], children[in_range], distances[parents]
            )

    def components(self, lower_bounds: np.ndarray, max_distance: int) -> np.ndarray:
        """Return the smallest index in each code's connected component of the `near_pairs` graph."""
        roots = np.arange(len(lower_bounds))
        for a, b in self.near_pairs(lower_bounds, max_distance):
            while (unmerged := roots[a] != roots[b]).any():
                a, b = roots[a[unmerged]], roots[b[unmerged]]
                np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
                while ((compressed := roots[roots]) != roots).any():
                    roots = compressed
        return roots


def _split_into_chunks(height: int, *columns: np.ndarray) -> list[tuple]:
    starts = range(0, len(columns[0]), _PAIRS_PER_CHUNK)
    return [
        (height, *(column[i : i + _PAIRS_PER_CHUNK] for column in columns))
        for i in starts
    ]
