"""T-occurrence search: find sets that appear in at least T of a query's posting lists.

Implements DivideSkip, from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). With the L longest lists excluded, a match must still appear in
at least T - L short lists, so only the short lists are merged and the long ones are probed.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush

import numpy as np

# The paper's coefficient for the cost of probing a long list relative to merging it.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Maps each element in a block of sets to the sorted positions of the sets that contain it.

    `shared` counts, for each set, the elements that also occur in another set of the block.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._count = len(sets)
        set_ids = np.repeat(
            np.arange(self._count), [len(elements) for elements in sets]
        )
        _, list_ids, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._lengths = lengths
        self._ends = np.cumsum(lengths)
        self._postings = np.sort(list_ids * self._count + set_ids)
        self._members = memoryview(self._postings % self._count)

        is_shared = lengths[list_ids] > 1
        self.shared = np.bincount(set_ids[is_shared], minlength=self._count)
        self._lists_of = np.split(list_ids[is_shared], np.cumsum(self.shared)[:-1])

    def search(
        self, query: int, min_overlaps: np.ndarray, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (position, overlap) for each candidate that meets its minimum overlap with `query`.

        `min_overlaps` (each at least 1) and `candidate_mask` are indexed by position. The caller
        may clear entries of `candidate_mask` between results, and the merge then skips them.
        """
        if 1 not in candidate_mask:
            return
        threshold = int(min_overlaps[np.frombuffer(candidate_mask, bool)].min())
        list_ids = self._lists_of[query]
        if len(list_ids) < threshold:
            return
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        num_long = int(
            threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
        )
        long_base_keys = np.sort(list_ids[:num_long]) * self._count
        short_ids = list_ids[num_long:]

        ends = self._ends[short_ids]
        spans = zip((ends - self._lengths[short_ids]).tolist(), ends.tolist())
        for position, overlap in merge_skip(
            self._members, spans, threshold - num_long, candidate_mask
        ):
            if overlap + num_long >= min_overlaps[position]:
                probes = long_base_keys + position
                found = self._postings.take(
                    self._postings.searchsorted(probes), mode="clip"
                )
                overlap += np.count_nonzero(found == probes)
                if overlap >= min_overlaps[position]:
                    yield position, overlap


def merge_skip(
    postings: Sequence[int],
    spans: Iterable[tuple[int, int]],
    threshold: int,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield (position, count) for candidates in at least `threshold` sorted spans of `postings`.

    A min-heap holds the head of each list. No position before the threshold-th smallest head can be
    in enough lists, so lagging lists skip ahead to it by binary search.
    """
    heap: list[tuple[int, int, int]] = []
    lagging = [(0, start, end) for start, end in spans]
    target = 0
    while (target := candidate_mask.find(1, target)) >= 0:
        while heap and heap[0][0] < target:
            lagging.append(heappop(heap))
        for _, cursor, end in lagging:
            if (cursor := bisect_left(postings, target, cursor, end)) < end:
                heappush(heap, (postings[cursor], cursor, end))
        if len(heap) < threshold:
            return
        lagging = [heappop(heap) for _ in range(threshold - 1)]
        if heap[0][0] > target:
            target = heap[0][0]
            continue
        while heap and heap[0][0] == target:
            lagging.append(heappop(heap))
        yield target, len(lagging)
        target += 1
