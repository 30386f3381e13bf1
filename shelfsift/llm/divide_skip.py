"""T-occurrence search over a shard's inverted index using DivideSkip (Li, Lu and Lu, 2008).

Posting lists are weighted: a single list represents all shingles that occur in exactly the same documents.
"""

from bisect import bisect_left
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from shelfsift.llm.arrays import find_sorted_indices, parent_indices, runs

# Cost of a binary search probe relative to a heap operation. It is low because probes are vectorized.
_PROBE_COST = 0.001
_LISTS_PER_PROBE = 64


def merge_skip(
    posting_lists: list[list[int]], weights: list[int], threshold: int
) -> dict[int, int]:
    """Merge sorted posting lists and return the total weight of each record that reaches ``threshold``."""
    heap = [
        (postings[0], list_idx)
        for list_idx, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    matches = {}
    while heap:
        min_record = pivot = heap[0][0]
        popped, total_weight = [], 0
        while heap and (total_weight < threshold or heap[0][0] == pivot):
            pivot, list_idx = heappop(heap)
            popped.append(list_idx)
            total_weight += weights[list_idx]
        if total_weight < threshold:
            break
        if pivot == min_record:
            matches[pivot] = total_weight
            pivot += 1
        # Remaining records below the pivot cannot reach the threshold, so advance each popped list to the pivot.
        for list_idx in popped:
            postings = posting_lists[list_idx]
            if postings[-1] >= pivot:
                heappush(heap, (postings[bisect_left(postings, pivot)], list_idx))
    return matches


class InvertedIndex:
    """An inverted index in which record ``i`` appears in the posting lists ``list_ids[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, list_ids: np.ndarray, bounds: np.ndarray) -> None:
        order = np.argsort(list_ids, kind="stable")
        self._records = len(bounds) - 1
        self._members = parent_indices(bounds)[order]
        self._bounds = runs(list_ids[order])
        self._ids = list_ids[order][self._bounds[:-1]]
        self._lengths = np.diff(self._bounds)
        self._postings = parent_indices(self._bounds) * self._records + self._members

    def search(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        min_overlap: np.ndarray,
        is_eligible: np.ndarray,
    ) -> np.ndarray:
        """Return the eligible records whose total weight across the given lists is at least their ``min_overlap``."""
        list_indices = find_sorted_indices(self._ids, list_ids)
        list_indices, weights = (
            list_indices[list_indices >= 0],
            weights[list_indices >= 0],
        )
        is_eligible = is_eligible & (min_overlap <= weights.sum())
        if not is_eligible.any():
            return np.empty(0, np.intp)
        threshold = int(min_overlap[is_eligible].min())
        longest_first = np.argsort(-self._lengths[list_indices], kind="stable")
        list_indices, weights = list_indices[longest_first], weights[longest_first]
        max_long_weight = min(
            threshold / (_PROBE_COST * log2(self._lengths[list_indices[0]]) + 1),
            threshold - 1,
        )
        num_long = int(
            np.searchsorted(np.cumsum(weights), max_long_weight, side="right")
        )

        short_lists = (
            self._members[self._bounds[idx] : self._bounds[idx + 1]]
            for idx in list_indices[num_long:]
        )
        short_overlaps = merge_skip(
            [postings[is_eligible[postings]].tolist() for postings in short_lists],
            weights[num_long:].tolist(),
            threshold - int(weights[:num_long].sum()),
        )
        candidates = np.fromiter(short_overlaps, np.intp)
        missing_overlap = min_overlap[candidates] - np.fromiter(
            short_overlaps.values(), np.int64
        )
        return self._probe(
            list_indices[:num_long], weights[:num_long], candidates, missing_overlap
        )

    def _probe(
        self,
        list_indices: np.ndarray,
        weights: np.ndarray,
        candidates: np.ndarray,
        missing_overlap: np.ndarray,
    ) -> np.ndarray:
        """Probe the long lists for each candidate, pruning those that can no longer reach their minimum overlap."""
        for start in range(0, len(list_indices), _LISTS_PER_PROBE):
            can_match = missing_overlap <= weights[start:].sum()
            candidates = candidates[can_match]
            missing_overlap = missing_overlap[can_match]
            if not len(candidates):
                break
            batch = slice(start, start + _LISTS_PER_PROBE)
            is_member = (
                find_sorted_indices(
                    self._postings,
                    list_indices[batch, None] * self._records + candidates,
                )
                >= 0
            )
            missing_overlap = missing_overlap - weights[batch] @ is_member
        return candidates[missing_overlap <= 0]
