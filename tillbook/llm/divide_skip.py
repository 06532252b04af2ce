"""T-occurrence search: find the documents that appear in at least T of a query's posting lists.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches"
(2008). DivideSkip separates out the longest lists, heap-merges the short ones while skipping ids
that cannot reach the threshold, then binary-searches the long lists for the remaining candidates.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_offsets,
    list_sums,
    find_sorted_indices,
    concat_ranges,
    find_run_offsets,
    hash_integers,
)

# The paper's mu: the cost of a probe relative to a heap step. Low because probes are vectorised.
_PROBE_COST = 0.002


class InvertedIndex:
    """An inverted index over a bounded number of sets, each identified by its position.

    Items that occur in exactly the same sets, such as those of a shared passage, share one posting
    list. A search weights that list by the number of query items that map to it.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        items = np.concatenate(sets)
        order = np.argsort(items, kind="stable")
        set_ids = np.repeat(np.arange(len(sets)), [len(item_set) for item_set in sets])[
            order
        ]
        item_offsets = find_run_offsets(items[order])
        signatures = list_sums(hash_integers(set_ids), item_offsets)
        _, first_indices, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._items = items[order[item_offsets[:-1]]]
        self._n_sets = len(sets)
        self._lengths = np.diff(item_offsets)[first_indices]
        self._bounds = lengths_to_offsets(self._lengths)
        self._holders = set_ids[
            concat_ranges(item_offsets[first_indices], self._lengths)
        ]
        # Flatten all posting lists into one sorted array so that binary searches can be batched.
        list_ids = np.repeat(np.arange(len(first_indices)), self._lengths)
        self._postings = list_ids * self._n_sets + self._holders

    def search(
        self, query: np.ndarray, threshold: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of sets in `id_range` with at least `threshold` query items."""
        item_indices = find_sorted_indices(self._items, query)
        list_ids, weights = np.unique(
            self._list_of[item_indices[item_indices >= 0]], return_counts=True
        )
        if weights.sum() < threshold:
            return np.empty(0, int), np.empty(0, int)
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids, weights = list_ids[longest_first], weights[longest_first]

        long_weight = threshold / (
            _PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1
        )
        n_long = np.searchsorted(
            np.cumsum(weights), min(long_weight, threshold - 1), "right"
        )
        counts = merge_skip(
            [
                self._holders[self._bounds[i] : self._bounds[i + 1]].tolist()
                for i in list_ids[n_long:]
            ],
            weights[n_long:].tolist(),
            threshold - int(weights[:n_long].sum()),
            id_range,
        )
        candidates = np.fromiter(counts, int)
        overlaps = np.fromiter(counts.values(), int)
        probes = list_ids[:n_long, None] * self._n_sets + candidates
        overlaps += weights[:n_long] @ (
            find_sorted_indices(self._postings, probes) >= 0
        )
        return candidates[overlaps >= threshold], overlaps[overlaps >= threshold]


def merge_skip(
    posting_lists: Sequence[list[int]],
    weights: Sequence[int],
    threshold: int,
    id_range: range,
) -> dict[int, int]:
    """Merge sorted lists into total weights for the ids in `id_range` that reach `threshold`."""
    starts = [bisect_left(postings, id_range.start) for postings in posting_lists]
    heap = [
        (posting_lists[i][pos], i, pos)
        for i, pos in enumerate(starts)
        if pos < len(posting_lists[i])
    ]
    heapify(heap)
    matches = {}
    while heap and (candidate := heap[0][0]) < id_range.stop:
        popped, weight = [], 0
        while heap and heap[0][0] == candidate:
            popped.append(entry := heappop(heap))
            weight += weights[entry[1]]
        if weight >= threshold:
            matches[candidate] = weight
            skip_to = candidate + 1
        else:
            # Lists whose combined weight is below the threshold can skip to the heap's next id.
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(entry := heappop(heap))
                weight += weights[entry[1]]
            skip_to = heap[0][0] if heap else id_range.stop
        for _, i, pos in popped:
            pos = bisect_left(postings := posting_lists[i], skip_to, pos)
            if pos < len(postings):
                heappush(heap, (postings[pos], i, pos))
    return matches
