"""T-occurrence search over the inverted index of one block of sets (Li, Lu and Lu, 2008).

A set that shares T elements with a query appears in T of the query's posting lists. DivideSkip
separates out the longest lists, heap-merges the short ones while skipping IDs that cannot reach the
threshold, and probes the long lists for the remaining candidates by binary search.

Elements that occur in exactly the same sets, such as the shingles of one passage, share a single
posting list. Its weight for a query is the number of those elements in the query.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from shelfwise.llm.tokens import mix64

# The paper's coefficient for the cost of a binary search relative to a merge step.
PROBE_COST = 0.0085

WeightedList = tuple[list[int], int]


class InvertedIndex:
    """Maps each element to a sorted posting list of the IDs of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        elements = np.concatenate(sets)
        order = np.argsort(elements, kind="stable")
        set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])[
            order
        ]
        self._elements, starts, lengths = np.unique(
            elements[order], return_index=True, return_counts=True
        )
        signatures = np.add.reduceat(mix64(set_ids.view(np.uint64) + 1), starts)
        _, unique_idx, self._list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        self._lists = [
            set_ids[starts[i] : starts[i] + lengths[i]].tolist() for i in unique_idx
        ]

    def of(self, query: np.ndarray) -> list[WeightedList]:
        """Return the distinct posting lists for the query's elements, with their weights."""
        positions = np.minimum(
            np.searchsorted(self._elements, query), len(self._elements) - 1
        )
        matched_ids = self._list_of[positions[self._elements[positions] == query]]
        list_ids, weights = (
            arr.tolist() for arr in np.unique(matched_ids, return_counts=True)
        )
        return [
            (self._lists[i], weight)
            for i, weight in zip(list_ids, weights, strict=True)
        ]


def divide_skip(
    posting_lists: Sequence[WeightedList], threshold: int, candidate_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Yield (set ID, total weight) for candidates with weight at least ``threshold``, in ID order.

    ``candidate_mask`` holds 1 or 0 for each set ID. The caller may clear entries between results.
    """
    short_lists = sorted(posting_lists, key=lambda entry: len(entry[0]))
    if not short_lists:
        return
    max_long_weight = min(
        threshold / (PROBE_COST * math.log2(len(short_lists[-1][0])) + 1), threshold - 1
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]
    for set_id, weight in merge_skip(
        short_lists, threshold - long_weight, candidate_mask
    ):
        upper_bound = weight + long_weight
        for postings, list_weight in reversed(long_lists):
            position = bisect_left(postings, set_id)
            if position == len(postings) or postings[position] != set_id:
                upper_bound -= list_weight
                if upper_bound < threshold:
                    break
        else:
            yield set_id, upper_bound


def merge_skip(
    posting_lists: Sequence[WeightedList], threshold: int, candidate_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Like `divide_skip`, but heap-merge all lists, skipping IDs that cannot reach the threshold."""
    heap = [
        (postings[0], list_idx) for list_idx, (postings, _) in enumerate(posting_lists)
    ]
    heapify(heap)
    while heap:
        set_id, popped, weight = heap[0][0], [], 0
        while heap and heap[0][0] == set_id:
            popped.append(heappop(heap)[1])
            weight += posting_lists[popped[-1]][1]
        if weight >= threshold:
            if candidate_mask[set_id]:
                yield set_id, weight
            set_id += 1
        else:
            # Skip to the first head where the total reaches the threshold; no lower ID can qualify.
            while heap and weight + posting_lists[heap[0][1]][1] < threshold:
                popped.append(heappop(heap)[1])
                weight += posting_lists[popped[-1]][1]
            set_id = heap[0][0] if heap else len(candidate_mask)
        set_id = candidate_mask.find(1, set_id)
        if set_id < 0:
            return
        for list_idx in popped:
            postings = posting_lists[list_idx][0]
            position = bisect_left(postings, set_id)
            if position < len(postings):
                heappush(heap, (postings[position], list_idx))
