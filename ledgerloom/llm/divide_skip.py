"""T-occurrence search over one shard's inverted index.

Implements MergeSkip and DivideSkip (Li, Lu and Lu, "Efficient Merging and Filtering
Algorithms for Approximate String Searches", 2008), extended to weighted posting lists.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from ledgerloom.llm.arrays import lengths_to_offsets, parent_indices, run_starts

# The paper's coefficient for the cost trade-off between merging and probing.
_PROBE_COST = 0.0085

_PROBES_PER_STEP = 1 << 16


class DocumentProfile(NamedTuple):
    """A document's shingle count, and the ids and weights of the posting lists that contain it."""

    size: int
    lists: np.ndarray
    weights: np.ndarray


class SearchPlan(NamedTuple):
    """A plan to find documents with a weighted overlap of at least `needed` with a query.

    `size` is the query's shingle count. Posting lists are sorted by ascending length. Those before
    index `divide` are merged and the rest are probed. `work` is the total length of the merged lists.
    """

    size: int
    lists: np.ndarray
    weights: np.ndarray
    needed: int
    divide: int
    work: int


def merge_skip(
    posting_lists: Sequence[Sequence[int]], weights: Sequence[int], min_weight: int
) -> Iterator[tuple[int, int]]:
    """Yield (document id, total weight) for documents reaching `min_weight` across the sorted lists.

    A min-heap holds the head of each list. If the top document falls short of `min_weight`, more
    lists are popped while their total stays below it, and all popped lists skip to the new top.
    """
    heap = [
        (doc_ids[0], list_idx, 0)
        for list_idx, doc_ids in enumerate(posting_lists)
        if len(doc_ids)
    ]
    heapq.heapify(heap)
    while heap:
        doc_id, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == doc_id:
            popped.append(heapq.heappop(heap))
            weight += weights[popped[-1][1]]
        if weight >= min_weight:
            yield doc_id, weight
            next_doc_id = doc_id + 1
        else:
            while heap and weight + weights[heap[0][1]] < min_weight:
                popped.append(heapq.heappop(heap))
                weight += weights[popped[-1][1]]
            if not heap:
                return
            next_doc_id = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(posting_lists[list_idx], next_doc_id, position)
            if position < len(posting_lists[list_idx]):
                heapq.heappush(
                    heap, (posting_lists[list_idx][position], list_idx, position)
                )


class InvertedIndex:
    """Posting lists for one shard. Documents are identified by their index in `profiles`."""

    def __init__(self, profiles: Sequence[DocumentProfile], threshold: Fraction):
        self._threshold = threshold
        self._sizes = np.array([profile.size for profile in profiles])
        list_ids = np.concatenate([profile.lists for profile in profiles])
        order = np.argsort(list_ids, kind="stable")
        starts = run_starts(list_ids[order])
        self._ids = list_ids[order[starts]]
        self._lengths = np.diff(starts, append=len(list_ids))
        self._offsets = lengths_to_offsets(self._lengths)
        self._documents = parent_indices([len(profile.lists) for profile in profiles])[
            order
        ]
        self._smallest = np.minimum.reduceat(self._sizes[self._documents], starts)
        # Flatten the posting lists into one sorted array, so that one call can probe many of them.
        self._postings = parent_indices(self._lengths) * len(profiles) + self._documents

    def plan(self, query: DocumentProfile) -> SearchPlan:
        """Build the search plan for a query document. The cost of planning is negligible."""
        list_indices = np.searchsorted(self._ids, query.lists).clip(
            max=len(self._ids) - 1
        )
        is_present = self._ids[list_indices] == query.lists
        list_indices = list_indices[is_present]
        weights = query.weights[is_present]
        order = np.argsort(self._lengths[list_indices], kind="stable")
        list_indices = list_indices[order]
        weights = weights[order]

        # A match must appear in a list whose suffix weight covers the overlap required for its size.
        suffix_weights = np.cumsum(weights[::-1])[::-1]
        required = self._required_overlap(query.size, self._smallest[list_indices])
        min_overlap = int(
            required.min(where=suffix_weights >= required, initial=query.size + 1)
        )

        lengths = self._lengths[list_indices]
        probe_weight = min_overlap / (
            _PROBE_COST * math.log2(lengths.max(initial=1)) + 1
        )
        split = int((suffix_weights > min(probe_weight, min_overlap - 1)).sum())
        return SearchPlan(
            query.size,
            list_indices,
            weights,
            min_overlap,
            split,
            int(lengths[:split].sum()),
        )

    def partners(self, plan: SearchPlan) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents whose Jaccard similarity meets the threshold, and their overlaps."""
        candidates, overlaps = self._divide_skip(plan)
        is_similar = overlaps >= self._required_overlap(
            plan.size, self._sizes[candidates]
        )
        return candidates[is_similar], overlaps[is_similar]

    def _required_overlap(self, query_size: int, sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self._threshold.as_integer_ratio()
        min_size = -(-numerator * query_size // denominator)
        return -(
            -numerator
            * (query_size + np.maximum(sizes, min_size))
            // (numerator + denominator)
        )

    def _divide_skip(self, plan: SearchPlan) -> tuple[np.ndarray, np.ndarray]:
        _, list_indices, weights, min_overlap, split, _ = plan
        doc_ids = memoryview(self._documents)
        offsets = self._offsets
        short_lists = [
            doc_ids[offsets[idx] : offsets[idx + 1]] for idx in list_indices[:split]
        ]
        merged = merge_skip(
            short_lists,
            weights[:split].tolist(),
            min_overlap - int(weights[split:].sum()),
        )
        candidates, overlaps = np.array(list(merged), dtype=np.int64).reshape(-1, 2).T

        while split < len(list_indices) and len(candidates):
            batch = slice(split, split + 1 + _PROBES_PER_STEP // len(candidates))
            probe_keys = list_indices[batch, None] * len(self._sizes) + candidates
            position = np.searchsorted(self._postings, probe_keys).clip(
                max=len(self._postings) - 1
            )
            overlaps = overlaps + weights[batch] @ (
                self._postings[position] == probe_keys
            )
            split = batch.stop
            can_match = overlaps + weights[split:].sum() >= min_overlap
            candidates = candidates[can_match]
            overlaps = overlaps[can_match]
        return candidates, overlaps
