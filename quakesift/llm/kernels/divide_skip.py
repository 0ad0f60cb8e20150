"""T-occurrence search over the posting lists of one partition of shingle sets.

Based on Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches", ICDE 2008.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from quakesift.llm.kernels.arrays import run_start_mask
from quakesift.llm.kernels.shingles import Similarity

# Cost of a binary search relative to a heap operation, as measured in the paper. Sets how many lists count as long.
_PROBE_COST = 0.0085


def merge_skip(
    postings: Sequence[int], ranges: Iterable[tuple[int, int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield (value, count) for values in at least ``min_count`` posting lists, given as ranges of ``postings``."""
    heap = [(postings[start], start, end) for start, end in ranges]
    heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            # No value below the smallest head of the remaining lists can reach min_count.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, pos, end in popped:
            pos = bisect_left(postings, target, pos, end)
            if pos < end:
                heappush(heap, (postings[pos], pos, end))


class InvertedIndex:
    """Maps each shingle of the selected sets to the sorted IDs of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray], set_ids: Sequence[int]):
        shingles = np.concatenate([sets[set_id] for set_id in set_ids])
        order = np.argsort(shingles, kind="stable")
        is_first = run_start_mask(shingles[order])
        self.n_sets = len(set_ids)
        self.shingles = shingles[order][is_first]
        self.bounds = np.append(np.flatnonzero(is_first), len(order))
        self.postings = np.repeat(set_ids, [len(sets[set_id]) for set_id in set_ids])[
            order
        ]
        # Pack the list ID and set ID into one sorted composite key, so a single call can probe many lists.
        self.keys = (np.cumsum(is_first) - 1) << 32 | self.postings

    def search(self, query: np.ndarray, min_overlap: int) -> Iterator[tuple[int, int]]:
        """Yield (set ID, overlap) for sets sharing at least ``min_overlap`` shingles with the query (DivideSkip)."""
        list_ids = np.searchsorted(self.shingles, query)
        list_ids = list_ids[self.shingles.take(list_ids, mode="clip") == query]
        if len(list_ids) < min_overlap:
            return
        lengths = self.bounds[list_ids + 1] - self.bounds[list_ids]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
        )
        short_lists, long_lists = np.split(
            list_ids[np.argsort(lengths)], [len(list_ids) - n_long]
        )
        ranges = zip(
            self.bounds[short_lists].tolist(),
            self.bounds[short_lists + 1].tolist(),
            strict=True,
        )
        long_keys = np.sort(long_lists) << 32
        for set_id, count in merge_skip(
            memoryview(self.postings), ranges, min_overlap - n_long
        ):
            probes = long_keys | set_id
            count += int(
                np.count_nonzero(
                    self.keys.take(np.searchsorted(self.keys, probes), mode="clip")
                    == probes
                )
            )
            if count >= min_overlap:
                yield set_id, count


def find_similar_pairs(
    sets: Sequence[np.ndarray], sizes: list[int], similarity: Similarity
) -> Iterator[tuple[int, int, int]]:
    """Yield (lower set ID, higher set ID, overlap) for each similar pair. ``sizes`` include omitted shingles."""
    index = InvertedIndex(sets, range(len(sets)))
    min_size = min(sizes)
    for query_id, size in enumerate(sizes):
        for candidate_id, overlap in index.search(
            sets[query_id], similarity.least_overlap(size, min_size)
        ):
            if candidate_id > query_id and similarity.links(
                overlap, size, sizes[candidate_id]
            ):
                yield query_id, candidate_id, overlap


def find_component_roots(
    sets: Sequence[np.ndarray], sizes: list[int], similarity: Similarity
) -> list[int]:
    """Return, for each set, the lowest set ID in its connected component.

    Visited sets are pruned from the index, so a cluster of near-duplicates costs a few searches, not one per pair.
    """
    roots = list(range(len(sets)))
    unvisited = set(range(len(sets)))
    index = None
    min_size = min(sizes)
    for root in range(len(sets)):
        frontier = [root] if root in unvisited else []
        unvisited.discard(root)
        while frontier and unvisited:
            if index is None or 4 * len(unvisited) <= 3 * index.n_sets:
                index = InvertedIndex(sets, sorted(unvisited))
            query_id = frontier.pop()
            for candidate_id, overlap in index.search(
                sets[query_id], similarity.least_overlap(sizes[query_id], min_size)
            ):
                if candidate_id in unvisited and similarity.links(
                    overlap, sizes[query_id], sizes[candidate_id]
                ):
                    unvisited.remove(candidate_id)
                    roots[candidate_id] = root
                    frontier.append(candidate_id)
    return roots
