"""Pure Python reference implementations of the corpus operators, written for clarity rather than speed."""

import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

from tests.llm.corpora import Rows


def consecutive_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into half-open spans."""
    groups = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    runs = [[position for _, position in group] for _, group in groups]
    return [{"start": run[0], "end": run[-1] + 1} for run in runs]


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def jaccard_similar_pairs(
    rows: Rows, width: int, threshold_pct: int
) -> dict[tuple[int, int], float]:
    shingle_sets = sorted(
        (doc_id, shingle_set(text, width)) for doc_id, text in dict(rows).items()
    )
    pairs = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in combinations(shingle_sets, 2)
    )
    return {
        (a, b): overlap / (size_sum - overlap)
        for a, b, overlap, size_sum in pairs
        if 100 * overlap >= threshold_pct * (size_sum - overlap) > 0
    }


def smallest_reachable(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def benchmark_overlap(rows: Rows, benchmark_items: Rows, width: int) -> list[tuple]:
    def tokenize(text: str | None) -> tuple:
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for i in range(max(len(words) - width + 1, min(len(words), 1))):
            ngram_index[words[i : i + width]].add(item_id)
    result = []
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in dict(rows).items():
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ngram_index:
                    matched_positions.update(range(i, i + length))
                    matched_item_ids |= ngram_index[words[i : i + length]]
        result.append(
            (
                doc_id,
                len(words),
                consecutive_spans(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return result


def remove_repeated_spans(rows: Rows, window: int) -> list[tuple]:
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    offsets_per_doc = [
        range(len(data) - window + 1 if doc_id is not None else 0)
        for doc_id, data in docs
    ]
    counts = Counter(
        data[i : i + window]
        for (_, data), offsets in zip(docs, offsets_per_doc)
        for i in offsets
    )
    result = []
    for (doc_id, data), offsets in zip(docs, offsets_per_doc):
        removed_positions = set().union(
            *(range(i, i + window) for i in offsets if counts[data[i : i + window]] > 1)
        )
        remaining_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in removed_positions
        )
        result.append(
            (doc_id, len(data), consecutive_spans(removed_positions), remaining_bytes)
        )
    return result
