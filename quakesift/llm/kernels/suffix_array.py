"""Two-stage suffix array construction and the longest common prefix (LCP) array.

Only the *S-type* suffixes, those smaller than their successor, are sorted directly. One scan over the first-byte
buckets then induces the order of the *L-type* suffixes.

Based on Itoh and Tanaka, SPIRE 1999, and Ko and Aluru, CPM 2003; the LCP array follows Kärkkäinen et al., CPM 2009.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quakesift.llm.kernels.arrays import positions_within_groups, run_start_mask

# A byte and its suffix type take nine bits, so seven symbols fit in a 64-bit sort key.
_KEY_SYMBOLS = 7


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal bytes takes its last byte's type; the final run is L-type."""
    run_starts = np.flatnonzero(run_start_mask(text))
    return np.repeat(
        np.append(text[run_starts[:-1]] < text[run_starts[1:]], False),
        np.diff(run_starts, append=len(text)),
    )


def _sort_by_prefix_doubling(keys: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``keys``, whose last key must be unique. Each pass sorts only the remaining ties."""
    order = np.argsort(keys)
    ranks = np.zeros(len(keys), np.int64)
    positions = np.arange(len(keys))
    suffixes = order
    keys = keys[order]
    step = 1
    while len(positions):
        is_first = run_start_mask(keys)
        ranks[suffixes] = np.maximum.accumulate(positions * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] << 32 | ranks[suffixes + step]
        sort_idx = np.argsort(keys)
        order[positions], suffixes, keys, step = (
            suffixes[sort_idx],
            suffixes[sort_idx],
            keys[sort_idx],
            2 * step,
        )
    return order


def _sort_s_type_suffixes(text: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Return the S-type suffixes in sorted order (stage one)."""
    positions = np.arange(len(text))
    # Consecutive keys must overlap, so add extra keys within long L-type spans.
    starts = np.flatnonzero(
        (positions - np.maximum.accumulate(positions * is_s_type)) % (_KEY_SYMBOLS - 1)
        == 0
    )
    symbols = np.append(
        2 * text.astype(np.uint16) + is_s_type + 1, np.zeros(_KEY_SYMBOLS, np.uint16)
    )
    keys = np.zeros(len(starts), np.int64)
    for offset in range(_KEY_SYMBOLS):
        keys = keys << 9 | symbols[offset:][starts]
    sorted_starts = starts[_sort_by_prefix_doubling(keys)]
    return sorted_starts[is_s_type[sorted_starts]]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a non-empty byte array, in lexicographic order of the suffixes."""
    is_s_type = _classify_suffixes(text)
    positions = np.arange(len(text))
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    s_type_sizes = np.bincount(text[is_s_type], minlength=256)
    order = np.empty(len(text), np.int64)
    heads = ends - sizes
    order[
        np.repeat(ends - s_type_sizes, s_type_sizes)
        + positions_within_groups(s_type_sizes)
    ] = _sort_s_type_suffixes(text, is_s_type)

    # Stage two: when the scan reaches a bucket, earlier buckets have already induced the end of each L-type run in it.
    run_lengths = (
        positions + 1 - np.maximum.accumulate(positions * run_start_mask(text))
    )
    prev_bytes = np.append(np.uint8(0), text[:-1])
    order[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    for byte in np.flatnonzero(sizes).tolist():
        bucket = order[ends[byte] - sizes[byte] : ends[byte]]
        run_ends = order[ends[byte] - sizes[byte] : heads[byte]]
        offsets_from_end = positions_within_groups(run_lengths[run_ends])
        l_suffixes = np.repeat(run_ends, run_lengths[run_ends]) - offsets_from_end
        bucket[: len(l_suffixes)] = l_suffixes[
            np.argsort(offsets_from_end, kind="stable")
        ]
        induced = bucket[prev_bytes[bucket] > byte] - 1
        counts = np.bincount(text[induced], minlength=256)
        order[np.repeat(heads, counts) + positions_within_groups(counts)] = induced[
            np.argsort(text[induced], kind="stable")
        ]
        heads += counts
    return order


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, comparing windows that double in width."""
    max_lengths = len(text) - np.maximum(left, right)
    padded = np.append(text, np.zeros(len(text) + 16, np.uint8))
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    width = 16
    while len(active):
        windows = sliding_window_view(padded, width)
        matched = lengths[active]
        mismatches = windows[left[active] + matched] != windows[right[active] + matched]
        first_mismatch = mismatches.argmax(axis=1)
        is_full_match = ~mismatches[np.arange(len(first_mismatch)), first_mismatch]
        lengths[active] = matched + np.where(is_full_match, width, first_mismatch)
        active = active[is_full_match & (matched + width < max_lengths[active])]
        width *= 2
    return np.minimum(lengths, max_lengths)


def lcp_array(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix in ``order`` with its predecessor, or 0 for the first."""
    positions = np.arange(len(text))
    predecessors = np.empty(len(text), np.int64)
    predecessors[order] = np.append(len(text), order[:-1])
    # If both suffixes follow the same byte, the LCP is one less than at the previous position, so skip the comparison.
    prev_bytes = np.concatenate([[-1], text[:-1], [-2]]).astype(np.int16)
    irreducible = np.flatnonzero(prev_bytes[:-1] != prev_bytes[predecessors])
    match_ends = np.zeros(len(text), np.int64)
    match_ends[irreducible] = irreducible + _match_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return (np.maximum.accumulate(match_ends) - positions)[order]
