"""Minimizers (anchors): the minimum hash over the fixed-length substrings of each sliding byte window.

Based on Schleimer et al., "Winnowing", SIGMOD 2003.
"""

import numpy as np

from quakesift.llm.kernels.arrays import run_start_mask, mix_hash64


def _doubling_steps(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a window from ``width`` to ``target_width``, at most doubling it at each step."""
    steps = []
    while width < target_width:
        steps.append(min(width, target_width - width))
        width += steps[-1]
    return steps


def _rolling_hashes(data: bytes, length: int, seed: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each offset."""
    uint64_view = np.ndarray(
        len(data) - min(length, 8) + 1, "<u8", data + bytes(8), strides=(1,)
    )
    hashes = uint64_view & np.uint64(256 ** min(length, 8) - 1)
    for level, step in enumerate(_doubling_steps(8, length)):
        hashes = mix_hash64(hashes[:-step], 64 * seed + level + 1) + hashes[step:]
    return mix_hash64(hashes, 64 * seed)


def find_anchor_runs(
    data: bytes, window: int, anchor_bytes: int, max_run_length: int, seed: int
) -> tuple[np.ndarray, ...]:
    """Find runs of up to ``max_run_length`` consecutive windows that share an anchor.

    Returns the start, end, anchor and repeat flag of each run. Identical windows have the same anchor. A run can
    contain two identical windows only if its repeat flag is set, meaning that its anchor slides out of the window and
    is replaced by an identical substring. ``data`` must be at least one window long.
    """
    hashes = min_hashes = _rolling_hashes(data, anchor_bytes, seed).view(np.int64)
    for step in _doubling_steps(1, window - anchor_bytes + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    is_start = run_start_mask(min_hashes)
    is_start[::max_run_length] = True
    starts = np.flatnonzero(is_start)
    is_repeat = hashes[: len(min_hashes)] == min_hashes
    ends = np.append(starts[1:], len(min_hashes))
    is_repeat[ends - 1] = False
    return starts, ends, min_hashes[starts], np.logical_or.reduceat(is_repeat, starts)
