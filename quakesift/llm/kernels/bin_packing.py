"""Best-fit bin packing for one group of chunks, refined by swaps between underfull bins.

A bin is a list of chunk indices. Moving length from an emptier bin to a fuller one increases the sum of squared loads,
which pushes some bins towards full and others towards empty.
"""

from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

Bin = list[int]


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each chunk, longest first, to the bin where it leaves the least free space."""
    bins: list[Bin] = []
    bins_by_space: dict[int, list[Bin]] = defaultdict(list)
    # Bit r is set while some bin has exactly r free space.
    space_mask = 0
    for chunk in sorted(range(len(lengths)), key=lambda chunk: -lengths[chunk]):
        if fit_mask := space_mask >> lengths[chunk]:
            free_space = lengths[chunk] + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(chunk)
        bins_by_space[free_space - lengths[chunk]].append(best_bin)
        space_mask |= 1 << (free_space - lengths[chunk])
    return bins


class _ExchangePass:
    """One local search pass from the fullest bin to the emptiest, filling each by swapping with unprocessed bins."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.bins = sorted(bins, key=self.fill, reverse=True)
        self.parcels: dict[int, dict[int, tuple]] = {}
        # Unprocessed bins that can donate each length. The last one inserted, among the emptiest, is used first.
        self.givers: dict[int, dict[int, None]] = defaultdict(dict)
        # Bit n is set while some unprocessed bin can donate length n.
        self.on_offer = 0
        self.drained: set[int] = set()
        for bin_idx in range(len(self.bins)):
            self.offer(bin_idx)

    def fill(self, chunks: Sequence[int]) -> int:
        return sum(map(self.lengths.__getitem__, chunks))

    def parcels_of(self, chunks: Bin) -> dict[int, tuple]:
        """Map each total length reachable with one or two chunks to a subset with that length."""
        ordered = sorted(chunks, key=self.lengths.__getitem__)
        candidates = ordered[:2] + [
            b
            for a, b in zip(ordered, ordered[2:])
            if self.lengths[a] != self.lengths[b]
        ]
        pairs = {
            self.lengths[a] + self.lengths[b]: (a, b)
            for a, b in combinations(candidates, 2)
        }
        return pairs | {self.lengths[chunk]: (chunk,) for chunk in candidates}

    def offer(self, bin_idx: int) -> None:
        self.parcels[bin_idx] = self.parcels_of(self.bins[bin_idx])
        for length in self.parcels[bin_idx]:
            self.givers[length][bin_idx] = None
            self.on_offer |= 1 << length

    def withdraw(self, bin_idx: int) -> dict[int, tuple]:
        for length in self.parcels[bin_idx]:
            del self.givers[length][bin_idx]
            if not self.givers[length]:
                self.on_offer ^= 1 << length
        return self.parcels.pop(bin_idx)

    def improve(self, target: Bin) -> bool:
        """Apply the swap that adds the most to ``target``: up to two of its chunks for one or two from another bin."""
        free_space, gain, outgoing, incoming_length = (
            self.capacity - self.fill(target),
            0,
            (),
            0,
        )
        for length, chunks in ({0: ()} | self.parcels_of(target)).items():
            longest = (
                self.on_offer & ((2 << length + free_space) - 1)
            ).bit_length() - 1
            if longest - length > gain:
                gain, outgoing, incoming_length = longest - length, chunks, longest
        if gain:
            donor_idx = next(reversed(self.givers[incoming_length]))
            donor = self.bins[donor_idx]
            incoming = self.withdraw(donor_idx)[incoming_length]
            target[:] = [
                *(chunk for chunk in target if chunk not in outgoing),
                *incoming,
            ]
            donor[:] = [*(chunk for chunk in donor if chunk not in incoming), *outgoing]
            self.offer(donor_idx)
            self.drained.add(donor_idx)
        return gain > 0

    def run(self) -> bool:
        """Run the pass and return whether any swap was made."""
        changed = False
        for bin_idx, target in enumerate(self.bins):
            self.withdraw(bin_idx)
            # A donor bin may now be emptier than the bins after it, so defer it to the next pass.
            while bin_idx not in self.drained and self.improve(target):
                changed = True
        return changed


def refine_bins(bins: list[Bin], lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Swap and move chunks until no swap increases the sum of squared loads. Empty bins are dropped."""
    full, underfull, changed = [], [list(chunks) for chunks in bins], True
    while changed:
        loads = [sum(map(lengths.__getitem__, chunks)) for chunks in underfull]
        full += [
            chunks
            for chunks, load in zip(underfull, loads, strict=True)
            if load == capacity
        ]
        underfull = [
            chunks
            for chunks, load in zip(underfull, loads, strict=True)
            if 0 < load < capacity
        ]
        changed = _ExchangePass(underfull, lengths, capacity).run()
    return full + underfull
