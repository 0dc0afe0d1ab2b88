"""Plan how to pack pieces into sequences, using only the histogram of piece lengths.

A plan is a list of length patterns, each with the number of sequences that use it. A pattern is repeated until one
of its lengths is exhausted, so the plan size depends on the sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Cutoffs as fractions of the capacity. Pieces up to the cutoff never start an exact-fit sequence; best fit packs them.
BEST_FIT_CUTOFFS = (0, 3 / 8, 1 / 2, 5 / 8, 3 / 4, 7 / 8)


class PackingPattern(NamedTuple):
    lengths: tuple[int, ...]
    copies: int


class PieceInventory:
    """Counts of unpacked pieces, with an index from each sum to the pairs and triples of lengths that add up to it.

    Index entries are built lazily on the first lookup of a sum. Counts only decrease, so an entry that becomes
    unavailable is pruned permanently.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._pairs: dict[int, np.ndarray] = {}
        self._triples: dict[int, int] = {}

    def copies(self, lengths: tuple[int, ...]) -> int:
        """Return how many copies of this combination of lengths the remaining pieces can supply."""
        return min(
            int(self.counts[length]) // needed
            for length, needed in Counter(lengths).items()
        )

    def take(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove as many copies of this combination of lengths as possible and return the resulting pattern."""
        pattern = PackingPattern(lengths, self.copies(lengths))
        for length in lengths:
            self.counts[length] -= pattern.copies
        return pattern

    def longest(self, limit: int, reserved: tuple[int, ...] = ()) -> int | None:
        """Return the longest available length up to ``limit``, excluding the ``reserved`` pieces, or None."""
        lengths = np.flatnonzero(self.counts[: limit + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.counts[length] > reserved.count(length)
            ),
            None,
        )

    def complement(self, gap: int, reserved: tuple[int, ...]) -> tuple[int, ...] | None:
        """Return one to three available lengths that sum to ``gap``, excluding the ``reserved`` pieces, or None."""
        return next(
            (
                lengths
                for lengths in self._combinations(gap)
                if self.copies(reserved + lengths)
            ),
            None,
        )

    def _combinations(self, total: int):
        yield (total,)
        for longer in self._pairs_of(total)[::-1].tolist():
            yield longer, total - longer
        # The index stores a lower bound on the longest length in any remaining triple with this sum.
        lower_bound = self._triples.get(total, -(-total // 3))
        self._triples[total] = total
        for longest in (
            lower_bound + np.flatnonzero(self.counts[lower_bound : max(total - 1, 0)])
        ).tolist():
            middles = self._pairs_of(total - longest)
            for middle in middles[middles <= longest].tolist():
                self._triples[total] = min(self._triples[total], longest)
                yield longest, middle, total - longest - middle

    def _pairs_of(self, total: int) -> np.ndarray:
        """Return the longer length of each available pair that sums to ``total``."""
        longer = (
            self._pairs[total]
            if total in self._pairs
            else np.arange((total + 1) // 2, total)
        )
        if len(longer):
            longer = self._pairs[total] = longer[
                (self.counts[longer] > 0) & (self.counts[total - longer] > 0)
            ]
        return longer


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that use exactly the given number of pieces of each length.

    Starting from the longest piece, each gap is filled exactly with up to three pieces where possible, and the
    remainder is packed by best fit. Exact fits can leave a remainder that packs poorly, so several cutoffs for
    switching to best fit are tried and the plan with the fewest sequences is returned.
    """
    plans = (
        _build_plan(counts, capacity, int(fraction * capacity))
        for fraction in BEST_FIT_CUTOFFS
    )
    return min(plans, key=lambda plan: sum(pattern.copies for pattern in plan))


def _build_plan(
    counts: Mapping[int, int], capacity: int, best_fit_cutoff: int
) -> list[PackingPattern]:
    inventory = PieceInventory(counts, capacity)
    plan = []
    for length in range(capacity, best_fit_cutoff, -1):
        while inventory.counts[length] and (
            lengths := _fill_sequence(length, inventory, capacity)
        ):
            plan.append(inventory.take(lengths))
    return plan + best_fit(
        {length: int(n) for length, n in enumerate(inventory.counts) if n}, capacity
    )


def _fill_sequence(
    length: int, inventory: PieceInventory, capacity: int
) -> tuple[int, ...] | None:
    """Fill a sequence that starts with ``length``. Without an exact fit, add the longest piece that fits and retry."""
    lengths = (length,)
    while gap := capacity - sum(lengths):
        if complement := inventory.complement(gap, lengths):
            return lengths + complement
        if not (filler := inventory.longest(gap, lengths)):
            # A piece over half the capacity needs its own sequence anyway. Shorter ones may still fill another gap.
            return lengths if 2 * length > capacity else None
        lengths += (filler,)
    return lengths


def best_fit(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces with best-fit decreasing, processing identical sequences as one batch."""
    bins: list[tuple[int, PackingPattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_idx = bisect_left(bins, (length,))
            free_space, (lengths, copies) = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, ((), remaining))
            )
            per_bin = min(free_space // length, remaining)
            n_filled = min(copies, remaining // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    PackingPattern(lengths + (length,) * per_bin, n_filled),
                ),
            )
            if lengths and n_filled < copies:
                insort(bins, (free_space, PackingPattern(lengths, copies - n_filled)))
            remaining -= n_filled * per_bin
    return [pattern for _, pattern in bins]
