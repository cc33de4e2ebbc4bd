"""Bin packing on a length histogram. Runtime depends on the capacity, not the number of pieces."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Number of backtracking steps over which exact fills are undone, most recent first.
UNDO_STEPS = 8


class PackingPattern(NamedTuple):
    """The piece lengths in a sequence, and the number of sequences that use this combination."""

    lengths: tuple[int, ...]
    times: int


def plan_packing(counts: np.ndarray) -> list[PackingPattern]:
    """Pack ``counts[n]`` pieces of each length n into sequences of ``len(counts) - 1`` tokens.

    In descending order of length, each piece is combined with others that fill the sequence
    exactly, as many times as the counts allow. Leftover pieces are packed by best-fit decreasing.
    The greedy pass may have used up the pieces that the leftovers needed, so unless the plan meets
    the lower bound on the number of sequences, further plans are tried: one that prioritises the
    leftovers, then ones that undo progressively more exact fills. The first plan with the fewest
    sequences is returned.
    """
    lower_bound = -(-int(counts @ np.arange(len(counts))) // (len(counts) - 1))
    plans = []
    for plan in _generate_candidate_plans(counts):
        plans.append(plan)
        if sequence_count(plan) == lower_bound:
            break
    return min(plans, key=sequence_count)


def sequence_count(plan: list[PackingPattern]) -> int:
    """Return the number of sequences in a plan."""
    return sum(pattern.times for pattern in plan)


def _generate_candidate_plans(counts: np.ndarray) -> Iterator[list[PackingPattern]]:
    """Yield plans that combine exact fills with best fit. The last plan uses best fit only."""
    order = np.flatnonzero(counts)[::-1].tolist()
    exact_patterns, residual = _fill_exactly(counts, order)
    yield exact_patterns + best_fit_decreasing(residual)
    retry_patterns, retry_residual = _fill_exactly(
        counts, sorted(order, key=lambda length: -residual[length])
    )
    yield retry_patterns + best_fit_decreasing(retry_residual)

    step = -(-len(exact_patterns) // UNDO_STEPS)
    while exact_patterns:
        for lengths, num_sequences in exact_patterns[-step:]:
            np.add.at(residual, list(lengths), num_sequences)
        del exact_patterns[-step:]
        yield exact_patterns + best_fit_decreasing(residual)


def _fill_exactly(
    counts: np.ndarray, order: list[int]
) -> tuple[list[PackingPattern], np.ndarray]:
    """Return patterns that fill a sequence exactly, and the counts of the leftover pieces."""
    index, patterns = SubsetSumIndex(counts), []
    for first_length in order:
        while index.counts[first_length] and (
            lengths := index.exact_fill(first_length)
        ):
            required_counts = Counter(lengths)
            num_sequences = min(
                int(index.counts[length]) // count
                for length, count in required_counts.items()
            )
            for length, count in required_counts.items():
                index.add(length, -count * num_sequences)
            patterns.append(PackingPattern(lengths, num_sequences))
    return patterns, index.counts


class SubsetSumIndex:
    """An index of the remaining pieces for subset-sum lookups of up to three lengths.

    Sums are small integers, so arrays serve as hash tables: ``counts`` for single pieces and
    ``pairs`` for pair sums. A triple is found as a single piece whose complement is in ``pairs``.
    """

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.counts = np.zeros(len(counts), np.int64)
        self.pairs = np.zeros(2 * len(counts), np.int64)
        for length in np.flatnonzero(counts):
            self.add(length, counts[length])

    def add(self, length: int, delta: int) -> None:
        """Add ``delta`` pieces of this length (negative to remove) and update the pair sums."""
        old_count = int(self.counts[length])
        new_count = old_count + int(delta)
        self.counts[length] = 0
        if presence_delta := (new_count > 0) - (old_count > 0):
            self.pairs[length : length + len(self.counts)] += presence_delta * (
                self.counts > 0
            )
        self.pairs[2 * length] += (new_count > 1) - (old_count > 1)
        self.counts[length] = new_count

    def exact_fill(self, first_length: int) -> tuple[int, ...]:
        """Return available lengths, including ``first_length``, that sum to the capacity.

        While no combination of up to three pieces fills the gap, greedily add the longest piece
        that fits. Return an empty tuple if no exact fill is found.
        """
        reserved = []
        gap = self.capacity
        complement = None
        candidates = [first_length]
        while complement is None and len(candidates):
            reserved.append(int(candidates[-1]))
            self.add(reserved[-1], -1)
            gap -= reserved[-1]
            complement = self._complement(gap)
            candidates = np.flatnonzero(self.counts[:gap])
        for length in reserved:
            self.add(length, 1)
        return (
            ()
            if complement is None
            else tuple(sorted([*reserved, *complement], reverse=True))
        )

    def _complement(self, gap: int) -> tuple[int, ...] | None:
        if not gap:
            return ()
        return (gap,) if self.counts[gap] else self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> tuple[int, int] | None:
        """Return the most balanced pair summing to ``gap``, saving short pieces for small gaps."""
        if not self.pairs[gap]:
            return None
        shorter = np.arange(gap // 2 + 1)
        is_available = (self.counts[shorter] > (2 * shorter == gap)) & (
            self.counts[gap - shorter] > 0
        )
        length = int(np.flatnonzero(is_available)[-1])
        return gap - length, length

    def _triple(self, gap: int) -> tuple[int, int, int] | None:
        candidates = np.flatnonzero(
            (self.counts[: gap + 1] > 0) & (self.pairs[gap::-1] > 0)
        )
        for length in candidates[
            np.argsort(abs(3 * candidates - gap), kind="stable")
        ].tolist():
            self.add(length, -1)
            pair = self._pair(gap - length)
            self.add(length, 1)
            if pair:
                return length, *pair
        return None


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    capacity = len(counts) - 1
    patterns_by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    patterns_by_gap[capacity].append(PackingPattern((), int(counts.sum())))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            gap = next(
                gap for gap in range(length, capacity + 1) if patterns_by_gap.get(gap)
            )
            lengths, num_sequences = patterns_by_gap[gap].pop()
            per_sequence = min(gap // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            patterns_by_gap[gap - per_sequence * length].append(
                PackingPattern(lengths + (length,) * per_sequence, num_used)
            )
            if num_used < num_sequences:
                patterns_by_gap[gap].append(
                    PackingPattern(lengths, num_sequences - num_used)
                )
            remaining -= num_used * per_sequence
    return [
        pattern
        for patterns in patterns_by_gap.values()
        for pattern in patterns
        if pattern.lengths
    ]
