"""Online detection of periodic runs in a stream of words.

A *square* (tandem repeat) is a span of q words followed by the same q words. If q >= 2B - 1, its
first half contains a full block of B words that ends at a multiple of B. So for each power of two
B, every completed block is checked for a repeat 2B - 1 to 4B - 2 words later. Two blocks of each
size are active at any time, and each appended word compares them with the stream's new suffix of
that size.

A block match starts a comparison of the stream with itself at lag q, which later words extend until
the first mismatch. Once the span reaches 2q words, each matching word completes a new square, and
these squares merge into one run. Spans are compared by 64-bit fingerprints, so n words take
O(n log n) steps regardless of how repetitive they are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from panelforge.llm.arrays import GOLDEN_RATIO_64, mix64, run_start_mask


class PeriodicSpans(NamedTuple):
    """Word spans ``[start, end)`` in which words ``period`` positions apart are equal."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, indices: np.ndarray) -> PeriodicSpans:
        """Select spans by index array or boolean mask."""
        return PeriodicSpans(
            self.start[indices], self.end[indices], self.period[indices]
        )


def concat_spans(parts: list[PeriodicSpans]) -> PeriodicSpans:
    """Concatenate several collections of spans."""
    return PeriodicSpans(*map(np.concatenate, zip(*parts)))


class PeriodicRunDetector:
    """Detect runs in up to ``capacity`` words, appended incrementally as non-zero 64-bit hashes.

    A run is a span that contains its smallest period at least twice and cannot be extended in
    either direction. All runs with a period up to ``max_period`` are found.
    """

    def __init__(self, capacity: int, max_period: int):
        num_levels = max(1, (max_period + 1).bit_length() - 1)
        # Entry [k, n] hashes the last 2 ** k of the first n words; 0 means before the stream start.
        self.suffixes = np.zeros((num_levels, capacity + 1), np.uint64)
        self.longest_period, self.size = max_period, 0
        self.comparisons = PeriodicSpans(*np.zeros((3, 0), np.int64))

    def append(self, words: np.ndarray) -> PeriodicSpans:
        """Append words to the stream and return the runs they terminate."""
        positions = np.arange(self.size + 1, self.size + len(words) + 1)
        new_slice, new_hashes = slice(self.size + 1, self.size + len(words) + 1), words
        self.size += len(words)
        candidates = [self.comparisons]
        for level, suffixes in enumerate(self.suffixes):
            suffixes[new_slice] = new_hashes
            candidates += [
                self._catch(level, positions, new_hashes, lag) for lag in (2, 3)
            ]
            new_hashes = mix64(
                new_hashes
                + GOLDEN_RATIO_64 * suffixes.take(positions - (1 << level), mode="clip")
            )
        extended = self._advance(concat_spans(candidates))
        self.comparisons = extended.take(extended.end == self.size)
        return _filter_to_runs(extended.take(extended.end < self.size))

    def open_runs(self) -> PeriodicSpans:
        """Return the runs that reach the latest word; each ends in a square that word completed."""
        return _filter_to_runs(self.comparisons)

    def _catch(
        self, level: int, positions: np.ndarray, hashes: np.ndarray, lag: int
    ) -> PeriodicSpans:
        """Start a comparison wherever the suffix matches the block ending ``lag`` blocks ago."""
        suffixes = self.suffixes[level]
        block_size = 1 << level
        block_end = (positions + (1 - lag * block_size)) & -block_size
        matches = np.flatnonzero(hashes == suffixes.take(block_end, mode="clip"))
        end = positions[matches]
        prev_end = block_end[matches]
        # If the preceding block also matched at this distance, the comparison has already started.
        is_new = suffixes[end - block_size] != suffixes[prev_end - block_size]
        is_new &= end - prev_end <= self.longest_period
        end, prev_end = end[is_new], prev_end[is_new]

        match_len = np.full(len(end), block_size)
        for lower_level in reversed(range(level if len(end) else 0)):
            lower_hashes = self.suffixes[lower_level]
            match_len += (
                lower_hashes[end - match_len] == lower_hashes[prev_end - match_len]
            ) * (1 << lower_level)
        return PeriodicSpans(prev_end - match_len, end, end - prev_end)

    def _advance(self, comparisons: PeriodicSpans) -> PeriodicSpans:
        """Extend each span to its first mismatch, using decreasing power-of-two strides."""
        start, end, period = comparisons
        for level, suffixes in reversed(list(enumerate(self.suffixes))):
            active, stride = np.arange(len(end)), 1 << level
            while len(active):
                active = active[end[active] + stride <= self.size]
                next_end = end[active] + stride
                active = active[
                    suffixes[next_end] == suffixes[next_end - period[active]]
                ]
                end[active] += stride
        return PeriodicSpans(start, end, period)


def _filter_to_runs(spans: PeriodicSpans) -> PeriodicSpans:
    """Keep the spans that contain a square, deduplicated to the smallest period.

    Multiples of a run's period produce spans with the same start and end.
    """
    squares = spans.take(spans.end - spans.start >= 2 * spans.period)
    squares = squares.take(np.lexsort((squares.period, squares.end, squares.start)))
    return squares.take(run_start_mask(squares.start, squares.end))
