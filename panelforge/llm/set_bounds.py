"""Bounds implied by a Jaccard threshold for sets sorted by a global token order."""

from __future__ import annotations

from fractions import Fraction

import numpy as np


def threshold_to_ratio(threshold: float) -> tuple[int, int]:
    """Convert a threshold to (numerator, denominator) so rounding cannot drop borderline pairs."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()


def max_match_size(
    size: np.ndarray, position: np.ndarray, ratio: tuple[int, int]
) -> np.ndarray:
    """Return the maximum size of a matching set whose first common token is at ``position``.

    Sets of sizes m and n need an overlap of (m + n) t / (1 + t), and tokens before ``position``
    cannot contribute. Checking this bound in both directions applies the positional and length filters.
    """
    numerator, denominator = ratio
    return (size - position) * (numerator + denominator) // numerator - size
