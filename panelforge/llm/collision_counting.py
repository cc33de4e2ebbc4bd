"""Maximum inner product search over one index segment, using collision-counting LSH.

Vectors are scaled by the maximum norm and mapped onto the unit sphere with one extra coordinate, so
a larger inner product with a query means a smaller distance to it. For each random direction, the
vectors are stored in an array sorted by projection. A vector *collides* with a query in that array
if it lies in a window centred on the query's projection, with a width proportional to the search
radius. Vectors that reach the collision threshold are verified. To expand the search, the radius
grows and the same arrays are read with wider windows (virtual rehashing).

Each array is split into pages, with a prefix bitmap of the vectors before each page. A page-aligned
window is then the difference of two bitmaps, and collisions are counted for 64 vectors at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelforge.llm.arrays import concat_ranges

PAGES = 128
CALIBRATION_DRAWS = 2048

# Window half-width, in standard deviations of the projected distance of a vector at the radius.
HALF_WIDTH = 1.6

# Initial radius for a search with no known neighbours, and its growth factor per iteration.
FIRST_RADIUS, RADIUS_RATIO = 0.125, 1.25

# Batch sizes for collision counting (queries) and scoring (elements); both fit the CPU cache.
QUERIES_AT_ONCE, PRODUCTS_AT_ONCE = 256, 32_768


class Vectors(NamedTuple):
    """A batch of vectors of the same dimension, one per row of ``values``."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        """Return the vectors at the given row indices."""
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])


class Matches(NamedTuple):
    """Verified pairs: the query index, the vector id and their inner product."""

    query: np.ndarray = np.zeros(0, np.int64)
    vec_id: np.ndarray = np.zeros(0, np.int64)
    score: np.ndarray = np.zeros(0)


def top_k_matches(batches: Iterable[Matches], k: int) -> tuple[Matches, np.ndarray]:
    """Return each query's top k matches and their 1-based ranks, breaking ties by smaller id."""
    query, vec_id, score = map(np.concatenate, zip(Matches(), *batches))
    order = np.lexsort((vec_id, -score, query))
    rank = concat_ranges(1, np.bincount(query))
    order = order[rank <= k]
    return Matches(query[order], vec_id[order], score[order]), rank[rank <= k]


class HashFamily(NamedTuple):
    """Projection ``directions``, one per row, and the collision count required for verification."""

    directions: np.ndarray
    threshold: int


@dataclass(frozen=True)
class LshConfig:
    """The number of random projections and the target recall for vectors within the radius.

    More projections increase the counting cost but leave fewer candidates to verify. With a
    ``recall`` of 1, every vector is verified and the search is exact.
    """

    projections: int = 128
    recall: float = 0.95
    seed: int = 0

    def __post_init__(self) -> None:
        if not (1 <= self.projections <= 1024 and 0 < self.recall <= 1):
            raise ValueError(
                "Expected 1 to 1024 projections and a recall above 0 and up to 1"
            )

    def family(self, dimensions: int) -> HashFamily:
        """Build the projection directions and collision threshold for the given dimension.

        Directions are orthogonal where possible, so the collision count has lower variance than a
        binomial. The threshold is therefore calibrated on random difference vectors at the radius;
        it is independent of the data.
        """
        rng = np.random.default_rng(self.seed)
        augmented_dims = dimensions + 1
        width = min(augmented_dims, self.projections)
        gaussian = rng.normal(
            size=(math.ceil(self.projections / width), augmented_dims, width)
        )
        bases = np.linalg.qr(gaussian).Q.transpose(0, 2, 1).reshape(-1, augmented_dims)
        directions = math.sqrt(augmented_dims) * bases[: self.projections]

        differences = rng.normal(size=(augmented_dims, CALIBRATION_DRAWS))
        projected = directions @ differences / np.linalg.norm(differences, axis=0)
        collisions = (np.abs(projected) <= HALF_WIDTH).sum(axis=0)
        threshold = np.quantile(collisions, 1 - self.recall, method="lower")
        return HashFamily(directions, int(threshold) if self.recall < 1 else 0)


class IndexSegment:
    """An index of sorted projection arrays over a non-empty batch of vectors."""

    def __init__(self, vectors: Vectors, family: HashFamily):
        self.vectors = vectors
        self.longest = vectors.norms.max()
        self.directions, self.threshold = family
        extra_dim = np.sqrt(1 - (vectors.norms / self.longest) ** 2)
        projected = (
            self.directions
            @ np.column_stack([vectors.values / self.longest, extra_dim]).T
        )
        order = np.argsort(projected, axis=1)
        self.arrays = np.take_along_axis(projected, order, axis=1)

        count = len(vectors.ids)
        self.page_rows = math.ceil(count / PAGES)
        pages = np.zeros((len(order), PAGES + 1, math.ceil(count / 64)), np.uint64)
        page = (
            np.arange(len(order))[:, None] * (PAGES + 1)
            + np.arange(count) // self.page_rows
            + 1
        )
        words = page * pages.shape[2] + order // 64
        bits = 1 << (order % 64).view(np.uint64)
        np.add.at(pages.reshape(-1), words.ravel(), bits.ravel())
        self.before_page = np.bitwise_or.accumulate(pages, axis=1, out=pages)

    def search(
        self, queries: Vectors, min_scores: np.ndarray, k: int, skip_own: bool
    ) -> Matches:
        """Return each query's top k matches that reach its minimum score, which may be -inf."""
        feasible = np.flatnonzero(self._radius(min_scores, queries.norms) >= 0)
        results = []
        for rows in np.split(
            feasible, range(QUERIES_AT_ONCE, len(feasible), QUERIES_AT_ONCE)
        ):
            matches = self._widen(queries.take(rows), min_scores[rows], k, skip_own)
            results.append(matches._replace(query=rows[matches.query]))
        return Matches(*map(np.concatenate, zip(*results)))

    def colliding(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a bitmap of candidate vectors for each query (a column of ``centres``)."""

        def get_window(
            array: np.ndarray, before_page: np.ndarray, centre: np.ndarray
        ) -> np.ndarray:
            low = np.searchsorted(array, centre - HALF_WIDTH * radii)
            high = np.searchsorted(array, centre + HALF_WIDTH * radii, "right")
            return (
                before_page[-(-high // self.page_rows)]
                ^ before_page[low // self.page_rows]
            )

        return threshold_bitmaps(
            self.threshold, map(get_window, self.arrays, self.before_page, centres)
        )

    def _widen(
        self, queries: Vectors, min_scores: np.ndarray, k: int, skip_own: bool
    ) -> Matches:
        """Expand each query's radius until it covers every vector that could be in the top k."""
        centres = self.directions[:, :-1] @ (queries.values / queries.norms[:, None]).T
        radii = np.where(
            np.isneginf(min_scores),
            FIRST_RADIUS,
            self._radius(min_scores, queries.norms),
        )
        verified = np.zeros((len(radii), self.before_page.shape[2]), np.uint64)
        top_k, active = Matches(), np.arange(len(radii))
        while len(active):
            candidates = (
                self.colliding(centres[:, active], radii[active]) & ~verified[active]
            )
            verified[active] |= candidates
            query, row = _find_set_bits(candidates, len(self.vectors.ids))
            query = active[query]
            vec_id = self.vectors.ids[row]
            score = _products(queries.values, query, self.vectors.values, row)
            is_match = (score >= min_scores[query]) & ~(
                skip_own & (vec_id == queries.ids[query])
            )
            new_matches = Matches(query[is_match], vec_id[is_match], score[is_match])
            top_k, rank = top_k_matches([top_k, new_matches], k)

            min_scores[top_k.query[rank == k]] = top_k.score[rank == k]
            required_radii = self._radius(min_scores, queries.norms)
            active = active[radii[active] < required_radii[active]]
            radii = np.minimum(
                np.where(radii < 2, radii * RADIUS_RATIO, np.inf), required_radii
            )
        return top_k

    def _radius(self, scores: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Convert scores to distances, with a rounding tolerance; NaN for unreachable scores."""
        with np.errstate(invalid="ignore", over="ignore"):
            return np.sqrt(2 + 1e-12 - 2 * (scores / norms / self.longest))


def threshold_bitmaps(threshold: int, bitmaps: Iterable[np.ndarray]) -> np.ndarray:
    """Return the bits set in at least ``threshold`` of the bitmaps. Accepts 1 to 1024 bitmaps."""
    # Carry-save addition: each binary digit buffers two bitmaps; a third yields a sum and a carry.
    digits = [[] for _ in range(11)]
    for bitmap in bitmaps:
        for pending in digits:
            pending.append(bitmap)
            if len(pending) < 3:
                break
            total, bitmap = _full_adder(*pending)
            pending[:] = [total]
    carry = np.zeros_like(digits[0][0])
    meets_threshold = ~carry
    for bit, pending in enumerate(digits):
        digit, carry = _full_adder(carry, *pending)
        meets_threshold = (
            meets_threshold & digit if threshold >> bit & 1 else meets_threshold | digit
        )
    return meets_threshold


def _full_adder(a: np.ndarray, b=0, c=0) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _find_set_bits(bitmaps: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    bits = np.unpackbits(bitmaps.view(np.uint8), axis=1, count=width, bitorder="little")
    return np.divmod(np.flatnonzero(bits.view(bool)), width)


def _products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, others: np.ndarray
):
    """Compute inner products of row pairs. Unlike matmul, identical pairs get identical scores."""
    scores = np.zeros(len(rows))
    batch_size = max(1, PRODUCTS_AT_ONCE // left.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = (left[rows[batch]] * right[others[batch]]).sum(axis=1)
    return scores
