"""A gap-weighted subsequence kernel between words (Lodhi et al., "Text Classification using String
Kernels", 2002).

Two words are similar if they share three-byte subsequences, whose weights decay with each skipped
byte. This makes the similarity robust to inserted, repeated or deleted letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from panelforge.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_weight,
    concat_ranges,
    run_start_mask,
    unpack_ragged,
)

# Maximum bytes a subsequence may skip. The cap keeps the cost linear in word length.
MAX_SKIPPED = 2
DECAY = 0.75

# Exponent on the cosine similarity, so that the many weak matches in a sentence do not accumulate.
DEGREE = 3

BATCH_BYTES = 16 * 1024


def subsequence_features(
    words: pa.Array, max_skipped: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse vectors as (word index, 24-bit subsequence, weight) arrays."""
    data, offsets = unpack_ragged(words, np.uint8)
    data, word_idx = data.astype(np.int64), offsets_to_row_indices(offsets)
    remaining_bytes = offsets[word_idx + 1] - np.arange(len(data)) - 1
    key_prefixes = word_idx << 32 | data << 24
    keys = []
    for skipped in range(max_skipped + 1):
        start = np.flatnonzero(remaining_bytes >= skipped + 2)
        partial_keys = key_prefixes[start] | data[start + skipped + 2] << 8 | skipped
        keys += [
            partial_keys | data[start + middle] << 16
            for middle in range(1, skipped + 2)
        ]
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys >> 8))
    weights = np.add.reduceat((DECAY ** np.arange(256))[keys & 255], run_starts)
    word_idx = keys[run_starts] >> 32
    codes = keys[run_starts] >> 8 & 0xFFFFFF
    return (
        word_idx,
        codes,
        (weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx]).astype(
            np.float32
        ),
    )


class LandmarkKernel:
    """Subsequence kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: list[str], max_skipped: int = MAX_SKIPPED):
        if not 0 <= max_skipped < 256:
            raise ValueError("A subsequence can skip 0 to 255 bytes")
        self.count = len(landmarks)
        self.max_skipped = max_skipped
        landmark_idx, codes, weights = subsequence_features(
            pa.array(landmarks, pa.string()), max_skipped
        )
        order = np.argsort(codes, kind="stable")
        self.landmark = landmark_idx[order]
        self.weight = weights[order]
        unique_codes, lengths = np.unique(codes, return_counts=True)
        # Posting list 0 is empty and is used for subsequences that occur in no landmark.
        self.list_of = np.zeros(2**24, np.min_scalar_type(len(unique_codes)))
        self.list_of[unique_codes] = np.arange(1, len(unique_codes) + 1)
        self.lengths = np.append(0, lengths)
        self.starts = lengths_to_offsets(self.lengths)

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per word and one column per landmark."""
        word_idx, codes, weights = subsequence_features(words, self.max_skipped)
        list_ids = self.list_of[codes]
        lengths = self.lengths[list_ids]
        postings = concat_ranges(self.starts[list_ids], lengths)
        cosines = np.zeros(len(words) * self.count, np.float32)
        flat_idx = np.repeat(word_idx * self.count, lengths) + self.landmark[postings]
        np.add.at(
            cosines, flat_idx, np.repeat(weights, lengths) * self.weight[postings]
        )
        values = cosines.copy()
        for _ in range(DEGREE - 1):
            values *= cosines
        return values.reshape(len(words), self.count)

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ weights`` in batches, without materializing the full matrix."""
        sums = np.zeros(len(words))
        weights = weights.astype(np.float32)
        for rows in slice_by_weight(
            np.diff(unpack_ragged(words, np.uint8)[1]), BATCH_BYTES
        ):
            sums[rows] = self.matrix(words[rows]) @ weights
        return sums
