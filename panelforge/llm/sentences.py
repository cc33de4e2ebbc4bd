"""Sentence splitting and word normalisation that reverses simple word obfuscation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelforge.llm.arrays import (
    column_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_ragged,
    concat_ranges,
    run_start_mask,
    unpack_ragged,
)
from panelforge.llm.words import split_lines, split_words

# Maximum words per sentence. Longer spans without terminal punctuation are split at this length.
SENTENCE_WORDS = 32

# Word boundary markers let the kernel distinguish prefixes and suffixes from inner substrings.
BEGIN, END = "^^", "$"


class Sentences:
    """A batch of texts split into sentences. ``words`` holds indices into ``vocabulary``,
    ``offsets`` delimits sentences in ``words``, and ``text_offsets`` delimits each text's sentences.

    Words are lowercased and stripped of non-alphanumeric characters, and three or more consecutive
    single-character tokens are merged into one word. Words are deduplicated within each sentence,
    so repeating a benign word has no effect.
    """

    def __init__(self, texts: pa.Array, max_words: int = SENTENCE_WORDS):
        lines, line_offsets = split_lines(texts)
        tokens, token_offsets = _merge_spelled_out_words(*split_words(lines))
        tokens = tokens.dictionary_encode()
        distinct_tokens = tokens.dictionary.cast(pa.string())
        token_ids = column_to_numpy(tokens.indices)
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(distinct_tokens), r"[^\pL\pM\pN]+", ""
        )
        words = pc.binary_join_element_wise(
            BEGIN, normalised, END, ""
        ).dictionary_encode()
        self.vocabulary = words.dictionary

        ends_sentence = column_to_numpy(
            pc.match_substring_regex(distinct_tokens, r"[.!?]$")
        )
        starts_sentence = np.append(True, ends_sentence[token_ids])
        starts_sentence[token_offsets] = True
        boundaries = np.flatnonzero(starts_sentence)
        n_splits = (np.diff(boundaries) - 1) // max_words
        starts_sentence[
            np.repeat(boundaries[:-1], n_splits)
            + max_words * concat_ranges(1, n_splits)
        ] = True
        boundaries = np.flatnonzero(starts_sentence)
        self.text_offsets = np.searchsorted(boundaries, token_offsets[line_offsets])

        pairs = np.sort(
            offsets_to_row_indices(boundaries) << 32
            | column_to_numpy(words.indices)[token_ids]
        )
        pairs = pairs[run_start_mask(pairs)]
        self.words = pairs.astype(np.int32)
        self.offsets = np.searchsorted(pairs, np.arange(len(boundaries)) << 32)

    def words_of(self, sentence_idx: int) -> pa.Array:
        """Return the distinct words of one sentence."""
        return self.vocabulary.take(
            self.words[self.offsets[sentence_idx] : self.offsets[sentence_idx + 1]]
        )


def _merge_spelled_out_words(
    tokens: pa.Array, line_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    data, byte_offsets = unpack_ragged(tokens, np.uint8)
    is_single_char = np.diff(byte_offsets) == 1
    between_singles = np.append(False, is_single_char) & np.append(
        is_single_char, False
    )
    between_singles[line_offsets] = False
    merge_mask = between_singles & (
        np.roll(between_singles, 1) | np.roll(between_singles, -1)
    )
    return (
        pack_ragged(data, byte_offsets[~merge_mask]),
        lengths_to_offsets(~merge_mask)[line_offsets],
    )
