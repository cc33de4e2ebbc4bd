"""Split batches of texts into lines and words. Null texts are treated as empty strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelforge.llm.arrays import hash_strings, column_to_numpy, lengths_to_offsets


def split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on newlines and return the flattened lines with per-text offsets."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return lines.flatten(), lengths_to_offsets(column_to_numpy(lines.value_lengths()))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words with per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    offsets = lengths_to_offsets(column_to_numpy(word_lists.value_lengths()))
    non_empty = column_to_numpy(pc.binary_length(words)) > 0
    if non_empty.all():
        return words, offsets
    return words.filter(non_empty), lengths_to_offsets(non_empty)[offsets]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of the ASCII-lowercased words, with per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    return hash_strings(words), offsets
