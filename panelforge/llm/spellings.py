"""A common interface for byte-level BPE and SentencePiece: text to token ids, and ids to bytes.

Both tokenizers expect texts with a leading space and treat special token strings as plain text.
"""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from panelforge.llm.arrays import (
    column_to_numpy,
    lengths_to_offsets,
    pack_ragged,
    slice_by_weight,
    unpack_ragged,
)
from panelforge.llm.tokenizing import CALL_BYTES, EncodedTexts, Encoder

# Printable bytes, which a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON definition."""

    def __init__(self, definition: bytes):
        # Disable tokenizer threads, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encoder = Encoder(definition.decode())
        if not self.encoder.byte_level:
            raise ValueError("Expected a byte-level tokenizer without a normalizer")
        tokenizer = self.encoder.tokenizer
        tokenizer.encode_special_tokens = True

        codepoint_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)), start=0x100)
        )
        token_bytes = [b""] * len(self.encoder.token_bytes)
        added_tokens = tokenizer.get_added_tokens_decoder()
        for token, token_id in tokenizer.get_vocab().items():
            is_added = token_id in added_tokens
            token_bytes[token_id] = (
                token.encode()
                if is_added
                else token.translate(codepoint_to_byte).encode("latin1")
            )
        self.spellings = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode each text as token ids."""
        return self.encoder.encode(texts)


class PieceTokenizer:
    """A SentencePiece tokenizer, whose model prepends its own leading space to each text.

    Unless the vocabulary has a piece that spans two words, texts are split on single spaces and each
    distinct word is encoded once, which gives the same ids in a third of the time.
    """

    def __init__(self, definition: bytes):
        self.model = SentencePieceProcessor(model_proto=definition)
        token_bytes = list(map(self._spelling, range(self.model.vocab_size())))
        self.spellings = pa.array(token_bytes, pa.binary())
        self.spans_words = any(b" " in piece.lstrip(b" ") for piece in token_bytes)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode each text as token ids."""
        data, offsets = unpack_ragged(texts, np.uint8)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.spans_words:
            can_end_word = ~is_space & (data != SPACE_MARK.encode()[-1])
            is_boundary[1:-2] = can_end_word[:-2] & is_space[1:-1] & ~is_space[2:]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_ragged(data, boundaries).dictionary_encode()

        ids, lengths = [np.zeros(0, np.uint32)], []
        for batch_slice in slice_by_weight(
            np.diff(unpack_ragged(words.dictionary, np.uint8)[1]), CALL_BYTES
        ):
            stripped_words = [
                word[1:] for word in words.dictionary[batch_slice].to_pylist()
            ]
            encoded = self.model.encode(stripped_words, num_threads=1)
            lengths += map(len, encoded)
            ids.append(np.fromiter(itertools.chain.from_iterable(encoded), np.uint32))
        word_offsets = lengths_to_offsets(np.array(lengths, np.int64))
        text_offsets = np.searchsorted(boundaries, offsets)
        return EncodedTexts(
            column_to_numpy(words.indices),
            text_offsets,
            np.concatenate(ids),
            word_offsets,
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self.model.id_to_piece(token_id)
        if self.model.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(SPACE_MARK, " ").encode()


def load_tokenizer(definition: bytes) -> ByteLevelTokenizer | PieceTokenizer:
    """Load a tokenizer from file contents: byte-level BPE if JSON, otherwise SentencePiece."""
    is_json = definition.startswith(b"{")
    return ByteLevelTokenizer(definition) if is_json else PieceTokenizer(definition)
