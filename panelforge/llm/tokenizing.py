"""Encode documents using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from panelforge.llm.arrays import (
    column_to_numpy,
    lengths_to_offsets,
    pack_ragged,
    slice_by_weight,
    concat_ranges,
    row_sums,
    unpack_ragged,
)
from panelforge.llm.frames import select_id_and_text
from panelforge.llm.tasks import map_texts, repartition_if_small

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text per encoding batch. Each distinct word is encoded only once per batch.
SHARED_BYTES = 16 * 1024 * 1024

# Bytes of text per tokenizer call. The library uses about 100 times the input size in memory.
CALL_BYTES = 64 * 1024

# UTF-8 lead bytes of all whitespace and ASCII control characters.
WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class EncodedTexts:
    """Texts as dictionary-encoded word sequences, with the token IDs of each distinct word."""

    words: np.ndarray
    text_offsets: np.ndarray
    word_ids: np.ndarray
    word_offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return row_sums(
            np.diff(self.word_offsets).astype(np.int32)[self.words], self.text_offsets
        )

    def ids(self, rows: slice) -> np.ndarray:
        """Return the concatenated token IDs of the selected texts."""
        words = self.words[self.text_offsets[rows.start] : self.text_offsets[rows.stop]]
        starts = self.word_offsets[words]
        return self.word_ids[
            concat_ranges(starts, self.word_offsets[words + 1] - starts)
        ]


class Encoder:
    """Produce the same IDs as tokenizing each full text, without adding special tokens.

    A byte-level tokenizer never merges across a space that starts a word. Texts are split at those
    spaces and each distinct word is encoded once, which is several times faster. For other
    tokenizer types, each text is treated as a single word.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        pre_tokenizer = tokenizer.pre_tokenizer
        self.byte_level = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(byte in vocabulary for byte in ByteLevel.alphabet())
            and not any(
                " " in t.content or t.lstrip or t.rstrip for t in added_tokens.values()
            )
        )
        self.starts_word = np.full(256, self.byte_level)
        self.starts_word[WHITESPACE_LEAD_BYTES] = False
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in added_tokens.items():
            self.token_bytes[token_id] = len(token.content.encode())
            self.starts_word[token.content.encode()[0]] = False

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Encode a batch of non-null texts."""
        data, offsets = unpack_ragged(texts, np.uint8)
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_ragged(data, boundaries).dictionary_encode()
        encode_fn = self._encode_words if self.byte_level else self._encode_each
        text_offsets = np.searchsorted(boundaries, offsets)
        return EncodedTexts(
            column_to_numpy(words.indices), text_offsets, *encode_fn(words.dictionary)
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        is_start = np.zeros(len(data) + 1, bool)
        is_start[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & self.starts_word[
            data[1:]
        ]
        return is_start

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in concatenated chunks and recover word offsets from token byte lengths."""
        data, offsets = unpack_ragged(words, np.uint8)
        can_concat = self._word_starts(data)[offsets] & (
            np.diff(offsets, append=len(data)) > 1
        )
        can_concat[::256] = False
        ids, _ = self._encode_each(pack_ragged(data, offsets[~can_concat]))
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], []
        for rows in slice_by_weight(
            np.diff(unpack_ragged(texts, np.uint8)[1]), CALL_BYTES
        ):
            strings = texts[rows].cast(pa.string()).to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            lengths += map(len, encodings)
            flat_ids = itertools.chain.from_iterable(
                encoding.ids for encoding in encodings
            )
            ids.append(np.fromiter(flat_ids, np.uint32))
        return np.concatenate(ids), lengths_to_offsets(np.array(lengths, np.int64))


def map_encoded(
    docs: DataFrame,
    kernel: Callable[[pa.Array, EncodedTexts], Iterable[dict]],
    schema: str,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Apply a kernel to each batch of document IDs and encoded texts.

    ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in the directory given by the
    ``TOKENIZER_DIR`` environment variable. It is read on the driver and broadcast to the executors.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json_bc = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    encoder = None

    def encode_batch(batch):
        nonlocal encoder
        # Disable tokenizer threading, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder or Encoder(tokenizer_json_bc.value)
        return kernel(batch["doc_id"], encoder.encode(batch["text"]))

    texts_df = repartition_if_small(select_id_and_text(docs)).withColumn(
        "text", make_valid_utf8("text")
    )
    return map_texts(texts_df, encode_batch, schema, limit=SHARED_BYTES)
