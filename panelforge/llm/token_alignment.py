"""Align the tokens that two tokenizers produce for the same texts.

Distilling one model into another, or transferring embeddings to a new vocabulary, requires knowing
which tokens cover the same bytes. An A token and a B token that end at the same byte are *linked*,
and the links split both sequences into *groups* that decode to the same bytes.

Each task does its work in Arrow: it flattens the ID lists, computes token end offsets as
per-document cumulative sums of byte lengths, and finds links with a hash join on document and end
offset. ID pairs are counted per task, and only those counts are shuffled. One of two linked tokens
is always a suffix of the other, so the number of distinct pairs is bounded by the vocabularies
rather than the corpus.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    try_validate_utf8,
    when,
)

from panelforge.llm.arrays import (
    column_to_numpy,
    lengths_to_offsets,
    pack_ragged,
    slice_by_weight,
    row_sums,
    unpack_ragged,
)
from panelforge.llm.frames import select_id_and_text
from panelforge.llm.spellings import load_tokenizer
from panelforge.llm.tasks import map_texts, repartition_if_small, store
from panelforge.llm.tokenizing import DEFAULT_TOKENIZER

DEFAULT_TOKENIZER_FILES = (DEFAULT_TOKENIZER, "piece_bpe_32k.model")

PACKED_COLUMNS = ["a_ids", "b_ids", "a_linked", "b_linked"]
ALIGNED_SCHEMA = f"doc_id long, n_a long, n_b long, n_groups long, {' binary, '.join(PACKED_COLUMNS)} binary"
PAIR_KEY = ["a_id", "b_id"]

# Bytes of text per encoding batch. Each tokenizer encodes each distinct word once per batch.
SHARED_BYTES = 8 * 1024 * 1024

# Bytes of text or IDs processed at a time, small enough for a hash table to fit in the CPU cache.
JOIN_BYTES = 128 * 1024


class AlignmentSide(NamedTuple):
    """One tokenizer's IDs for a batch, with document offsets and the indices of linked tokens."""

    ids: np.ndarray
    offsets: np.ndarray
    links: np.ndarray

    def group_offsets(self) -> np.ndarray:
        """Return each document's offsets into the links, which are also its group offsets."""
        return np.searchsorted(self.links, self.offsets)

    def groups(self) -> pa.Array:
        """Return the list of token IDs in each group."""
        return pa.ListArray.from_arrays(
            np.append(0, self.links + 1), self.ids.astype(np.int32)
        )


@dataclass(frozen=True)
class Alignments:
    """A materialized ``table`` with ``doc_id``, ``n_a``, ``n_b`` and ``n_groups`` per document.

    The remaining columns are packed as binary to avoid per-token overhead in Spark: ``a_ids`` and
    ``b_ids`` hold integers of ``id_type``, and ``a_linked`` and ``b_linked`` hold one bit per token,
    most significant first, that is set if the token ends a group. Use the methods to decode them.
    """

    table: DataFrame
    id_type: np.dtype
    vocabulary_size: int

    def groups(self) -> Column:
        """Return a column of each row's groups in order, as structs of ID lists ``a`` and ``b``."""
        id_type = self.id_type

        @arrow_udf("array<struct<a: array<int>, b: array<int>>>")
        def groups(*packed: pa.Array) -> pa.Array:
            chunks = []
            for a, b in unpack_sides(packed, id_type):
                group_structs = pa.StructArray.from_arrays(
                    [a.groups(), b.groups()], ["a", "b"]
                )
                chunks.append(
                    pa.ListArray.from_arrays(a.group_offsets(), group_structs)
                )
            return pa.concat_arrays(chunks)

        return groups(*PACKED_COLUMNS)

    def link_counts(self) -> DataFrame:
        """Count the ``links`` in the corpus for each ``(a_id, b_id)`` pair.

        ``is_best`` flags the most frequently linked A IDs for each B ID, including ties.
        """
        id_type = self.id_type

        def count_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = []
            for batch in batches:
                sides = unpack_sides(batch.columns, id_type)
                pairs = [
                    pa.table([a.ids[a.links], b.ids[b.links]], PAIR_KEY)
                    for a, b in sides
                ]
                counts.append(_aggregate_by_pair(pairs, ([], "count_all")))
                counts = [_aggregate_by_pair(counts, ("links", "sum"))]
            arrow_schema = pa.schema(dict.fromkeys([*PAIR_KEY, "links"], pa.int64()))
            return (
                batch
                for table in counts
                for batch in table.cast(arrow_schema).to_batches()
            )

        schema = "a_id long, b_id long, links long"
        partial_counts = self.table.select(PACKED_COLUMNS).mapInArrow(
            count_partition, schema
        )
        max_links = F.max("links").over(Window.partitionBy("b_id"))
        total_counts = partial_counts.groupBy(*PAIR_KEY).agg(
            F.sum("links").alias("links")
        )
        return total_counts.withColumn("is_best", col("links") == max_links)

    def agreement(self, link_counts: DataFrame) -> Column:
        """Return a column scoring each row's links against counts from this or another corpus.

        ``n_best`` is the number of links whose pair is flagged ``is_best``, and ``count_sum`` is
        the sum of the pair counts over all links; missing pairs count as 0. The counts are small
        enough to broadcast: there is at most one per byte of the two vocabularies.
        """
        counts = link_counts.select(*PAIR_KEY, "links", "is_best").toArrow()
        id_type = self.id_type
        keys = _pair_keys(
            column_to_numpy(counts["a_id"]), column_to_numpy(counts["b_id"])
        )
        values = [
            np.append(column_to_numpy(counts[name]), 0) for name in ("is_best", "links")
        ]
        lookup_bc = self.table.sparkSession.sparkContext.broadcast((keys, values))

        @arrow_udf("n_best long, count_sum long")
        def agreement(*packed: pa.Array) -> pa.Array:
            (keys, values), chunks = lookup_bc.value, []
            for a, b in unpack_sides(packed, id_type, 16 * JOIN_BYTES):
                matches = pc.index_in(
                    _pair_keys(a.ids[a.links], b.ids[b.links]), pa.array(keys)
                )
                indices = column_to_numpy(matches.fill_null(len(keys)))
                sums = [row_sums(value[indices], a.group_offsets()) for value in values]
                chunks.append(pa.StructArray.from_arrays(sums, ["n_best", "count_sum"]))
            return pa.concat_arrays(chunks)

        return agreement(*PACKED_COLUMNS)


def align_tokens(
    docs: DataFrame, a_file: str | None = None, b_file: str | None = None
) -> Alignments:
    """Encode each space-prefixed text with two tokenizers and link tokens with equal end offsets.

    Each file is a byte-level BPE from the ``tokenizers`` library or a SentencePiece model. They
    default to ``DEFAULT_TOKENIZER_FILES`` in the directory given by the ``TOKENIZER_DIR``
    environment variable. No special tokens are added, and special token strings in the input are
    treated as plain text.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte
    for byte. Long texts are not truncated. Null IDs are kept, duplicate rows are each aligned and
    counted, and empty input produces no rows. Other columns are ignored.
    """
    definitions = [
        Path(file or Path(os.environ["TOKENIZER_DIR"], default)).read_bytes()
        for file, default in zip((a_file, b_file), DEFAULT_TOKENIZER_FILES)
    ]
    vocabulary_size = max(
        len(load_tokenizer(definition).spellings) for definition in definitions
    )
    id_type = np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")
    definitions_bc = docs.sparkSession.sparkContext.broadcast(definitions)
    tokenizers = []

    def align(batch: pa.RecordBatch) -> Iterator[dict]:
        tokenizers[:] = tokenizers or map(load_tokenizer, definitions_bc.value)
        return _align_batch(batch, tokenizers, id_type)

    valid_text = coalesce(try_validate_utf8("text"), lit(""))
    prefixed_text = when(valid_text != "", concat(lit(" "), "text")).otherwise("")
    texts_df = repartition_if_small(select_id_and_text(docs)).withColumn(
        "text", prefixed_text
    )
    aligned_df = store(
        map_texts(texts_df, align, ALIGNED_SCHEMA, limit=SHARED_BYTES), "alignments"
    )
    return Alignments(aligned_df, id_type, vocabulary_size)


def group_digests(alignments: Alignments) -> Column:
    """Return a column with the SHA-256 of each row's groups, serialized as ``a1,a2|b1;a3|b2,b3``.

    Equal digests imply equal alignments. Rows without tokens get an empty string.
    """
    id_type = alignments.id_type
    vocab_size = alignments.vocabulary_size

    def interleave_ids(a: AlignmentSide, b: AlignmentSide) -> np.ndarray:
        """Interleave both sides' IDs by group, adding ``vocab_size`` times the separator index."""
        a_sizes, b_sizes = (np.diff(side.links, prepend=-1) for side in (a, b))
        is_a = np.tile([True, False], len(a_sizes)).repeat(
            np.ravel([a_sizes, b_sizes], "F")
        )
        codes = np.zeros(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a.ids, b.ids
        group_ends = a.links + b.links + 1
        codes[group_ends - b_sizes] += vocab_size
        codes[group_ends] += 2 * vocab_size
        return codes

    @arrow_udf("string")
    def group_digests(*packed: pa.Array) -> pa.Array:
        id_strings = pa.array(np.arange(vocab_size)).cast(pa.string())
        delimited_ids = pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, sep, "") for sep in ",|;"]
        )
        digests = []
        for a, b in unpack_sides(packed, id_type):
            text, offsets = unpack_ragged(
                delimited_ids.take(interleave_ids(a, b)), np.uint8
            )
            for start, end in pairwise(offsets[a.offsets + b.offsets].tolist()):
                digests.append(
                    sha256(text[start : end - 1]).hexdigest() if start < end else ""
                )
        return pa.array(digests, pa.string())

    return group_digests(*PACKED_COLUMNS)


def unpack_sides(
    packed: Iterable[pa.Array], id_type: np.dtype, limit: int = JOIN_BYTES
) -> Iterator[tuple[AlignmentSide, AlignmentSide]]:
    """Unpack a batch of ``PACKED_COLUMNS`` into (A, B) sides, one chunk of documents at a time."""
    a_ids, b_ids, a_linked, b_linked = packed

    def unpack_side(ids: pa.Array, linked: pa.Array) -> AlignmentSide:
        (values, offsets), (bits, byte_offsets) = unpack_ragged(
            ids, id_type
        ), unpack_ragged(linked, np.uint8)
        links = np.flatnonzero(np.unpackbits(bits).view(bool))
        links_per_doc = np.diff(np.searchsorted(links, 8 * byte_offsets))
        padding = (8 * byte_offsets - offsets)[:-1]
        return AlignmentSide(values, offsets, links - np.repeat(padding, links_per_doc))

    for rows in slice_by_weight(column_to_numpy(pc.binary_length(a_ids)), limit):
        yield unpack_side(a_ids[rows], a_linked[rows]), unpack_side(
            b_ids[rows], b_linked[rows]
        )


def _align_batch(
    batch: pa.RecordBatch, tokenizers: list, id_type: np.dtype
) -> Iterator[dict]:
    texts = batch["text"].cast(pa.binary())
    encodings = [tokenizer.encode(texts) for tokenizer in tokenizers]
    lengths = [encoding.lengths() for encoding in encodings]
    for rows in slice_by_weight(column_to_numpy(pc.binary_length(texts)), JOIN_BYTES):
        a, b = (
            _Tokens.of(
                lengths_to_offsets(length[rows]),
                encoding.ids(rows),
                tokenizer.spellings,
            )
            for tokenizer, encoding, length in zip(tokenizers, encodings, lengths)
        )
        is_lossless = pc.and_(a.spell(texts[rows]), b.spell(texts[rows]))
        a, b = a.ends(is_lossless), b.ends(is_lossless)
        join_keys = ["document", "end"]
        links = a.select([*join_keys, "place"]).join(
            b.select([*join_keys, "place"]),
            join_keys,
            None,
            "inner",
            "_a",
            "_b",
            use_threads=False,
        )
        yield {
            "doc_id": batch["doc_id"][rows],
            "n_groups": np.bincount(
                column_to_numpy(links["document"]), minlength=len(is_lossless)
            ),
            **_pack_side(
                "a", a, column_to_numpy(links["place_a"]), len(is_lossless), id_type
            ),
            **_pack_side(
                "b", b, column_to_numpy(links["place_b"]), len(is_lossless), id_type
            ),
        }


class _Tokens(NamedTuple):
    """Per-document lists of token IDs and their byte strings."""

    ids: pa.Array
    spellings: pa.Array

    @classmethod
    def of(cls, offsets: np.ndarray, ids: np.ndarray, vocabulary: pa.Array) -> _Tokens:
        return cls(
            *[
                pa.ListArray.from_arrays(offsets, values)
                for values in (ids, vocabulary.take(ids))
            ]
        )

    def spell(self, texts: pa.Array) -> pa.Array:
        return pc.equal(pc.binary_join(self.spellings, b""), texts)

    def ends(self, doc_mask: pa.Array) -> pa.Table:
        """Return one row per token of the selected documents, with its end byte offset."""
        doc_idx = pc.list_parent_indices(self.ids).cast(pa.int32())
        cumulative_bytes = pc.cumulative_sum(
            pc.binary_length(pc.list_flatten(self.spellings))
        )
        doc_starts = pa.concat_arrays(
            [pa.array([0], cumulative_bytes.type), cumulative_bytes]
        ).take(self.ids.offsets)
        end = pc.subtract(cumulative_bytes, doc_starts.take(doc_idx))
        tokens = pa.table(
            {"document": doc_idx, "end": end, "id": pc.list_flatten(self.ids)}
        )
        if doc_mask.false_count:
            tokens = tokens.filter(doc_mask.take(doc_idx))
        return tokens.append_column("place", [np.arange(len(tokens), dtype=np.int32)])


def _pack_side(
    side: str, tokens: pa.Table, links: np.ndarray, num_docs: int, id_type: np.dtype
) -> dict:
    """Build one side's ``ALIGNED_SCHEMA`` columns. Each document's bitmap is byte-aligned."""
    doc_idx = column_to_numpy(tokens["document"])
    offsets = np.searchsorted(doc_idx, np.arange(num_docs + 1, dtype=np.int32))
    byte_offsets = lengths_to_offsets(-(-np.diff(offsets) // 8))
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[links + (8 * byte_offsets - offsets)[doc_idx[links]]] = True
    return {
        f"n_{side}": np.diff(offsets),
        f"{side}_ids": pack_ragged(
            column_to_numpy(tokens["id"]).astype(id_type), offsets
        ),
        f"{side}_linked": pack_ragged(np.packbits(bits), byte_offsets),
    }


def _aggregate_by_pair(tables: list[pa.Table], aggregation: tuple) -> pa.Table:
    totals = (
        pa.concat_tables(tables)
        .group_by(PAIR_KEY, use_threads=False)
        .aggregate([aggregation])
    )
    return totals.rename_columns([*PAIR_KEY, "links"])


def _pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids
