"""Tests for encoding, token counts and packing, using full-text tokenization as the reference."""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelforge.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_pieces_to_sequences,
)
from panelforge.llm.packing_plan import (
    best_fit_decreasing,
    plan_packing,
    sequence_count,
)
from panelforge.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from panelforge.llm.tokenizing import DEFAULT_TOKENIZER, Encoder
from panelforge.sources.tables import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2003\u3000a1é—<'.😀",
    " ",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return Encoder(read_tokenizer_definition(request.param))


def generate_corpus() -> list[tuple]:
    rng = random.Random(2)
    texts = [generate_text(rng, int(rng.lognormvariate(2, 1))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *[" a" * count for count in (63, 64, 127, 128)],
    ]
    return list(enumerate(texts))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded = encoder.encode(pa.array(texts))
    assert encoded.lengths().tolist() == [len(ids) for ids in expected]
    assert encoded.ids(slice(0, len(texts))).tolist() == sum(expected, [])


def test_length_histogram_quantiles_and_truncated_totals(spark, encode, either_size):
    rows = [*generate_corpus(), *generate_corpus()[:9], (None, "no id")]
    lengths = np.sort([len(encode(text)) for _, text in rows])
    histogram = length_histogram(create_documents_df(spark, rows))
    assert sorted(histogram.collect()) == [
        (
            n,
            count,
            sum(lengths > n),
            sum(lengths[lengths > n]),
            sum(np.minimum(lengths, n)),
        )
        + (np.mean(lengths <= n), len(rows), lengths.sum())
        for n, count in Counter(lengths).items()
    ]
    quantiles = [0, 0.1, 0.5, 0.999, 1]
    context_limits = [0, 1, 64, 5000, 10**6]
    assert sorted(length_quantiles(histogram, quantiles).collect()) == [
        (q, np.quantile(lengths, q, method="inverted_cdf")) for q in quantiles
    ]
    assert sorted(truncated_totals(histogram, context_limits).collect()) == [
        (
            n,
            sum(lengths > n),
            sum(np.minimum(lengths, n)),
            sum(np.maximum(lengths - n, 0)),
        )
        for n in context_limits
    ]


def test_packing_round_trips_documents(spark, encode):
    rows = [*generate_corpus(), *generate_corpus()[:9], (None, "no id")]
    packed_df = pack_documents(create_documents_df(spark, rows), capacity=64).cache()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(len(row.ids) for row in sequences.values()) == 4 * 64

    unpacked, expected = Counter(), Counter()
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        unpacked[piece.doc_id, piece.piece, piece.start, *ids.tolist()] += 1
    packed_df.unpersist()
    for doc_id, text in rows:
        ids = [*encode(text), 0]
        boundaries = [0, *range(len(ids), 0, -64)[::-1]]
        for piece, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            expected[doc_id, piece, start, *ids[start:stop]] += 1
    assert unpacked == expected
    total_tokens = sum(len(row.ids) for row in sequences.values()) // 4
    assert len(sequences) <= math.ceil(total_tokens / 64) + 1


def test_assign_pieces_overwrites_output_columns_and_rejects_oversized_pieces(spark):
    schema = "doc_id long, piece int, length long, offset string, rank string"
    pieces_df = create_small_df(
        spark, [(1, 0, 3, "old", "own"), (2, 0, 5, "old", "own")], schema
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, capacity=8)
    assert sorted(assigned_df.collect()) == [
        (1, 0, 3, 5, "own", 0),
        (2, 0, 5, 0, "own", 0),
    ]
    with pytest.raises(ValueError, match="between 1 and 4"):
        assign_pieces_to_sequences(pieces_df, capacity=4)


def test_empty_corpus_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []
    assert length_histogram(create_documents_df(spark, [])).collect() == []


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 3, 7, 10**10]), min_size=1, max_size=24))
def test_plan_uses_each_piece_once_and_respects_capacity(counts):
    used_counts = np.zeros(len(counts) + 1, np.int64)
    for lengths, repeats in plan_packing(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(lengths) <= len(counts)
        np.add.at(used_counts, list(lengths), repeats)
    assert used_counts[1:].tolist() == counts


def test_exact_fit_packing_outperforms_best_fit_decreasing():
    counts = 1000 * np.bincount([51, 27, 26, 23, 23], minlength=101)
    assert sum(pattern.times for pattern in plan_packing(counts)) == 1500
    assert sum(pattern.times for pattern in best_fit_decreasing(counts)) > 1800


@settings(deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 3, 7, 1000]), min_size=1, max_size=40))
def test_plan_never_uses_more_sequences_than_best_fit_decreasing(counts):
    counts = np.array([0, *counts])
    assert sequence_count(plan_packing(counts)) <= sequence_count(
        best_fit_decreasing(counts)
    )


def test_plan_is_near_optimal_with_skewed_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6, 0.8, 100_000).clip(1, 2048).astype(int)
    )
    lengths[::3] = 700
    plan = plan_packing(np.bincount(lengths, minlength=2049))
    assert sequence_count(plan) <= 1.005 * lengths.sum() / 2048
