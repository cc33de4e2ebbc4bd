"""Test token alignment against a reference that encodes whole texts and matches byte offsets."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from panelforge.llm import queries
from panelforge.llm.spellings import load_tokenizer
from panelforge.llm.token_alignment import DEFAULT_TOKENIZER_FILES, align_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_data_folder,
)

TEXT_FRAGMENTS = [
    *"ab1.'s é語😀\n\t\r ▁",
    "  ",
    " the",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
SAMPLE_TEXTS = [
    *EDGE_CASE_TEXTS,
    " ",
    "end ",
    "a▁b",
    "<s> <unk> </s>",
    "=" * 3000,
    "ꙮ 語 12345",
    " " * 70,
]


def get_tokenizer_paths() -> list[str]:
    return [
        str(Path(os.environ["TOKENIZER_DIR"], name)) for name in DEFAULT_TOKENIZER_FILES
    ]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_path, b_path = get_tokenizer_paths()
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=b_path)


@cache
def own_tokenizers() -> list:
    return [load_tokenizer(Path(path).read_bytes()) for path in get_tokenizer_paths()]


def encode_with_both_tokenizers(text: str) -> tuple[list[int], list[int]]:
    a_tokenizer, b_tokenizer = libraries()
    return a_tokenizer.encode(
        f" {text}", add_special_tokens=False
    ).ids, b_tokenizer.encode(text)


def get_aligned_token_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    (a_tokenizer, b_tokenizer), (a_ids, b_ids) = (
        libraries(),
        encode_with_both_tokenizers(text),
    )
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return []
    a_ends = accumulate(
        (len(a_tokenizer.id_to_token(token_id)) for token_id in a_ids), initial=0
    )
    b_index_by_end = {
        end: i for i, end in enumerate(accumulate(map(len, pieces), initial=0))
    }
    boundaries = [
        (i, b_index_by_end[end])
        for i, end in enumerate(a_ends)
        if end in b_index_by_end
    ]
    return [(a_ids[a0:a1], b_ids[b0:b1]) for (a0, b0), (a1, b1) in pairwise(boundaries)]


def compute_expected_report(rows: list[tuple]) -> Counter:
    aligned = [(doc_id, get_aligned_token_groups(text)) for doc_id, text in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b in groups)
    max_counts = {b: count for (_, b), count in reversed(link_counts.most_common())}
    report = Counter()
    for doc_id, groups in aligned:
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        links = [(link_counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        agreement = (
            sum(count == max_count for count, max_count in links),
            sum(count for count, _ in links),
        )
        serialised = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        digest = hashlib.sha256(serialised.encode()).hexdigest() if groups else ""
        report[doc_id, *token_counts, len(groups), len(links), *agreement, digest] += 1
    return report


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    for side, tokenizer in enumerate(own_tokenizers()):
        encoded = tokenizer.encode(pa.array([f" {text}" for text in texts]))
        actual = [encoded.ids(slice(i, i + 1)).tolist() for i in range(len(texts))]
        assert actual == [encode_with_both_tokenizers(text)[side] for text in texts]


def test_report_matches_brute_force_on_edge_case_long_and_duplicate_texts(
    spark, tmp_path
):
    rng = random.Random(3)
    texts = [
        *SAMPLE_TEXTS,
        generate_text(rng, 40_000),
        *[generate_text(rng, 300) for _ in range(200)],
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(-1, "twice over")] * 2]
    result_df = queries.token_alignment(
        spark, write_data_folder(spark, tmp_path, rows, [], [])
    )
    assert Counter(map(tuple, result_df.collect())) == compute_expected_report(rows)


def test_report_matches_brute_force_on_sample_corpus(spark, small_dir):
    docs_pdf = pd.read_parquet(f"{small_dir}/documents.parquet")
    actual = queries.token_alignment(spark, small_dir).collect()
    assert Counter(map(tuple, actual)) == compute_expected_report(
        list(zip(docs_pdf["doc_id"], docs_pdf["text"]))
    )


def test_groups_and_counts_with_swapped_tokenizers(spark):
    aligned = align_tokens(
        create_documents_df(spark, enumerate(SAMPLE_TEXTS)),
        *reversed(get_tokenizer_paths()),
    )
    expected = {
        doc_id: [(b, a) for a, b in get_aligned_token_groups(text)]
        for doc_id, text in enumerate(SAMPLE_TEXTS)
    }
    assert dict(aligned.table.select("doc_id", aligned.groups()).collect()) == expected

    counts_pdf = aligned.link_counts().toPandas()
    expected_counts = Counter(
        (a[-1], b[-1]) for groups in expected.values() for a, b in groups
    )
    assert counts_pdf.set_index(["a_id", "b_id"])["links"].to_dict() == expected_counts
    max_counts = counts_pdf.groupby("b_id")["links"].transform("max")
    assert counts_pdf["is_best"].equals(counts_pdf["links"] == max_counts)


def test_links_missing_from_reference_corpus_count_as_zero(spark):
    counts_df = align_tokens(
        create_documents_df(spark, [(1, "the the the")])
    ).link_counts()
    aligned = align_tokens(create_documents_df(spark, [(2, "the cat")]))
    assert aligned.table.select(aligned.agreement(counts_df)).first()[0] == (1, 3)


def test_invalid_utf8_has_no_tokens_and_empty_input_returns_no_rows(spark, tmp_path):
    # The bytes are deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert align_tokens(invalid_df).table.first()[:4] == (1, 0, 0, 0)
    assert (
        queries.token_alignment(
            spark, write_data_folder(spark, tmp_path, [], [], [])
        ).collect()
        == []
    )
