"""Test the pipeline end to end on synthetic data with a test case injected for each stage."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from panelforge.llm.tables import read_corpus_table
from panelforge.llm.tokenizing import DEFAULT_TOKENIZER
from tests.llm.corpora import apply_random_edits, generate_text, write_data_folder


def test_stages_remove_injected_cases_and_preserve_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    clean_docs = {
        doc_id: f"{generate_text(rng, 40)}.\n{generate_text(rng, 40)}."
        for doc_id in range(150)
    }
    clean_docs |= {
        150: None,
        151: "",
        152: generate_text(rng, 5000),
        None: "a text without an id",
    }
    # "grumpwit" is an insult made up for this test.
    toxic_docs = {
        200 + i: f"{generate_text(rng, 30)} grumpwit {generate_text(rng, 5)}."
        for i in range(40)
    }
    benchmark_text = generate_text(rng, 30)
    unique_line = generate_text(rng, 40)
    injected_docs = {
        300: clean_docs[0],
        301: f"{apply_random_edits(rng, clean_docs[1].splitlines()[0], 1)}\n{unique_line}",
        302: clean_docs[2].replace("\n", " "),
        303: f"{generate_text(rng, 50)} {benchmark_text}",
        304: f"{clean_docs[3].splitlines()[0]}\na short note",
    }
    for original_id in range(400, 410):
        lines = [generate_text(rng, 25) for _ in range(10)]
        clean_docs[original_id] = "\n".join(lines)
        lines[original_id % 10] = generate_text(rng, 25)
        injected_docs[original_id + 100] = "\n".join(lines)
    rows = [
        *clean_docs.items(),
        *toxic_docs.items(),
        *injected_docs.items(),
        (5, clean_docs[5]),
    ]
    labels = [
        (doc_id, int(doc_id in toxic_docs))
        for doc_id in [*range(120), *range(200, 230)]
    ]
    data_dir = write_data_folder(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        assert (
            piece.ids_crc32 == zlib.crc32(piece.ids)
            and piece.offset + piece.length <= 2048
        )
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == clean_docs | {
        150: "",
        301: unique_line,
        304: "a short note",
    }


def test_stages_handle_empty_tables_and_preserve_schema(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, [], [], [])
    docs_df = read_corpus_table(spark, data_dir, "documents")
    result_dfs = [
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    ]
    assert [df.count() for df in result_dfs] == [0] * 5
    assert [df.dtypes for df in result_dfs[:-1]] == [docs_df.dtypes] * 4
