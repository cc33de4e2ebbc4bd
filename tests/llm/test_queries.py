"""Test the built-in corpus queries against their reference SQL and on the sample corpus."""

from __future__ import annotations

import zlib

import pandas as pd
import pytest
from pyspark.sql.functions import avg, expr

from panelforge.llm import queries
from panelforge.llm.__main__ import main
from panelforge.llm.tables import read_corpus_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import write_data_folder

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries.CONTAMINATION_SQL,
    queries.embedding_duplicates: queries.EMBEDDING_GROUPS_SQL,
    queries.ngram_jaccard_join: queries.JACCARD_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_same_rows(query(spark, medium_dir), run_sql(SQL_BY_QUERY[query], medium_dir))


def test_cli_writes_packed_pieces_with_token_id_checksums(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, [(7, None)], [], [])
    main(["best_fit_packing", "--data", data_dir, "--out", str(tmp_path / "out")])
    assert pd.read_parquet(tmp_path / "out").values.tolist() == [
        [7, 0, 0, 1, zlib.crc32(bytes(4)), 0, 0]
    ]


def test_shard_manifest_reports_sizes_and_checksums(spark, tmp_path):
    data_dir = write_data_folder(spark, tmp_path, [(1, None), (2, "één")], [], [])
    manifest = (
        queries.uniform_shards(spark, data_dir)
        .drop("shard")
        .orderBy("doc_id")
        .collect()
    )
    checksum = zlib.crc32("één".encode())
    assert manifest == [(1, 8, 0, "rows", 0, None), (2, 13, checksum, "rows", 0, None)]


@pytest.mark.parametrize(
    "query, right",
    [
        (queries.quality_grades, "selected = (quality = 1)"),
        (queries.toxicity_scores, "predicted = toxic"),
    ],
)
def test_held_out_accuracy_on_sample_corpus(spark, medium_dir, query, right):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    held_out_df = query(spark, medium_dir).where("held_out").join(labels_df, "doc_id")
    assert held_out_df.agg(avg(expr(right).cast("int"))).first()[0] > 0.92


def test_held_out_toxicity_recall_and_precision(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labelled_df = held_out_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    counts_df = labelled_df.selectExpr(
        "sum(toxic * predicted)", "sum(toxic)", "sum(predicted)"
    )
    true_positives, actual_positives, predicted_positives = counts_df.first()
    assert (
        true_positives >= 0.9 * actual_positives
        and true_positives >= 0.9 * predicted_positives
    )


def test_line_dedup_length_histogram_and_lm_scores_on_tiny_corpus(spark, tmp_path):
    data_dir = write_data_folder(
        spark, tmp_path, [(doc_id, "a b\nb a") for doc_id in range(-9, 31)], [], []
    )
    texts_df = queries.line_dedup(spark, data_dir).orderBy("doc_id").select("text")
    assert texts_df.collect() == [("a b",)] + [("",)] * 39
    assert queries.token_length_histogram(spark, data_dir).first()[:2] == (5, 40)
    expected_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(-9, 31)
    }
    scores = queries.lm_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in scores} == expected_held_out
    assert {row.train_tokens for row in scores} == {
        5 * (40 - sum(expected_held_out.values()))
    }
