"""Test language-model scoring: exact counts, normalisation, gradients and held-out gain."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from panelforge import limits
from panelforge.llm.language_model import ModelSettings, score_documents
from panelforge.llm.log_bilinear import LogBilinear, add_nce_gradient, build_trigrams
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, VOCABULARY, create_documents_df, words_of

SMALL_MODEL_SETTINGS = ModelSettings(words=20, endings=30, rounds=2, passes=2)


def generate_markov_text(rng: random.Random, length: int) -> str:
    """Generate text from a 40-word Markov chain with three successors per word."""
    state, words = 0, []
    for _ in range(length):
        state = (7 * state + rng.randrange(3)) % 40
        words.append(VOCABULARY[state])
    return " ".join(words)


def create_random_model() -> LogBilinear:
    model = LogBilinear.start(np.array([5.0, 0, 1, 9, 2]), dimensions=3, seed=0)
    model.state[0] = np.random.default_rng(0).normal(size=model.state.shape[1])
    return model


@pytest.mark.parametrize("task_tokens", [10**6, 15_000])
def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, task_tokens
):
    rng = random.Random(4)
    settings = replace(SMALL_MODEL_SETTINGS, share_tokens=task_tokens)
    texts = [generate_markov_text(rng, 100) for _ in range(201)] + [
        *EDGE_CASE_TEXTS,
        generate_markov_text(rng, 30_000),
        "unseen",
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "no id")]
    scored_rows = score_documents(
        create_documents_df(spark, rows), col("doc_id") % 5 == 0, settings
    ).collect()

    tokens = {doc_id: [*words_of(text), None] for doc_id, text in rows}
    train_ids = [doc_id for doc_id, _ in rows if doc_id is None or doc_id % 5]
    counts = Counter(token for doc_id in train_ids for token in tokens[doc_id])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[2:5] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < row.score < 0
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.6 * sum(
        row.base_score for row in held_out
    )


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    train_texts = [
        " ".join(rng.choices("aab", k=rng.choice([0] * 9 + [1]))) for _ in range(900)
    ]
    eval_texts = prefixes = [""]
    for _ in range(5):
        prefixes = [
            f"{text} {word}" for text in prefixes for word in ("a", "b", "unseen")
        ]
        eval_texts = eval_texts + prefixes
    docs_df = create_documents_df(spark, enumerate(train_texts + eval_texts))
    scored_df = score_documents(
        docs_df, col("doc_id") >= 900, ModelSettings(words=0, endings=1)
    )
    total = scored_df.filter("held_out").agg(F.sum(10 ** col("score"))).first()[0]
    assert total == pytest.approx(1, abs=1e-4)


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(
        create_documents_df(spark, [(1, "a b")]), lit(True), SMALL_MODEL_SETTINGS
    )
    assert scored_df.collect() == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert (
        score_documents(
            create_documents_df(spark, []), lit(False), SMALL_MODEL_SETTINGS
        ).collect()
        == []
    )


def test_scores_are_independent_of_session_config_and_partitioning(spark):
    rng = random.Random(2)
    rows = list(enumerate(generate_markov_text(rng, 100) for _ in range(100)))
    scored_dfs = []
    for task_rows, partitions in ((10**6, 4), (500, 3)):
        session = spark.newSession()
        session.conf.set(limits.TASK_ROWS.key, task_rows)
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        docs_df = create_documents_df(session, rows, partitions)
        settings = replace(SMALL_MODEL_SETTINGS, share_tokens=1500)
        scored_dfs.append(score_documents(docs_df, lit(False), settings))
    assert_same_rows(*scored_dfs)


def test_large_vocabulary_assigns_each_word_a_distinct_symbol(spark):
    rng = random.Random(3)
    rare_words_text = " ".join(f"w{i}" for i in range(5000))
    docs_df = create_documents_df(
        spark,
        enumerate(
            [*[generate_markov_text(rng, 300) for _ in range(201)], rare_words_text]
        ),
    )
    settings = ModelSettings(words=40_000, rounds=1)
    scored_df = score_documents(docs_df, col("doc_id") % 5 == 0, settings).filter(
        "held_out"
    )
    assert scored_df.agg(F.sum("score") / F.sum("base_score")).first()[0] < 0.6


@pytest.mark.parametrize("tabulated", [True, False])
def test_probabilities_match_direct_softmax(tabulated):
    model = create_random_model()
    trigrams = np.indices((5, 5, 5)).reshape(3, -1).T
    params = model.parameters(model.state[0])
    log_lifts = model.log_lifts(
        trigrams, model.normaliser_table() if tabulated else None
    )
    for (prev2, prev1, symbol), log_lift in zip(trigrams, log_lifts):
        predicted = (
            np.append(params.inputs[prev2], params.inputs[prev1]) @ params.positions
        )
        unnormalised = model.unigram * np.exp(
            params.outputs @ predicted + params.biases
        )
        expected = pytest.approx(unnormalised[symbol] / unnormalised.sum(), rel=1e-4)
        assert np.exp(log_lift) * model.unigram[symbol] == expected
    assert np.exp(log_lifts).reshape(25, 5) @ model.unigram == pytest.approx(
        np.ones(25), abs=1e-5
    )


def test_context_does_not_cross_document_boundaries():
    expected = [[0, 0, 4], [0, 4, 5], [4, 5, 0], [0, 0, 0], [0, 0, 6], [0, 6, 0]]
    assert build_trigrams(np.array([4, 5, 0, 0, 6, 0])).tolist() == expected


def test_nce_gradient_matches_finite_differences():
    model = create_random_model()
    rng = np.random.default_rng(1)
    trigrams = rng.integers(5, size=(6, 3))
    noise = rng.integers(5, size=(2, 4))

    def nce_loss(flat_params):
        params = model.parameters(flat_params)
        predicted = params.inputs[trigrams[:, :2]].reshape(6, -1) @ params.positions
        logits = predicted @ params.outputs.T + params.biases - math.log(4)
        target_logits = np.take_along_axis(logits, trigrams[:, 2:], axis=1)
        noise_logits = np.take_along_axis(logits, noise.repeat(3, axis=0), axis=1)
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    weights = model.state[0].astype(np.float64)
    gradient = np.zeros_like(weights)
    add_nce_gradient(
        model.parameters(weights), model.parameters(gradient), trigrams, noise
    )
    numerical_gradient = [
        (nce_loss(weights + h) - nce_loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)
