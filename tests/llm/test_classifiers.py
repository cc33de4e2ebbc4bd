"""Test the quality and toxicity classifiers on held-out data and edge cases."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelforge.llm import string_kernel
from panelforge.llm.landmarks import count_stems, select_independent_stems
from panelforge.llm.quality import (
    FEATURE_BITS,
    QualityModel,
    fit_cumulative_link,
    fit_quality,
    grade_documents,
)
from panelforge.llm.sentences import Sentences
from panelforge.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    drop_toxic,
    fit_svm,
    fit_toxicity,
    score_toxicity,
)
from panelforge.sources.tables import create_small_df
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    VOCABULARY,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

# Synthetic insults and spam words for these tests.
INSULTS = ["grumpwit", "dolthead", "snarfle"]
SPAM_WORDS = ["buy", "now", "$$$", "CLICK"]

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (None, "no id"),
    (9, "ba ke " * 50_000),
]


def generate_rated_text(rng: random.Random, stars: int) -> str:
    words = generate_text(rng, 80).split()
    return " ".join(
        rng.choice(SPAM_WORDS) if rng.random() > stars / 5 else w for w in words
    )


def generate_paragraph(rng: random.Random, insult: str | None = None) -> str:
    sentences = [
        generate_text(rng, rng.randint(4, 12)) for _ in range(rng.randint(1, 8))
    ]
    if insult:
        sentences[rng.randrange(len(sentences))] += f" {insult} {generate_text(rng, 2)}"
    return ". ".join(sentences)


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(1)
    ratings = [(doc_id, 1 + doc_id % 5) for doc_id in range(500)]
    docs = create_documents_df(
        spark, [(doc_id, generate_rated_text(rng, stars)) for doc_id, stars in ratings]
    )
    ratings += [(0, 1), (1, None), (None, 3), (9999, 2)]
    return fit_quality(
        docs, create_small_df(spark, ratings, "doc_id long, stars int"), "stars"
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 6 == 0)) for doc_id in range(400)]
    rows = [
        (doc_id, generate_paragraph(rng, rng.choice(INSULTS) if is_toxic else None))
        for doc_id, is_toxic in labels
    ]
    rows += [(400, None), (401, "")]
    labels += [(400, 0), (401, 1), (0, 1), (1, None), (None, 1), (9999, 1)]
    labels = create_small_df(spark, labels, "doc_id long, toxic int")
    return fit_toxicity(create_documents_df(spark, rows), labels)


def test_quality_grades_and_selection_are_accurate_on_held_out_data(
    spark, quality_model
):
    assert quality_model.grades.tolist() == [1, 2, 3, 4, 5]
    assert (np.diff(quality_model.thresholds) > 0).all()
    rng = random.Random(2)
    docs = create_documents_df(
        spark,
        [(stars, generate_rated_text(rng, stars)) for stars in [1, 2, 3, 4, 5] * 40],
    )
    graded = grade_documents(docs, quality_model, min_grade=4).collect()
    assert np.mean([abs(row.expected_grade - row.doc_id) for row in graded]) < 0.25
    assert np.mean([row.selected == (row.doc_id >= 4) for row in graded]) > 0.95


def test_grades_edge_case_rows(spark, quality_model):
    graded = grade_documents(
        create_documents_df(spark, EDGE_CASE_ROWS), quality_model, 3
    ).collect()
    assert Counter(row.doc_id for row in graded) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in graded
    )
    assert len({row.expected_grade for row in graded if row.doc_id in (0, 1)}) == 1
    assert (
        grade_documents(create_documents_df(spark, []), quality_model, 3).collect()
        == []
    )


@pytest.mark.parametrize(
    "labels, grading, score",
    [([], (None, None, True), 0), ([(1, 1)], (1.0, 1.0, True), 1)],
)
def test_handles_empty_or_single_class_labels(spark, labels, grading, score):
    docs = create_documents_df(spark, [(1, "ba")])
    labels = create_small_df(spark, labels, "doc_id long, y int")
    assert grade_documents(docs, fit_quality(docs, labels, "y"), 1).collect() == [
        (1, *grading)
    ]
    scored = score_toxicity(docs, fit_toxicity(docs, labels, "y"))
    assert scored.first().score == pytest.approx(score, abs=1e-6)


def test_drops_held_out_docs_with_plain_or_obfuscated_insults(spark, toxicity_model):
    rng = random.Random(2)
    obfuscated = [
        "GRUMPWIT!",
        "g r u m p w i t",
        "d.o.l.t.h.e.a.d",
        "grumpxwit",
        "doolthead",
    ]
    toxic = [generate_paragraph(rng, insult) for insult in (INSULTS + obfuscated) * 5]
    toxic.append(f"{generate_text(rng, 30_000)} snarfle")
    clean = [generate_paragraph(rng) for _ in range(100)] + [generate_text(rng, 30_000)]
    docs = create_documents_df(spark, enumerate(clean + toxic))
    filtered_df = drop_toxic(docs, toxicity_model)
    assert sorted(filtered_df.collect()) == [
        (*row, *COLLIDING_COLUMNS) for row in enumerate(clean)
    ]


def test_recall_and_precision_are_robust_to_label_noise_and_benign_stem(spark):
    rng = random.Random(5)
    # Synthetic vocabulary: "grump" is benign, but longer words with that prefix are insults.
    insults = [*INSULTS[1:] * 6, *[f"grump{suffix}" for suffix in SYLLABLES]]

    def generate_example(is_toxic: bool) -> str:
        return generate_paragraph(
            rng, rng.choice(insults if is_toxic else ["grump", None, None])
        )

    rows = [(doc_id, generate_example(doc_id % 6 == 0)) for doc_id in range(1200)]
    labels = [
        (doc_id, int(doc_id % 6 == 0 or doc_id % 50 == 1)) for doc_id in range(400)
    ]
    labels = create_small_df(spark, labels, "doc_id long, toxic int")
    model = fit_toxicity(create_documents_df(spark, rows[:400]), labels)

    y_pred = (
        model.scores(pa.array([text for _, text in rows[400:]])) >= DEFAULT_THRESHOLD
    )
    y_true = np.arange(400, 1200) % 6 == 0
    assert y_pred[y_true].mean() >= 0.9 and y_true[y_pred].mean() >= 0.9


def test_stem_counts_distinguish_whole_words_from_prefixes():
    columns = {"text": ["grump", "grumpba", "grumpke"], "toxic": [False, True, True]}
    count_batches = count_stems(pa.record_batch({**columns, "draw": [0, 1, 2]}))
    rows = [row for batch in count_batches for row in pa.table(batch).to_pylist()]
    stem_counts = {
        row["stem"]: (row["clean"], len(row["holders"]) // 8) for row in rows
    }
    assert len(stem_counts) == len(rows)
    assert [stem_counts[stem] for stem in ("^^grum", "^^grump", "^^grump$")] == [
        (1, 2),
        (0, 2),
        (1, 0),
    ]


def test_stem_selection_ignores_benign_words_in_toxic_near_duplicates():
    rng = random.Random(3)
    base_text = " ".join(rng.sample(VOCABULARY, 80))
    toxic = [f"{apply_random_edits(rng, base_text, 2)} grumpwit" for _ in range(30)]
    toxic += [generate_paragraph(rng, "grumpwit dolthead") for _ in range(12)]
    texts = toxic + [generate_paragraph(rng) for _ in range(378)]
    indices = np.arange(len(texts))
    count_batches = count_stems(
        pa.record_batch({"text": texts, "toxic": indices < 42, "draw": indices})
    )
    rows = [
        tuple(row.values())
        for batch in count_batches
        for row in pa.table(batch).to_pylist()
    ]
    assert list(select_independent_stems(rows, 0.1, 100)) == [
        "^^grumpwit$",
        "^^dolthead$",
    ]


def test_scores_edge_case_rows_as_non_toxic(spark, toxicity_model):
    docs = create_documents_df(spark, EDGE_CASE_ROWS, partitions=12)
    scored = score_toxicity(docs, toxicity_model)
    assert scored.columns == docs.columns
    assert [0 <= row.score < 0.3 for row in scored.collect()] == [True] * len(
        EDGE_CASE_ROWS
    )
    assert (
        score_toxicity(create_documents_df(spark, []), toxicity_model).collect() == []
    )


def test_sentences_split_on_punctuation_newlines_and_max_length():
    sentences = Sentences(
        pa.array(["Ab ab b. C-d!\nx y z ok", "", " ".join(VOCABULARY[:33])])
    )
    actual = [sentences.words_of(i).to_pylist() for i in range(5)]
    assert actual[:3] == [["^^ab$", "^^b$"], ["^^cd$"], ["^^xyz$", "^^ok$"]]
    assert [len(words) for words in actual[3:]] == [32, 1]
    assert sentences.text_offsets.tolist() == [0, 3, 3, 5]


def test_string_kernel_matches_brute_force_subsequence_enumeration():
    def inner_product(left: str, right: str) -> float:
        return sum(
            string_kernel.DECAY ** (a[2] - a[0] + b[2] - b[0] - 4)
            for a in itertools.combinations(range(len(left)), 3)
            for b in itertools.combinations(range(len(right)), 3)
            if max(a[2] - a[0], b[2] - b[0]) <= 2 + string_kernel.MAX_SKIPPED
            and [left[i] for i in a] == [right[i] for i in b]
        )

    words = ["snarfle", "snaarfle", "sxnxaxr", "aaaaaa", "nar"]
    norms = {word: inner_product(word, word) ** 0.5 for word in words}
    cosines = [
        [inner_product(a, b) / (norms[a] * norms[b]) for b in words] for a in words
    ]
    actual = string_kernel.LandmarkKernel(words).matrix(pa.array([*words, "ab"]))
    assert actual[:-1] == pytest.approx(
        np.array(cosines) ** string_kernel.DEGREE, abs=1e-5
    )
    assert not actual[-1].any()


def test_ordinal_regression_matches_gradient_descent():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(120, 3)).astype(np.float32)
    grades = np.digitize(features @ [1, -2, 0] + rng.logistic(size=120), [-2, 0, 1.5])

    def loss(params: np.ndarray) -> float:
        cumulative_probs = 1 / (
            1 + np.exp((features @ params[:3])[:, None] - params[3:])
        )
        likelihoods = np.diff(cumulative_probs, prepend=0, append=1)[
            np.arange(120), grades
        ]
        return -np.log(likelihoods).sum() + 0.05 * params[:3] @ params[:3]

    params = np.array([0.0, 0, 0, -1, 0, 1])
    for _ in range(500):
        params -= [
            0.01 * (loss(params + h) - loss(params - h)) / 2e-5
            for h in 1e-5 * np.eye(6)
        ]
    csr_arrays = np.tile(np.arange(3), 120), features.ravel(), 3 * np.arange(121)
    model = fit_cumulative_link(*csr_arrays, grades, penalty=0.1, max_steps=80)
    assert [*model.weights[:3], *model.thresholds] == pytest.approx(params, abs=2e-3)


def test_svm_matches_exact_kernel_svm_when_all_words_are_landmarks():
    rng = random.Random(4)
    words = [f"^^{word}$" for word in [*INSULTS, *rng.sample(VOCABULARY, 12)]]
    toxic = [(rng.choice(words[:3]), *rng.sample(words[3:], 3)) for _ in range(15)]
    clean = [tuple(rng.sample(words[2:], 4)) for _ in range(25)]
    model = fit_svm(
        toxic, clean, ToxicityModel(words, np.zeros(15), max_skipped=5), cost=1.0
    )

    bag_of_words = np.array(
        [np.isin(words, sentence) for sentence in toxic + clean], float
    )
    gram = bag_of_words @ model.kernel().matrix(pa.array(words)) @ bag_of_words.T
    signs = np.repeat([1, -1], [15, 25])
    margins = np.zeros(40)
    for _ in range(20):
        support = np.flatnonzero(signs * margins < 1)
        system = np.ones((len(support) + 1,) * 2)
        system[:-1, :-1], system[-1, -1] = (
            gram[support][:, support] + np.eye(len(support)) / 2,
            0,
        )
        *weights, bias = np.linalg.solve(system, np.append(signs[support], 0))
        margins = gram[:, support] @ weights + bias
    scores = model.scores(pa.array(map(" ".join, toxic + clean)))
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)), abs=1e-3)


def test_quality_and_toxicity_thresholds_are_inclusive(spark):
    docs = create_documents_df(spark, [(1, "ba")])
    zero_weight_model = QualityModel(
        np.zeros(2**FEATURE_BITS), np.array([0, 1]), np.zeros(1)
    )
    assert grade_documents(docs, zero_weight_model, 1).collect() == [
        (1, 0.5, 0.5, True)
    ]
    assert (
        drop_toxic(docs, ToxicityModel([], np.zeros(0)), threshold=0.5).collect() == []
    )
