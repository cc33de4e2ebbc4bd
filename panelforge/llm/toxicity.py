"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs. It
is approximated with Nystroem landmarks: stems and words that indicate toxicity, plus benign words
that resemble them. A text is scored by its most toxic sentence.

Labels may apply to single sentences or to whole documents. Every sentence of a clean text is a
negative example. For a toxic text, the sentence that the current model scores highest is used as
the positive example (the witness), and the model is refitted (Andrews et al., "Support Vector
Machines for Multiple-Instance Learning", 2002). If that sentence scores no higher than those of
clean texts, the label may be wrong or the insult not yet learned. Training on it would penalise
benign words, so the text is skipped for that round.
"""

from __future__ import annotations

import random
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import DoubleType

from panelforge.llm.arrays import (
    column_to_numpy,
    lengths_to_offsets,
    slice_by_weight,
    row_sums,
)
from panelforge.llm.fitting import sample_labelled_docs, minimise_lbfgs, sigmoid
from panelforge.llm.frames import alias_passthrough_columns, restore_passthrough_columns
from panelforge.llm.landmarks import (
    SHORTLIST_SIZE,
    select_toxic_stems,
    strong_evidence_threshold,
)
from panelforge.llm.sentences import BEGIN, END, SENTENCE_WORDS, Sentences
from panelforge.llm.string_kernel import MAX_SKIPPED, LandmarkKernel
from panelforge.llm.tasks import map_texts, repartition_if_small
from panelforge.sources.scratch import scratch_scope

# Texts scoring at or above this are dropped; a false negative costs more than a false positive.
DEFAULT_THRESHOLD = 0.3

# Bytes of text per chunk. The kernel is computed once per distinct word in a chunk.
SHARED_BYTES = 12 * 1024 * 1024

# Number of misspelled copies of each toxic sentence added to the training data.
AUGMENTED_COPIES = 3

# To be used as a positive example, a sentence's margin must exceed this quantile of the clean
# texts' margins by this fraction of the gap between that quantile and the median toxic margin.
WITNESS_QUANTILE = 0.9
WITNESS_MARGIN = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A string-kernel SVM with Platt scaling.

    A sentence's margin is ``bias`` plus the kernel values between its words and the ``landmarks``,
    weighted by ``weights``. A text's score is ``sigmoid(slope * max_margin + shift)``.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0
    sentence_words: int = SENTENCE_WORDS
    max_skipped: int = MAX_SKIPPED

    def kernel(self) -> LandmarkKernel:
        """Build the kernel between arbitrary words and the landmarks."""
        return LandmarkKernel(self.landmarks, self.max_skipped)

    def sentence_margins(self, sentences: Sentences) -> np.ndarray:
        """Return the SVM decision value for each sentence."""
        word_scores = self.kernel().weighted_sums(sentences.vocabulary, self.weights)
        return self.bias + row_sums(word_scores[sentences.words], sentences.offsets)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sentences = Sentences(texts, self.sentence_words)
        non_empty = np.flatnonzero(np.diff(sentences.text_offsets))
        max_margins = np.full(len(texts), self.bias)
        margins = self.sentence_margins(sentences)
        max_margins[non_empty] = np.maximum.reduceat(
            margins, sentences.text_offsets[non_empty]
        )
        return sigmoid(self.slope * max_margins + self.shift)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    max_rows: int = 10_000,
    max_bytes: int = 48 * 1024 * 1024,
    landmarks: int = 256,
    rounds: int = 3,
    cost: float = 2.0,
    shortlist: int = SHORTLIST_SIZE,
    sentence_words: int = SENTENCE_WORDS,
    max_skipped: int = MAX_SKIPPED,
) -> ToxicityModel:
    """Fit a model on a sample of labelled texts, capped at ``max_rows`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and a numeric ``column`` that is positive for toxic texts. If there is
    no signal (e.g. no labels or a single class), the model predicts the sample's toxic rate.

    Landmarks are selected from the ``shortlist`` stems that occur in the most toxic texts. A span
    without a full stop is split into sentences of ``sentence_words`` words, and a subsequence skips
    up to ``max_skipped`` bytes. Larger values increase run time; none of the three truncates text.
    """
    with scratch_scope():
        sample = sample_labelled_docs(docs, labels, column, max_rows, max_bytes)
        is_toxic = (col("label") > 0).alias("toxic")
        sample = repartition_if_small(sample).select(
            "draw", is_toxic, make_valid_utf8("text").alias("text")
        )
        toxic_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
        stems = select_toxic_stems(sample, toxic_rate, landmarks // 2, shortlist)
        if not stems:
            toxic_rate = np.clip(toxic_rate, 1e-9, 1 - 1e-9)
            return ToxicityModel(
                [], np.zeros(0), shift=np.log(toxic_rate / (1 - toxic_rate))
            )
        initial_model = ToxicityModel(list(stems), np.sqrt(list(stems.values())))
        initial_model = replace(
            initial_model, sentence_words=sentence_words, max_skipped=max_skipped
        )
        return _fit_alternating(
            partial(_collect_most_toxic_sentences, sample),
            initial_model,
            stems,
            landmarks,
            rounds,
            cost,
        )


def _fit_alternating(
    find_most_toxic: Callable,
    model: ToxicityModel,
    stems: dict[str, float],
    max_landmarks: int,
    rounds: int,
    cost: float,
) -> ToxicityModel:
    """Alternately select each text's most toxic sentence and refit the SVM, then calibrate."""
    clean = set()
    landmarks_per_round = (max_landmarks - len(stems)) // rounds
    # A stem with strong evidence is a positive example even if no selected sentence contains it.
    min_evidence = strong_evidence_threshold(stems.values())
    strong_stems = [
        (stem,) for stem, evidence in stems.items() if evidence >= min_evidence
    ]
    for _ in range(rounds):
        is_toxic, margins, top_sentences = find_most_toxic(model)
        clean.update(compress(top_sentences, ~is_toxic))
        witnesses = _select_witnesses(
            model,
            set(compress(top_sentences, _confident_positive_mask(margins, is_toxic))),
            clean,
        )
        toxic = witnesses + strong_stems * AUGMENTED_COPIES
        toxic += list(_augment_with_typos(model, toxic))
        new_landmarks = _top_toxic_words(model, witnesses, landmarks_per_round // 2)
        new_landmarks += _top_false_positive_words(
            model, sorted(clean), landmarks_per_round - len(new_landmarks)
        )
        expanded_model = replace(
            model, landmarks=list(dict.fromkeys(model.landmarks + new_landmarks))
        )
        model = fit_svm(toxic, sorted(clean), expanded_model, cost)
    is_toxic, margins, _ = find_most_toxic(model)
    # Clip at the SVM margin of 1: beyond it, more insults do not make a text more likely toxic.
    slope, shift = _fit_platt_scaling(np.minimum(margins, 1), is_toxic)
    return replace(model, slope=slope, shift=shift)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, replacing any existing column of that name.

    The score depends only on ``text``, which is never truncated. A null or empty text is scored as
    one empty sentence. Duplicate rows get the same score, and empty input gives empty output.
    """
    return _with_scores(docs, model).select(
        *restore_passthrough_columns(docs, score=col("score"))
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return (
        _with_scores(docs, model)
        .filter(col("score") < threshold)
        .select(*restore_passthrough_columns(docs))
    )


def _with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        chunks = slice_by_weight(column_to_numpy(pc.binary_length(texts)), SHARED_BYTES)
        return pa.array(
            np.concatenate([model.scores(texts[chunk]) for chunk in chunks])
        )

    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return repartition_if_small(docs).select(
        *alias_passthrough_columns(docs), score(text).alias("score")
    )


def _confident_positive_mask(margins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the toxic-labelled texts whose margin clearly exceeds the clean texts'."""
    clean_quantile = np.quantile(margins[~is_toxic], WITNESS_QUANTILE)
    return is_toxic & (
        margins
        > clean_quantile
        + WITNESS_MARGIN * (np.median(margins[is_toxic]) - clean_quantile)
    )


def _select_witnesses(
    model: ToxicityModel, candidates: set[tuple], clean: set[tuple]
) -> list[tuple]:
    """Filter out candidate sentences whose most toxic word is more frequent in clean sentences."""
    candidate_counts = Counter(chain(*candidates))
    clean_counts = Counter(chain(*clean))
    positions = _find_most_toxic_positions(model, sorted(candidates))
    return [
        words
        for words, idx in positions
        if candidate_counts[words[idx]] >= clean_counts[words[idx]]
    ]


def _find_most_toxic_positions(
    model: ToxicityModel, sentences: list[tuple]
) -> Iterator[tuple[tuple, int]]:
    """Yield each non-empty sentence with the index of its most toxic word."""
    kernel = model.kernel()
    for words in filter(None, sentences):
        yield words, kernel.weighted_sums(pa.array(words), model.weights).argmax()


def _augment_with_typos(
    model: ToxicityModel, sentences: list[tuple]
) -> Iterator[tuple]:
    """Yield training copies of each sentence with a random letter added to its most toxic word."""
    rng = random.Random(0)
    for words, idx in _find_most_toxic_positions(model, sentences):
        for _ in range(AUGMENTED_COPIES):
            offset = rng.randint(len(BEGIN), len(words[idx]) - len(END))
            misspelled = (
                words[idx][:offset]
                + rng.choice(string.ascii_lowercase)
                + words[idx][offset:]
            )
            yield *words[:idx], misspelled, *words[idx + 1 :]


def _find_most_toxic_sentences(model: ToxicityModel, texts: pa.Array) -> dict:
    """Return the ``margin`` and ``words`` of each text's most toxic sentence."""
    sentences = Sentences(texts, model.sentence_words)
    margins = model.sentence_margins(sentences)
    offsets = sentences.text_offsets
    top_indices = [
        start + margins[start:end].argmax() if start < end else None
        for start, end in zip(offsets, offsets[1:])
    ]
    return {
        "margin": [model.bias if idx is None else margins[idx] for idx in top_indices],
        "words": [
            [] if idx is None else sentences.words_of(idx).to_pylist()
            for idx in top_indices
        ],
    }


def _collect_most_toxic_sentences(
    sample: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """Collect each sampled text's label, plus the margin and words of its most toxic sentence."""

    def process_batch(batch):
        top_sentences = _find_most_toxic_sentences(model, batch["text"])
        yield {"draw": batch["draw"], "toxic": batch["toxic"], **top_sentences}

    schema = "draw long, toxic boolean, margin double, words array<string>"
    results = (
        map_texts(sample, process_batch, schema, limit=SHARED_BYTES)
        .toArrow()
        .sort_by("draw")
    )
    words = list(map(tuple, results["words"].to_pylist()))
    return column_to_numpy(results["toxic"]), column_to_numpy(results["margin"]), words


def _top_toxic_words(model: ToxicityModel, toxic: list[tuple], limit: int) -> list[str]:
    """Select as new landmarks the words that most often score highest in a toxic sentence."""
    word_counts = Counter(
        words[idx] for words, idx in _find_most_toxic_positions(model, toxic)
    )
    return [
        word for word, _ in word_counts.most_common() if word not in model.landmarks
    ][:limit]


def _top_false_positive_words(
    model: ToxicityModel, clean: list[tuple], limit: int
) -> list[str]:
    """Select as new landmarks the words in clean sentences that most drive false positives."""
    word_counts = Counter(
        word for sentence in clean for word in sentence if word not in model.landmarks
    )
    words = pa.array(list(word_counts), pa.string())
    word_scores = model.kernel().weighted_sums(words, model.weights)
    word_scores *= np.array(list(word_counts.values())) ** 0.25
    return words.take(np.argsort(-word_scores, kind="stable")[:limit]).to_pylist()


def fit_svm(
    toxic: list[tuple], clean: list[tuple], model: ToxicityModel, cost: float
) -> ToxicityModel:
    """Fit the SVM by minimising the squared hinge loss on the sentences' Nystroem features."""
    kernel = model.kernel()
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(pa.array(model.landmarks)).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    sentences = pa.array([*toxic, *clean], pa.list_(pa.string()))
    lengths = column_to_numpy(sentences.value_lengths())
    features = np.ones((len(sentences), whitening.shape[1] + 1))
    for chunk in slice_by_weight(lengths, 2048):
        kernel_matrix = kernel.matrix(sentences[chunk].flatten())
        features[chunk, :-1] = (
            row_sums(kernel_matrix, lengths_to_offsets(lengths[chunk])) @ whitening
        )
    features[len(toxic) :] *= -1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        slack = np.maximum(1 - features @ params, 0)
        weights = np.append(params[:-1], 0)
        return (
            weights @ weights / 2 + cost * slack @ slack,
            weights - 2 * cost * slack @ features,
        )

    solution = minimise_lbfgs(objective, np.zeros(features.shape[1]))
    return replace(model, weights=whitening @ solution[:-1], bias=solution[-1])


def _fit_platt_scaling(margins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and shift. Label smoothing keeps them finite on separable data."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    features = np.column_stack([margins, np.ones(len(margins))])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        loss = np.logaddexp(0, logits) - targets * logits
        return loss.sum(), (sigmoid(logits) - targets) @ features

    return minimise_lbfgs(objective, np.array([1.0, 0.0]))
