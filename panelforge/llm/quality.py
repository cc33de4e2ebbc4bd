"""Document quality scoring with cumulative-link ordinal regression on hashed text features.

A single weight vector gives each text a score s, and ordered thresholds map it to probabilities:
P(grade >= k-th grade) = sigmoid(s - threshold k). All grades therefore share the same weights, and
the probability of reaching a high grade never exceeds that of reaching a lower one.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelforge.llm.arrays import (
    hash_strings,
    mix64,
    column_to_numpy,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_ragged,
    concat_ranges,
    row_sums,
    run_start_mask,
    unpack_ragged,
)
from panelforge.llm.fitting import sample_labelled_docs, minimise_lbfgs, sigmoid
from panelforge.llm.frames import select_id_and_text
from panelforge.llm.tasks import map_texts, repartition_if_small
from panelforge.llm.words import split_lines, word_hashes

FEATURE_BITS = 18

BYTE_CLASSES = [
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.digits, string.ascii_uppercase, string.punctuation)
]


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights, grades in ascending order, and thresholds between adjacent grades."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade, with one row per text."""
        features, values, offsets = hashed_features(texts)
        scores = row_sums(self.weights[features] * values, offsets)
        return -np.diff(sigmoid(scores[:, None] - self.thresholds), prepend=1, append=0)


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    label_col: str = "quality",
    max_rows: int = 10_000,
    max_bytes: int = 48 * 1024 * 1024,
    penalty: float = 0.1,
    max_steps: int = 80,
) -> QualityModel:
    """Fit a model on a sample of at most ``max_rows`` rated documents and ``max_bytes`` of text.

    ``ratings`` has ``doc_id`` and a numeric ``label_col``, whose distinct values are the grades.
    The optimiser stops after ``max_steps`` and logs a message if it has not converged.
    """
    sample = sample_labelled_docs(docs, ratings, label_col, max_rows, max_bytes)

    def extract_features(batch):
        features, values, offsets = hashed_features(batch["text"])
        feature_cols = {
            "features": pack_ragged(features, offsets),
            "values": pack_ragged(values, offsets),
        }
        yield {"draw": batch["draw"], "label": batch["label"], **feature_cols}

    schema = "draw long, label double, features binary, values binary"
    table = (
        map_texts(repartition_if_small(sample), extract_features, schema)
        .toArrow()
        .sort_by("draw")
    )
    features, offsets = unpack_ragged(table["features"].combine_chunks(), np.int32)
    values, _ = unpack_ragged(table["values"].combine_chunks(), np.float32)
    labels = column_to_numpy(table["label"])
    return fit_cumulative_link(features, values, offsets, labels, penalty, max_steps)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``selected`` for every row.

    The tail probability is P(grade >= ``min_grade``), and a document is selected if it is at least
    ``min_probability``. Null text is treated as empty, and long texts are not truncated. Duplicate
    rows and null ids are graded like any other row. A model fitted without ratings returns null
    scores and selects every document. Empty input gives empty output. Other columns are ignored.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def grade_batch(batch):
        local_model = QualityModel(**broadcast_params.value)
        grades = local_model.grades
        probabilities = local_model.probabilities(batch["text"])
        expected_grade = tail_prob = [None] * len(batch)
        selected = np.ones(len(batch), bool)
        if len(grades):
            expected_grade = probabilities @ grades
            tail_prob = probabilities @ (grades >= min_grade)
            selected = tail_prob >= min_probability
        predictions = {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "selected": selected,
        }
        yield {"doc_id": batch["doc_id"], **predictions}

    schema = (
        "doc_id long, expected_grade double, tail_probability double, selected boolean"
    )
    return map_texts(
        repartition_if_small(select_id_and_text(docs)), grade_batch, schema
    )


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a CSR matrix with one row per text, as feature indices, values and row offsets.

    A word's value is the square root of its relative frequency, so the score does not scale with
    text length. Each document statistic is thermometer-encoded, with one feature per level reached.
    """
    lines, line_offsets = split_lines(texts)
    hashes, word_offsets = word_hashes(lines)
    word_offsets = word_offsets[line_offsets]
    n_words = np.diff(word_offsets)
    word_rows, word_features, word_counts = _count_features(hashes, word_offsets)

    data, byte_offsets = unpack_ragged(texts, np.uint8)
    n_bytes = np.maximum(np.diff(byte_offsets), 1)
    n_lines = np.diff(line_offsets)
    n_distinct_lines = np.bincount(
        _count_features(hash_strings(lines), line_offsets)[0]
    )
    stats = [
        2 * np.log2(n_words + 1),
        2 * np.log2(n_words / n_lines + 1),
        4 * np.log2(n_bytes / np.maximum(n_words, 1)),
        10 - 10 * n_distinct_lines / n_lines,
        10 - 10 * np.bincount(word_rows, minlength=len(texts)) / np.maximum(n_words, 1),
        *[
            20 * np.sqrt(row_sums(byte_class[data], byte_offsets) / n_bytes)
            for byte_class in BYTE_CLASSES
        ],
    ]
    levels = np.column_stack(stats).astype(np.int64).ravel()
    stat_rows, stat_ids = np.divmod(
        offsets_to_row_indices(lengths_to_offsets(levels)), len(stats)
    )
    stat_features = _feature_index(
        mix64((stat_ids << 32 | concat_ranges(1, levels)).view(np.uint64))
    )

    rows = np.concatenate([word_rows, stat_rows])
    order = np.argsort(rows, kind="stable")
    values = np.concatenate(
        [np.sqrt(word_counts / n_words[word_rows]), np.full(len(stat_ids), 0.5)]
    )
    return (
        np.concatenate([word_features, stat_features])[order].astype(np.int32),
        values[order].astype(np.float32),
        lengths_to_offsets(np.bincount(rows, minlength=len(texts))),
    )


def _feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FEATURE_BITS)).view(np.int64)


def _count_features(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, feature) pairs and their counts."""
    keys = np.sort(
        offsets_to_row_indices(offsets) << FEATURE_BITS | _feature_index(hashes)
    )
    starts = np.flatnonzero(run_start_mask(keys))
    return *np.divmod(keys[starts], 2**FEATURE_BITS), np.diff(starts, append=len(keys))


def fit_cumulative_link(
    features: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    max_steps: int,
) -> QualityModel:
    """Minimise the negative log-likelihood plus the L2 term ``penalty`` / 2 * ||weights||^2."""
    n_features = 2**FEATURE_BITS
    grades, grade_idx, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return QualityModel(np.zeros(n_features), grades, np.zeros(0))

    def to_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
        """Convert an unconstrained first threshold and log increments to increasing thresholds."""
        return np.cumsum(np.append(raw_thresholds[0], np.exp(raw_thresholds[1:])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        raw_thresholds = params[n_features:]
        cutpoints = np.concatenate([[-np.inf], to_thresholds(raw_thresholds), [np.inf]])
        scores = row_sums(weights.astype(np.float32).take(features) * values, offsets)
        lower_margin = scores - cutpoints[grade_idx]
        upper_margin = cutpoints[grade_idx + 1] - scores
        width = np.diff(cutpoints)[grade_idx]
        # Numerically stable form: P(grade) = sigmoid(lower_margin) sigmoid(upper_margin) (1 - exp(-width)).
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-width))
        )
        lower_term = sigmoid(-lower_margin)
        upper_term = sigmoid(-upper_margin)
        width_term = np.exp(-width) / -np.expm1(-width)

        grad_entries = (
            np.repeat((upper_term - lower_term).astype(np.float32), np.diff(offsets))
            * values
        )
        grad_weights = (
            np.bincount(features, grad_entries, n_features) + penalty * weights
        )
        grad_cutpoints = (
            np.bincount(grade_idx, lower_term + width_term)[1:]
            - np.bincount(grade_idx, upper_term + width_term)[:-1]
        )
        grad_raw = np.cumsum(grad_cutpoints[::-1])[::-1] * np.append(
            1, np.exp(raw_thresholds[1:])
        )
        return loss.sum() + penalty / 2 * weights @ weights, np.concatenate(
            [grad_weights, grad_raw]
        )

    cum_counts = np.cumsum(counts)[:-1]
    prior_logits = np.log(cum_counts / (counts.sum() - cum_counts))
    initial_params = np.concatenate(
        [np.zeros(n_features), prior_logits[:1], np.log(np.diff(prior_logits))]
    )
    fitted_params = minimise_lbfgs(objective, initial_params, max_steps)
    return QualityModel(
        fitted_params[:n_features], grades, to_thresholds(fitted_params[n_features:])
    )
