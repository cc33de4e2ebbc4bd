"""Shared classifier training utilities: bounded sampling of labelled rows and L-BFGS."""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from panelforge.llm.arrays import column_to_numpy
from panelforge.llm.frames import select_id_and_text
from panelforge.llm.tasks import store

log = logging.getLogger(__name__)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    column: str,
    max_rows: int,
    max_bytes: int,
    seed: int = 0,
) -> DataFrame:
    """Materialise a random sample (``draw``, ``text``, ``label``) within the row and byte limits.

    Sampling is deterministic given the ids and the seed. Null and non-finite labels are ignored,
    and a document with several labels counts once per label. Texts larger than a tenth of
    ``max_bytes`` are excluded.
    """
    label = col(column).cast("double")
    sampled_labels = (
        labels.filter(F.abs(label) < float("inf"))
        .select("doc_id", label.alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "label"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts = select_id_and_text(docs).filter(octet_length("text") <= max_bytes // 10)
    sample = store(
        texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id").distinct(),
        "sample",
    )

    sizes = (
        sample.select("draw", octet_length("text"))
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    draws_within_limit = column_to_numpy(sizes[0])[
        np.cumsum(column_to_numpy(sizes[1]), dtype=np.int64) <= max_bytes
    ]
    return (
        sample.filter(col("draw") <= int(draws_within_limit[-1]))
        if len(draws_within_limit)
        else sample
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a smooth objective returning (loss, gradient)."""
    x, history = x0, deque(maxlen=10)
    loss, gradient = objective(x)
    for _ in range(max_iter):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            new_loss, new_gradient = objective(x + step_size * direction)
            if new_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        grad_diff = new_gradient - gradient
        improvement = loss - new_loss
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= 1e-7 * abs(loss):
            break
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
    else:
        log.warning(
            "The optimiser was stopped after %d steps, at a loss of %.6g",
            max_iter,
            loss,
        )
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
