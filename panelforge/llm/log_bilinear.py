"""A log-bilinear trigram model over a fixed vocabulary, trained by noise-contrastive estimation.

The embeddings of the two preceding symbols are multiplied by position-specific matrices and summed
into a predicted vector. A symbol's logit is the dot product of that vector with its output
embedding, plus its bias (Mnih and Teh, "A Fast and Simple Algorithm for Training Neural
Probabilistic Language Models", 2012).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from panelforge.llm.fitting import sigmoid

# End-of-text symbol. Also pads the context of a text's first symbols.
END_SYMBOL = 0

# Tokens in a group share their noise samples, so the noise logits take one matrix multiplication.
BATCH_TOKENS = 2048
GROUP_TOKENS = 32
NOISE_SYMBOLS = 16

LEARNING_RATE = 0.2
CONTEXT_BATCH_SIZE = 256

# Largest vocabulary for which the normalisers of all contexts fit in a 64 MiB broadcast.
TABLE_SYMBOLS = 4096


class Parameters(NamedTuple):
    """Views into a flat vector of parameters."""

    inputs: np.ndarray
    outputs: np.ndarray
    positions: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear trigram model and its optimiser state.

    ``state`` has two rows: the parameters, and Adagrad's accumulated squared gradients.

    Biases are stored relative to the log of ``unigram``, the noise distribution, so an untrained
    model equals the unigram model and unseen symbols keep zero probability.
    """

    unigram: np.ndarray
    dimensions: int
    state: np.ndarray

    @staticmethod
    def start(counts: np.ndarray, dimensions: int, seed: int) -> LogBilinear:
        """Initialise an untrained model from symbol counts, which must not all be zero."""
        state = np.zeros(
            (2, (2 * dimensions + 1) * len(counts) + 2 * dimensions**2), np.float32
        )
        state[1] = 1
        model = LogBilinear(counts / counts.sum(), dimensions, state)
        params = model.parameters(state[0])
        params.inputs[:] = np.random.default_rng(seed).normal(
            0, 0.03, params.inputs.shape
        )
        params.positions[:] = np.tile(np.eye(dimensions), (2, 1)) / 2
        return model

    def parameters(self, flat: np.ndarray) -> Parameters:
        """Split a flat parameter or gradient vector into named views."""
        vocab_size = len(self.unigram)
        dim = self.dimensions
        *matrices, biases = np.split(
            flat, np.cumsum([vocab_size * dim, vocab_size * dim, 2 * dim**2])
        )
        return Parameters(*[matrix.reshape(-1, dim) for matrix in matrices], biases)

    def trained(self, trigrams: np.ndarray, rng: np.random.Generator) -> LogBilinear:
        """Return a new model trained for one epoch on the shuffled trigrams."""
        state = self.state.copy()
        gradient = np.zeros_like(self.state[0])
        params = self.parameters(state[0])
        grads = self.parameters(gradient)
        num_groups = -(-len(trigrams) // GROUP_TOKENS)
        order = np.resize(rng.permutation(len(trigrams)), (num_groups, GROUP_TOKENS))
        noise = rng.choice(
            len(self.unigram), (num_groups, NOISE_SYMBOLS), p=self.unigram
        )
        for start in range(0, num_groups, BATCH_TOKENS // GROUP_TOKENS):
            batch = slice(start, start + BATCH_TOKENS // GROUP_TOKENS)
            gradient[:] = 0
            rows = trigrams.take(order[batch].ravel(), axis=0).astype(np.intp)
            add_nce_gradient(params, grads, rows, noise[batch])
            state[1] += gradient * gradient
            state[0] -= LEARNING_RATE * gradient / np.sqrt(state[1])
        return replace(self, state=state)

    def normaliser_table(self) -> np.ndarray | None:
        """Precompute the log normaliser (log-sum-exp of all logits) for every two-symbol context.

        A logit is a sum of one term per position, so the sums factor into a matrix product. This
        only suits small vocabularies; return None if there are more than ``TABLE_SYMBOLS`` symbols.
        """
        if len(self.unigram) > TABLE_SYMBOLS:
            return None
        params = self.parameters(self.state[0].astype(np.float64))
        prev2, prev1 = (
            params.inputs @ position for position in np.split(params.positions, 2)
        )

        def stable_exp_logits(predicted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            logits = predicted @ params.outputs.T
            max_logit = logits.max(axis=1, keepdims=True)
            return np.exp(logits - max_logit), max_logit

        right, right_max = stable_exp_logits(prev1)
        right *= self.unigram * np.exp(params.biases)
        table = np.empty((len(prev2), len(prev1)), np.float32)
        for start in range(0, len(prev2), CONTEXT_BATCH_SIZE):
            left, left_max = stable_exp_logits(
                prev2[start : start + CONTEXT_BATCH_SIZE]
            )
            table[start : start + len(left)] = (
                np.log(left @ right.T) + left_max + right_max.T
            )
        return table

    def log_lifts(
        self, trigrams: np.ndarray, table: np.ndarray | None = None
    ) -> np.ndarray:
        """Return log(model probability / unigram probability) for each trigram's last symbol."""
        params = self.parameters(self.state[0])
        prev2, prev1, target = trigrams.T
        context = params.inputs.take(trigrams[:, :2], axis=0).reshape(
            -1, 2 * self.dimensions
        )
        logits = np.einsum(
            "ij,ij->i", context @ params.positions, params.outputs.take(target, axis=0)
        )
        normalisers = (
            self._normalisers(trigrams[:, :2]) if table is None else table[prev2, prev1]
        )
        return (logits + params.biases[target] - normalisers).astype(np.float64)

    def _normalisers(self, contexts: np.ndarray) -> np.ndarray:
        """Compute the same log normalisers as ``normaliser_table``, for the given contexts only."""
        params = self.parameters(self.state[0])
        seen_symbols = np.flatnonzero(self.unigram)
        unique_contexts, inverse = np.unique(contexts, axis=0, return_inverse=True)
        predicted = (
            params.inputs[unique_contexts].reshape(len(unique_contexts), -1)
            @ params.positions
        )
        outputs = params.outputs[seen_symbols].T
        log_sums = []
        biases = params.biases[seen_symbols] + np.log(
            self.unigram[seen_symbols]
        ).astype(np.float32)
        for start in range(0, len(unique_contexts), CONTEXT_BATCH_SIZE):
            logits = predicted[start : start + CONTEXT_BATCH_SIZE] @ outputs + biases
            max_logit = logits.max(axis=1)
            log_sums.append(
                max_logit + np.log(np.exp(logits - max_logit[:, None]).sum(axis=1))
            )
        return np.concatenate(log_sums)[inverse]


def build_trigrams(symbols: np.ndarray) -> np.ndarray:
    """Build one trigram ending at each symbol. Every text must end with ``END_SYMBOL``."""
    prev1 = np.roll(symbols, 1)
    return np.column_stack(
        [np.where(prev1 == END_SYMBOL, END_SYMBOL, np.roll(prev1, 1)), prev1, symbols]
    )


def add_nce_gradient(
    params: Parameters, grads: Parameters, trigrams: np.ndarray, noise: np.ndarray
) -> None:
    """Accumulate the NCE loss gradient into ``grads``, using one row of ``noise`` per group."""
    target, (num_groups, num_samples) = trigrams[:, 2], noise.shape
    context = params.inputs.take(trigrams[:, :2], axis=0).reshape(len(trigrams), -1)
    predicted = context @ params.positions
    predicted_by_group = predicted.reshape(num_groups, -1, predicted.shape[1])
    target_vectors = params.outputs.take(target, axis=0)
    noise_vectors = params.outputs.take(noise, axis=0)
    biases = params.biases - np.float32(np.log(num_samples))

    grad_target = (
        sigmoid(np.einsum("ij,ij->i", predicted, target_vectors) + biases[target])[
            :, None
        ]
        - 1
    )
    grad_noise = sigmoid(predicted_by_group @ noise_vectors.mT + biases[noise][:, None])
    grad_predicted = grad_target * target_vectors + (
        grad_noise @ noise_vectors
    ).reshape(predicted.shape)

    _scatter_add_rows(grads.biases[:, None], target, grad_target)
    _scatter_add_rows(grads.biases[:, None], noise, grad_noise.sum(axis=1))
    _scatter_add_rows(grads.outputs, target, grad_target * predicted)
    _scatter_add_rows(grads.outputs, noise, grad_noise.mT @ predicted_by_group)
    _scatter_add_rows(
        grads.inputs, trigrams[:, :2], grad_predicted @ params.positions.T
    )
    grads.positions[:] += context.T @ grad_predicted


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add ``values`` to the given rows of ``table`` in place.

    ``np.add.at`` is only fast on flat arrays with NumPy's built-in dtype, not an unpickled copy.
    """
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    scalar_type = table.dtype.type
    np.add.at(
        table.reshape(-1).view(scalar_type),
        flat_indices.ravel(),
        values.ravel().view(scalar_type),
    )
