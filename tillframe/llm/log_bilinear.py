"""A log-bilinear next-symbol model trained with noise-contrastive estimation (NCE).

Follows Mnih and Teh, "A Fast and Simple Algorithm for Training Neural Probabilistic Language
Models" (2012). Each context embedding is multiplied by a position-specific matrix, and the results
are summed into a predicted embedding. A symbol's score is the dot product of that prediction and
the symbol's output embedding, plus a bias.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

# A minibatch has GROUPS * GROUP_SIZE examples. Examples in a group share their noise samples.
GROUPS, GROUP_SIZE, NOISE_SAMPLES = 32, 64, 16
LEARNING_RATE = 0.1
SOFTMAX_ROWS = 256


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear model. ``state`` holds the weights (row 0) and Adagrad accumulators (row 1).

    ``noise`` is the unigram distribution of the symbols. Scores are relative to it, so an
    untrained model is equivalent to the unigram model.
    """

    noise: np.ndarray
    context: int
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(cls, noise: np.ndarray, context: int, dimensions: int) -> LogBilinear:
        n_params = len(noise) * (2 * dimensions + 1) + context * dimensions**2
        state = np.stack(
            [np.zeros(n_params, np.float32), np.ones(n_params, np.float32)]
        )
        model = cls(noise, context, dimensions, state)
        input_emb, _, position_weights, _ = model._parts(state[0])
        input_emb[:] = np.random.default_rng(0).normal(0, 0.1, input_emb.shape)
        position_weights[:] = np.eye(dimensions)
        return model

    def with_state(self, state: np.ndarray) -> LogBilinear:
        """Return a model of the same shape with its own copy of ``state``."""
        return replace(self, state=state.astype(np.float32).reshape(2, -1))

    def learn(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train the model in place for one epoch over the shuffled examples."""
        weights, squared_grad_sums = self.state
        order = rng.permutation(len(targets))
        batch_size = GROUPS * GROUP_SIZE
        starts = range(0, len(order), batch_size)
        noise_samples = rng.choice(
            len(self.noise), (len(starts), GROUPS, NOISE_SAMPLES), p=self.noise
        )
        for start, batch_noise in zip(starts, noise_samples, strict=True):
            indices = order[start : start + batch_size]
            mask = (np.arange(batch_size) < len(indices)).astype(np.float32)
            indices = np.resize(indices, batch_size)
            gradient = self._gradient(
                contexts[:, indices], targets[indices], mask, batch_noise
            )
            squared_grad_sums += gradient * gradient
            weights += LEARNING_RATE * gradient / np.sqrt(squared_grad_sums)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, normalised over all symbols.

        ``contexts`` has one row per position. The softmax is computed once per distinct context.
        """
        _, output_emb, _, bias = self._parts(self.state[0])
        bias = bias + np.log(self.noise).astype(np.float32)
        context_ids = np.zeros(len(targets), np.int64)
        for symbols in contexts:
            context_ids, distinct_contexts = pd.factorize(
                context_ids * len(self.noise) + symbols
            )
        example_indices = np.empty(len(distinct_contexts), np.int64)
        example_indices[context_ids] = np.arange(len(context_ids))

        predicted = self._predict(contexts[:, example_indices])
        log_sum_exp = np.empty(len(predicted))
        for start in range(0, len(predicted), SOFTMAX_ROWS):
            rows = slice(start, start + SOFTMAX_ROWS)
            scores = predicted[rows] @ output_emb.T
            scores += bias
            max_scores = scores.max(axis=1)
            scores -= max_scores[:, None]
            log_sum_exp[rows] = max_scores + np.log(
                np.exp(scores, out=scores).sum(axis=1)
            )
        scores = np.einsum(
            "ij,ij->i", predicted.take(context_ids, 0), output_emb.take(targets, 0)
        )
        return scores + bias[targets] - log_sum_exp[context_ids]

    def _parts(self, params: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input and output embeddings, position matrices and biases."""
        n_symbols, dim = len(self.noise), self.dimensions
        embeddings = params[: 2 * n_symbols * dim].reshape(2, n_symbols, dim)
        position_weights = params[embeddings.size : -n_symbols].reshape(
            self.context, dim, dim
        )
        return embeddings[0], embeddings[1], position_weights, params[-n_symbols:]

    def _predict(self, contexts: np.ndarray) -> np.ndarray:
        input_emb, _, position_weights, _ = self._parts(self.state[0])
        pairs = zip(position_weights, contexts, strict=True)
        return sum((input_emb @ matrix).take(symbols, 0) for matrix, symbols in pairs)

    def _gradient(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
        noise_samples: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the NCE log likelihood, ignoring examples where ``mask`` is 0."""
        input_emb, output_emb, position_weights, bias = self._parts(self.state[0])
        predicted = self._predict(contexts)
        grouped = predicted.reshape(GROUPS, GROUP_SIZE, -1)
        target_emb = output_emb.take(targets, 0)
        noise_emb = output_emb[noise_samples]

        target_scores = np.einsum("ij,ij->i", predicted, target_emb) + bias[targets]
        noise_scores = (
            grouped @ noise_emb.transpose(0, 2, 1) + bias[noise_samples][:, None, :]
        )
        grad_target = (1 - _nce_posterior(target_scores)) * mask
        grad_noise = _nce_posterior(noise_scores) * -mask.reshape(GROUPS, GROUP_SIZE, 1)

        gradient = np.zeros_like(self.state[0])
        grad_input_emb, grad_output_emb, grad_position_weights, grad_bias = self._parts(
            gradient
        )
        np.add.at(grad_bias, targets, grad_target)
        np.add.at(grad_bias, noise_samples.ravel(), grad_noise.sum(axis=1).ravel())
        _scatter_add_rows(grad_output_emb, targets, grad_target[:, None] * predicted)
        _scatter_add_rows(
            grad_output_emb,
            noise_samples.ravel(),
            grad_noise.transpose(0, 2, 1) @ grouped,
        )
        grad_predicted = grad_target[:, None] * target_emb + (
            grad_noise @ noise_emb
        ).reshape(len(grad_target), -1)
        for position, symbols in enumerate(contexts):
            grad_per_symbol = np.zeros_like(input_emb)
            _scatter_add_rows(grad_per_symbol, symbols, grad_predicted)
            grad_input_emb += grad_per_symbol @ position_weights[position].T
            grad_position_weights[position] = input_emb.T @ grad_per_symbol
        return gradient


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that each score belongs to the target rather than a noise sample."""
    return 0.5 + 0.5 * np.tanh(0.5 * (scores - np.float32(np.log(NOISE_SAMPLES))))


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    flat_indices = np.arange(matrix.size).reshape(matrix.shape).take(row_indices, 0)
    np.add.at(matrix.ravel(), flat_indices.ravel(), values.ravel())
