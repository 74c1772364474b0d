"""A NumPy log-bilinear language model (Mnih and Hinton, 2007) over integer symbol ids.

The embeddings of the two preceding symbols are projected by position-specific matrices and summed
into a predicted vector. A target's score is the dot product of its embedding with that prediction,
plus its bias. Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012), which avoids
summing over all targets, and each step updates only the embeddings used by its batch.

Scoring normalises exactly for each observed context. To keep that cheap for a large vocabulary, it
uses a three-level hierarchical softmax (Mnih and Hinton, 2008): a family of classes, then a class
of symbols, then the symbol. Its cost therefore grows with the cube root of the vocabulary size.

A window is a row of three symbol ids: the two context symbols, oldest first, and the target.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa

from formtide.llm.arrays import dictionary_encode, sigmoid, sizes_to_offsets

WINDOWS_PER_BATCH = 8_192
LEVELS = 3

# There are few classes and families, so updating them once every N batches is enough.
_BATCHES_PER_CLASS_STEP = 4
_N_NOISE_SAMPLES = 8
_WINDOWS_PER_DRAW = 16
_NOISE_POOL_SIZE = 1 << 20
_LEARNING_RATE, _FIRST_SQUARES = 0.1, 1.0
_WINDOWS_IN_MEMORY = 1 << 19
_SCORES_PER_PRODUCT = 1 << 16
_QUANTISATION_STEP = np.float32(2**-8)


@dataclass(frozen=True)
class LogBilinear:
    """Model parameters, stored in a single ``weights`` matrix so that replicas are easy to average.

    ``noise`` is the unigram distribution over symbols. Scores are relative to its logarithm, so an
    untrained model equals the unigram model. Tree nodes are ordered as symbols, then classes, then
    families. ``parents`` is sorted ascending and ends with one extra index for the root. An extra
    context symbol, with the highest id, marks the start of a text.
    """

    weights: np.ndarray
    noise: np.ndarray
    parents: np.ndarray

    @classmethod
    def untrained(cls, noise: np.ndarray, width: int, seed: int) -> Self:
        """Initialise with random context embeddings, identity position matrices and zero outputs.

        Classes are balanced by total square-root frequency, so frequent symbols get small classes.
        """
        sqrt_freqs = np.sqrt(noise)
        fan_out = math.ceil(math.cbrt(len(noise) / 5))
        classes = dictionary_encode(
            (
                (sqrt_freqs.cumsum() - sqrt_freqs) / sqrt_freqs.sum() * fan_out**2
            ).astype(int)
        )
        families = np.arange(classes[-1] + 1) // fan_out
        levels = [classes, families, np.zeros(families[-1] + 1, int)]
        level_ends = np.cumsum([len(level) for level in levels])
        parents = np.concatenate(
            [end + level for end, level in zip(level_ends, levels)], dtype=np.int32
        )
        n_rows = len(noise) + 1 + 2 * width + len(parents)
        model = cls(np.zeros((n_rows, width), np.float32), noise, parents)
        contexts, positions, _ = model.parts()
        contexts[:] = np.random.default_rng(seed).normal(0, 0.1, contexts.shape)
        positions[:] = np.tile(np.eye(width), (2, 1))
        return model

    def parts(self) -> list[np.ndarray]:
        """Return views of the context embeddings, position matrices and node embeddings (bias last)."""
        n_contexts = len(self.noise) + 1
        return np.split(
            self.weights, [n_contexts, n_contexts + 2 * self.weights.shape[1]]
        )


class Scorer:
    """Computes normalised probabilities with batched matrix products.

    Vectors are quantised so that the products are exact. A window's probability therefore does
    not depend on the other windows in its batch.
    """

    def __init__(self, model: LogBilinear) -> None:
        contexts, positions, outputs = model.parts()
        self._older, self._newer = (
            _quantise(contexts @ projection) for projection in np.split(positions, 2)
        )
        self._older[:, -1] = self._newer[:, -1] = 0
        masses = leaf_masses = np.pad(
            model.noise, (0, len(outputs) + 1 - len(model.noise))
        )
        for _ in range(LEVELS):
            masses = leaf_masses + np.bincount(model.parents, masses[:-1])
        log_priors = np.log(masses[:-1] / masses[model.parents])
        self._biases = (outputs[:, -1] + log_priors).astype(np.float32)
        self._vectors = _quantise(outputs)
        self._parents = model.parents
        self._first_children = sizes_to_offsets(np.bincount(model.parents))
        self._log_noise = np.log(model.noise)

    def log_ratios(self, windows: np.ndarray) -> np.ndarray:
        """Return the log ratio of model probability to unigram probability for each window's target."""
        ratios = -self._log_noise[windows[:, 2]]
        for start in range(0, len(windows), _WINDOWS_IN_MEMORY):
            batch_slice = slice(start, start + _WINDOWS_IN_MEMORY)
            older, newer, nodes = windows[batch_slice].T
            predicted = (
                self._older.take(older, axis=0) + self._newer.take(newer, axis=0)
            ) * _QUANTISATION_STEP
            for _ in range(LEVELS):
                ratios[batch_slice] += self._among_siblings(predicted, nodes)
                nodes = self._parents.take(nodes)
        return ratios

    def _among_siblings(self, predicted: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each node's log-probability given its parent, batching matrix products by parent."""
        parents = self._parents.take(nodes)
        log_probs = np.empty(len(nodes))
        # Offsets from the root index are small integers, which sort in linear time.
        sort_keys = len(self._parents) - parents
        order = np.argsort(
            sort_keys.astype(np.min_scalar_type(sort_keys.max())), kind="stable"
        )
        for indices in np.split(order, np.flatnonzero(np.diff(parents[order])) + 1):
            start, end = self._first_children[parents[indices[0]] :][:2]
            siblings = (
                self._vectors[start:end] * _QUANTISATION_STEP,
                self._biases[start:end],
            )
            log_probs[indices] = _log_softmax(
                predicted.take(indices, axis=0), *siblings, nodes[indices] - start
            )
        return log_probs


class Trainer:
    """Trains a copy of a model with AdaGrad on the NCE objective."""

    def __init__(
        self, model: LogBilinear, seed: int, squared_grads: np.ndarray | None = None
    ) -> None:
        self.model = replace(model, weights=model.weights.astype(np.float32))
        initial_accumulator = _FIRST_SQUARES if squared_grads is None else squared_grads
        self.squares = np.full(len(model.weights), initial_accumulator, np.float32)
        self._random = np.random.default_rng(seed)
        self._pool = np.repeat(
            np.arange(len(model.noise), dtype=np.int32),
            self._random.multinomial(_NOISE_POOL_SIZE, model.noise),
        )

    def train(
        self, windows: np.ndarray, batch_windows: int = WINDOWS_PER_BATCH
    ) -> None:
        """Run one training pass over the windows in random order."""
        weights = self.model.weights
        shuffled = windows.take(self._random.permutation(len(windows)), axis=0)
        for batch_index, start in enumerate(range(0, len(windows), batch_windows)):
            batch = shuffled[start : start + batch_windows]
            n_groups = math.ceil(len(batch) / _WINDOWS_PER_DRAW)
            noise_samples = self._random.choice(
                self._pool, (n_groups, _N_NOISE_SAMPLES)
            )
            n_levels = 1 if batch_index % _BATCHES_PER_CLASS_STEP else LEVELS
            rows, grads = compute_nce_gradient(
                self.model, batch, noise_samples, n_levels
            )
            self.squares[rows] += np.einsum("ij,ij->i", grads, grads) / grads.shape[1]
            grads *= (_LEARNING_RATE / np.sqrt(self.squares[rows]))[:, None]
            weights[rows] = weights.take(rows, axis=0) + grads


def compute_nce_gradient(
    model: LogBilinear,
    windows: np.ndarray,
    noise_samples: np.ndarray,
    n_levels: int = LEVELS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the weight rows used by a batch, and the gradient for each row.

    The objective is the log-likelihood of classifying targets as data and ``noise_samples`` as
    noise, on the lowest ``n_levels`` of the tree. Each row of ``noise_samples`` is shared by an
    equal-sized group of consecutive windows, so it can be scored with one matrix product.
    """
    contexts, positions, outputs = model.parts()
    n_windows, (n_groups, n_samples), width = (
        len(windows),
        noise_samples.shape,
        positions.shape[1],
    )
    inputs = contexts.take(windows[:, :2], axis=0).reshape(n_windows, -1)
    # The last column multiplies the bias. Padding rows stay zero and do not affect the gradient.
    padded = np.zeros((n_windows + -n_windows % n_groups, width), inputs.dtype)
    predicted = padded[:n_windows]
    groups = padded.reshape(n_groups, -1, width)
    predicted[:], predicted[:, -1] = inputs @ positions, 1

    output_offset = len(contexts) + len(positions)
    log_n_samples = math.log(n_samples)
    prediction_grad = np.zeros_like(predicted)
    rows = []
    grads = []
    target_ids = windows[:, 2]
    noise_ids = noise_samples
    for _ in range(n_levels):
        target_vecs = outputs.take(target_ids, axis=0)
        noise_vecs = outputs.take(noise_ids, axis=0)
        target_error = sigmoid(
            log_n_samples - np.einsum("ij,ij->i", predicted, target_vecs)
        )[:, None]
        noise_error = sigmoid(groups @ noise_vecs.mT - log_n_samples)
        prediction_grad += (
            target_error * target_vecs
            - (noise_error @ noise_vecs).reshape(padded.shape)[:n_windows]
        )
        rows += [output_offset + target_ids, output_offset + noise_ids.ravel()]
        grads += [
            target_error * predicted,
            -(noise_error.mT @ groups).reshape(-1, width),
        ]
        target_ids = model.parents.take(target_ids)
        noise_ids = model.parents.take(noise_ids)

    prediction_grad[:, -1] = 0
    rows += [windows[:, :2].ravel(), np.arange(len(contexts), output_offset)]
    grads += [
        (prediction_grad @ positions.T).reshape(-1, width),
        inputs.T @ prediction_grad,
    ]
    return _sum_by_row(np.concatenate(rows), np.concatenate(grads))


def _sum_by_row(rows: np.ndarray, grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(rows).dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    sums = np.zeros((grads.shape[1], len(encoded.dictionary)), grads.dtype)
    for total, column in zip(sums, grads.T):
        np.add.at(total, indices, column)
    return encoded.dictionary.to_numpy(), np.ascontiguousarray(sums.T)


def _quantise(values: np.ndarray) -> np.ndarray:
    return np.round(values / _QUANTISATION_STEP).astype(np.int16)


def _log_softmax(
    predicted: np.ndarray,
    vectors: np.ndarray,
    biases: np.ndarray,
    target_indices: np.ndarray,
) -> np.ndarray:
    """Return each prediction's log-softmax over ``vectors``, evaluated at its target index."""
    log_probs = np.empty(len(predicted))
    vectors_t = np.ascontiguousarray(vectors.T)
    batch_size = max(1, _SCORES_PER_PRODUCT // len(vectors))
    for start in range(0, len(predicted), batch_size):
        batch_slice = slice(start, start + batch_size)
        logits = predicted[batch_slice] @ vectors_t
        logits += biases
        log_probs[batch_slice] = logits[
            np.arange(len(logits)), target_indices[batch_slice]
        ]
        log_probs[batch_slice] -= np.log(np.exp(logits, out=logits).sum(axis=1))
    return log_probs
