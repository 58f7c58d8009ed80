"""A log-bilinear language model (Mnih and Hinton, 2007) over a fixed vocabulary of units.

The context embeddings are transformed by position-specific matrices and summed into a predicted
vector. Each unit is scored by the dot product of its output embedding with that vector. The softmax
is factored into a class and a unit within it, so normalisation takes two small matrix products.
"""

import math
from collections.abc import Iterator

import numpy as np

WIDTH = 64
UNITS = WIDTH * WIDTH
# Pads the context at the start of a text.
START_UNIT = UNITS
CONTEXT_SIZE = 2

_DIMENSIONS = 16
_NOISE_SAMPLES = 16
_LEARNING_RATE = 0.15
_TOKENS_PER_STEP = 4096
# Hierarchical softmax nodes: node 0 predicts the class, and node 1 + c the unit within class c.
_CHOICES = 1 + WIDTH
_PARAMETER_SHAPES = (
    (UNITS + 1, _DIMENSIONS),
    (CONTEXT_SIZE * _DIMENSIONS, _DIMENSIONS),
    (_CHOICES * WIDTH, _DIMENSIONS),
)


def init_parameters() -> np.ndarray:
    """Return initial parameters, with which the model predicts its prior regardless of context."""
    input_embeddings = np.random.default_rng(0).normal(0, 0.1, _PARAMETER_SHAPES[0])
    position_weights = np.tile(np.eye(_DIMENSIONS), (CONTEXT_SIZE, 1)) / CONTEXT_SIZE
    parts = (input_embeddings, position_weights, np.zeros(_PARAMETER_SHAPES[2]))
    return np.concatenate([part.ravel() for part in parts], dtype=np.float32)


def build_contexts(units: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the `CONTEXT_SIZE` units preceding each unit, without crossing text boundaries."""
    columns = [units]
    for _ in range(CONTEXT_SIZE):
        columns.append(np.roll(columns[-1], 1))
        columns[-1][text_offsets[:-1]] = START_UNIT
    return np.column_stack(columns[1:])


class LogBilinear:
    """Log-bilinear model with fixed biases and a noise distribution derived from `unigram_mass`."""

    def __init__(self, unigram_mass: np.ndarray, parameters: np.ndarray) -> None:
        mass_by_class = np.maximum(unigram_mass, 1e-20).reshape(WIDTH, WIDTH)
        prior = np.vstack([mass_by_class.sum(axis=1), mass_by_class])
        prior /= prior.sum(axis=1, keepdims=True)
        self._prior = prior.astype(np.float32)
        self._cumulative_prior = prior.cumsum(axis=1)
        self.parameters = parameters.copy()
        self._inputs, self._positions, self._outputs = _unflatten_parameters(
            self.parameters
        )
        self._squared_gradients = np.ones_like(self.parameters)

    def log10_probabilities(
        self, contexts: np.ndarray, units: np.ndarray
    ) -> np.ndarray:
        """Return each unit's log10 probability given its context, normalised over all units."""
        log_probs = np.zeros(len(units), np.float32)
        for indices in _split_minibatches(np.arange(len(units))):
            indices, output_ids, node_slices = _group_by_class(indices, units)
            predicted = self._context_vectors(contexts[indices]) @ self._positions
            log_p = np.einsum(
                "nd,knd->n", predicted, self._outputs.take(output_ids, axis=0)
            )
            log_p += np.log(self._prior.take(output_ids)).sum(axis=0)
            for node, rows in node_slices:
                scores = (
                    self._outputs[node * WIDTH : (node + 1) * WIDTH] @ predicted[rows].T
                )
                max_scores = scores.max(axis=0)
                scores -= max_scores
                log_p[rows] -= max_scores + np.log(
                    self._prior[node] @ np.exp(scores, out=scores)
                )
            log_probs[indices] = log_p
        return log_probs / np.float32(math.log(10))

    def train(
        self, contexts: np.ndarray, units: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad epoch over the shuffled tokens."""
        for indices in _split_minibatches(rng.permutation(len(units))):
            # Systematic sampling covers the noise distribution better than independent draws.
            offsets = rng.random((_CHOICES, 1, 1))
            draws = (np.arange(_NOISE_SAMPLES)[:, None] + offsets) / _NOISE_SAMPLES
            noise_ids = (draws > self._cumulative_prior[:, None, :-1]).sum(axis=2)
            gradient = self._contrast(contexts, units, indices, noise_ids)
            self._squared_gradients += gradient * gradient
            self.parameters += (
                _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )

    def _context_vectors(self, contexts: np.ndarray) -> np.ndarray:
        return self._inputs.take(contexts, axis=0).reshape(
            -1, CONTEXT_SIZE * _DIMENSIONS
        )

    def _contrast(
        self,
        contexts: np.ndarray,
        units: np.ndarray,
        indices: np.ndarray,
        noise_ids: np.ndarray,
    ) -> np.ndarray:
        """Compute the noise-contrastive estimation (NCE) gradient (Mnih and Teh, 2012).

        Noise samples are shared across the minibatch.
        """
        indices, output_ids, node_slices = _group_by_class(indices, units)
        contexts = contexts[indices]
        context_vectors = self._context_vectors(contexts)
        predicted = context_vectors @ self._positions
        gradient = np.zeros_like(self.parameters)
        grad_inputs, grad_positions, grad_outputs = _unflatten_parameters(gradient)

        target_vectors = self._outputs.take(output_ids, axis=0)
        target_weights = 1 - _nce_posterior(
            np.einsum("nd,knd->kn", predicted, target_vectors)
        )
        grad_predicted = np.einsum("kn,knd->nd", target_weights, target_vectors)
        _scatter_add_rows(
            grad_outputs,
            output_ids[1],
            np.multiply(predicted.T, target_weights[1], order="C"),
        )

        noise_ids = noise_ids + WIDTH * np.arange(_CHOICES)[:, None]
        noise_vectors = self._outputs.take(noise_ids, axis=0)
        grad_noise = np.zeros_like(noise_vectors)
        for node, rows in node_slices:
            noise_weights = _nce_posterior(predicted[rows] @ noise_vectors[node].T)
            grad_predicted[rows] -= noise_weights @ noise_vectors[node]
            grad_noise[node] = noise_weights.T @ predicted[rows]
            if node:
                # These tokens share a target class, so its row needs no scatter-add.
                grad_outputs[node - 1] = target_weights[0, rows] @ predicted[rows]
        np.subtract.at(grad_outputs, noise_ids, grad_noise)

        grad_positions += context_vectors.T @ grad_predicted
        grad_context = (self._positions @ grad_predicted.T).reshape(
            CONTEXT_SIZE, _DIMENSIONS, -1
        )
        for input_ids, grad_embeddings in zip(contexts.T, grad_context):
            _scatter_add_rows(grad_inputs, input_ids, grad_embeddings)
        return gradient


def _unflatten_parameters(flat: np.ndarray) -> list[np.ndarray]:
    parts = np.split(
        flat, np.cumsum([math.prod(shape) for shape in _PARAMETER_SHAPES])[:-1]
    )
    return [part.reshape(shape) for part, shape in zip(parts, _PARAMETER_SHAPES)]


def _split_minibatches(indices: np.ndarray) -> list[np.ndarray]:
    return np.array_split(indices, math.ceil(len(indices) / _TOKENS_PER_STEP))


def _group_by_class(
    indices: np.ndarray, units: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Iterator[tuple[int, slice]]]:
    """Group token indices by class.

    Return the sorted indices, each token's class and unit rows in the output embeddings, and a
    (node, slice of the sorted indices) pair for each softmax node that has tokens.
    """
    classes = (units[indices] // WIDTH).astype(np.uint8)
    indices = indices[np.argsort(classes, kind="stable")]
    offsets = np.append(0, np.bincount(classes, minlength=WIDTH).cumsum()).tolist()
    slices = [slice(0, len(indices)), *map(slice, offsets, offsets[1:])]
    node_slices = (
        (node, rows) for node, rows in enumerate(slices) if rows.stop > rows.start
    )
    return (
        indices,
        np.stack([units[indices] // WIDTH, WIDTH + units[indices]]),
        node_slices,
    )


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the probability that a unit comes from the data rather than the noise distribution.

    The bias and the noise probability cancel out.
    """
    odds = np.exp(np.minimum(scores, 30))
    return odds / (odds + _NOISE_SAMPLES)


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> None:
    rows = rows.astype(np.intp)
    table += np.array(
        [np.bincount(rows, values, len(table)) for values in columns], np.float32
    ).T
