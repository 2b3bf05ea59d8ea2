"""Single-layer causal self-attention in numpy, computing log probabilities and gradients for token windows.

A softmax over the full subword vocabulary would cost a thousand times more than the attention. Instead, the layer
predicts the class of the next subword, and corpus counts give its probability within that class (Goodman, 2001).
With a single head, the query and key projections can be fused into one matrix, ``query``; likewise
``from_context`` is the product of the value and output projections.
"""

from functools import cache
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstar.llm.batches import lengths_to_offsets, concat_ranges

_MAX_LOGIT = np.float32(30)
_SQUARINGS = 8


class Weights(NamedTuple):
    """Model parameters. The last row of ``embeddings`` is the padding token, also used to left-pad each text."""

    embeddings: np.ndarray
    positions: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    from_token: np.ndarray
    from_context: np.ndarray

    @classmethod
    def initial(
        cls, vocab_size: int, n_classes: int, dimensions: int, context: int
    ) -> "Weights":
        """Initialise small random weights from a fixed seed, with a slight attention bias towards nearby tokens."""
        rng = np.random.default_rng(0)
        params = (
            rng.normal(0, 0.3, (vocab_size + 1, dimensions)),
            rng.normal(0, 0.02, (context, dimensions)),
            rng.normal(0, 0.1, (dimensions, dimensions)),
            np.linspace(0, -2, context),
            *rng.normal(0, 0.3, (2, dimensions, n_classes)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def with_values(self, flat_values: np.ndarray) -> "Weights":
        """Unflatten a vector in :meth:`flat` order into weights with the same shapes as these."""
        chunks = np.split(
            flat_values.astype(np.float32),
            np.cumsum([param.size for param in self])[:-1],
        )
        return Weights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


def build_windows(
    ids: np.ndarray,
    offsets: np.ndarray,
    context: int,
    stride: int,
    end: int,
    padding: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of ``context + 1`` token ids, and the offsets of each text's windows.

    The last ``stride`` ids of a window are its targets, so each token of a text, and the trailing ``end`` token,
    is predicted exactly once. Windows never cross text boundaries.
    """
    lengths = np.diff(offsets)
    left_padding = context + 1 - stride
    n_windows = lengths // stride + 1
    padded_offsets = lengths_to_offsets(left_padding + n_windows * stride)
    padded = np.full(padded_offsets[-1] + context + 1, padding, np.int32)
    padded[concat_ranges(padded_offsets[:-1] + left_padding, lengths)] = ids
    padded[padded_offsets[:-1] + left_padding + lengths] = end
    window_starts = (
        np.repeat(padded_offsets[:-1], n_windows) + concat_ranges(0, n_windows) * stride
    )
    return sliding_window_view(padded, context + 1)[window_starts], lengths_to_offsets(
        n_windows
    )


class Attention:
    """Forward pass over a batch of ``ids``, predicting the next token's class at each row's last ``stride`` positions.

    Both softmaxes (over keys and over classes) run along the first axis, where numpy sums and scales fastest.
    """

    def __init__(self, weights: Weights, ids: np.ndarray, stride: int):
        self._weights, self._stride = weights, stride
        context, dimensions = weights.positions.shape
        self._distances = _distances(context, stride)
        masked_bias = np.zeros(context + 1, weights.distance_bias.dtype)
        np.exp(weights.distance_bias, out=masked_bias[:context])

        self._inputs = weights.embeddings.take(ids, axis=0)
        self._inputs += weights.positions
        self._hidden = np.empty((len(ids), stride, 2 * dimensions), self._inputs.dtype)
        self._own = self._hidden[..., :dimensions]
        self._own[:] = self._inputs[:, -stride:]
        self._queries = _project(self._own, weights.query)
        self._attention = exp_in_place(self._against_keys(self._queries))
        self._attention *= masked_bias.take(self._distances)[:, None].repeat(
            len(ids), axis=1
        )
        self._attention *= 1 / self._attention.sum(axis=0)
        np.matmul(
            self._attention.transpose(1, 2, 0),
            self._inputs,
            out=self._hidden[..., dimensions:],
        )
        self._output = np.concatenate((weights.from_token, weights.from_context))
        self._odds = exp_in_place(self._output.T @ _rows(self._hidden).T)

    def log_probabilities(self, target_classes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target class at each predicted position."""
        return np.log(self.probabilities(target_classes, 0)[0]).reshape(
            target_classes.shape
        )

    def probabilities(
        self, target_classes: np.ndarray, min_class: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(target class) and P(class >= ``min_class``) at each predicted position, in row-major order."""
        tail_sum = self._odds[min_class:].sum(axis=0)
        total = tail_sum + self._odds[:min_class].sum(axis=0)
        return (
            self._odds.take(_flat_class_indices(target_classes)) / total,
            tail_sum / total,
        )

    def gradients(self, target_classes: np.ndarray, loss_mask: np.ndarray) -> Weights:
        """Return gradients of the loss summed over ``loss_mask``. ``embeddings`` has a row per input, not per id."""
        dimensions = self._inputs.shape[-1]
        loss_mask = loss_mask.astype(self._odds.dtype).ravel()
        grad_logits = self._odds * (loss_mask / self._odds.sum(axis=0))
        np.subtract.at(
            grad_logits.ravel(), _flat_class_indices(target_classes), loss_mask
        )
        grad_context = (grad_logits.T @ self._weights.from_context.T).reshape(
            self._own.shape
        )
        grad_scores = self._against_keys(grad_context)
        grad_scores *= self._attention
        grad_scores -= self._attention * grad_scores.sum(axis=0)
        grad_queries = grad_scores.transpose(1, 2, 0) @ self._inputs

        grad_inputs = self._attention.swapaxes(0, 1) @ grad_context
        grad_inputs += grad_scores.swapaxes(0, 1) @ self._queries
        grad_tokens = grad_logits.T @ self._weights.from_token.T
        grad_tokens += _rows(grad_queries) @ self._weights.query.T
        grad_inputs[:, -self._stride :] += grad_tokens.reshape(self._own.shape)
        grad_pair_bias = np.ones(len(target_classes), grad_inputs.dtype) @ grad_scores
        grad_bias = np.bincount(self._distances.ravel(), grad_pair_bias.ravel())[
            : len(grad_pair_bias)
        ].astype(grad_inputs.dtype)
        grad_output = (grad_logits @ _rows(self._hidden)).T.reshape(2, dimensions, -1)
        return Weights(
            grad_inputs,
            grad_inputs.sum(axis=0),
            _rows(self._own).T @ _rows(grad_queries),
            grad_bias,
            *grad_output
        )

    def _against_keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each input with each vector in its window, shaped (input, window, vector)."""
        dot_products = np.empty(
            (self._inputs.shape[1], *vectors.shape[:2]), vectors.dtype
        )
        np.matmul(self._inputs, vectors.mT, out=dot_products.swapaxes(0, 1))
        return dot_products


class Optimiser:
    """Update weights in place, using RMSProp for the small dense matrices and sparse SGD for the embeddings.

    Each embedding is updated by roughly its mean gradient in the batch, so frequent and rare ids learn at similar
    rates. Squared gradients estimate the curvature of the loss and reduce the step size. Without this correction,
    updates increasingly overshoot as the matrices grow, until the weights overflow.
    """

    _DECAY = 0.95
    _EMBEDDING_SPEED, _DAMPING, _BRAKE = 100, 4, 8

    def __init__(self, weights: Weights, learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._bounds = lengths_to_offsets(
            [param.size for param in weights[1:]]
        ).tolist()
        self._squares = np.zeros(self._bounds[-1], weights.query.dtype)

    def step(self, ids: np.ndarray, gradients: Weights) -> None:
        self._steps += 1
        ids = ids.ravel()
        grad_inputs = _rows(gradients.embeddings)
        embedding_lr = self._EMBEDDING_SPEED * self._rate
        curvature_scale = 1 + np.square(grad_inputs) @ np.full(
            grad_inputs.shape[1], self._BRAKE * embedding_lr, grad_inputs.dtype
        )
        step_sizes = -embedding_lr / (
            self._DAMPING
            + np.bincount(ids, curvature_scale).take(ids).astype(np.float32)
        )
        updates = grad_inputs * step_sizes[:, None]
        for column, update in zip(
            _as_complex_view(self._weights.embeddings).T, _as_complex_view(updates).T
        ):
            np.add.at(column, ids, update)

        dense_grad = np.concatenate(gradients[1:], axis=None)
        self._squares += (1 - self._DECAY) * (dense_grad**2 - self._squares)
        updates = (
            self._rate
            * dense_grad
            / np.sqrt(self._squares / (1 - self._DECAY**self._steps) + 1e-12)
        )
        for param, start in zip(self._weights[1:], self._bounds):
            param -= updates[start : start + param.size].reshape(param.shape)


def exp_in_place(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate logits in place. Clipping keeps sums finite and positive, and is cheaper than centring.

    numpy's exponential is not vectorised on every CPU, so float32 inputs use the Padé approximation
    ((c + x) / (c - x)) ** (c / 2). It is accurate to 0.03% for logits up to 6 in magnitude, and always
    positive, so the probabilities still sum to 1.
    """
    np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits)
    if logits.dtype != np.float32:
        return np.exp(logits, out=logits)
    pole = np.float32(2 ** (_SQUARINGS + 1))
    np.divide(2 * pole, np.subtract(pole, logits, out=logits), out=logits)
    logits -= 1
    for _ in range(_SQUARINGS):
        np.square(logits, out=logits)
    return logits


@cache
def _distances(context: int, stride: int) -> np.ndarray:
    """Return the relative distance from each key to each query. Future keys get ``context``, which masks them."""
    distances = np.arange(context - stride, context) - np.arange(context)[:, None]
    return np.where(distances >= 0, distances, context)


def _as_complex_view(matrix: np.ndarray) -> np.ndarray:
    """View column pairs as complex numbers if the column count is even, halving the number of scatter-adds."""
    return (
        matrix
        if matrix.shape[1] % 2
        else matrix.view(np.promote_types(matrix.dtype, np.complex64))
    )


def _rows(vectors: np.ndarray) -> np.ndarray:
    return vectors.reshape(-1, vectors.shape[-1])


def _project(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_rows(vectors) @ matrix).reshape(*vectors.shape[:-1], -1)


def _flat_class_indices(classes: np.ndarray) -> np.ndarray:
    """Return the index of each position's class in a flattened (class, position) array."""
    return classes.ravel() * classes.size + np.arange(classes.size)
