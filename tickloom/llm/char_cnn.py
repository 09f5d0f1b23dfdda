"""A character-level CNN for binary classification of examples made up of a few strings of any length.

Characters are embedded and convolved with a single filter bank. The activations are max- and mean-pooled per
string and fed to a hidden layer. The strings in a batch are concatenated rather than padded to a fixed length, so
the cost of a string is proportional to its length and none is truncated.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickloom.llm.arrays import sizes_to_offsets, concat_ranges

_WIDTH, _EMBEDDING = 5, 16
_BEYOND_ASCII, _BORDER = 128, 129
# Number of positions scored at once, which bounds memory use during inference.
_CHUNK_SIZE = 1 << 15
# Each class initializes one embedding dimension as an indicator, so learning generalizes across its characters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    "aeiouAEIOU",
)


class EncodedStrings(NamedTuple):
    """Concatenated strings separated by border symbols, and their encoded sizes with one row per example."""

    symbols: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, examples: Sequence[Sequence[str]]) -> EncodedStrings:
        texts = [text for example in examples for text in example]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        # With _WIDTH - 1 border symbols, a filter can detect string boundaries but never spans two strings.
        offsets = sizes_to_offsets(lengths + _WIDTH - 1)
        symbols = np.full(offsets[-1], _BORDER, np.uint8)
        symbols[concat_ranges(offsets[:-1] + _WIDTH - 1, lengths)] = np.minimum(
            code_points, _BEYOND_ASCII
        )
        return cls(symbols, np.diff(offsets).reshape(len(examples), -1))

    def take(self, rows: np.ndarray, starts: np.ndarray) -> EncodedStrings:
        """Select the examples at `rows`, given the start offset of every example in `symbols`."""
        return self._make(
            (
                self.symbols[concat_ranges(starts[rows], self.sizes[rows].sum(axis=1))],
                self.sizes[rows],
            )
        )

    def windows(self) -> np.ndarray:
        """Return the sliding window of `_WIDTH` symbols that starts at each position."""
        return sliding_window_view(
            np.pad(self.symbols, (0, _WIDTH - 1), constant_values=_BORDER), _WIDTH
        )


class CharCNN(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows (one row per position) and the ReLU activations (one row per filter)."""
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        activations = self.filters @ embedded.T
        activations += self.filter_bias[:, None]
        return embedded, np.maximum(activations, 0, out=activations)

    def _decide(
        self, maxima: np.ndarray, sums: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the classification head and return the pooled features, hidden activations and log odds."""
        sizes = sizes.astype(maxima.dtype)
        pooled = np.vstack(
            [maxima, sums / sizes.ravel(), np.log(sizes.ravel() / 32)]
        ).T.reshape(len(sizes), -1)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, hidden, hidden @ self.output + self.output_bias

    def log_odds(
        self, strings: EncodedStrings, chunk_size: int = _CHUNK_SIZE
    ) -> np.ndarray:
        """Predict the log odds of each example. Strings longer than `chunk_size` are pooled incrementally."""
        windows = strings.windows()
        offsets = sizes_to_offsets(strings.sizes.ravel())
        maxima, sums = np.zeros(
            (2, len(self.filters), strings.sizes.size), self.filters.dtype
        )
        for start in range(0, len(windows), chunk_size):
            _, activations = self._convolve(windows[start : start + chunk_size])
            in_chunk = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets[:-1], start + chunk_size),
            )
            local_offsets = np.maximum(offsets[in_chunk] - start, 0)
            maxima[:, in_chunk] = np.maximum(
                maxima[:, in_chunk],
                np.maximum.reduceat(activations, local_offsets, axis=1),
            )
            sums[:, in_chunk] += np.add.reduceat(activations, local_offsets, axis=1)
        return self._decide(maxima, sums, strings.sizes)[2]

    def gradients(self, strings: EncodedStrings, labels: np.ndarray) -> CharCNN:
        """Backpropagate the mean logistic loss and return the gradient of each parameter as a `CharCNN`."""
        windows = strings.windows()
        sizes = strings.sizes.ravel()
        embedded, activations = self._convolve(windows)
        maxima, sums = (
            pool.reduceat(activations, sizes_to_offsets(sizes)[:-1], axis=1)
            for pool in (np.maximum, np.add)
        )
        pooled, hidden, log_odds = self._decide(maxima, sums, strings.sizes)

        grad_output = ((sigmoid(log_odds) - labels) / len(labels)).astype(hidden.dtype)
        grad_hidden = np.outer(grad_output, self.output) * (hidden > 0)
        grad_maxima, grad_means = np.split(
            (grad_hidden @ self.hidden.T).reshape(len(sizes), -1).T[:-1], 2
        )
        # Split the max-pooling gradient evenly among tied positions.
        is_max = (activations == np.repeat(maxima, sizes, axis=1)).astype(hidden.dtype)
        grad_maxima = grad_maxima / np.add.reduceat(
            is_max, sizes_to_offsets(sizes)[:-1], axis=1
        )
        grad_activations = np.repeat(grad_maxima, sizes, axis=1) * is_max
        grad_activations += np.repeat(
            grad_means / sizes.astype(hidden.dtype), sizes, axis=1
        )
        grad_activations *= activations > 0
        grad_windows = (grad_activations.T @ self.filters).reshape(
            len(windows), _WIDTH, -1
        )
        grad_symbols = np.zeros((len(windows) + _WIDTH - 1, _EMBEDDING), hidden.dtype)
        for shift in range(_WIDTH):
            grad_symbols[shift : shift + len(windows)] += grad_windows[:, shift]
        symbols = np.concatenate([windows[:, 0], windows[-1, 1:]]).astype(np.intp)
        grad_embedding = np.stack(
            [np.bincount(symbols, values, _BORDER + 1) for values in grad_symbols.T],
            axis=1,
        )
        return self._make(
            (
                grad_embedding.astype(hidden.dtype),
                grad_activations @ embedded,
                grad_activations.sum(axis=1),
                pooled.T @ grad_hidden,
                grad_hidden.sum(axis=0),
                hidden.T @ grad_output,
                grad_output.sum(keepdims=True),
            )
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def init_network(
    num_strings: int, num_filters: int = 40, hidden_size: int = 48, seed: int = 0
) -> CharCNN:
    """Initialize an untrained network for examples of `num_strings` strings each."""
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.5, (_BORDER + 1, _EMBEDDING))
    embedding[list(string.ascii_uppercase.encode())] = embedding[
        list(string.ascii_lowercase.encode())
    ]
    embedding[:, : len(_CHAR_CLASSES)] = [
        [chr(code) in members for members in _CHAR_CLASSES]
        for code in range(_BORDER + 1)
    ]
    window_dim = _WIDTH * _EMBEDDING
    pooled_dim = num_strings * (2 * num_filters + 1)
    params = (
        embedding,
        rng.normal(0, window_dim**-0.5, (num_filters, window_dim)),
        np.zeros(num_filters),
        rng.normal(0, pooled_dim**-0.5, (pooled_dim, hidden_size)),
        np.zeros(hidden_size),
        rng.normal(0, hidden_size**-0.5, hidden_size),
        np.zeros(1),
    )
    return CharCNN(*(param.astype(np.float32) for param in params))


def train_network(
    strings: EncodedStrings,
    labels: np.ndarray,
    epochs: int = 2,
    batch_size: int = 16,
    learning_rate: float = 0.007,
    seed: int = 0,
) -> CharCNN:
    """Train a network with Adam and linear learning rate decay. Deterministic for the same examples and seed."""
    network = init_network(strings.sizes.shape[1], seed=seed)
    rng = np.random.default_rng(seed)
    moments = [np.zeros((2, *param.shape), param.dtype) for param in network]
    order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
    batches = np.array_split(order, -(-len(order) // batch_size))
    starts = sizes_to_offsets(strings.sizes.sum(axis=1))
    for step, rows in enumerate(batches, 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / len(batches))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(strings.take(rows, starts), labels[rows])
        for param, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
