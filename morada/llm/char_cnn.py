"""A small character-level CNN that classifies a text span using its surrounding context.

Characters are embedded and convolved. The feature maps are pooled separately over the left context, the
span and the right context, and one hidden layer maps the pooled features to a logit.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from morada.llm.batches import to_code_points

BEFORE, INSIDE, AFTER = 28, 48, 12
EMBEDDING, WIDTH, FILTERS, HIDDEN = 12, 5, 32, 32
WINDOW_BATCH_SIZE = 256

_PAD, _EDGE = "\0", "\1"
_REGIONS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + INSIDE),
    slice(BEFORE + INSIDE, None),
)
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation,
    string.hexdigits,
    "aeiou",
)


def encode_windows(
    samples: Iterable[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (left context, span, right context) samples, returning the input windows and each window's sample index.

    A long span is split into as many windows as are needed to cover it.
    """
    windows, sample_indices = [], []
    for sample_index, (left_context, span, right_context) in enumerate(samples):
        left_context = left_context[-BEFORE:].rjust(BEFORE, _PAD)
        right_context = right_context[:AFTER].ljust(AFTER, _PAD)
        last_start = max(len(span) - INSIDE, 0)
        for start in (*range(0, last_start, INSIDE), last_start):
            windows.append(
                _EDGE.join(
                    [
                        left_context,
                        span[start : start + INSIDE].ljust(INSIDE, _PAD),
                        right_context,
                    ]
                )
            )
            sample_indices.append(sample_index)
    char_ids = np.minimum(to_code_points("".join(windows)), 127).astype(np.uint8)
    return char_ids.reshape(-1, BEFORE + INSIDE + AFTER + 2), np.array(
        sample_indices, np.int64
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using `tanh` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class CharNetwork:
    """Character-level CNN. `weights` holds the embedding, then a kernel and bias for the conv, hidden and output layers."""

    weights: tuple[np.ndarray, ...]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialise random weights. Characters of the same class get similar embeddings, so few examples are needed."""
        embedding = rng.normal(0, 0.4, (128, EMBEDDING))
        for dim, char_class in enumerate(_CHAR_CLASSES):
            embedding[:, dim] = [chr(code) in char_class for code in range(128)]
        weights = [embedding]
        for fan_in, fan_out in (
            (WIDTH * EMBEDDING, FILTERS),
            (4 * FILTERS, HIDDEN),
            (HIDDEN, 1),
        ):
            weights += [
                rng.normal(0, fan_in**-0.5, (fan_in, fan_out)),
                np.zeros(fan_out),
            ]
        return cls(tuple(param.astype(np.float32) for param in weights))

    @classmethod
    def fit(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        seed: int,
        batch_size: int = 32,
    ) -> Self:
        """Train a network by minimising log loss with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(seed)
        network = cls.untrained(rng)
        moments = [np.zeros((2, *param.shape), np.float32) for param in network.weights]
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=batch_size)
            learning_rate = (
                0.01
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            gradients = network.gradients(windows[batch_indices], labels[batch_indices])
            for param, gradient, (first_moment, second_moment) in zip(
                network.weights, gradients, moments, strict=True
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Return the logit for each window."""
        batches = (
            windows[start : start + WINDOW_BATCH_SIZE]
            for start in range(0, len(windows), WINDOW_BATCH_SIZE)
        )
        return np.concatenate(
            [np.empty(0), *(self._forward(batch)[-1][:, 0] for batch in batches)]
        )

    def score(self, samples: list[tuple[str, str, str]]) -> np.ndarray:
        """Return the maximum logit over each sample's windows."""
        windows, sample_indices = encode_windows(samples)
        max_logits = np.full(len(samples), -np.inf)
        np.maximum.at(max_logits, sample_indices, self.logits(windows))
        return max_logits

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Backpropagate the mean log loss and return the gradient for each array in `weights`."""
        embedding, kernel, _, hidden_kernel, _, output_kernel, _ = self.weights
        patches, conv, pooled, hidden, logits = self._forward(windows)
        grad_output = ((sigmoid(logits) - labels[:, None]) / len(labels)).astype(
            logits.dtype
        )
        grad_hidden = grad_output @ output_kernel.T * (hidden > 0)
        *grad_max_pools, grad_mean_pool = np.split(
            (grad_hidden @ hidden_kernel.T)[:, None], 4, axis=2
        )
        grad_conv = np.zeros_like(conv)
        for region, grad_max_pool in zip(_REGIONS, grad_max_pools, strict=True):
            np.put_along_axis(
                grad_conv[:, region],
                conv[:, region].argmax(axis=1, keepdims=True),
                grad_max_pool,
                1,
            )
        grad_conv[:, _REGIONS[1]] += grad_mean_pool / INSIDE
        grad_conv = (grad_conv * (conv > 0)).reshape(-1, FILTERS)

        grad_patches = (grad_conv @ kernel.T).reshape(
            len(windows), -1, WIDTH, EMBEDDING
        )
        grad_embedded = np.zeros((*windows.shape, EMBEDDING), embedding.dtype)
        for offset in range(WIDTH):
            grad_embedded[:, offset : offset + grad_patches.shape[1]] += grad_patches[
                :, :, offset
            ]
        embedding_grads = [
            np.bincount(windows.ravel(), column, 128)
            for column in grad_embedded.reshape(-1, EMBEDDING).T
        ]
        layers = ((patches, grad_conv), (pooled, grad_hidden), (hidden, grad_output))
        return [
            np.stack(embedding_grads, axis=1),
            *(
                param_grad
                for x, grad in layers
                for param_grad in (x.T @ grad, grad.sum(axis=0))
            ),
        ]

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        (
            embedding,
            kernel,
            bias,
            hidden_kernel,
            hidden_bias,
            output_kernel,
            output_bias,
        ) = self.weights
        embedded = embedding[windows].reshape(len(windows), -1)
        patches = sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[
            :, ::EMBEDDING
        ].reshape(-1, len(kernel))
        conv = np.maximum(patches @ kernel + bias, 0).reshape(len(windows), -1, FILTERS)
        max_pools = [conv[:, region].max(axis=1) for region in _REGIONS]
        pooled = np.hstack([*max_pools, conv[:, _REGIONS[1]].mean(axis=1)])
        hidden = np.maximum(pooled @ hidden_kernel + hidden_bias, 0)
        return patches, conv, pooled, hidden, hidden @ output_kernel + output_bias
