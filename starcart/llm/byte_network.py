"""A small byte-level convolutional network: embeddings, filters of several widths, max pooling and a softmax.

The architecture follows Kim, "Convolutional Neural Networks for Sentence Classification" (EMNLP 2014).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING_ID = 256


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return one column of `length` token IDs per start offset, padded with `PADDING_ID` from its end offset onward."""
    positions = starts + np.arange(length)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING_ID)
    )


class ByteNetwork:
    """Classifier that maps windows from `extract_windows` to probabilities over `num_classes` classes."""

    def __init__(
        self,
        num_classes: int,
        widths: Sequence[int],
        num_filters: int,
        embedding: int,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        self.reach = max(widths)
        # All filters share one weight matrix. Weights beyond a filter's width are masked to zero.
        self._inside = (
            np.arange(self.reach * embedding)[:, None]
            < np.repeat(widths, num_filters) * embedding
        )
        self.embeddings = rng.normal(0, 0.5, (PADDING_ID + 1, embedding)).astype(
            np.float32
        )
        self.filters = (
            rng.normal(0, 0.2, self._inside.shape).astype(np.float32) * self._inside
        )
        self.filter_bias = np.zeros(self.filters.shape[1], np.float32)
        self.output = rng.normal(0, 0.05, (self.filters.shape[1], num_classes)).astype(
            np.float32
        )
        self.output_bias = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embeddings,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities, one row per window."""
        return self._classify(self._convolve(self._patches(windows)).max(axis=0))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss, in the order of `parameters`.

        Max pooling backpropagates only to the patch with the highest activation.
        """
        patches = self._patches(windows)
        activations = self._convolve(patches)
        features, d_logits = self._classify(activations.max(axis=0))
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)

        d_pooled = d_logits @ self.output.T * (features > 0)
        max_patches = patches[
            activations.argmax(axis=0), np.arange(len(labels))[:, None]
        ]
        d_filters = np.einsum(
            "wfi,wf->if",
            self.embeddings[max_patches].reshape(*d_pooled.shape, -1),
            d_pooled,
        )
        d_tokens = (d_pooled[:, :, None] * self.filters.T).reshape(max_patches.size, -1)
        d_embed = np.stack(
            [
                np.bincount(max_patches.ravel(), grad, PADDING_ID + 1)
                for grad in d_tokens.T
            ],
            axis=1,
        )
        return [
            d_embed,
            d_filters * self._inside,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        return sliding_window_view(windows, self.reach, axis=0)

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        embedded = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, ICLR 2015). Updates parameters in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._parameters, self._steps = parameters, 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for param, first_moment, second_moment, grad in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
