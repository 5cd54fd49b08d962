"""A subsequence string kernel and a support vector machine trained on its Nyström features.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (JMLR 2002): two words are similar if they
share subsequences, with a decay penalty for each skipped byte. The Nyström method (Williams and Seeger,
NeurIPS 2000) represents each word by its similarity to a few landmarks, which reduces the problem to a linear SVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starcart.llm.arrays import get_bytes_and_offsets, find_run_starts

_WORD_BOUNDARY = ord(" ")
_WORDS_PER_BATCH = 2048
_LOOKUPS_PER_BATCH = 1024


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over three-byte subsequences, including word boundaries, that skip at most `max_gap` bytes.

    Each skipped byte multiplies a subsequence's weight by `decay`. The kernel is normalized and then squared.
    """

    decay: float = 0.6
    max_gap: int = 2

    def matrix(self, words: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Return the kernel matrix: the similarity, from 0 to 1, of each non-empty word to each landmark."""
        similarities = np.zeros((len(words), len(landmarks)), np.float32)
        for rows, block in self.blocks(words, landmarks):
            similarities[rows] = block
        return similarities

    def blocks(
        self, words: pa.Array, landmarks: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the kernel matrix in blocks of (row indices, similarities)."""
        in_alphabet = np.zeros(256, bool)
        in_alphabet[_WORD_BOUNDARY] = in_alphabet[get_bytes_and_offsets(words)[0]] = (
            in_alphabet[get_bytes_and_offsets(landmarks)[0]]
        ) = True
        symbol_ids = (np.cumsum(in_alphabet) - 1).astype(np.int32)
        code_to_row, table = self._landmark_table(landmarks, symbol_ids)
        for rows, codes, weights, norms in self._subsequences(words, symbol_ids):
            table_rows, step = code_to_row[codes], max(
                _LOOKUPS_PER_BATCH // len(weights), 1
            )
            dot_products = [
                weights @ table.take(table_rows[start : start + step], axis=0)
                for start in range(0, len(rows), step)
            ]
            yield rows, np.square(np.concatenate(dot_products) / norms[:, None])

    def _landmark_table(
        self, landmarks: pa.Array, symbol_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build a subsequence-to-row index and a table of weights per landmark. Row 0 is for unseen subsequences."""
        batches = list(self._subsequences(landmarks, symbol_ids))
        unique_codes = np.unique(
            np.concatenate([codes.ravel() for _, codes, _, _ in batches])
        )
        code_to_row = np.zeros((symbol_ids[-1] + 1) ** 3, np.int32)
        code_to_row[unique_codes] = np.arange(1, len(unique_codes) + 1)
        table = np.zeros((len(unique_codes) + 1, len(landmarks)), np.float32)
        for rows, codes, weights, norms in batches:
            np.add.at(
                table, (code_to_row[codes], rows[:, None]), weights / norms[:, None]
            )
        return code_to_row, table

    def _subsequences(
        self, words: pa.Array, symbol_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (row indices, subsequence codes, weights, feature norms) for each batch of equal-length words."""
        data, offsets = get_bytes_and_offsets(words)
        lengths = np.diff(offsets)
        base = symbol_ids[-1] + 1
        num_gap_sizes = self.max_gap + 1
        gap_weights = (self.decay ** np.arange(num_gap_sizes)).astype(np.float32)
        for length in np.unique(lengths):
            first, middle, last = np.array(
                [
                    (first, middle, last)
                    for first in range(length)
                    for last in range(first + 2, min(first + num_gap_sizes, length) + 2)
                    for middle in range(first + 1, last)
                ]
            ).T
            gaps = (last - first - 2).astype(np.int32)
            same_length_rows = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                same_length_rows, -(-len(same_length_rows) // _WORDS_PER_BATCH)
            ):
                padded = np.full((len(rows), length + 2), symbol_ids[_WORD_BOUNDARY])
                padded[:, 1:-1] = symbol_ids[
                    data[offsets[rows, None] + np.arange(length)]
                ]
                codes = np.ascontiguousarray(
                    (padded[:, first] * base + padded[:, middle]) * base
                    + padded[:, last]
                )
                yield rows, codes, gap_weights[gaps], _compute_feature_norms(
                    codes, gaps, gap_weights
                )


def _compute_feature_norms(
    codes: np.ndarray, gaps: np.ndarray, gap_weights: np.ndarray
) -> np.ndarray:
    """Return the L2 norm of each word's feature vector, summing the weights of repeated subsequences first."""
    sorted_codes, sorted_gaps = np.divmod(
        np.sort(codes * len(gap_weights) + gaps).ravel(), len(gap_weights)
    )
    word_idx = np.repeat(np.arange(len(codes), dtype=np.int32), codes.shape[1])
    starts = find_run_starts(word_idx, sorted_codes)
    return np.sqrt(
        np.bincount(
            word_idx[starts], np.add.reduceat(gap_weights[sorted_gaps], starts) ** 2
        )
    ).astype(np.float32)


@dataclass(frozen=True)
class KernelSVM:
    """A fitted SVM. A word's margin is the dot product of its landmark similarities and `coefficients`, plus `bias`."""

    kernel: SubsequenceKernel
    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    def margins(self, words: pa.Array) -> np.ndarray:
        margins = np.zeros(len(words))
        for rows, similarities in self.kernel.blocks(words, self.landmarks):
            margins[rows] = (
                np.einsum("wl,l->w", similarities, self.coefficients) + self.bias
            )
        return margins


def fit_svm(
    kernel: SubsequenceKernel,
    landmarks: pa.Array,
    words: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
) -> KernelSVM:
    """Fit an SVM by minimizing the L2-regularized squared hinge loss, weighting each word by its cost.

    Each Newton step solves over the active set, the words inside the margin (Keerthi and DeCoste, JMLR 2005).
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(landmarks, landmarks).astype(np.float64)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
        eigenvalues[eigenvalues > 1e-5]
    )
    features = np.column_stack(
        [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words))]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + costs @ np.maximum(1 - labels * (features @ weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_active = labels * (features @ weights) < 1
        weighted = features[is_active].T * costs[is_active]
        solution = np.linalg.solve(
            weighted @ features[is_active] + np.eye(len(weights)),
            weighted @ labels[is_active],
        )
        next_weights = min(
            (weights + step * (solution - weights) for step in (1, 0.5, 0.2, 0.05)),
            key=objective,
        )
        if objective(next_weights) > objective(weights) * (1 - 1e-6):
            return KernelSVM(
                kernel,
                landmarks,
                (whitening @ weights[:-1]).astype(np.float32),
                float(weights[-1]),
            )
        weights = next_weights
