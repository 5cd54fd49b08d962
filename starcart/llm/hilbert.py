"""Shifted Hilbert curves through random projections of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the curve of each row of `bits`-bit coordinates, which may have 63 bits in all.

    The method is from Skilling, "Programming the Hilbert curve" (AIP Conference Proceedings 707, 2004).
    """
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level) & 1
            exchanged = (axes[0] ^ axis) & lower * (1 - is_set)
            axes[0] ^= exchanged | lower * is_set
            axis ^= exchanged

    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level) & 1
    # So far this is the Gray code of the place.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """One ordering of vectors: project them, even out each axis, shift the grid, and follow a Hilbert curve."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, axes: int, random: np.random.Generator
    ) -> HilbertCurve:
        """A random curve, centred and scaled for vectors like the rows of `sample`."""
        directions = np.linalg.qr(random.normal(size=(sample.shape[1], axes)))[0]
        centre = np.median(sample, axis=0)
        spread = np.median(np.abs((sample - centre) @ directions))
        return cls(
            centre,
            directions / (2 * spread or 1),
            random.uniform(0, 0.25, directions.shape[1]),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        bits = min(63 // len(self.shift), 20)
        inside = (
            np.tanh((vectors - self.centre) @ self.projection) + 1
        ) * 0.375 + self.shift
        return hilbert_keys(inside * (1 << bits), bits)
