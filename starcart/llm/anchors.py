"""Minimizer-based segmentation of sliding byte windows, such that identical windows always share a grouping key.

Each window's anchor depends only on its content, and adjacent windows usually have the same anchor. Consecutive windows
with the same anchor form a segment, and all contain its core, the bytes starting at the anchor. Identical windows
therefore belong to segments with identical cores, at the same offset from the core.

Anchor selection follows Groot Koerkamp and Pibiri, "The mod-minimizer" (WABI 2024).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starcart.llm.arrays import (
    GOLDEN_RATIO_64,
    concat_ranges,
    find_run_starts,
    hash_spans,
)

_WINDOWS_PER_BATCH = 1 << 16
_NGRAM_BYTES = 8
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class WindowShape:
    """Layout of a `length`-byte window: `core` bytes, plus `flank` bytes split between the two sides of the core."""

    length: int

    def __post_init__(self) -> None:
        if self.length < 24:
            raise ValueError(
                f"Repeats must be at least 24 bytes long, not {self.length}."
            )

    @property
    def flank(self) -> int:
        """Number of bytes outside the core. A power of two, and also the maximum number of windows per segment."""
        return min(1 << (self.length // 3).bit_length() - 1, 64)

    @property
    def core(self) -> int:
        return self.length - self.flank


class Segments(NamedTuple):
    """A batch of segments, stored as parallel arrays.

    `text` is the text index, `start` the byte offset in that text, `windows` the window count, and `lead` the offset of
    the core from `start`. `repeats` counts consecutive occurrences of the same segment, as found in periodic text.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    repeats: np.ndarray
    core_hash: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, shape: WindowShape
) -> Iterator[Segments]:
    """Yield segments that cover each window of the texts `data[offsets[t] : offsets[t + 1]]` exactly once."""
    for base in range(0, len(data) - shape.length + 1, _WINDOWS_PER_BATCH):
        chunk = data[base : base + _WINDOWS_PER_BATCH + shape.length - 1]
        anchors = _find_anchors(chunk, shape)
        boundaries = (
            offsets[slice(*np.searchsorted(offsets, [base + 1, base + len(chunk)]))]
            - base
        )
        first_crossing = np.maximum(boundaries - shape.length + 1, 0)
        anchors[
            concat_ranges(
                first_crossing, np.minimum(boundaries, len(anchors)) - first_crossing
            )
        ] = -1

        starts = find_run_starts(anchors)
        is_valid = anchors[starts] >= 0
        starts, sizes = starts[is_valid], np.diff(starts, append=len(anchors))[is_valid]
        text_ids = np.searchsorted(offsets, base + starts, "right") - 1
        hashes = hash_spans(chunk, anchors[starts], anchors[starts] + shape.core)

        runs = find_run_starts(text_ids, sizes, hashes)
        if len(runs) < len(starts):
            runs = find_run_starts(
                text_ids,
                sizes,
                hash_spans(chunk, starts, starts + sizes + shape.length - 1),
            )
        text_ids, starts, repeats = (
            text_ids[runs],
            starts[runs],
            np.diff(runs, append=len(starts)),
        )
        positions = base + starts - offsets[text_ids]
        yield Segments(
            text_ids,
            positions,
            sizes[runs],
            anchors[starts] - starts,
            repeats,
            hashes[runs].view(np.int64),
        )


def _find_anchors(chunk: np.ndarray, shape: WindowShape) -> np.ndarray:
    """Return each window's anchor: its first position congruent, modulo `flank`, to that of its minimum-hash 8-gram."""
    ngrams = np.ndarray(len(chunk) - _NGRAM_BYTES + 1, "<u8", chunk, strides=1)
    minima = (ngrams * GOLDEN_RATIO_64 & ~_POSITION_MASK) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    width = 1
    target_width = (shape.length - _NGRAM_BYTES + 1) // shape.flank * shape.flank
    while width < target_width:
        step = min(width, target_width - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = np.arange(len(chunk) - shape.length + 1)
    return starts + (
        (minima[: len(starts)].view(np.int64) - starts) & (shape.flank - 1)
    )
