"""Word shingle bags (multisets), BagMinHash signatures and exact weighted Jaccard similarity.

Two signatures match in each component with a probability equal to the weighted Jaccard similarity of their bags: the
sum of the minimum counts over the sum of the maximum counts. The method follows Ertl, "BagMinHash - Minwise Hashing
Algorithm for Weighted Sets" (KDD 2018), but advances all Poisson processes in vectorized steps instead of using a heap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcart.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    get_bytes_and_offsets,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    find_run_starts,
    hash_spans,
    iter_text_batches,
)
from starcart.llm.words import split_words

# The shingle hash and text index are packed into one sort key, which limits the number of texts per batch.
_SHINGLE_BITS = 52
_TEXT_BYTES_PER_BATCH = 1 << 17
_BYTES_PER_TEXT = _TEXT_BYTES_PER_BATCH >> (64 - _SHINGLE_BITS)

# Fixed-point arrival times make sums independent of batching. The 16 bits below the time hold the point's fingerprint.
_FIXED_POINT_SCALE = float(1 << 32)
_FINGERPRINT_BITS = np.uint64(16)
_UINT64_MAX = np.iinfo(np.uint64).max

_SHINGLES_PER_BATCH = 1 << 13


class ShingleBags(NamedTuple):
    """Flattened shingle bags. Text `t` has the next `sizes[t]` distinct, sorted `shingles` and their `counts`."""

    shingles: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def as_sets(self) -> list[np.ndarray]:
        """Expand each bag to one distinct element per occurrence, so that set overlap equals multiset overlap."""
        members = (
            np.repeat(self.shingles, self.counts)
            + concat_ranges(0, self.counts).astype(np.uint64) * GOLDEN_RATIO_64
        )
        return np.split(
            members,
            lengths_to_offsets(self.counts)[lengths_to_offsets(self.sizes)[1:-1]],
        )


def iter_shingle_bags(texts: pa.Array, shingle_size: int) -> Iterator[ShingleBags]:
    """Yield shingle bags for consecutive batches of `texts`, lowercased and split on ASCII whitespace.

    A text with fewer than `shingle_size` words, including an empty text, produces a single shingle of all its words.
    """
    for batch in iter_text_batches(texts, _TEXT_BYTES_PER_BATCH, _BYTES_PER_TEXT):
        word_hashes, word_counts = _hash_words(batch)
        shingle_counts = np.maximum(word_counts - shingle_size + 1, 1)
        offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
        rolling_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
        for shift in range(shingle_size):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + padded[shift : shift + len(rolling_hashes)]
            )

        shingles = mix64(
            rolling_hashes[concat_ranges(offsets[:-1], shingle_counts)]
        ) >> np.uint64(64 - _SHINGLE_BITS)
        keys = np.sort(
            lengths_to_run_ids(shingle_counts).astype(np.uint64)
            << np.uint64(_SHINGLE_BITS)
            | shingles
        )
        starts = find_run_starts(keys)
        sizes = np.diff(np.searchsorted(starts, lengths_to_offsets(shingle_counts)))
        yield ShingleBags(
            keys[starts] & np.uint64((1 << _SHINGLE_BITS) - 1),
            np.diff(starts, append=len(keys)),
            sizes,
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every lowercased word and the word count of each text."""
    words, word_counts = split_words(pc.utf8_lower(texts))
    data, offsets = get_bytes_and_offsets(words)
    return hash_spans(data, offsets[:-1], offsets[1:]), word_counts


def compute_signatures(bags: ShingleBags, num_hashes: int) -> np.ndarray:
    """Compute one BagMinHash signature per bag, as a row of `num_hashes` 16-bit components.

    A shingle's weight levels 1, 2, 3, ... are grouped into the ranges 1, 2, 3-4, 5-8 and so on. Each range has a
    Poisson process, seeded by the shingle, with a rate equal to its width. Each point is assigned a level by random
    bisection and is accepted only if the shingle's count is at least that level. It is then assigned to one component,
    which keeps its earliest point. A process stops once its time exceeds the maximum over its bag's components.
    """
    range_counts = np.frexp(bags.counts - 1)[1] + 1
    shingle_ids = lengths_to_run_ids(range_counts)
    range_ids = concat_ranges(0, range_counts)
    bag_ids = lengths_to_run_ids(bags.sizes)[shingle_ids]
    lower_bounds = (1 << range_ids) >> 1
    rates = np.maximum(lower_bounds, 1)
    accept_thresholds = (
        (bags.counts[shingle_ids] - lower_bounds) * (1 << 20) // rates
    ).astype(np.uint64)
    # Draw enough points to fill a signature in about one iteration, even for a small bag.
    draws = np.ceil(
        num_hashes
        * np.log(num_hashes + 1)
        * rates
        / np.bincount(bag_ids, rates)[bag_ids]
    ).astype(np.int64)
    rng_states = mix64(
        bags.shingles[shingle_ids] << np.uint64(6) | range_ids.astype(np.uint64)
    )
    last_times = np.zeros(len(bag_ids), np.uint64)

    min_points = np.full((len(bags.sizes), num_hashes), _UINT64_MAX)
    active = np.arange(len(bag_ids))
    while len(active):
        active_draws = draws[active]
        process_ids = np.repeat(active, active_draws)
        offsets = lengths_to_offsets(active_draws)
        seeds = (
            rng_states[process_ids]
            + concat_ranges(1, active_draws).astype(np.uint64) * GOLDEN_RATIO_64
        )
        bits = mix64(seeds)
        intervals = np.log(((bits >> np.uint64(32)) + 0.5) / (1 << 32)) * (
            -_FIXED_POINT_SCALE / rates[process_ids]
        )
        elapsed = lengths_to_offsets(intervals.astype(np.int64)).astype(np.uint64)
        arrival_times = elapsed[1:] + np.repeat(
            last_times[active] - elapsed[offsets[:-1]], active_draws
        )

        points = arrival_times << _FINGERPRINT_BITS | seeds >> np.uint64(48)
        points[
            (bits >> np.uint64(12)) & np.uint64(0xFFFFF)
            >= accept_thresholds[process_ids]
        ] = _UINT64_MAX
        component_ids = (
            (bits & np.uint64(0xFFF)) * np.uint64(num_hashes) >> np.uint64(12)
        ).astype(np.int64)
        np.minimum.at(
            min_points.ravel(),
            bag_ids[process_ids] * num_hashes + component_ids,
            points,
        )

        rng_states[active], last_times[active] = (
            seeds[offsets[1:] - 1],
            arrival_times[offsets[1:] - 1],
        )
        active = active[
            last_times[active]
            <= (min_points.max(axis=1) >> _FINGERPRINT_BITS)[bag_ids[active]]
        ]
    return min_points.astype("<u2")


def pairwise_signature_similarity(sigs: np.ndarray) -> np.ndarray:
    """Return the fraction of matching components for every pair of signatures."""
    match_counts = [
        (sigs[i : i + 32, None] == sigs).sum(axis=2, dtype=np.uint16)
        for i in range(0, len(sigs), 32)
    ]
    return np.concatenate(match_counts) / sigs.shape[1]


def pairwise_weighted_jaccard(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the exact weighted Jaccard similarity for every pair of sets from `ShingleBags.as_sets`."""
    sizes = np.fromiter(map(len, sets), np.int64)
    members = np.concatenate(sets)
    order = np.argsort(members)
    freqs = np.diff(find_run_starts(members[order]), append=len(members))
    # Only members of at least two sets get a column in the incidence matrix, which is multiplied block by block.
    rows = lengths_to_run_ids(sizes)[order[np.repeat(freqs > 1, freqs)]]
    columns = lengths_to_run_ids(freqs[freqs > 1])
    intersections = np.zeros((len(sets), len(sets)))
    num_shared = np.count_nonzero(freqs > 1)
    for start in range(0, num_shared, _SHINGLES_PER_BATCH):
        block = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_BATCH]))
        incidence = np.zeros(
            (len(sets), min(num_shared - start, _SHINGLES_PER_BATCH)), np.float32
        )
        incidence[rows[block], columns[block] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)
