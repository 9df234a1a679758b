"""Bags of word shingles, their weighted Jaccard similarity, and BagMinHash signatures that estimate it.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets", 2018. Each unit of a shingle's weight is
a level with a Poisson process of rate 1, whose points are randomly assigned to signature slots; each slot keeps its
minimum point. Two bags then match in a slot with probability equal to their similarity. This code runs on executors.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from qrelmill.llm.words import (
    GOLDEN_GAMMA,
    Hashes,
    indices_within_runs,
    mix64,
    counts_to_offsets,
    window_hashes,
    hash_words,
)

# Each slot stores 16 random bits of its point, so unrelated bags collide in 1 of 65,536 slots.
SLOT_TYPE = np.dtype("<u2")
_LABEL_MASK = np.uint64(0xFFFF)


class ShingleBag(NamedTuple):
    """A text's distinct shingle hashes in ascending order, with their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_bags(texts: pa.Array, shingle_words: int) -> list[ShingleBag]:
    """Build a shingle bag per text. Texts shorter than `shingle_words`, even empty ones, are padded to one shingle."""
    words = hash_words(texts)
    counts = np.maximum(words.counts, shingle_words)
    padded = np.zeros(counts.sum(), np.uint64)
    padded[np.repeat(counts_to_offsets(counts), words.counts) + words.positions()] = (
        words.values
    )
    shingles = window_hashes(Hashes(padded, counts), shingle_words)
    shingles_per_text = np.split(shingles.values, np.cumsum(shingles.counts))[:-1]
    return [
        ShingleBag(*np.unique(values, return_counts=True))
        for values in shingles_per_text
    ]


def similarity(first: ShingleBag, second: ShingleBag) -> float:
    """Return the weighted Jaccard similarity: multiset intersection size divided by union size."""
    indices = np.minimum(
        second.shingles.searchsorted(first.shingles), len(second.shingles) - 1
    )
    intersection = int(
        np.minimum(first.weights, second.weights[indices])
        @ (second.shingles[indices] == first.shingles)
    )
    return intersection / int(first.weights.sum() + second.weights.sum() - intersection)


def compute_signatures(bags: list[ShingleBag], slots: int) -> np.ndarray:
    """Compute BagMinHash signatures, returning one row of `slots` values per bag.

    Levels are grouped into ranges (0, 1], (1, 2], (2, 4], (4, 8] and so on, each with one Poisson process whose rate
    is the range's width. Random bits bisect the range to assign each point a level, and the point is accepted if that
    level is within the shingle's weight. A weight w therefore needs O(log w) processes. A process stops as soon as
    it passes the largest slot minimum of its bag.
    """
    shingles, weights = (np.concatenate(parts) for parts in zip(*bags))
    n_ranges = np.frexp(weights - 1)[1] + 1
    range_idx = indices_within_runs(n_ranges)
    range_start = (1 << range_idx) >> 1
    bag_idx = np.repeat(
        np.repeat(np.arange(len(bags)), [len(bag.shingles) for bag in bags]), n_ranges
    )
    seed = mix64(np.repeat(shingles, n_ranges) + range_idx.astype(np.uint64))
    width, residual_weight = (
        np.maximum(range_start, 1),
        np.repeat(weights, n_ranges) - range_start,
    )
    time = np.zeros(len(seed))

    # A point is packed as its arrival time with a label in the low bits. Positive doubles sort like their bit patterns.
    slot_minima = np.full((len(bags), slots), np.inf)
    n_drawn = 0
    while len(seed):
        # All processes draw points in the same increasing batch sizes, so floating-point rounding matches across bags.
        draw_indices = np.arange(
            n_drawn, n_drawn := n_drawn + 1 + n_drawn // 4, dtype=np.uint64
        )
        gap_bits = mix64(seed + (draw_indices * GOLDEN_GAMMA)[:, None])
        choice_bits = mix64(gap_bits + GOLDEN_GAMMA)
        times = (
            time
            - np.log(
                ((gap_bits >> np.uint64(16)).view(np.int64) + 0.5) / 2**48
            ).cumsum(axis=0)
            / width
        )
        accepted = (choice_bits.view(np.int64) & (width - 1)) < residual_weight
        slot_idx = bag_idx * slots + (
            (choice_bits >> np.uint64(32)).view(np.int64) * slots >> 32
        )
        points = (times.view(np.uint64) & ~_LABEL_MASK) | (gap_bits & _LABEL_MASK)
        np.minimum.at(
            slot_minima.reshape(-1).view(np.uint64),
            slot_idx[accepted],
            points[accepted],
        )

        active = np.flatnonzero(times[-1] < slot_minima.max(axis=1)[bag_idx])
        bag_idx, seed, width, residual_weight, time = (
            values[active]
            for values in (bag_idx, seed, width, residual_weight, times[-1])
        )
    return slot_minima.view(np.uint64).astype(SLOT_TYPE)
