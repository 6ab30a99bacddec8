"""Parity sketches of word shingle sets.

Each shingle flips the sketch bit indexed by its hash. Shingles common to two sets cancel out, so
the Hamming distance between their sketches is at most the size of their symmetric difference.

The full sketch has one bit per 64-bit hash and is stored as a sorted list of its set bits. When
sketches are split into more blocks than the maximum allowed difference, similar sets must match on
at least one block. XOR-folded to a few bits per shingle, sketches also give a cheap bound for
pruning pairs before computing exact intersections.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from houselights.llm.ragged import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sizes_to_bounds,
    mix,
    find_run_bounds,
)
from houselights.llm.text import Words

# Sets up to this size fall in the lowest size band.
SMALL_SET_SIZE = 128
_FOLDED_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least `threshold` on shingles of `words` words."""

    words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold lies above 0 and up to 1."
            )

    def shingles(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted, distinct shingle hashes, padding short texts to one shingle."""
        words = Words.between_spaces(texts).hashes()
        padding = self.words - 1
        padded = np.zeros(len(words.values) + padding * len(words), np.uint64)
        padded[np.arange(len(words.values)) + padding * words.owners()] = words.values
        combined = padded.copy()
        for shift in range(1, self.words):
            combined *= GOLDEN_RATIO_64
            combined[:-shift] += padded[shift:]
        offsets = RaggedArray.counting(
            np.maximum(words.sizes - padding, np.minimum(words.sizes, 1))
        )
        starts = (
            offsets.spread(words.bounds[:-1] + padding * np.arange(len(words)))
            + offsets.values
        )
        return RaggedArray(mix(combined[starts]), offsets.bounds).distinct()

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the largest symmetric difference with any similar set."""
        max_ratio = 1 / self.threshold - 1
        return sizes * max_ratio.numerator // max_ratio.denominator

    def block_keys(self, sets: RaggedArray, side: int) -> RaggedArray:
        """Return each set's join keys: one hash of position and parity word per sketch block.

        Sets are compared within size bands, each with its own block count. A set belongs to its own
        band, and to the next if a similar set could fall there. `side` selects the even or the odd
        band of the two. Empty blocks would match almost everything, so a set emits only as many of
        them as it needs for its key count to exceed `max_difference`.
        """
        n_blocks = self._blocks_in_band(sets.sizes, side)
        band_sets = sets.where(sets.spread(n_blocks > 0))
        block_bounds = sizes_to_bounds(n_blocks)
        widths = band_sets.spread(n_blocks).view(np.uint64)
        blocks = ((band_sets.values >> 32) * widths >> 32).view(np.int64)
        blocks += band_sets.spread(block_bounds[:-1])
        run_starts = find_run_bounds(blocks)[:-1]
        sketches = RaggedArray(np.zeros(block_bounds[-1], np.uint64), block_bounds)
        sketches.values[blocks[run_starts]] = np.bitwise_xor.reduceat(
            band_sets.values, run_starts
        )

        emit_mask = sketches.values != 0
        n_missing = (
            self.max_difference(sets.sizes) + 1 - sketches.where(emit_mask).sizes
        )
        for row in np.flatnonzero((n_missing > 0) & (n_blocks > 0)):
            emit_mask[
                block_bounds[row] + np.flatnonzero(sketches[row] == 0)[: n_missing[row]]
            ] = True
        keys = sketches.where(emit_mask)
        positions = np.flatnonzero(emit_mask) + keys.spread(
            (n_blocks << 32) - block_bounds[:-1]
        )
        return RaggedArray(
            mix(keys.values + positions.view(np.uint64) * GOLDEN_RATIO_64), keys.bounds
        )

    def close_pairs(
        self, sets: RaggedArray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `left` rows with the `right` rows passing size and sketch filters, nearest first."""
        sketches, sizes = _fold_sketches(sets), sets.sizes
        right_sketches = sketches[right]
        right_sizes = sizes[right]
        max_ratio = (1 - self.threshold) / (1 + self.threshold)
        for row in left.tolist():
            distances = np.bitwise_count(right_sketches ^ sketches[row]).sum(
                axis=1, dtype=np.int64
            )
            distances = np.maximum(distances, np.abs(right_sizes - sizes[row]))
            max_distances = (
                (right_sizes + sizes[row])
                * max_ratio.numerator
                // max_ratio.denominator
            )
            (candidates,) = (distances <= max_distances).nonzero()
            if len(candidates):
                yield row, right[candidates[distances[candidates].argsort()]]

    def holds(self, intersection_size, union_size):
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _blocks_in_band(self, sizes: np.ndarray, side: int) -> np.ndarray:
        """Return the block count of each set's even or odd band (per `side`), or 0 if it has none."""
        growth = max(4, math.ceil(1 / self.threshold))
        n_bands = int(math.log(2**33, growth))
        limits = SMALL_SET_SIZE * growth ** np.arange(n_bands + 1)
        own_band = np.searchsorted(limits, sizes)
        max_band = np.searchsorted(limits, sizes + self.max_difference(sizes))
        band = np.where(own_band % 2 == side, own_band, max_band)
        n_blocks = np.maximum(self.max_difference(limits[band]) * 3 // 2, 1)
        return np.where((band % 2 == side) & (sizes > 0), n_blocks, 0)


def overlap(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """Return the intersection and union sizes of two sorted sets. `right` must not be empty."""
    n_shared = int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
    return n_shared, len(left) + len(right) - n_shared


def _fold_sketches(sets: RaggedArray) -> np.ndarray:
    """Return sketches as rows of 64-bit words, XOR-folded to a width based on the mean set size."""
    width = math.ceil(_FOLDED_BITS_PER_SHINGLE * len(sets.values) / len(sets) / 64)
    sketches = np.zeros(len(sets) * width, np.uint64)
    word_indices = ((sets.values >> 32) * np.uint64(width) >> 32).view(
        np.int64
    ) + sets.owners() * width
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(len(sets), width)
