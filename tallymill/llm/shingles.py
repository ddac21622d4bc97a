"""Shingle sets for a batch of texts, and their MinHash sketches for tensored LSH banding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.ragged import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
    flag_run_starts,
)
from tallymill.llm.words import GOLDEN_RATIO_64, Words, window_hashes

HASHES_PER_COLLECTION = 3
PARITY_WORDS = 8


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, as sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array, width: int) -> ShingleSets:
        """Build shingles of `width` consecutive ASCII-lowercased words. A shorter, non-empty text is one shingle."""
        words = Words.of(pc.ascii_lower(texts))
        padding = width - 1
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        counts = np.maximum(words.lengths - padding, words.lengths > 0)
        starts = words.offsets[:-1] + padding * np.arange(len(counts))
        all_shingles = ShingleSets(
            window_hashes(padded, width)[concat_ranges(starts, counts)],
            lengths_to_offsets(counts),
        )
        for shingles in all_shingles:
            shingles.sort()
        run_starts = np.flatnonzero(
            flag_run_starts(
                all_shingles.hashes, get_parent_indices(all_shingles.offsets)
            )
        )
        return ShingleSets(
            all_shingles.hashes[run_starts],
            np.searchsorted(run_starts, all_shingles.offsets),
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def half_keys(self, n_collections: int) -> np.ndarray:
        """Return one combined hash for each shingle set and each collection of MinHash functions."""
        shape = (n_collections, HASHES_PER_COLLECTION, 2)
        hash_params = np.random.default_rng(0).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        values = (self.hashes >> np.uint64(32)).astype(np.uint32)
        permuted = np.empty_like(values)
        keys = np.tile(
            np.arange(1, n_collections + 1, dtype=np.uint64), (len(self.sizes), 1)
        )
        for collection, collection_params in enumerate(hash_params):
            for multiplier, increment in collection_params:
                np.multiply(values, multiplier | 1, out=permuted)
                permuted += increment
                keys[:, collection] = keys[
                    :, collection
                ] * GOLDEN_RATIO_64 + reduce_lists(np.minimum, permuted, self.offsets)
        return keys.view(np.int64)

    def parities(self) -> np.ndarray:
        """Return a parity bitmap per set, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        n_bits = 64 * PARITY_WORDS
        bit_indices = (
            get_parent_indices(self.offsets) * n_bits
            + (self.hashes >> np.uint64(32)).astype(np.int64) % n_bits
        )
        bitmaps = np.zeros(len(self.sizes) * PARITY_WORDS, np.int64)
        np.bitwise_xor.at(bitmaps, bit_indices // 64, 1 << bit_indices % 64)
        return bitmaps.reshape(-1, PARITY_WORDS)


def compute_min_collections(threshold: float, miss_probability: float) -> int:
    """Return the fewest collections that keep the false negative rate at `threshold` within `miss_probability`.

    A pair of sets is missed when they match in fewer than two collections.
    """
    p_match = threshold**HASHES_PER_COLLECTION
    return next(
        n
        for n in count(2)
        if (1 - p_match) ** (n - 1) * (1 - p_match + n * p_match) <= miss_probability
    )
