"""The gap-weighted subsequence kernel between words (Lodhi et al., "Text classification using string kernels", 2002).

Word similarity is based on shared subsequences of four or five characters. Subsequences may contain gaps, with a
decay factor applied per skipped character, so a word remains similar to variants with inserted characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.ragged import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    flag_run_starts,
)
from tallymill.llm.words import GOLDEN_RATIO_64, encode_with_boundary_markers

SUBSEQUENCE_LENGTHS = (4, 5)
DECAY = 0.7
# Subsequences with more skips have little weight and are dropped, which keeps the cost linear in word length.
MAX_SKIPPED = 2

SUBSEQUENCE_BITS = 20
_SKIP_BITS = MAX_SKIPPED.bit_length()
# The word index, subsequence hash and skip count are packed into 32-bit keys, which sort fastest.
_WORDS_PER_BATCH = 1 << (32 - SUBSEQUENCE_BITS - _SKIP_BITS)
_HASH_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(
            self.rows, self.values * vector[self.columns], n_rows
        ).astype(np.float64)


def iter_feature_vectors(words: pa.Array) -> Iterator[tuple[slice, SparseMatrix]]:
    """Yield each batch's slice of `words` and its L2-normalized feature vectors over hashed subsequences."""
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch_slice = slice(start, min(start + _WORDS_PER_BATCH, len(words)))
        keys = np.sort(_compute_subsequence_keys(words[batch_slice]))
        flat_indices = keys >> _SKIP_BITS
        run_starts = np.flatnonzero(flag_run_starts(flat_indices))
        weights = np.add.reduceat(
            (DECAY ** np.arange(1 << _SKIP_BITS))[keys & ((1 << _SKIP_BITS) - 1)],
            run_starts,
        )
        flat_indices = flat_indices[run_starts].astype(np.int64)
        rows = flat_indices >> SUBSEQUENCE_BITS
        columns = flat_indices & ((1 << SUBSEQUENCE_BITS) - 1)
        yield batch_slice, SparseMatrix(
            rows, columns, weights / np.sqrt(np.bincount(rows, weights * weights))[rows]
        )


def _compute_subsequence_keys(words: pa.Array) -> np.ndarray:
    """Return a packed key (word index, hash, skip count) for each occurrence of a subsequence."""
    characters, offsets = encode_with_boundary_markers(words)
    word_indices = get_parent_indices(offsets)
    remaining_chars = offsets[1:][word_indices] - np.arange(len(word_indices)) - 1
    word_bits = (word_indices << (SUBSEQUENCE_BITS + _SKIP_BITS)).astype(np.uint32)
    shifted_chars = [
        np.roll(characters, -shift)
        for shift in range(max(SUBSEQUENCE_LENGTHS) + MAX_SKIPPED)
    ]
    keys, prefixes = [], [(0, characters * _HASH_MULTIPLIER)]
    for length in range(2, max(SUBSEQUENCE_LENGTHS) + 1):
        prefixes = [
            (skipped, (hashes ^ shifted_chars[length - 1 + skipped]) * _HASH_MULTIPLIER)
            for prefix_skipped, hashes in prefixes
            for skipped in range(prefix_skipped, MAX_SKIPPED + 1)
        ]
        for skipped, hashes in prefixes if length in SUBSEQUENCE_LENGTHS else ():
            key = word_bits | hashes >> (32 - SUBSEQUENCE_BITS) << _SKIP_BITS | skipped
            keys.append(key[remaining_chars >= length - 1 + skipped])
    return np.concatenate(keys)


@dataclass(frozen=True)
class LandmarkIndex:
    """An inverted index from subsequences to a small set of landmark words, used for similarity lookups."""

    words: pa.Array
    offsets: np.ndarray
    holders: np.ndarray
    weights: np.ndarray

    @staticmethod
    def of(words: pa.Array) -> LandmarkIndex:
        """Build the index from the landmark words."""
        vectors = _stack_sparse(iter_feature_vectors(words))
        order = np.argsort(vectors.columns)
        offsets = lengths_to_offsets(
            np.bincount(vectors.columns, minlength=1 << SUBSEQUENCE_BITS)
        ).astype(np.int32)
        return LandmarkIndex(words, offsets, vectors.rows[order], vectors.values[order])

    def __len__(self) -> int:
        return len(self.words)

    def similarities(self, words: pa.Array, threshold: float = 0.0) -> SparseMatrix:
        """Return the normalized kernel between each word and each landmark, keeping values above `threshold`."""
        return _stack_sparse(
            (batch_slice, self._similarities(vectors, threshold))
            for batch_slice, vectors in iter_feature_vectors(words)
        )

    def _similarities(self, vectors: SparseMatrix, threshold: float) -> SparseMatrix:
        starts = self.offsets[vectors.columns]
        counts = self.offsets[vectors.columns + 1] - starts
        matched = np.flatnonzero(counts > 0)
        query_entries = np.repeat(matched, counts[matched])
        postings = concat_ranges(starts[matched], counts[matched])
        pairs = vectors.rows[query_entries] * len(self) + self.holders[postings]
        kernel = np.bincount(
            pairs, vectors.values[query_entries] * self.weights[postings]
        )
        similar_pairs = np.flatnonzero(kernel > threshold)
        return SparseMatrix(
            *np.divmod(similar_pairs, max(len(self), 1)), kernel[similar_pairs]
        )


def _stack_sparse(batches: Iterator[tuple[slice, SparseMatrix]]) -> SparseMatrix:
    matrices = [SparseMatrix(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    matrices += [
        matrix._replace(rows=matrix.rows + batch_slice.start)
        for batch_slice, matrix in batches
    ]
    return SparseMatrix(*map(np.concatenate, zip(*matrices, strict=True)))
