"""Dictionary-encoded words for a batch of texts, so that each distinct word is processed only once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.ragged import get_bytes_and_offsets, lengths_to_offsets

# The odd multiplier used in Fibonacci hashing: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded word lists. Text `n` consists of the words `vocabulary[ids[offsets[n]:offsets[n + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace: spaces and the control characters from tab to carriage return."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return Words(
            encoded.dictionary, encoded.indices.to_numpy(), offsets
        )._without_empty()

    def rewritten(self, transform: Callable[[pa.Array], pa.Array]) -> Words:
        """Apply `transform` to every word and drop the words that become empty."""
        encoded = transform(self.vocabulary).dictionary_encode()
        return Words(
            encoded.dictionary, encoded.indices.to_numpy()[self.ids], self.offsets
        )._without_empty()

    def with_ends(self) -> Words:
        """Append the empty string to every text as an end-of-text marker."""
        vocabulary = self.vocabulary
        if (end_id := pc.index(vocabulary, "").as_py()) < 0:
            vocabulary, end_id = pa.concat_arrays([vocabulary, pa.array([""])]), len(
                vocabulary
            )
        ids = np.insert(self.ids, self.offsets[1:], end_id)
        return Words(vocabulary, ids, self.offsets + np.arange(len(self.offsets)))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of the word at each position. Hashes are stable across batches."""
        return hash_strings(self.vocabulary)[self.ids]

    def _without_empty(self) -> Words:
        empty_positions = np.flatnonzero(
            self.ids == pc.index(self.vocabulary, "").as_py()
        )
        return Words(
            self.vocabulary,
            np.delete(self.ids, empty_positions),
            self.offsets - np.searchsorted(empty_positions, self.offsets),
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of `window_size` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return combined


def bare(words: pa.Array) -> pa.Array:
    """Lowercase the words and remove everything except letters, combining marks and digits."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


def encode_with_boundary_markers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in the boundary markers `<` and `>`, and return the code points and word offsets."""
    marked = pc.binary_join_element_wise("<", words, ">", "")
    joined = get_bytes_and_offsets(marked)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(marked).to_numpy()
    )
