"""Sentence segmentation, with each sentence represented as a set of normalized words."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
    flag_run_starts,
)
from tallymill.llm.string_kernel import SparseMatrix
from tallymill.llm.words import Words, bare

MAX_SENTENCE_WORDS = 24
MAX_WORD_CHARACTERS = 64

_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class Sentences:
    """Distinct words per sentence, stored as `ids` and `offsets`. `text_offsets` delimits each text's sentences."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Sentences:
        """Segment texts, lowercasing words and stripping punctuation. Overlong words and sentences are split."""
        raw_words = Words.of(_join_spaced_letters(texts))
        if (
            pc.max(pc.utf8_length(raw_words.vocabulary)).as_py() or 0
        ) > MAX_WORD_CHARACTERS:
            long_word_pattern = rf"([^\x20\x09-\x0D]{{{MAX_WORD_CHARACTERS}}})"
            raw_words = Words.of(
                pc.replace_substring_regex(
                    _join_spaced_letters(texts), long_word_pattern, r"\1 "
                )
            )
        ends_sentence = pc.match_substring_regex(
            raw_words.vocabulary, r"""[.!?]["')]*$"""
        ).to_numpy(zero_copy_only=False)
        is_start = np.append(True, ends_sentence[raw_words.ids])
        is_start[raw_words.offsets] = True
        bounds = np.flatnonzero(is_start)
        is_start = (
            concat_ranges(np.zeros(len(bounds) - 1, np.int64), np.diff(bounds))
            % MAX_SENTENCE_WORDS
            == 0
        )
        bounds = np.append(np.flatnonzero(is_start), len(is_start))

        words = Words(raw_words.vocabulary, raw_words.ids, bounds).rewritten(bare)
        ids, offsets = _deduplicate_per_list(words.ids, words.offsets)
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        text_offsets = np.searchsorted(bounds[nonempty_indices], raw_words.offsets)
        return Sentences(
            words.vocabulary,
            ids,
            np.append(offsets[nonempty_indices], len(ids)),
            text_offsets,
        )

    def disguised(self, word_ids: np.ndarray) -> Sentences:
        """Return a copy with the given words obfuscated by a `*` in the middle, for training data augmentation."""
        originals = self.vocabulary.take(word_ids).to_pylist()
        variants = pa.array(
            [f"{word[: len(word) // 2]}*{word[len(word) // 2 :]}" for word in originals]
        )
        new_ids = np.arange(len(self.vocabulary))
        new_ids[word_ids] = len(self.vocabulary) + np.arange(len(word_ids))
        return replace(
            self,
            vocabulary=pa.concat_arrays([self.vocabulary, variants]),
            ids=new_ids[self.ids],
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values` over the distinct words of each sentence."""
        return reduce_lists(np.add, word_values[self.ids], self.offsets)

    def passage_sums(self, sentence_values: np.ndarray, window_size: int) -> np.ndarray:
        """For each sentence, sum the values of sentences in its text that start within the next `window_size` words."""
        # Fixed-point arithmetic prevents rounding errors in earlier texts from affecting a text's sums.
        prefix_sums = lengths_to_offsets(
            np.round(sentence_values * _FIXED_POINT_SCALE).astype(np.int64)
        )
        text_ends = self.text_offsets[1:][get_parent_indices(self.text_offsets)]
        window_ends = np.minimum(
            np.searchsorted(self.offsets, self.offsets[:-1] + window_size), text_ends
        )
        return (prefix_sums[window_ends] - prefix_sums[:-1]) / _FIXED_POINT_SCALE

    def words_of_texts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and offsets of the distinct words in each text."""
        return _deduplicate_per_list(self.ids, self.offsets[self.text_offsets])

    def kernel_sums(
        self, sentence_indices: np.ndarray, kernel: SparseMatrix, n_landmarks: int
    ) -> np.ndarray:
        """Sum the word-level kernel values for each selected sentence and each landmark."""
        lengths = np.diff(self.offsets)[sentence_indices]
        word_ids = self.ids[concat_ranges(self.offsets[sentence_indices], lengths)]
        starts, ends = (
            np.searchsorted(kernel.rows, word_ids, side) for side in ("left", "right")
        )
        entries = concat_ranges(starts, ends - starts)
        rows = np.repeat(get_parent_indices(lengths_to_offsets(lengths)), ends - starts)
        sums = np.bincount(
            rows * n_landmarks + kernel.columns[entries],
            kernel.values[entries],
            len(sentence_indices) * n_landmarks,
        )
        return sums.astype(np.float32).reshape(len(sentence_indices), n_landmarks)


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    """Rewrite `l i k e` as `l-i-k-e` so that it is tokenized as one word."""
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise("\n", texts, "\n", "")
    )
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_single_letter = (
        is_letter & np.roll(data <= 0x20, 1) & ~np.roll(is_letter | (data >= 0x80), -1)
    )
    joined = data.copy()
    joined[
        (data == 0x20) & np.roll(is_single_letter, 1) & np.roll(is_single_letter, -1)
    ] = ord("-")
    return to_binary_array(joined, offsets).view(pa.string())


def _deduplicate_per_list(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(get_parent_indices(offsets) << 32 | ids)
    run_starts = np.flatnonzero(flag_run_starts(keys))
    return keys[run_starts].astype(np.int32), np.searchsorted(run_starts, offsets)
