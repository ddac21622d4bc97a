"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymill.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    get_parent_indices,
)
from tallymill.llm.tasks import BoundedCache

ID_TYPE = np.dtype("<u4")

# The (normalizer, pre-tokenizer) settings under which no token spans a boundary from `_find_fragment_starts`:
# byte-level BPE, and lowercased BPE with an end-of-word suffix.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_SETTINGS = (
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": _WORD_PATTERN},
                    "behavior": "Removed",
                    "invert": True,
                },
                _BYTE_LEVEL | {"use_regex": False},
            ],
        },
    ),
)
_BYTE_LEVEL_SPACE = "Ġ"
_FRAGMENTS_PER_CALL = 256


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts exactly as `tokenizers` does with `add_special_tokens=False`, and appends `end_id` to each.

    Most words in a corpus are repeats. When the tokenizer's settings allow it, texts are therefore split into
    roughly word-sized fragments whose encodings are cached per worker, so only cache misses are tokenized.
    The tokenizer file is read at construction time and its contents are serialized with the encoder.
    """

    def __init__(self, path: str | Path, end_id: int) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = np.array([end_id], ID_TYPE).tobytes()
        config = json.loads(self._definition)
        self._word_end = config["model"].get("end_of_word_suffix")
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._wordwise = (
            (config["normalizer"], config["pre_tokenizer"]) in _WORD_LEVEL_SETTINGS
            and bool(self._word_end) == bool(config["normalizer"])
            and not any(token["normalized"] for token in config["added_tokens"])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = get_bytes_and_offsets(texts)
        starts = self._cuts(texts, data, offsets)
        fragments = (
            to_binary_array(data, np.append(starts, len(data)))
            .view(pa.string())
            .dictionary_encode()
        )
        encoded = pa.concat_arrays(
            [self._memo(fragments.dictionary), pa.array([self._end])]
        )

        first_fragments = np.searchsorted(starts, offsets)
        indices_with_eos = np.insert(
            fragments.indices.to_numpy(), first_fragments[1:], len(encoded) - 1
        )
        id_bytes, id_offsets = get_bytes_and_offsets(encoded.take(indices_with_eos))
        return (
            id_bytes.view(ID_TYPE),
            id_offsets[first_fragments + np.arange(len(offsets))] // ID_TYPE.itemsize,
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets where fragments start. Texts containing an added token are not split."""
        is_start = (
            _find_fragment_starts(data) if self._wordwise else np.zeros(len(data), bool)
        )
        for token in self._added_tokens:
            contains_token = pc.match_substring(texts, token)
            if contains_token.true_count:
                is_start &= ~contains_token.to_numpy(zero_copy_only=False)[
                    get_parent_indices(offsets)
                ]
        is_start[offsets[offsets < len(data)]] = True
        return np.flatnonzero(is_start)

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        is_word = (
            pc.match_substring_regex(fragments, r"^ \pL+$").to_numpy(
                zero_copy_only=False
            )
            & self._wordwise
        )
        encoded = [pa.array([], pa.binary())]
        for mask, encode in (
            (~is_word, self._encode_apart),
            (is_word, self._encode_together),
        ):
            subset = fragments.filter(mask)
            for start in range(0, len(subset), _FRAGMENTS_PER_CALL):
                encoded.append(
                    encode(
                        subset[start : start + _FRAGMENTS_PER_CALL]
                        .to_numpy(False)
                        .tolist()
                    )
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _encode_apart(self, fragments: list[str]) -> pa.Array:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                fragments, add_special_tokens=False
            )
        ]
        return to_binary_array(
            np.fromiter(chain(*id_lists), ID_TYPE),
            lengths_to_offsets(np.array([len(ids) for ids in id_lists])),
        )

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode the words as one concatenated string, which is twice as fast as encoding them individually."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        boundaries = np.flatnonzero(self._marks_word[ids])
        if len(boundaries) != len(words):
            return self._encode_apart(words)
        return to_binary_array(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._word_end
                else np.append(boundaries, len(ids))
            ),
        )

    @cached_property
    def _marks_word(self) -> np.ndarray:
        """Mask of the token ids that end a word, or that start one if the vocabulary has no end-of-word suffix."""
        vocabulary = self._tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            is_boundary[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
        return is_boundary

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> BoundedCache:
        return BoundedCache(self._encode_fragments)


def _find_fragment_starts(data: np.ndarray) -> np.ndarray:
    """Flag guaranteed token starts in UTF-8 bytes: at the space before a word, and after a Latin-script word."""
    is_ascii_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_letter_end = is_ascii_letter.copy()
    # Lead byte C3 covers the accented letters, plus the multiplication and division signs, which are excluded.
    is_letter_end[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    # Non-ASCII whitespace starts with lead byte C2, E1, E2 or E3.
    may_be_space = (data <= 0x20) | (data == 0xC2) | (data - np.uint8(0xE1) < 3)

    is_start = np.zeros(len(data), bool)
    is_start[1:] = is_letter_end[:-1] & ~is_ascii_letter[1:] & (data[1:] < 0x80)
    is_start[:-1] |= (data[:-1] == 0x20) & ~may_be_space[1:]
    return is_start
