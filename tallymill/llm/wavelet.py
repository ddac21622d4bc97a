"""A wavelet matrix over a sequence of token ids (Claude, Navarro and Ordóñez, "The wavelet matrix", 2015)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallymill.llm.ragged import lengths_to_offsets

_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
# Bit planes are built and decoded in chunks small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


@dataclass(frozen=True)
class BitPlane:
    """A packed bit vector (least significant bit first) with per-block popcounts for rank and select queries."""

    packed: np.ndarray
    length: int

    @cached_property
    def zeros(self) -> int:
        """The number of zeros in the plane."""
        return self.length - int(self._ones_before_block[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (self.packed[positions >> 3] >> (positions & 7)) & 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(
            bit_offsets[:, None] - np.arange(0, _BLOCK_BITS, 64), 0, 64
        ).astype(np.uint64)
        words = self._blocks[blocks].view("<u8") & ~(~np.uint64(0) << mask_widths)
        return self._ones_before_block[blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (zero-based) occurrence of `bit` for each k in `ranks`."""
        ones = self._ones_before_block
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        blocks, inverse = np.unique(
            np.searchsorted(block_ranks, ranks, "right") - 1, return_inverse=True
        )
        matches = np.flatnonzero(
            np.unpackbits(self._blocks[blocks], bitorder="little") == bit
        )
        match_offsets = lengths_to_offsets(np.diff(block_ranks)[blocks])[:-1]
        return (
            blocks[inverse] * _BLOCK_BITS
            + matches[ranks + (match_offsets - block_ranks[blocks])[inverse]]
            % _BLOCK_BITS
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map positions with the given bits to the next plane, where all zeros are ordered before all ones."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)

    @property
    def _blocks(self) -> np.ndarray:
        return self.packed.reshape(-1, _BLOCK_BYTES)

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks.view("<u8")).sum(axis=1, dtype=np.int64)
        )


@dataclass(frozen=True)
class WaveletMatrix:
    """Token codes stored as bit planes, most significant bit first. A token's code is its index in `alphabet`.

    The alphabet contains only the ids that occur, in descending order of frequency. This reduces the number of
    planes and leaves the leading ones mostly zero, so they compress well.
    """

    alphabet: np.ndarray
    planes: tuple[BitPlane, ...]

    @staticmethod
    def build(ids: np.ndarray) -> WaveletMatrix:
        """Build the matrix from a non-empty sequence of token ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for level in reversed(range(max((len(alphabet) - 1).bit_length(), 1))):
            packed = np.zeros(_plane_bytes(len(ids)), np.uint8)
            zeros = []
            ones = []
            for start in range(0, len(ids), _CHUNK_SIZE):
                chunk = codes[start : start + _CHUNK_SIZE]
                bits = chunk & (1 << level) != 0
                packed[start // 8 : (start + len(bits) + 7) // 8] = np.packbits(
                    bits, bitorder="little"
                )
                zeros.append(chunk.compress(~bits))
                ones.append(chunk.compress(bits))
            codes = np.concatenate(zeros + ones)
            planes.append(BitPlane(packed, len(ids)))
        return WaveletMatrix(alphabet, tuple(planes))

    @staticmethod
    def from_bytes(alphabet: np.ndarray, planes: bytes, length: int) -> WaveletMatrix:
        """Deserialize a matrix from the output of `to_bytes`."""
        rows = np.frombuffer(planes, np.uint8).reshape(-1, _plane_bytes(length))
        return WaveletMatrix(alphabet, tuple(BitPlane(row, length) for row in rows))

    def to_bytes(self) -> bytes:
        """Serialize the planes in order, each zero-padded to the next 512-bit block boundary."""
        return b"".join(plane.packed for plane in self.planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def count(self, token_id: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of a token id in the position range `[start, end)`."""
        return len(
            self._last_places(token_id, start, len(self) if end is None else end)
        )

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of a token id in ascending order."""
        leaf_range = self._last_places(token_id, 0, len(self))
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids in order as uint32. Inverting each plane's permutation is much faster than `access`."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            buckets = [codes[: plane.zeros], codes[plane.zeros :] | (1 << level)]
            codes = np.empty_like(codes)
            for start in range(0, len(self), _CHUNK_SIZE):
                chunk = codes[start : start + _CHUNK_SIZE]
                bits = np.unpackbits(
                    plane.packed[start // 8 :], count=len(chunk), bitorder="little"
                )
                for bit in (0, 1):
                    indices = np.flatnonzero(bits == bit)
                    chunk[indices], buckets[bit] = (
                        buckets[bit][: len(indices)],
                        buckets[bit][len(indices) :],
                    )
        return self.alphabet.astype("<u4")[codes]

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        """Return the (plane, bit) pairs for a token's code, or an empty list if the token does not occur."""
        codes = np.flatnonzero(self.alphabet == token_id).tolist()
        top_level = len(self.planes) - 1
        return [
            (plane, code >> (top_level - depth) & 1)
            for code in codes
            for depth, plane in enumerate(self.planes)
        ]

    def _last_places(self, token_id: int, start: int, end: int) -> range:
        """Return the leaf-level range of a token's occurrences, which are contiguous below the last plane."""
        path = self._path(token_id)
        bounds = np.array([start, end])
        for plane, bit in path:
            bounds = plane.descend(bounds, bit)
        return range(*bounds) if path else range(0)


def _plane_bytes(length: int) -> int:
    return (length // _BLOCK_BITS + 1) * _BLOCK_BYTES
