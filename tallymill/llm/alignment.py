"""Vectorized Smith-Waterman local alignment for batches of word sequences."""

import numpy as np

from tallymill.llm.ragged import lengths_to_offsets, get_parent_indices, reduce_lists

MATCH, MISMATCH, GAP = 2, 1, 1

# Each DP cell packs its alignment's start position into this many low bits and its score into the high bits.
_POSITION_BITS = 32


def align(
    passages: np.ndarray,
    offsets: np.ndarray,
    items: np.ndarray,
    item_starts: np.ndarray,
    item_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the best alignment score for each passage-item pair, with its start and end within the passage.

    Passages must be non-empty and sorted by item length, descending. The dynamic programming (DP) matrices of all
    pairs are concatenated horizontally and filled one row (one item word) at a time.
    """
    positions = np.arange(len(passages))
    passage_idx = get_parent_indices(offsets)
    cell_item_starts = item_starts[passage_idx]
    # Compute horizontal gaps as a cumulative max. The bias jumps between passages so scores cannot leak across them.
    gap_bias = (
        GAP * positions + MATCH * lengths_to_offsets(item_lengths)[passage_idx]
    ) << _POSITION_BITS
    row = positions + 1
    column_max = np.zeros(len(positions), np.int64)
    for row_idx in range(item_lengths.max(initial=0)):
        n_active_pairs = np.searchsorted(-item_lengths, -row_idx)
        width = offsets[n_active_pairs]
        passage_starts = offsets[:n_active_pairs]
        diagonal = np.roll(row[:width], 1)
        diagonal[passage_starts] = passage_starts
        is_match = passages[:width] == items[cell_item_starts[:width] + row_idx]
        diagonal += np.where(
            is_match, MATCH << _POSITION_BITS, -MISMATCH << _POSITION_BITS
        )
        row = np.maximum(
            np.maximum(diagonal, row[:width] - (GAP << _POSITION_BITS)),
            positions[:width] + 1,
        )
        row = np.maximum.accumulate(row + gap_bias[:width]) - gap_bias[:width]
        np.maximum(column_max[:width], row, out=column_max[:width])

    best = reduce_lists(np.maximum, column_max, offsets)
    last_pos = reduce_lists(
        np.minimum,
        np.where(column_max == best[passage_idx], positions, len(positions)),
        offsets,
    )
    return (
        best >> _POSITION_BITS,
        best % (1 << _POSITION_BITS) - offsets[:-1],
        last_pos + 1 - offsets[:-1],
    )


def compute_score_upper_bounds(in_item: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an upper bound on each passage's alignment score, given a mask of the words that occur in its item.

    In the best case all of those words match, and every other word costs a mismatch or a gap. The bound is the
    maximum subarray sum of these scores, which takes one step per word instead of one per DP cell.
    """
    scores = np.where(in_item, MATCH, -min(MISMATCH, GAP))
    # Shift each passage below all earlier prefix sums so that no subarray crosses a passage boundary.
    prefix_sums = np.cumsum(scores) - np.repeat(MATCH * offsets[:-1], np.diff(offsets))
    return np.maximum(
        reduce_lists(
            np.maximum,
            prefix_sums - np.minimum.accumulate(prefix_sums - scores),
            offsets,
        ),
        0,
    )
