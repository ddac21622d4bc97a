"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallymill.llm.ragged import to_binary_array, concat_ranges
from tallymill.llm.steps import with_running_totals
from tallymill.llm.tasks import broadcast, select_id_and_text, slice_batches
from tallymill.llm.tokens import Encoder
from tallymill.operators.sizes import repartition_for_parallelism
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class PackingResult:
    """Document pieces and their sequence assignments, with `piece_key` as the join key.

    `pieces` has `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length` and `ids`
    (little-endian unsigned 32-bit integers). `places` has `sequence_id` and `offset`, both zero-based with no gaps.
    """

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """Return one row per `sequence_id` with its `ids`, plus per-piece `doc_ids` and `lengths` for attention masks."""
        sorted_pieces = array_sort(
            collect_list(struct("offset", "doc_id", "length", "ids"))
        ).alias("parts")
        sequences = (
            self.pieces.join(self.places, "piece_key")
            .groupBy("sequence_id")
            .agg(sorted_pieces)
        )
        return sequences.select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )


def pack_documents(
    docs: DataFrame, encoder: Encoder, capacity: int = 4096
) -> PackingResult:
    """Encode the documents and pack them into sequences of at most `capacity` tokens.

    An empty text yields one piece containing only the end token. A document longer than `capacity` is split into
    full-length pieces and a remainder. Pieces of equal length are placed in `doc_id` order. Rows are not deduplicated.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id")
    pieces = _split_into_pieces(docs, encoder, capacity).withColumn(
        "piece_key", monotonically_increasing_id()
    )
    pieces = materialize(pieces, "pieces")
    return PackingResult(pieces, _place_pieces(pieces, capacity))


def _split_into_pieces(docs: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            token_ids, offsets = encoder_bc.value.encode(batch["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            row_indices = np.repeat(np.arange(len(n_pieces)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(
                offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    return repartition_for_parallelism(select_id_and_text(docs)).mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )


def _place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a sequence and an offset within it.

    Best fit depends only on lengths, so the length histogram (at most `capacity` rows) determines the placement of
    the n-th longest piece for every n. The result is equivalent to a single global packing of the corpus.
    """
    histogram = dict(pieces.groupBy("length").count().collect())
    moves_bc = broadcast(pieces.sparkSession, plan_best_fit_moves(histogram, capacity))

    def assign_placements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch["rank"].to_numpy()
            move_indices = np.searchsorted(moves_bc.value[0], ranks, "right") - 1
            first_rank, first_sequence, per_sequence, first_offset = moves_bc.value[
                :, move_indices
            ]
            sequence_indices, slot_indices = np.divmod(ranks - first_rank, per_sequence)
            yield pa.record_batch(
                {
                    "piece_key": batch["piece_key"],
                    "sequence_id": first_sequence + sequence_indices,
                    "offset": first_offset + slot_indices * batch["length"].to_numpy(),
                }
            )

    lengths = pieces.select("piece_key", "doc_id", "length", lit(1).alias("one"))
    ranked = with_running_totals(
        lengths, [desc("length"), "doc_id", "piece_key"], {"rank": "one"}
    )
    return ranked.mapInArrow(
        assign_placements, "piece_key long, sequence_id long, offset long"
    )


def plan_best_fit_moves(histogram: Mapping[int, int], capacity: int) -> np.ndarray:
    """Compute a best-fit decreasing packing plan from a histogram of piece lengths.

    Each column `(first_rank, first_sequence, per_sequence, first_offset)` is a move: starting at that rank, pieces are
    assigned `per_sequence` at a time to consecutive sequences. Each move needs only one search, because the best-fit
    sequence for a length remains the best fit until that length no longer fits.
    """
    tree = CapacitySegmentTree(capacity)
    moves = []
    n_placed = 0
    n_sequences = 0
    for length, n_pending in sorted(histogram.items(), reverse=True):
        while n_pending:
            free_space = tree.tightest(length)
            if free_space is None:
                n_new = -(-n_pending // (capacity // length))
                free_space = capacity
                sequences = range(n_sequences, n_sequences + n_new)
                n_sequences = n_sequences + n_new
            else:
                sequences = tree.take(free_space)
            per_sequence = min(free_space // length, n_pending)
            n_used = min(len(sequences), n_pending // per_sequence)
            moves.append(
                (n_placed, sequences.start, per_sequence, capacity - free_space)
            )
            tree.add(free_space - per_sequence * length, sequences[:n_used])
            tree.add(free_space, sequences[n_used:])
            n_placed = n_placed + per_sequence * n_used
            n_pending = n_pending - per_sequence * n_used
    return np.ascontiguousarray(np.array(moves, np.int64).reshape(-1, 4).T)


class CapacitySegmentTree:
    """A max segment tree that indexes open sequences by their free space.

    Leaf `r` stores `r` if any sequence has exactly that much free space. Internal nodes store their subtree's maximum.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._sequences: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits `length`, or None if no open sequence has enough."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._greatest[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def add(self, free_space: int, sequences: range) -> None:
        """Register a range of sequences with the given free space."""
        if free_space and sequences:
            self._sequences[free_space].append(sequences)
            self._refresh(free_space)

    def take(self, free_space: int) -> range:
        """Remove and return the most recently added range of sequences with the given free space."""
        sequences = self._sequences[free_space].pop()
        self._refresh(free_space)
        return sequences

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._sequences[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )
