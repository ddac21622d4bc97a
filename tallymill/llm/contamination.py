"""Detect benchmark contamination: training documents that contain an exact or edited copy of a benchmark item.

The first pass computes the document frequency of each word trigram in the benchmark and selects rare trigrams as
seeds. The second pass pairs the passage around each seed hit with the items containing that seed, and scores each
pair by Smith-Waterman alignment. Case and punctuation are ignored.

Passages around common trigrams are also aligned, unless an upper bound on their score rules out a match. Whether a
document is flagged therefore never depends on how many other documents contain the same words.

The benchmark is broadcast in blocks of bounded size, so no text is shuffled and no passage can become a hot key.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, struct

from tallymill.llm.alignment import MATCH, align, compute_score_upper_bounds
from tallymill.llm.ragged import (
    chunk_by_size,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    flag_run_starts,
)
from tallymill.llm.tasks import broadcast, slice_batches, apply_text_udf, readable_text
from tallymill.llm.words import GOLDEN_RATIO_64, Words, bare, window_hashes
from tallymill.operators.sizes import repartition_for_parallelism
from tallymill.sources.scratch import materialize

SEED_WORDS = 3
# Every window of this many words in an item contains a seed, no matter how often the item is duplicated.
SEEDED_RUN_WORDS = 6

_RARE_DOCUMENTS, _RARE_SHARE = 10, 1e-4
_MAX_CELLS_PER_BATCH = 1 << 19
_MATCH_SCHEMA = "contaminated boolean, score long, share double, item_id long, first_word long, end_word long"


@dataclass(frozen=True)
class AlignmentThresholds:
    """Thresholds for flagging an alignment as contamination, measured in matching words net of edit penalties.

    An alignment must reach `share` of the item length, with a floor of `min_words` (or the full length of a shorter
    item). `enough_words` caps the threshold for items of any length.
    """

    share: float = 0.5
    min_words: int = 7
    enough_words: int = 13

    def score_needed(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum alignment score that counts as contamination for each item length."""
        return MATCH * np.minimum(
            np.clip(self.share * item_lengths, self.min_words, self.enough_words),
            item_lengths,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: AlignmentThresholds = AlignmentThresholds(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag and best alignment with a `benchmark` item.

    `benchmark` must have `item_id` and `text` columns. `score` is the alignment score and `share` is its ratio to the
    score of an exact copy; both are 0 if nothing was aligned. For contaminated documents, `item_id` is the matched
    item (the largest ID on ties) and the match spans words [`first_word`, `end_word`); otherwise all three are null.
    Null items and items under three words never match. Each `block_bytes` of benchmark adds two passes over `docs`.
    """
    matched = _with_best_match(
        docs.select("doc_id", "text"), benchmark, thresholds, block_bytes
    )
    return matched.select("row.doc_id", "match.*")


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: AlignmentThresholds = AlignmentThresholds(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Filter out the documents that `find_contamination` flags as contaminated."""
    return (
        _with_best_match(docs, benchmark, thresholds, block_bytes)
        .filter("NOT match.contaminated")
        .select("row.*")
    )


def _with_best_match(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: AlignmentThresholds,
    block_bytes: int,
) -> DataFrame:
    df = repartition_for_parallelism(docs).select(struct("*").alias("row"))
    for block_idx, block in enumerate(_blocks(benchmark, block_bytes)):
        match = _find_best_match(docs, block, thresholds)
        if block_idx:
            df = materialize(df, "matches")
            match = greatest("match", match)
        df = df.withColumn("match", match)
    return df


@dataclass(frozen=True)
class _Sequences:
    """Tokenized texts, stored as a flat array of word hashes with per-text offsets."""

    words: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> "_Sequences":
        words = Words.of(texts).rewritten(bare)
        return _Sequences(words.hashes(), words.offsets)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def run_places(self, width: int) -> np.ndarray:
        """Return the start position of every n-gram of `width` words."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - width + 1, 0)
        )


@dataclass(frozen=True)
class _NgramIndex:
    """Sorted n-gram hashes with a bitmap prefilter that quickly rejects most non-members."""

    hashes: np.ndarray

    def find_in(self, texts: _Sequences) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up the trigrams of `texts` and return each hit's position, first index entry and number of entries."""
        trigrams = window_hashes(texts.words, SEED_WORDS)
        positions = np.flatnonzero(self.may_hold(trigrams))
        start, end = (
            np.searchsorted(self.hashes, trigrams[positions], side)
            for side in ("left", "right")
        )
        is_hit = (end > start) & (
            positions + SEED_WORDS <= texts.offsets[texts.owner(positions) + 1]
        )
        return positions[is_hit], start[is_hit], (end - start)[is_hit]

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        return self._bitmap[self._slots(hashes)]

    @cached_property
    def _slot_bits(self) -> int:
        return min(len(self.hashes).bit_length() + 7, 25)

    @cached_property
    def _bitmap(self) -> np.ndarray:
        bitmap = np.zeros(1 << self._slot_bits, bool)
        bitmap[self._slots(self.hashes)] = True
        return bitmap

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield benchmark items in blocks of roughly `block_bytes`. Always yields at least one block."""
    schema = pa.schema({"item_id": pa.int64(), "text": pa.string()})
    block, size_bytes = [], 0
    for item in benchmark.select(
        col("item_id").cast("long"), readable_text().alias("text")
    ).toLocalIterator():
        if size_bytes >= block_bytes:
            yield pa.RecordBatch.from_pylist(block, schema)
            block, size_bytes = [], 0
        block.append(item.asDict())
        size_bytes += 8 + len(item.text.encode())
    yield pa.RecordBatch.from_pylist(block, schema)


def _find_best_match(
    docs: DataFrame, block: pa.RecordBatch, thresholds: AlignmentThresholds
) -> Column:
    block = block.sort_by("item_id", null_placement="at_start")
    items = _Sequences.of(block["text"])
    positions = items.run_places(SEED_WORDS)
    hashes = window_hashes(items.words, SEED_WORDS)[positions]
    unique_hashes, inverse_idx = np.unique(hashes, return_inverse=True)
    n_docs, frequencies = _count_document_frequencies(docs, _NgramIndex(unique_hashes))

    is_rare = _flag_rare_trigrams(items, positions, frequencies[inverse_idx], n_docs)
    order = np.argsort(hashes)
    matcher = _BenchmarkMatcher(
        block["item_id"],
        items,
        _NgramIndex(hashes[order]),
        positions[order],
        is_rare[order],
        thresholds,
    )
    matcher_bc = broadcast(docs.sparkSession, matcher)
    return apply_text_udf(
        lambda texts: matcher_bc.value.best_matches(texts), _MATCH_SCHEMA, "row.text"
    )


def _count_document_frequencies(
    docs: DataFrame, index: _NgramIndex
) -> tuple[int, np.ndarray]:
    """Return the total document count and the document frequency of each indexed trigram."""
    index_bc = broadcast(docs.sparkSession, index)
    n_counters = len(index.hashes) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for batch in slice_batches(batches):
            texts = _Sequences.of(batch["text"])
            positions, trigram_idx, _ = index_bc.value.find_in(texts)
            np.add.at(
                counts,
                np.unique(texts.owner(positions) * n_counters + trigram_idx)
                % n_counters,
                1,
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = repartition_for_parallelism(
        docs.select(readable_text().alias("text"))
    ).mapInArrow(count_partition, "gram long, count long")
    totals = partial_counts.groupBy("gram").sum("count").toArrow()
    counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_counters)
    return int(counts[-1]), counts[:-1]


def _flag_rare_trigrams(
    items: _Sequences, positions: np.ndarray, frequencies: np.ndarray, n_docs: int
) -> np.ndarray:
    """Flag each trigram as rare unless its frequency far exceeds the upper bound for its item's enclosing n-grams.

    A fixed threshold would leave the most heavily duplicated items without any seeds.
    """
    window_size = SEEDED_RUN_WORDS - SEED_WORDS + 1
    freq_by_position = np.full(len(items.words) + window_size, np.inf)
    freq_by_position[positions] = frequencies
    starts = items.run_places(SEEDED_RUN_WORDS)
    window_bounds = np.zeros(len(freq_by_position))
    window_bounds[starts + window_size - 1] = sliding_window_view(
        freq_by_position, window_size
    )[starts].min(axis=1)
    item_bounds = np.minimum.reduceat(freq_by_position, items.offsets[:-1])[
        items.owner(positions)
    ]
    max_copies = np.maximum(
        sliding_window_view(window_bounds, window_size)[positions].max(axis=1),
        item_bounds,
    )
    return frequencies <= 2 * max_copies + _RARE_DOCUMENTS + _RARE_SHARE * n_docs


@dataclass(frozen=True)
class _BenchmarkMatcher:
    """Matches texts against a block of benchmark items, using a trigram index with positions and rarity flags."""

    item_ids: pa.Array
    items: _Sequences
    grams: _NgramIndex
    gram_places: np.ndarray
    rare: np.ndarray
    evidence: AlignmentThresholds

    def best_matches(self, batch: pa.Array) -> pa.Array:
        texts = _Sequences.of(batch)
        best = np.zeros((6, len(batch)), np.int64)
        best[0] = np.arange(len(batch))
        positions, starts, counts = self.grams.find_in(texts)
        for chunk in chunk_by_size(
            self._cells_before[starts + counts] - self._cells_before[starts],
            _MAX_CELLS_PER_BATCH,
        ):
            trigram_idx = concat_ranges(starts[chunk], counts[chunk])
            candidates = np.hstack(
                [
                    best,
                    self._alignments(
                        texts, np.repeat(positions[chunk], counts[chunk]), trigram_idx
                    ),
                ]
            )
            candidates = candidates[:, np.lexsort(candidates[::-1])]
            best = candidates[:, np.searchsorted(candidates[0], best[0], "right") - 1]

        _, contaminated, score, item_idx, first_word, end_word = best
        is_clean = contaminated == 0
        columns = {
            "contaminated": ~is_clean,
            "score": score,
            "share": score
            / np.maximum(MATCH * np.append(self._item_lengths, 0)[item_idx], 1),
            "item_id": self.item_ids.take(pa.array(item_idx, mask=is_clean)),
            "first_word": pa.array(first_word, mask=is_clean),
            "end_word": pa.array(end_word, mask=is_clean),
        }
        return pa.record_batch(columns).to_struct_array()

    def _alignments(
        self, texts: _Sequences, positions: np.ndarray, trigram_idx: np.ndarray
    ) -> np.ndarray:
        """Return an array with one `(text, contaminated, score, item, first_word, end_word)` column per alignment."""
        item_positions = self.gram_places[trigram_idx]
        is_rare = self.rare[trigram_idx]
        text_idx = texts.owner(positions)
        item_idx = self.items.owner(item_positions)
        lengths = self._item_lengths[item_idx]
        # Bucket hits by implied item start, with buckets one item length wide. Hits in a bucket share one passage,
        # padded on both sides to fit a copy with as many insertions as the item has words.
        bucket = (
            positions
            - texts.offsets[text_idx]
            - (item_positions - self.items.offsets[item_idx])
        ) // lengths
        order = np.lexsort((~is_rare, bucket, item_idx, text_idx, -lengths))
        order = order[flag_run_starts(text_idx[order], item_idx[order], bucket[order])]
        text_idx = text_idx[order]
        item_idx = item_idx[order]
        lengths = lengths[order]
        bucket = bucket[order]
        starts = np.maximum((bucket - 1) * lengths, 0)
        sizes = (
            np.minimum((bucket + 3) * lengths, np.diff(texts.offsets)[text_idx])
            - starts
        )

        passages = texts.words[concat_ranges(texts.offsets[text_idx] + starts, sizes)]
        in_item = self._item_words.may_hold(
            passages + np.repeat(_compute_item_salts(item_idx), sizes)
        )
        mask = is_rare[order] | (
            compute_score_upper_bounds(in_item, lengths_to_offsets(sizes))
            >= self.evidence.score_needed(lengths)
        )
        passages = passages[np.repeat(mask, sizes)]
        text_idx = text_idx[mask]
        item_idx = item_idx[mask]
        lengths = lengths[mask]
        starts = starts[mask]
        sizes = sizes[mask]
        score, match_start, match_end = align(
            passages,
            lengths_to_offsets(sizes),
            self.items.words,
            self.items.offsets[item_idx],
            lengths,
        )
        return np.array(
            [
                text_idx,
                score >= self.evidence.score_needed(lengths),
                score,
                item_idx,
                starts + match_start,
                starts + match_end,
            ]
        )

    @cached_property
    def _item_lengths(self) -> np.ndarray:
        return np.diff(self.items.offsets)

    @cached_property
    def _item_words(self) -> _NgramIndex:
        return _NgramIndex(
            np.unique(
                self.items.words
                + _compute_item_salts(get_parent_indices(self.items.offsets))
            )
        )

    @cached_property
    def _cells_before(self) -> np.ndarray:
        """Prefix sums of the maximum passage length for each indexed trigram."""
        return lengths_to_offsets(
            4 * self._item_lengths[self.items.owner(self.gram_places)]
        )


def _compute_item_salts(item_idx: np.ndarray) -> np.ndarray:
    """Return per-item salts to add to word hashes, so the same word hashes differently in each item."""
    return item_idx.astype(np.uint64) * GOLDEN_RATIO_64
