"""Distributed exchange clustering of a full vocabulary, with bigrams partitioned across tasks by word.

Words are integer ids. The bigrams stay in a table; only the class assignments and the class pair counts are
broadcast (Uszkoreit and Brants, "Distributed word clustering for large scale class-based language modeling", 2008).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.exchange import MAX_SWEEPS, find_best_classes, log_likelihood
from tallymill.llm.ragged import flag_run_starts
from tallymill.llm.tasks import broadcast, slice_batches
from tallymill.sources.scratch import stored_briefly

_BLOCK_TOKENS = 1 << 16
_BLOCKS_PER_FILE = 32
_BLOCK_TYPE = "block long, size long, bigrams binary"
_BIGRAM_BYTES = 16


@dataclass(frozen=True)
class Blocks:
    """Partitions words into `count` blocks. Ids below `n_common` are salted across all blocks to avoid skew."""

    count: int
    n_common: int

    @staticmethod
    def for_corpus(n_tokens: int, n_common: int) -> "Blocks":
        """Scale the block count with `n_tokens`, so that block size stays roughly constant."""
        return Blocks(1 + n_tokens // _BLOCK_TOKENS, n_common)

    def of(self, words: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return the block in which each (word, neighbour) bigram is counted for that word."""
        salted_keys = np.where(
            neighbours < self.n_common, words + neighbours, neighbours
        )
        return np.where(words < self.n_common, salted_keys, words) % self.count


def refine_word_classes(
    texts_df: DataFrame,
    read_word_ids: Callable[[pa.RecordBatch], np.ndarray],
    blocks: Blocks,
    classes: np.ndarray,
    pair_counts: np.ndarray,
    max_sweeps: int = MAX_SWEEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Refine the `classes` of all words, and return them with the updated class `pair_counts`.

    `texts_df` has a binary column `sequence`, and `read_word_ids` returns the word ids for a batch of its rows, with
    each text terminated by id 0. Each sweep finds the best class for every word. Moves that help individually can
    hurt in combination, so half of them are repeatedly deferred until the rest increase the likelihood.
    """
    with stored_briefly(
        _count_bigrams(texts_df, read_word_ids, blocks), "bigrams"
    ) as table:
        for _ in range(max_sweeps):
            new_classes = _find_best_classes(table, blocks, classes, pair_counts)
            while len(moved_words := np.flatnonzero(new_classes != classes)):
                new_pair_counts = _count_class_pairs(
                    table, blocks, new_classes, len(pair_counts)
                )
                if log_likelihood(new_pair_counts) > log_likelihood(pair_counts):
                    break
                new_classes[moved_words[::2]] = classes[moved_words[::2]]
            if not len(moved_words):
                break
            classes, pair_counts = new_classes, new_pair_counts
    return classes, pair_counts


def _count_bigrams(
    texts_df: DataFrame,
    read_word_ids: Callable[[pa.RecordBatch], np.ndarray],
    blocks: Blocks,
) -> DataFrame:
    """Return one row per block, with the counts of all bigrams assigned to it through either of their words."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ["sequence"]):
            words = read_word_ids(batch).astype(np.int64)
            keys, counts = np.unique(
                np.roll(words, 1) << 32 | words, return_counts=True
            )
            first, second = _split_bigram_keys(keys)
            first_blocks = blocks.of(first, second)
            second_blocks = blocks.of(second, first)
            cross_block = np.flatnonzero(first_blocks != second_blocks)
            block_ids = np.append(first_blocks, second_blocks[cross_block])
            order = np.argsort(block_ids)
            block_ids = block_ids[order]
            bigram_indices = np.append(np.arange(len(keys)), cross_block)[order]
            starts = np.flatnonzero(flag_run_starts(block_ids))
            groups = zip(
                block_ids[starts],
                map(np.sort, np.split(bigram_indices, starts[1:])),
                strict=True,
            )
            yield pa.RecordBatch.from_pylist(
                [
                    _pack_block(block, keys[indices], counts[indices])
                    for block, indices in groups
                ]
            )

    def merge_counts(partials: pa.Table) -> pa.Table:
        keys, counts = np.hstack([_unpack_block(row) for row in partials.to_pylist()])
        order = np.argsort(keys)
        starts = np.flatnonzero(flag_run_starts(keys[order]))
        totals = np.add.reduceat(counts[order], starts)
        return pa.Table.from_pylist(
            [_pack_block(partials["block"][0].as_py(), keys[order[starts]], totals)]
        )

    n_files = max(
        texts_df.sparkSession.sparkContext.defaultParallelism,
        blocks.count // _BLOCKS_PER_FILE,
    )
    partial_df = texts_df.mapInArrow(count_partition, _BLOCK_TYPE).repartition(
        min(n_files, blocks.count), "block"
    )
    return partial_df.groupBy("block").applyInArrow(merge_counts, _BLOCK_TYPE)


def _find_best_classes(
    table: DataFrame, blocks: Blocks, classes: np.ndarray, pair_counts: np.ndarray
) -> np.ndarray:
    """Find each word's best class with all others fixed. Contexts of common words are summed across tasks first."""
    classes_bc = broadcast(table.sparkSession, classes)
    n_classes = len(pair_counts)
    width = 2 * n_classes + 1
    n_common = blocks.n_common

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_classes = classes_bc.value
        common_contexts = np.zeros(n_common * width, np.int64)
        for block, first, second, counts in _read_blocks(batches):
            block_classes = word_classes[block :: blocks.count]
            contexts = np.zeros(len(block_classes) * width, np.int64)
            outgoing = np.flatnonzero(blocks.of(first, second) == block)
            incoming = np.flatnonzero(
                (blocks.of(second, first) == block) & (first != second)
            )
            for words, columns, bigram_indices in (
                (
                    first[outgoing],
                    np.where(
                        first == second,
                        width - 1,
                        word_classes[second].astype(np.int64),
                    )[outgoing],
                    outgoing,
                ),
                (
                    second[incoming],
                    n_classes + word_classes[first[incoming]].astype(np.int64),
                    incoming,
                ),
            ):
                common = np.flatnonzero(words < n_common)
                rare = np.flatnonzero(words >= n_common)
                np.add.at(
                    common_contexts,
                    words[common] * width + columns[common],
                    counts[bigram_indices[common]],
                )
                np.add.at(
                    contexts,
                    words[rare] // blocks.count * width + columns[rare],
                    counts[bigram_indices[rare]],
                )
            assignments = find_best_classes(
                pair_counts, block_classes, contexts.reshape(-1, width)
            )
            yield pa.record_batch(
                {"key": [~block], "count": [0], "classes": [assignments.tobytes()]}
            )
        cells = np.flatnonzero(common_contexts)
        yield pa.record_batch(
            {
                "key": cells,
                "count": common_contexts[cells],
                "classes": pa.nulls(len(cells), pa.binary()),
            }
        )

    # A key is a flat index into the common words' context counts or, if negative, the bitwise NOT of a block id.
    partial_df = table.mapInArrow(
        assign_classes, "key long, count long, classes binary"
    )
    totals = partial_df.groupBy("key").agg(F.sum("count"), F.first("classes")).toArrow()
    classes_bc.destroy()
    keys = totals[0].to_numpy()
    best_classes = classes.copy()
    for key, assignments in zip(keys[keys < 0], totals[2].drop_null(), strict=True):
        best_classes[~key :: blocks.count] = np.frombuffer(
            assignments.as_py(), classes.dtype
        )
    contexts = np.zeros(n_common * width, np.int64)
    contexts[keys[keys >= 0]] = totals[1].to_numpy()[keys >= 0]
    best_classes[:n_common] = find_best_classes(
        pair_counts, classes[:n_common], contexts.reshape(-1, width)
    )
    return best_classes


def _count_class_pairs(
    table: DataFrame, blocks: Blocks, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    classes_bc = broadcast(table.sparkSession, classes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_classes = classes_bc.value
        pair_counts = np.zeros(n_classes**2, np.int64)
        for block, first, second, counts in _read_blocks(batches):
            in_block = blocks.of(first, second) == block
            np.add.at(
                pair_counts,
                word_classes[first].astype(np.int64) * n_classes + word_classes[second],
                counts * in_block,
            )
        yield pa.record_batch(
            {"cell": np.arange(len(pair_counts)), "count": pair_counts}
        )

    totals = (
        table.mapInArrow(count_partition, "cell long, count long")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    classes_bc.destroy()
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), n_classes**2
    ).reshape(n_classes, n_classes)


def _read_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each block's id with the first words, second words and counts of its bigrams."""
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch[i : i + 1].to_pylist()
            keys, counts = _unpack_block(row)
            yield row["block"], *_split_bigram_keys(keys), counts


def _split_bigram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)


def _pack_block(block: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """Serialize a block as a table row. Byte shuffling improves compression, as most high-order bytes are zero."""
    byte_planes = np.column_stack([keys, counts]).view(np.uint8).T.tobytes()
    return {
        "block": int(block),
        "size": len(byte_planes),
        "bigrams": pa.compress(byte_planes, "lz4", asbytes=True),
    }


def _unpack_block(row: dict) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(row["bigrams"], row["size"], "lz4"), np.uint8
    ).reshape(_BIGRAM_BYTES, -1)
    return byte_planes.T.copy().view(np.int64).T
