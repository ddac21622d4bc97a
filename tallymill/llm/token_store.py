"""On-disk storage for a tokenized corpus, as self-indexed shards that also serve as training data.

Each shard is a single-row, Zstandard-compressed Parquet file holding whole documents in ascending `doc_id` order:

- `slice` and `start` define the shard order; `start` is the shard's token offset within its slice (Spark partition);
- `n_tokens`, `doc_ids` and `doc_lengths` describe the contents;
- `alphabet` and `planes` store the wavelet matrix of the token ids.

Files are committed by Spark's writer, so failed or retried tasks leave no orphaned shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from tallymill.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    chunk_by_size,
    lengths_to_offsets,
)
from tallymill.llm.steps import globalize_running_totals
from tallymill.llm.tasks import broadcast, select_id_and_text, slice_batches
from tallymill.llm.tokens import ID_TYPE, Encoder
from tallymill.llm.wavelet import WaveletMatrix

_SHARD = "start long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, alphabet array<long>, planes binary"


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenStore:
    """A directory of token shards. A `position` is a zero-based token offset into the whole corpus."""

    spark: SparkSession
    folder: str

    @staticmethod
    def write(
        docs: DataFrame, folder: str, encoder: Encoder, max_shard_tokens: int = 1 << 22
    ) -> TokenStore:
        """Tokenize the documents and write them to a new directory, in shards of at most `max_shard_tokens` tokens.

        A document over the limit gets its own shard, and an empty text encodes to just the end-of-text id. Null ids
        sort first; rows with duplicate ids are all written, ordered by a hash of their text. A task needs about
        30 bytes of memory per token in a shard.
        """
        encoder_bc = broadcast(docs.sparkSession, encoder)

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start = 0
            for shard_docs in _batch_documents_by_shard(
                batches, encoder_bc.value, max_shard_tokens
            ):
                matrix = WaveletMatrix.build(
                    get_bytes_and_offsets(shard_docs["ids"].combine_chunks())[0].view(
                        ID_TYPE
                    )
                )
                yield pa.record_batch(
                    {
                        "start": [start],
                        "n_tokens": [len(matrix)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(shard_docs)], shard_docs["doc_id"].combine_chunks()
                        ),
                        "doc_lengths": [shard_docs["length"].to_numpy()],
                        "alphabet": [matrix.alphabet],
                        "planes": [matrix.to_bytes()],
                    }
                )
                start += len(matrix)

        # The last sort key lets many duplicate rows be split across partitions, which limits skew.
        sort_keys = ["doc_id", xxhash64("text"), "origin"]
        texts_df = select_id_and_text(docs).withColumn("origin", spark_partition_id())
        shards_df = (
            texts_df.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(build_shards, _SHARD)
        )
        writer = shards_df.withColumn("slice", spark_partition_id()).write
        writer.options(compression="zstd", maxRecordsPerFile=1).parquet(folder)
        return TokenStore(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `start` position, `n_tokens` and `ids` (packed little-endian uint32)."""

        def read_documents(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": to_binary_array(shard.matrix.decode(), shard.doc_offsets),
            }

        return self._from_each_shard(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the `token_id` at each `position` in `[start, end)`, decoding only that range."""

        def read_tokens(shard: _Shard) -> dict:
            positions = np.arange(
                max(start, shard.start), min(end, shard.start + len(shard.matrix))
            )
            return {
                "position": positions,
                "token_id": shard.matrix.access(positions - shard.start),
            }

        overlaps_range = (col("start") < end) & (col("start") + col("n_tokens") > start)
        return self._from_each_shard(
            read_tokens, "position long, token_id long", overlaps_range
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the `occurrences` of each `token_id`, using two rank queries per bit plane per shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> dict:
            return {
                "token_id": unique_ids,
                "found": np.array(
                    [shard.matrix.count(token) for token in unique_ids], np.int64
                ),
            }

        shard_counts_df = self._from_each_shard(
            count_tokens, "token_id long, found long"
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("found").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every `position` of a token id, with its `doc_id` and its `offset` within that document."""

        def find_occurrences(shard: _Shard) -> dict:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": positions - shard.doc_offsets[doc_indices],
            }

        return self._from_each_shard(
            find_occurrences, "position long, doc_id long, offset long"
        )

    def _from_each_shard(
        self,
        shard_fn: Callable[[_Shard], dict],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    alphabet = row["alphabet"].values.to_numpy()
                    planes = row["planes"].as_buffer()
                    matrix = WaveletMatrix.from_bytes(
                        alphabet, planes, row["n_tokens"].as_py()
                    )
                    offsets = lengths_to_offsets(row["doc_lengths"].values.to_numpy())
                    yield pa.record_batch(
                        shard_fn(
                            _Shard(
                                row["start"].as_py(),
                                row["doc_ids"].values,
                                offsets,
                                matrix,
                            )
                        )
                    )

        raw_df = self.spark.read.schema(f"{_SHARD}, slice int").parquet(self.folder)
        shards_df = globalize_running_totals(raw_df, {"start": "n_tokens"})
        return (
            shards_df if predicate is None else shards_df.filter(predicate)
        ).mapInArrow(map_shards, schema)


def _batch_documents_by_shard(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, max_shard_tokens: int
) -> Iterator[pa.Table]:
    """Tokenize the documents and yield one table per shard."""
    pending: list[pa.Table] = []
    for batch in slice_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        encoded = pa.table(
            {
                "doc_id": batch["doc_id"],
                "length": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )
        rows = pa.concat_tables([*pending, encoded])
        *full_chunks, last_chunk = chunk_by_size(
            rows["length"].to_numpy(), max_shard_tokens
        )
        yield from (rows[chunk] for chunk in full_chunks)
        pending = [rows[last_chunk]]
    yield from pending
