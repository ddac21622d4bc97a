"""Helpers for vectorized text processing inside Spark tasks, with bounded memory."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallymill.llm.ragged import chunk_by_size
from tallymill.llm.words import hash_strings

# Vectorized code uses tens of bytes of memory per byte of text, so Spark's batches are split into slices of this size.
SLICE_BYTES = 3 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def readable_text(text: Column | str = "text") -> Column:
    """Apply `text_or_empty` and replace invalid UTF-8, which Python cannot decode, with the replacement character."""
    return make_valid_utf8(text_or_empty(text))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select each document's `doc_id` and its `text` as non-null, valid UTF-8."""
    return docs.select(col("doc_id").cast("long"), readable_text().alias("text"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], columns: Iterable[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold about `SLICE_BYTES` in the given columns."""
    for batch in batches:
        sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        for row_slice in chunk_by_size(sizes, SLICE_BYTES):
            yield batch[row_slice]


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, *text_cols: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF. It takes equal-length arrays of non-null strings and returns an array."""

    def apply_in_slices(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {str(index): array.cast(pa.string()) for index, array in enumerate(arrays)}
        )
        return pa.concat_arrays(
            [
                func(*chunk.columns)
                for chunk in slice_batches([batch], batch.column_names)
            ]
        )

    return arrow_udf(apply_in_slices, return_type)(*map(readable_text, text_cols))


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size. Executors do not need this package installed to deserialize it.

    Each Python worker reuses the object across tasks, along with anything it has cached.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


@dataclass
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


class BoundedCache:
    """Memoizes an expensive function of strings, such as words, within a fixed memory limit."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 64 << 20
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = self._computed(pa.array([], pa.string()))
        self._sorted_hashes = np.zeros(0, np.uint64)
        self._places = np.zeros(0, np.int32)

    def __call__(self, keys: pa.Array) -> pa.Array:
        """Return the result for each key, computing any cache misses. `keys` must be distinct."""
        hashes = hash_strings(keys)
        order = np.argsort(hashes)
        indices = np.full(len(keys), -1, np.int32)
        slots = np.searchsorted(self._sorted_hashes, hashes[order])
        if len(self._known):
            indices[order] = self._places.take(slots, mode="clip")
            indices[
                pc.not_equal(self._known["key"].take(indices), keys).to_numpy(
                    zero_copy_only=False
                )
            ] = -1

        is_miss = indices[order] < 0
        n_cached = len(self._known)
        misses = order[is_miss]
        indices[misses] = n_cached + np.arange(len(misses))
        self._known = pa.concat_batches(
            [self._known, self._computed(keys.take(misses))]
        )
        self._sorted_hashes = np.insert(
            self._sorted_hashes, slots[is_miss], hashes[misses]
        )
        self._places = np.insert(self._places, slots[is_miss], indices[misses])
        results = self._known["value"].take(indices)
        if self._known.nbytes > self._max_bytes:
            self._keep_oldest(n_cached // 2)
        return results

    def _computed(self, keys: pa.Array) -> pa.RecordBatch:
        return pa.record_batch({"key": keys, "value": self._compute(keys)})

    def _keep_oldest(self, count: int) -> None:
        """Evict all but the oldest `count` entries, since frequent keys tend to be seen first."""
        keep_mask = self._places < count
        self._known, self._places = self._known[:count], self._places[keep_mask]
        self._sorted_hashes = self._sorted_hashes[keep_mask]


def find_indices(values: pa.Array, targets: pa.Array) -> np.ndarray:
    """Return the index in `values` of each of the distinct `targets`, or -1 if absent.

    The hash table is built only from `targets`, which should be the smaller array.
    """
    matches = pc.index_in(values, value_set=targets)
    indices = np.full(len(targets), -1, np.int64)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(
        matches.is_valid().to_numpy(zero_copy_only=False)
    )
    return indices
