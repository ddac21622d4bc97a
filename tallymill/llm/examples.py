"""Fitting a classifier on a bounded sample of labelled texts."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from tallymill.llm.ragged import reduce_lists
from tallymill.llm.shingles import ShingleSets
from tallymill.llm.tasks import select_id_and_text

_BYTES_PER_ROW = 16
_DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class SampleLimits:
    """At most so many documents, and so many bytes of text, for each of the labels 0 and 1."""

    documents: int = 2000
    bytes: int = 4 << 20


@dataclass(frozen=True)
class Examples:
    """Whole texts, each with its label of 0 or 1."""

    texts: pa.Array
    labels: np.ndarray

    def without_copies(self) -> "Examples":
        """One text per label and MinHash value, so that the wording of a much-copied text is not taken for a sign."""
        sets = ShingleSets.of(self.texts, _DEDUP_SHINGLE_WORDS)
        least = reduce_lists(np.minimum, sets.hashes, sets.offsets)
        _, firsts = np.unique(least ^ self.labels.astype(np.uint64), return_index=True)
        return Examples(self.texts.take(firsts), self.labels[firsts])


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[Examples], tuple],
    bound: SampleLimits = SampleLimits(),
) -> tuple:
    """Call `fit` on a repeatable sample of the documents that `labels` (`doc_id`, `label`) marks with 0 or 1.

    It runs in a task, and only the arrays and numbers that it returns come back.

    Documents are taken in the order of a hash of their id; one that would exceed the bytes is passed over, never
    cut. Null ids and other labels are ignored, and a text counts once per label however often it is repeated.
    """
    marked = labels.select(
        col("doc_id").cast("long"), col("label").cast("int")
    ).dropna()
    zeros, ones = (
        marked.filter(col("label") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(bound.documents)
        for label in (0, 1)
    )
    drawn = select_id_and_text(docs).join(broadcast(zeros.union(ones)), "doc_id")
    drawn = drawn.select(
        xxhash64("doc_id", "label").alias("draw"), "label", "text"
    ).persist()
    try:
        sizes = drawn.groupBy("draw", "label").agg(
            F.sum(octet_length("text") + _BYTES_PER_ROW)
        )
        room, chosen = [bound.bytes, bound.bytes], []
        for draw, label, size in sorted(sizes.collect()):
            if size <= room[label]:
                room[label] -= size
                chosen.append(draw)
        if not chosen:
            return fit(Examples(pa.array([], pa.string()), np.zeros(0, np.int32)))
        wanted = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(chosen, pa.int64())})
        )
        sample = drawn.join(broadcast(wanted), "draw", "left_semi").repartition(1)
        ((parameters,),) = sample.mapInArrow(
            partial(_fit_in_task, fit), "parameters binary"
        ).collect()
    finally:
        drawn.unpersist()
    return pickle.loads(parameters)


def _fit_in_task(
    fit: Callable[[Examples], tuple], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sample = (
        pa.Table.from_batches(batches)
        .group_by(["text", "label"], use_threads=False)
        .aggregate([])
    )
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    examples = Examples(
        sample["text"].cast(pa.string()).combine_chunks(), sample["label"].to_numpy()
    )
    yield pa.record_batch({"parameters": [pickle.dumps(fit(examples))]})
