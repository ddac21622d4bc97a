"""Exact deduplication as a stateful stream over a growing folder of Parquet files.

For every digest seen, the state store keeps the first document's `doc_id` and locator (file path and row index).
State is stored on disk in RocksDB and never expires. When a digest recurs, both texts are fetched by locator and
compared in full, so a hash collision cannot merge different texts.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    explode,
    lit,
    raise_error,
    sha2,
    struct,
    unhex,
)

from tallymill.llm.steps import Store, select_one_row_per_key, working_tables
from tallymill.llm.tasks import text_or_empty
from tallymill.operators.skew import find_hot_keys, lookup_join
from tallymill.session import with_settings
from tallymill.sources.filesystem import temporary_folder
from tallymill.sources.scratch import new_scratch_path, read_if_present, materialize
from tallymill.streaming.arrivals import ALL_FILES_OPTIONS
from tallymill.streaming.keyed_state import ROCKSDB_STATE_CONFIG

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_LOCATOR_SCHEMA = "locator struct<file string, row long>"
_SEEN_SCHEMA = f"doc_id long, digest binary, {_LOCATOR_SCHEMA}"
_COLLISIONS_SCHEMA = f"{_LOCATOR_SCHEMA}, colliding_text string"


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of `text` as a 32-byte binary column."""
    return unhex(sha2(text, 256))


@dataclass(frozen=True)
class StreamingDeduplicator:
    """Deduplicates the documents in `source`, a Parquet file or folder, and checkpoints its progress in `folder`.

    The source must be append-only: files may be added, but processed files must not change because locators
    reference their rows. Texts are compared byte for byte; null is treated as the empty string.
    """

    spark: SparkSession
    source: str
    folder: str
    digest: Callable[[Column], Column] = sha256

    def catch_up(self, batch_bytes: int = 1 << 40) -> None:
        """Process new files in micro-batches of `batch_bytes`. Call again to resume after an interruption."""
        reader = self.spark.readStream.schema(_DOCUMENTS_SCHEMA).options(
            **ALL_FILES_OPTIONS, maxBytesPerTrigger=batch_bytes
        )
        docs = reader.parquet(_path_to_glob(self.source))
        seen = docs.select(
            "doc_id", self.digest(text_or_empty()).alias("digest"), _build_row_locator()
        )
        # In a stream, current_timestamp() is the batch timestamp, so later batches never replace the first occurrence.
        occurrences = seen.withColumn(
            "holder", struct(current_timestamp().alias("seen_at"), "doc_id", "locator")
        )
        # Unlike a custom state function, groupBy pre-aggregates before the shuffle, so frequent texts cause no skew.
        state = occurrences.groupBy("digest").agg(
            F.min("holder").alias("first"), count("*").alias("holders")
        )

        writer = seen.unionByName(
            state.filter("holders > 1"), allowMissingColumns=True
        ).writeStream
        writer = writer.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/state"
        )
        with with_settings(self.spark, ROCKSDB_STATE_CONFIG):
            query = writer.foreachBatch(self._record).trigger(availableNow=True).start()
        query.awaitTermination()

    def groups(self) -> DataFrame:
        """Return `doc_id`, `digest`, `locator`, `keep_id`, `group_size` and `kept` for every row processed so far.

        Exactly one row is kept per duplicate group: the one with the largest `doc_id`, with nulls sorting lowest.
        Ties go to the last row in the source.
        """
        seen = read_if_present(self.spark, f"{self.folder}/seen", _SEEN_SCHEMA)
        collisions = read_if_present(
            self.spark, f"{self.folder}/collisions", _COLLISIONS_SCHEMA
        )
        # `colliding_text` is null for nearly every row; wrapping it in a struct makes the join key null-safe.
        rows = seen.join(collisions, "locator", "left").withColumn(
            "variant", struct("colliding_text")
        )
        groups = rows.groupBy("digest", "variant").agg(
            F.max(struct("doc_id", "locator")).alias("keeper"),
            count("*").alias("group_size"),
        )
        joined = lookup_join(
            rows,
            groups,
            ["digest", "variant"],
            "inner",
            find_hot_keys(seen, ["digest"]),
        )
        is_kept = col("locator") == col("keeper.locator")
        return joined.select(
            *seen.columns,
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            is_kept.alias("kept"),
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows and hash collisions. Idempotent: a replayed batch overwrites both outputs."""
        with working_tables(batch_df.sparkSession, "hits") as store:
            batch_df = store(batch_df)
            seen = batch_df.filter("first IS NULL").select(
                "doc_id", "digest", "locator"
            )
            originals = batch_df.filter("first IS NOT NULL").select(
                "digest", col("first.locator").alias("original")
            )
            candidates = store(
                lookup_join(seen, originals, ["digest"], "inner").filter(
                    "locator != original"
                )
            )
            for name, df in (
                ("collisions", self._collisions(candidates, store)),
                ("seen", seen),
            ):
                df.write.mode("overwrite").parquet(
                    f"{self.folder}/{name}/batch={batch_id}"
                )

    def _collisions(self, candidates: DataFrame, store: Store) -> DataFrame:
        """Return candidates whose text differs from their original's, reading only the files that contain either."""
        locators = candidates.select(
            explode(array("locator", "original")).alias("locator")
        )
        files = [
            file for (file,) in locators.select("locator.file").distinct().collect()
        ]
        source = (
            candidates.sparkSession.read.schema(_DOCUMENTS_SCHEMA)
            .options(**ALL_FILES_OPTIONS)
            .parquet(_path_to_glob(self.source))
        )
        texts = source.filter(col("_metadata.file_path").isin(files)).select(
            _build_row_locator(), text_or_empty().alias("text")
        )
        texts = store(
            texts.join(locators.distinct().hint("shuffle_hash"), "locator", "left_semi")
        )

        pairs = candidates.join(texts, "locator", "left")
        originals = texts.toDF("original", "original_text")
        pairs = lookup_join(
            pairs, originals, ["original"], hot=find_hot_keys(candidates, ["original"])
        )
        missing_row_error = raise_error(
            concat(
                lit("A file was changed or removed after it was read: "),
                "original.file",
            )
        )
        is_collision = coalesce(col("text") != col("original_text"), missing_row_error)
        return pairs.filter(is_collision).select(
            "locator", col("text").alias("colliding_text")
        )


def remove_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, keeping exactly one row with the largest `doc_id` in each group."""
    spark = docs.sparkSession
    doc_id = col("doc_id").cast("long").alias("doc_id")
    with temporary_folder(spark, new_scratch_path(spark, "duplicates")) as folder:
        deduplicator = StreamingDeduplicator(spark, f"{folder}/documents", folder)
        docs.select(doc_id, text_or_empty().alias("text")).write.parquet(
            deduplicator.source
        )
        deduplicator.catch_up()
        keys_to_keep = materialize(
            deduplicator.groups()
            .filter("kept")
            .select(struct("doc_id", "digest").alias("key")),
            "kept",
        )
    return select_one_row_per_key(
        docs, struct(doc_id, sha256(text_or_empty()).alias("digest")), keys_to_keep
    )


def _build_row_locator() -> Column:
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    return struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _path_to_glob(path: str) -> str:
    """Return a glob that matches only `path`. Streaming file sources accept a plain path only for folders."""
    parent, slash, name = re.sub(
        r"[\\*?\[\]{},]", r"\\\g<0>", path.rstrip("/")
    ).rpartition("/")
    return f"{parent}{slash}{{{name}}}"
