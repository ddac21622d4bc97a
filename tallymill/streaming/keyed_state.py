"""Per-key streaming state, kept in Spark's RocksDB state store so that a batch accesses only its own keys.

All state comes from streaming aggregations. Unlike a state function or `dropDuplicates`, these use partial aggregation
before the shuffle, so a hot key costs one row per task. State never expires, since a key of any age may reappear.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    current_timestamp,
    struct,
)

from tallymill.operators.ranking import min_row_per_key
from tallymill.session import with_settings
from tallymill.sources.filesystem import temporary_folder
from tallymill.sources.scratch import new_scratch_path
from tallymill.streaming.arrivals import BatchHandler, for_each_batch
from tallymill.streaming.batch_folders import BatchStore

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_STATE_CONFIG = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "128",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each partition's state store preallocates megabytes of disk, regardless of its size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def deduplicate_by_key(
    stream: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate across batches, keeping the row with the lowest `order_by` from each key's first batch."""
    is_new = F.min("_batch_time") == F.max("_batch_time")
    first_rows = min_row_per_key(
        _add_batch_timestamp(stream), keys, order_by, _is_new=is_new
    )
    return first_rows.filter("_is_new").select(stream.columns)


def track_latest_changes(
    stream: DataFrame, keys: Sequence[Column | str], order_by: Sequence[str]
) -> DataFrame:
    """For each key in a batch, return its latest row by `order_by` after (`current`) and before (`former`) the batch.

    `former` is null for a new key. The state retains every row, so deduplicate each delivery by key first.
    """
    row = struct(*order_by, *stream.drop(*order_by).columns).alias("row")
    versions = collect_list(struct("_batch_time", row)).alias("versions")
    state = _add_batch_timestamp(
        _add_batch_timestamp(stream).groupBy(*keys).agg(versions)
    )
    previous = F.filter(
        "versions", lambda version: version["_batch_time"] != col("_batch_time")
    )
    return state.select(
        array_max("versions.row").alias("current"),
        array_max(previous["row"]).alias("former"),
    )


def for_each_update(
    stateful_df: DataFrame, job_dir: str, handler: BatchHandler
) -> None:
    """Run `for_each_batch` on a stateful stream, passing `handler` the rows for the keys updated in each batch."""
    spark = stateful_df.sparkSession

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Evaluating a batch commits its state, so it must be evaluated exactly once, even on replay.
        with temporary_folder(spark, new_scratch_path(spark, "updates")) as staging_dir:
            updates.write.parquet(staging_dir)
            handler(spark.read.schema(updates.schema).parquet(staging_dir), batch_id)

    with with_settings(spark, ROCKSDB_STATE_CONFIG):
        for_each_batch(stateful_df, job_dir, process_batch, output_mode="update")


def store_updates(
    stateful_df: DataFrame,
    job_dir: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> BatchStore:
    """Write `transform(updates)` for each new batch. A stream allows one aggregation; read this output to chain another."""
    output = BatchStore(stateful_df.sparkSession, f"{job_dir}/output", schema)
    for_each_update(
        stateful_df,
        job_dir,
        lambda updates, batch_id: output.write(transform(updates), batch_id),
    )
    return output


def _add_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add `_batch_time`. In a stream, `current_timestamp` is the batch timestamp and is stable across replays."""
    return stream.withColumn("_batch_time", current_timestamp())
