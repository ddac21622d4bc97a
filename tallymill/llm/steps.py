"""Shared operator helpers: temporary tables, running totals and row selection by key."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallymill.llm.ragged import lengths_to_offsets
from tallymill.session import with_settings
from tallymill.sources.filesystem import temporary_folder
from tallymill.sources.scratch import new_scratch_path, materialize

Store = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its output is materialized.
_EARLY_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame in shared scratch storage. The files are deleted on exit."""
    table_ids = count()
    with temporary_folder(
        spark, new_scratch_path(spark, label)
    ) as temp_dir, with_settings(spark, _EARLY_SHUFFLE_CLEANUP):

        def store(df: DataFrame) -> DataFrame:
            path = f"{temp_dir}/{next(table_ids)}"
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield store


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    store: Store | None = None,
) -> DataFrame:
    """Add running totals over all preceding rows in `order_by` order. `totals` maps output names to integer columns.

    Each task sums one range partition. The result is materialized so that every reader sees the same partitioning.
    """

    def add_partition_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(totals, 0)
        for batch in batches:
            for name, column in totals.items():
                prefix_sums = running_totals[name] + lengths_to_offsets(
                    batch[column].to_numpy()
                )
                batch, running_totals[name] = (
                    batch.append_column(name, pa.array(prefix_sums[:-1])),
                    prefix_sums[-1],
                )
            yield batch

    schema = df.withColumns(dict.fromkeys(totals, lit(0).cast("long"))).schema
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .mapInArrow(add_partition_totals, schema)
    )
    partitioned_df = partitioned_df.withColumn("slice", spark_partition_id())
    return globalize_running_totals(
        store(partitioned_df) if store else materialize(partitioned_df, "slices"),
        totals,
    )


def globalize_running_totals(df: DataFrame, totals: Mapping[str, str]) -> DataFrame:
    """Convert per-partition running totals to global ones, using the partition ID in the `slice` column."""
    preceding_window = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_totals = df.groupBy("slice").agg(
        *[F.sum(column).alias(name) for name, column in totals.items()]
    )
    offsets = struct(
        *[zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in totals]
    )
    # There is one row per shuffle partition, which bounds the size of both the window and the broadcast.
    joined_df = df.join(
        broadcast(partition_totals.select("slice", offsets.alias("carried"))), "slice"
    )
    return joined_df.withColumns(
        {name: col(name) + col("carried")[name] for name in totals}
    ).drop("slice", "carried")


def select_one_row_per_key(
    docs: DataFrame, join_key: Column, keys_df: DataFrame
) -> DataFrame:
    """Return one row of `docs` for each key in `keys_df`, a single-column DataFrame of distinct keys.

    Rows are partially deduplicated before the shuffle, and the join reuses that shuffle.
    """
    deduplicated_df = docs.select(
        join_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return deduplicated_df.join(keys_df.toDF("key").hint("merge"), "key").select(
        "row.*"
    )
