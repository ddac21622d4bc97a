"""DataFrame size estimates for choosing between equivalent query plans."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Spark's file splits are at least 4 MB, so with less input than this per core, most cores stay idle.
_TARGET_BYTES_PER_CORE = 2 << 20
_MIN_BYTES_PER_TASK = 64 << 10

# Rows are at least ten times larger in task memory than in Parquet.
_SORT_BYTES_PER_TASK = 8 << 20
_UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's source tables and files. Unknown sizes count as very large.

    Spark's estimate for the full plan is unsuitable here because it multiplies the sizes of join inputs.
    """
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's total input size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return not df.isStreaming and estimate_input_bytes(df) <= threshold


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def prefilter_by_keys(
    history_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large `history_df` to the keys in a small `incoming_df` before a shuffle.

    The broadcast semi join costs only a scan. If `incoming_df` is large, the history is returned unfiltered.
    """
    if is_small(incoming_df) and not is_small(history_df):
        return history_df.join(incoming_df, list(keys), "left_semi")
    return history_df


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input is too small for Spark to split across cores."""
    if df.isStreaming:
        return df
    input_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, input_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and input_bytes < num_cores * _TARGET_BYTES_PER_CORE
        else df
    )


def repartition_for_sort(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, scaling the partition count with the input size to keep tasks small.

    By default, Spark never exceeds the configured shuffle partition count and sizes partitions by compressed bytes.
    """
    input_bytes = estimate_input_bytes(df)
    if is_small(df) or input_bytes >= _UNKNOWN_BYTES:
        return df.repartition(key)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, input_bytes // _SORT_BYTES_PER_TASK), key)


def repartition_for_write(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition so that small output partitions get one file each and large ones are split across tasks.

    Rebalancing would coalesce a small DataFrame into one task, which would write every partition directory serially.
    """
    if is_small(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_column
        )
    return df.hint("rebalance", partition_column)
