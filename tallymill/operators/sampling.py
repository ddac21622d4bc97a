"""Deterministic stratified sampling with exact sample sizes."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tallymill.sources.scratch import materialize_if_large

_BIN_BITS = 14


def sample_per_group(
    df: DataFrame, group_col: str, id_col: str, fraction: Decimal, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(n * fraction) rows from each group of n rows, adding n as `group_rows`.

    Selects the rows with the lowest hashes of the unique `id_col`, so the sample is independent of row
    order and partitioning. Row counts per hash bin identify the bins that contain the sample. Only those
    bins are ranked, each separately, so no task has to process an entire group.
    """
    id_hash = xxhash64(lit(seed), id_col)
    binned_df = df.withColumn(
        "_bin", struct(group_col, shiftright(id_hash, 64 - _BIN_BITS).alias("hashes"))
    )
    group_window = Window.partitionBy(col("_bin")[group_col])
    bin_offsets_df = (
        binned_df.groupBy("_bin")
        .count()
        .select(
            "_bin",
            (
                F.sum("count").over(group_window.orderBy("_bin.hashes")) - col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("group_rows"),
        )
    )
    sample_size = ceil(col("group_rows") * lit(fraction))
    rank = col("_before") + row_number().over(
        Window.partitionBy("_bin").orderBy(id_hash, id_col)
    )
    # Materializing the selected bins gives Spark their size, so it can join without shuffling the full input.
    candidates_df = binned_df.join(
        materialize_if_large(
            bin_offsets_df.filter(col("_before") < sample_size), "drawn-ranges"
        ),
        "_bin",
    )
    return (
        candidates_df.withColumn("_rank", rank)
        .filter(col("_rank") <= sample_size)
        .select(*df.columns, "group_rows")
    )
