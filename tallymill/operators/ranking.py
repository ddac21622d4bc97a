"""Select the first, latest or top-ranked rows, reducing each partition before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, struct


def preview(df: DataFrame, n: int = 2, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows. Pass `order_by` for a deterministic result without a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the maximum row per key by `order_by` (nulls lowest), plus `aggregates` over all the key's rows.

    The remaining columns break ties, so the result is independent of partitioning.
    """
    return _extreme_row_per_key(df, keys, order_by, F.max, aggregates)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the minimum row per key by `order_by`. See `max_row_per_key`."""
    return _extreme_row_per_key(df, keys, order_by, F.min, aggregates)


def best_per_group(
    df: DataFrame, keys: Sequence[str], score_col: str, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Return each group's highest-scoring row and its count of `candidates`, excluding null and NaN scores."""
    scored_df = df.filter(col(score_col).isNotNull() & ~isnan(score_col))
    return max_row_per_key(
        scored_df, keys, [score_col, *tiebreak], candidates=count("*")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with the 1-based row number in `place`.

    Spark applies the limit within each input partition, so each one shuffles at most `n` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _extreme_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *other_columns)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return aggregated_df.select(
        *[name if name in keys else f"_row.{name}" for name in df.columns], *aggregates
    )
