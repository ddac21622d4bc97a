"""Exact quantiles of columns too large to sort in one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode

from tallymill.operators.ordered import in_order


def compute_exact_quantiles(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> dict[str, list]:
    """Return each measure's values at ranks ceil(k * n / num_buckets), for k from 1 to `num_buckets` - 1.

    Measures must have the same type and contain no nulls. Ranks come from cumulative counts per distinct
    value, and only the cut points are collected to the driver.
    """
    row_count = df.count()
    target_ranks = [-(-k * row_count // num_buckets) for k in range(1, num_buckets)]
    values_df = df.select(
        posexplode(array(*measures.values())).alias("measure", "value")
    )
    counts_df = values_df.groupBy("measure", "value").count()
    ranked_df = (
        in_order(counts_df, ["measure"], ["value"])
        .totals(last_rank=col("count"))
        .frame()
    )
    first_rank = col("last_rank") - col("count") + 1
    matching_ranks = F.filter(
        lit(target_ranks), lambda rank: rank.between(first_rank, col("last_rank"))
    )
    cut_points = ranked_df.select("measure", "value", explode(matching_ranks)).collect()
    return {
        name: sorted(row.value for row in cut_points if row.measure == i)
        for i, name in enumerate(measures)
    }
