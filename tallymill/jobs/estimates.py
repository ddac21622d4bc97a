"""Approximate aggregations that trade a small, known error for far less shuffling than exact ones need."""

import math
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    sequence,
    struct,
    when,
    year,
)

from tallymill.functions.dates import month_start
from tallymill.functions.money import AMOUNT_TYPE
from tallymill.operators.routing import union_branches
from tallymill.operators.sampling import sample_per_group
from tallymill.operators.sketches import (
    distinct_sketch,
    estimate_distinct,
    probe_bloom_filter,
)

# A KLL sketch of this size has a normalized rank error of about 0.07 percent.
_QUANTILE_SKETCH_SIZE = 4000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_buyer_sketches(feed: DataFrame) -> DataFrame:
    """Return the number of `lines` and a fixed-size HLL `sketch` of customer ids per arrival day."""
    return (
        feed.filter(col("customer_id").isNotNull())
        .groupBy(col("arrived_at").cast("date").alias("arrival_day"))
        .agg(
            count("*").alias("lines"),
            distinct_sketch(col("customer_id")).alias("sketch"),
        )
    )


def estimate_rolling_buyers(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct buyers per day and over the `window_days` days ending on it, using only the sketches."""
    exploded = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    is_same_day = col("age") == 0
    return (
        exploded.groupBy(date_add("arrival_day", "age").alias("arrival_day"))
        .agg(
            F.sum(when(is_same_day, col("lines"))).alias("lines"),
            estimate_distinct(hll_union_agg(when(is_same_day, col("sketch")))).alias(
                "buyers"
            ),
            estimate_distinct(hll_union_agg("sketch")).alias(f"buyers_{window_days}d"),
        )
        .dropna(subset="lines")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column, in one pass per table."""
    return union_branches(
        *[_profile_table(name, table) for name, table in tables.items()]
    )


def estimate_amount_quantiles(reporting: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts per type and year.

    The sketch stores integer cents, so every estimate is an amount present in the data.
    """
    sketch = kll_sketch_agg_bigint(
        (col("amount") * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    quantile_cents = kll_sketch_get_quantile_bigint(
        sketch, lit(list(_QUANTILES.values()))
    )
    groups = (
        reporting.filter(col("amount").isNotNull())
        .groupBy("type", year("purchase_date").alias("year"))
        .agg(count("*").alias("orders"), quantile_cents.alias("cents"))
    )
    amounts = {
        name: (col("cents")[i] * Decimal("0.01")).cast(AMOUNT_TYPE)
        for i, name in enumerate(_QUANTILES)
    }
    return groups.withColumns(amounts).drop("cents")


def find_frequent_customers(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find customers with at least `min_share` of a month's lines; those below half that share are never returned.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the line count. It is sized to keep
    the error within a quarter of `min_share`, and the cutoff is the midpoint of the tolerated range.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(3.5 / (min_share / 4))
    frequent_items = call_function(
        "approx_top_k", col("customer_id"), lit(top_k), lit(num_counters)
    )
    return (
        feed.filter(col("customer_id").isNotNull())
        .groupBy(month_start(col("arrived_at")).alias("arrival_month"))
        .agg(count("*").alias("month_lines"), frequent_items.alias("frequent"))
        .select(
            "arrival_month",
            "month_lines",
            inline("frequent").alias("customer_id", "lines"),
        )
        .filter(col("lines") >= col("month_lines") * (0.75 * min_share))
        .select("arrival_month", "customer_id", "month_lines", "lines")
    )


def flag_maybe_known_orders(feed: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count the feed's `lines` per order id and set `maybe_known` by probing a filter from `build_bloom_filter`."""
    orders = (
        feed.filter(col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(count("*").alias("lines"))
    )
    return probe_bloom_filter(orders, "order_id", bloom_filter, "maybe_known")


def sample_for_audit(
    feed: DataFrame, fraction: Decimal = Decimal("0.01"), seed: int = 0
) -> DataFrame:
    """Sample a reproducible random `fraction` of each arrival month's lines, rounding the sample size up."""
    lines = feed.withColumn("arrival_month", month_start(col("arrived_at")))
    sample = sample_per_group(lines, "arrival_month", "line_id", fraction, seed)
    return sample.withColumnRenamed("group_rows", "month_lines")


def _profile_table(name: str, table: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(column)).alias("null_count"),
            least(
                estimate_distinct(distinct_sketch(table[column])), count(column)
            ).alias("distinct_count"),
        )
        for column in table.columns
    ]
    return table.agg(array(column_stats).alias("columns")).select(inline("columns"))
