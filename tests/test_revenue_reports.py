"""Tests for what-if threshold simulation on the order feed."""

from collections import Counter
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallymill.jobs.revenue_reports import simulate_thresholds
from tallymill.operators.sizes import repartition_for_sort
from tallymill.session import with_settings
from tests.compare import assert_rows_equal
from tests.costs import measure_job
from tests.frames import at

ORDER_LINE_SCHEMA = "arrived_at timestamp_ntz, line_id bigint, order_id string, customer_id string, amount decimal(18,2)"
MIN_AMOUNTS = (150, 0, 300, 100, 900)
MIN_TOTALS = (300, 1000)


def reference_threshold_outcomes(lines: list[tuple]):
    for min_amount in MIN_AMOUNTS:
        filtered_lines = sorted(
            line for line in lines if None not in line and line[-1] > min_amount
        )
        latest_by_order = {
            order: (customer, amount)
            for _, _, order, customer, amount in filtered_lines
        }
        totals = Counter()
        for customer, amount in latest_by_order.values():
            totals[customer] += amount
        for min_total in MIN_TOTALS:
            high_value_totals = [
                total for total in totals.values() if total > min_total
            ]
            yield min_amount, min_total, len(latest_by_order), totals.total(), len(
                totals
            ), len(high_value_totals), sum(high_value_totals)


def measure_threshold_what_if(spark, num_lines: int, orders: int):
    feed_df = spark.range(num_lines, numPartitions=8).select(
        lit("2023-01-01").cast("timestamp_ntz").alias("arrived_at"),
        col("id").alias("line_id"),
        (col("id") % orders).cast("string").alias("order_id"),
        (col("id") % 10).cast("string").alias("customer_id"),
        (col("id") % 1000).cast("decimal(18,2)").alias("amount"),
    )
    return measure_job(
        spark, lambda: simulate_thresholds(feed_df, MIN_AMOUNTS, MIN_TOTALS).collect()
    )


@pytest.mark.parametrize("hot_lines", [0, 300])
def test_keeps_latest_qualifying_line_per_order_for_each_threshold(
    frame, at_any_size, hot_lines
):
    rng = Random(5)
    amounts = [
        None,
        *map(
            Decimal,
            ["-5", "0", "0.01", "100", "100.01", "150", "200", "300", "300.01", "900"],
        ),
    ]
    orders = (
        [None] * 5 + [str(rng.randrange(200)) for _ in range(600)] + ["hot"] * hot_lines
    )
    lines = [
        (
            at(rng.randrange(4)),
            n,
            order,
            rng.choice([None, *"abcdefghijklmnopqrstuvwxyz"]),
            rng.choice(amounts),
        )
        for n, order in enumerate(orders)
    ]
    lines += lines[::7]
    assert_rows_equal(
        simulate_thresholds(frame(lines, ORDER_LINE_SCHEMA), MIN_AMOUNTS, MIN_TOTALS),
        reference_threshold_outcomes(lines),
    )


def test_task_memory_does_not_scale_with_feed_size(spark, as_if_large):
    with with_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        small_feed_memory, large_feed_memory = (
            measure_threshold_what_if(spark, n, orders=n).task_memory
            for n in (40_000, 400_000)
        )
    assert large_feed_memory < 1.5 * small_feed_memory


def test_skewed_order_lines_are_not_shuffled_to_one_task(spark, as_if_large):
    assert measure_threshold_what_if(spark, 20_000, orders=1).shuffled_rows < 200


def test_sort_partition_count_scales_with_input_size(spark):
    def count_partitions(num_rows: int) -> int:
        keys_df = spark.range(num_rows).select(F.hash("id").alias("key"))
        # Disable AQE, which would execute the shuffle to determine the partition count.
        with with_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            return repartition_for_sort(keys_df, "key").rdd.getNumPartitions()

    assert count_partitions(2**32) == 4 * count_partitions(2**30)
