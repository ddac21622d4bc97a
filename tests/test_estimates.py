"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from pathlib import Path

from pyspark.sql.functions import col, hll_sketch_estimate, length, lit, when

from tallymill.jobs.estimates import sample_for_audit, find_frequent_customers
from tallymill.operators.sketches import (
    build_bloom_filter,
    distinct_sketch,
    probe_bloom_filter,
    split_by_bloom_filter,
)
from tallymill.plans import estimates
from tallymill.plans.workspace import read_input
from tests.compare import collect_row_counts
from tests.frames import at, read_rows


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def month_of(line) -> object:
    return line["arrived_at"].date().replace(day=1)


def test_rolling_buyers(spark, any_dir):
    buyers_by_day = defaultdict(list)
    for line in read_rows(any_dir, "order_feed"):
        if line["customer_id"] is not None:
            buyers_by_day[line["arrived_at"].date()].append(line["customer_id"])
    rows = estimates.approx_rolling_buyers(spark, any_dir).collect()
    assert sorted(row.arrival_day for row in rows) == sorted(buyers_by_day)
    for day, line_count, daily_estimate, rolling_estimate in rows:
        assert line_count == len(buyers_by_day[day])
        assert is_within_tolerance(daily_estimate, len(set(buyers_by_day[day])))
        assert is_within_tolerance(
            rolling_estimate,
            len(
                {
                    c
                    for n in range(30)
                    for c in buyers_by_day.get(day - timedelta(n), ())
                }
            ),
        )


def test_distinct_sketch_size_is_bounded(spark):
    sketch = distinct_sketch(col("id"))
    size_bytes, estimate = (
        spark.range(2_000_000).agg(length(sketch), hll_sketch_estimate(sketch)).first()
    )
    assert size_bytes < 20_000
    assert is_within_tolerance(estimate, 2_000_000)


def test_column_profile(spark, any_dir):
    rows = estimates.approx_column_profile(spark, any_dir).collect()
    assert len({(row.table_name, row.column_name) for row in rows}) == 15
    for table, column, row_count, null_count, distinct_count in rows:
        values = [row[column] for row in read_rows(any_dir, table)]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert is_within_tolerance(distinct_count, len(set(values) - {None}))
        assert distinct_count <= row_count - null_count


def test_amount_quantiles(spark, any_dir):
    groups = defaultdict(list)
    for row in read_rows(any_dir, "reporting_orders"):
        if row["amount"] is not None:
            groups[
                row["type"], row["purchase_date"] and row["purchase_date"].year
            ].append(row["amount"])
    rows = estimates.approx_amount_quantiles(spark, any_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        amounts = sorted(groups[row.type, row.year])
        assert row.orders == len(amounts)
        rank_tolerance = 0.005 * len(amounts) + 1
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_frequent_customers(spark, any_dir):
    lines = [
        line
        for line in read_rows(any_dir, "order_feed")
        if line["customer_id"] is not None
    ]
    monthly_counts = Counter(map(month_of, lines))
    exact_counts = Counter((month_of(line), line["customer_id"]) for line in lines)
    rows = estimates.approx_heavy_customers(spark, any_dir).collect()
    assert {row[:2] for row in rows} >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * monthly_counts[key[0]]
    }
    for month, customer, month_lines, estimate in rows:
        assert month_lines == monthly_counts[month]
        assert (
            abs(estimate - exact_counts[month, customer])
            <= 0.0025 * month_lines
            <= exact_counts[month, customer]
        )


def test_frequent_customers_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    customer = (
        when(row_id % 200 == 0, "heavy")
        .when(row_id % 410 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    feed = spark.range(400_000).select(
        lit(at(days=9)).alias("arrived_at"), customer.alias("customer_id")
    )
    (heavy_hitter,) = find_frequent_customers(feed).collect()
    assert heavy_hitter.customer_id == "heavy"
    assert abs(heavy_hitter.lines - 2000) <= 1000


def test_known_orders_have_no_false_negatives(spark, any_dir, at_any_size):
    stored_ids = {row["order_id"] for row in read_rows(any_dir, "reporting_orders")}
    line_counts = Counter(
        line["order_id"]
        for line in read_rows(any_dir, "order_feed")
        if line["order_id"] is not None
    )
    rows = estimates.approx_known_orders(spark, any_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(line_counts.items())
    assert all(row.maybe_known for row in rows if row.order_id in stored_ids)
    false_positive_flags = [
        row.maybe_known for row in rows if row.order_id not in stored_ids
    ]
    assert sum(false_positive_flags) <= max(0.02 * len(false_positive_flags), 5)


def test_bloom_filter_uses_about_two_bytes_per_key(spark, tmp_path):
    def make_keys(start: int):
        return spark.range(start, start + 200_000).select(
            col("id").cast("string").alias("key")
        )

    build_bloom_filter(make_keys(0), "key").write.parquet(str(tmp_path / "filter"))
    assert (
        sum(path.stat().st_size for path in Path(tmp_path, "filter").glob("*.parquet"))
        < 2.2 * 200_000
    )
    probed = probe_bloom_filter(
        make_keys(200_000),
        "key",
        spark.read.parquet(str(tmp_path / "filter")),
        "passes",
    )
    assert probed.filter("passes").count() < 0.004 * 200_000


def test_audit_sample_has_exact_size_and_is_unbiased(spark, any_dir):
    feed = read_rows(any_dir, "order_feed")
    monthly_counts = Counter(map(month_of, feed))
    lines_by_id = {line["line_id"]: line for line in feed}
    sample = [
        row.asDict() for row in estimates.audit_sample_orders(spark, any_dir).collect()
    ]
    assert Counter(map(month_of, sample)) == {
        month: math.ceil(n / 100) for month, n in monthly_counts.items()
    }
    for line in sample:
        month = month_of(line)
        assert line == lines_by_id.pop(line["line_id"]) | {
            "arrival_month": month,
            "month_lines": monthly_counts[month],
        }
    for predicate in (
        lambda line: (line["amount"] or 0) > 150,
        lambda line: line["arrived_at"].day <= 15,
    ):
        sampling_error = sum(map(predicate, sample)) / len(sample) - sum(
            map(predicate, feed)
        ) / len(feed)
        assert abs(sampling_error) <= 2.5 / math.sqrt(len(sample))


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, data_dir):
    feed = read_input(spark, data_dir, "order_feed")
    assert collect_row_counts(sample_for_audit(feed)) == collect_row_counts(
        sample_for_audit(feed.repartition(5, "amount"))
    )
    assert collect_row_counts(sample_for_audit(feed)) != collect_row_counts(
        sample_for_audit(feed, seed=1)
    )


def test_size_capped_bloom_filter_has_no_false_negatives(spark):
    bloom_filter = build_bloom_filter(spark.range(5000), "id", max_bytes=2048)
    candidates, unmatched = split_by_bloom_filter(
        spark.range(10_000), col("id"), bloom_filter
    )
    assert bloom_filter.count() == 32
    assert candidates.filter("id < 5000").count() == 5000
    assert collect_row_counts(candidates.union(unmatched)) == collect_row_counts(
        spark.range(10_000)
    )
