"""Test that operators stay correct and balance load across tasks under key skew."""

from itertools import product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, last, lit, when

from tallymill.operators.barrier import all_sources_ready
from tallymill.operators.ordered import in_order
from tallymill.operators.quantiles import compute_exact_quantiles
from tallymill.operators.skew import find_hot_keys, lookup_join
from tallymill.operators.transforms import sql_transform
from tallymill.session import with_settings
from tests.compare import assert_rows_equal, collect_row_counts
from tests.frames import at, get_max_task_share, get_physical_plan

UPDATE_SCHEMA = "key int, source string, ts timestamp_ntz"


def make_skewed_df(spark, num_rows: int, hot_key: int | None):
    """Create a DataFrame in which half of the rows are assigned `hot_key`."""
    key = (
        when(col("id") % 2 == 0, lit(hot_key))
        .otherwise(col("id") % 1000)
        .cast("bigint")
    )
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def reference_cycles(updates: list[tuple], required: str) -> list[tuple]:
    cycles = []
    for key in {key for key, _, _ in updates}:
        updated_sources, cycle_count = set(), 0
        for event_time in sorted({ts for k, _, ts in updates if k == key}):
            updated_sources |= {
                source for k, source, ts in updates if (k, ts) == (key, event_time)
            }
            if updated_sources >= set(required):
                updated_sources = set()
                cycle_count = cycle_count + 1
                cycles.append((key, cycle_count, event_time))
    return cycles


def test_only_frequent_keys_are_salted_in_proportion_to_frequency(spark, as_if_large):
    key = (
        when(col("id") % 10 < 4, -1).when(col("id") % 10 == 4, -2).otherwise(col("id"))
    )
    df = spark.range(50_000).select(key.alias("key"))
    bucket_counts_df = df.select(
        "key", find_hot_keys(df, ["key"]).parts().alias("parts")
    )
    assert_rows_equal(
        bucket_counts_df.filter("parts > 1").distinct(), [(-1, 16), (-2, 4)]
    )


def test_small_dataframe_has_no_hot_keys(spark):
    assert not find_hot_keys(make_skewed_df(spark, 1000, 7), ["key"])


def test_hot_keys_from_another_table_or_key_subset_preserve_join_result(
    spark, as_if_large
):
    facts_df = make_skewed_df(spark, 5000, 7).withColumn("day", col("id") % 3)
    counts_df = facts_df.groupBy("key", "day").count()
    for hot_key in (7, 9):
        joined_df = lookup_join(
            facts_df,
            counts_df,
            ["key", "day"],
            hot=find_hot_keys(make_skewed_df(spark, 5000, hot_key), ["key"]),
        )
        assert collect_row_counts(joined_df) == collect_row_counts(
            facts_df.join(counts_df, ["key", "day"]).select(joined_df.columns)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [7, 999_999, None])
def test_salted_join_matches_unsalted_join(spark, frame, as_if_large, how, hot_key):
    facts_df = make_skewed_df(spark, 20_000, hot_key)
    lookup_df = frame(
        [(None, "null"), (7, "again"), *[(n, f"v{n}") for n in range(500)]],
        "key int, value string",
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert collect_row_counts(joined_df) == collect_row_counts(
        facts_df.join(lookup_df, "key", how).select(joined_df.columns)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_join_key_is_distributed_across_tasks(spark, as_if_large, hot_key):
    facts_df = make_skewed_df(spark, 100_000, hot_key)
    counts_df = facts_df.groupBy("key").count()
    assert get_max_task_share(facts_df.join(counts_df, "key", "left")) > 0.5
    assert get_max_task_share(lookup_join(facts_df, counts_df, ["key"])) < 0.3


def test_aqe_skew_join_splits_identical_hot_key_rows(spark, as_if_large):
    facts_df = make_skewed_df(spark, 400_000, 7).select("key")
    joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    low_threshold_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with with_settings(spark, low_threshold_settings):
        assert joined_df.toArrow().num_rows == 400_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("hot_key", [7, None])
def test_sliced_running_aggregates_match_window_functions(spark, as_if_large, hot_key):
    sparse_col = when(col("id") % 1700 == 0, col("id"))
    df = make_skewed_df(spark, 4000, hot_key).withColumn("rare", sparse_col)
    actual_df = (
        in_order(df, ["key"], ["id"])
        .totals(n=lit(1), sum=col("rare"))
        .previous(last=col("rare"))
        .frame()
    )

    window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        count("*").over(window),
        coalesce(F.sum("rare").over(window), lit(0)),
        last("rare", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_skewed_group_is_distributed_across_tasks(spark, as_if_large):
    df = spark.range(50_000).withColumn("key", lit("only"))
    with with_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            get_max_task_share(in_order(df, ["key"], ["id"]).totals(n=lit(1)).frame())
            < 0.25
        )


def test_quantiles_are_exact_with_ties(frame, at_any_size):
    values = sorted(Random(1).choices([0, 0, 0, *range(8)], k=103))
    quantiles = compute_exact_quantiles(
        frame([(v,) for v in values], "v int"), {"up": col("v"), "down": -col("v")}, 5
    )
    ranks = [21, 42, 62, 83]
    assert quantiles == {
        "up": [values[rank - 1] for rank in ranks],
        "down": [-values[-rank] for rank in ranks],
    }


def test_barrier_requires_new_updates_from_both_sources(frame):
    updates_df = frame(
        [(1, source, at(n)) for n, source in enumerate("aabbaa", start=1)],
        UPDATE_SCHEMA,
    )
    assert_rows_equal(
        all_sources_ready(updates_df, "key", "source", "ts", ["a", "b"]),
        [(1, 1, at(3)), (1, 2, at(5))],
    )


def test_barrier_matches_reference_for_all_short_two_source_histories(
    frame, at_any_size
):
    histories = product(["a", "b", "ab", "c"], repeat=5)
    updates = [
        (key, s, at(n))
        for key, history in enumerate(histories)
        for n, step in enumerate(history)
        for s in step
    ]
    ready_df = all_sources_ready(
        frame(updates * 2, UPDATE_SCHEMA), "key", "source", "ts", ["a", "b"]
    )
    assert_rows_equal(ready_df, reference_cycles(updates, "ab"))


@pytest.mark.parametrize("required", ["a", "ab"])
def test_barrier_matches_reference_for_long_key_history(frame, as_if_large, required):
    rng = Random(3)
    updates = [(1, "ab"[n % 2], at(n)) for n in range(501)]
    updates += [(None, rng.choice("abcd"), at(rng.randrange(400))) for _ in range(500)]
    ready_df = all_sources_ready(
        frame(updates, UPDATE_SCHEMA), "key", "source", "ts", list(required)
    )
    assert_rows_equal(ready_df, reference_cycles(updates, required))


def test_hot_key_in_user_sql_is_distributed_across_tasks(spark, as_if_large):
    threshold_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    tables = {
        "facts": make_skewed_df(spark, 100_000, 7),
        "lookup": spark.range(1000).toDF("key"),
    }
    with with_settings(
        spark, {f"spark.sql.adaptive.{name}": "32k" for name in threshold_keys}
    ):
        assert (
            get_max_task_share(
                sql_transform(spark, "FROM {facts} JOIN {lookup} USING (key)", **tables)
            )
            < 0.2
        )
