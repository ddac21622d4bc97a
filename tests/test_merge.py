"""Tests for the merge (upsert) operator."""

from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tallymill.operators.merge import Merge, merge_upsert
from tallymill.session import with_settings
from tests.compare import assert_rows_equal, collect_row_counts
from tests.frames import get_max_task_share, get_physical_plan

SCHEMA = "id int, name string, amount int"
TARGET_ROWS = [(1, "old", 10), (1, "old", 11), (2, "kept", 20), (None, "no key", 30)]
SOURCE_ROWS = [
    (1, None, 99),
    (3, "new", 40),
    (None, "no key", 50),
    (None, "no key", 50),
]

ROW_STRATEGY = st.tuples(
    st.none() | st.integers(0, 9), st.none() | st.sampled_from("ab"), st.integers(0, 3)
)


def test_updates_only_listed_columns_and_never_matches_null_keys(frame, at_any_size):
    merged = merge_upsert(
        frame(TARGET_ROWS, SCHEMA), frame(SOURCE_ROWS, SCHEMA), ["id"], ["name"]
    )
    assert_rows_equal(
        merged, [(1, None, 10), (1, None, 11), *TARGET_ROWS[2:], *SOURCE_ROWS[1:]]
    )


def test_conflicts_can_be_ignored(frame):
    merged = merge_upsert(
        frame(TARGET_ROWS, SCHEMA),
        frame(SOURCE_ROWS, SCHEMA),
        ["id"],
        ["name"],
        on_conflict="ignore",
    )
    assert_rows_equal(merged, TARGET_ROWS + SOURCE_ROWS[1:])


def test_inserts_can_be_limited_to_listed_columns(frame):
    merged = merge_upsert(
        frame([], SCHEMA),
        frame(SOURCE_ROWS, SCHEMA).drop("amount"),
        ["id"],
        ["name"],
        ["name"],
    )
    assert_rows_equal(merged, [(None, name, None) for _, name, _ in SOURCE_ROWS])


def test_composite_key_requires_all_columns_to_match(frame):
    target = frame([(1, "a", 1), (1, None, 2)], SCHEMA)
    source = frame([(1, "a", 8), (1, None, 9)], SCHEMA)
    assert_rows_equal(
        merge_upsert(target, source, ["id", "name"], ["amount"]),
        [(1, "a", 8), (1, None, 2), (1, None, 9)],
    )


def test_source_is_conformed_to_target_types_and_column_case(frame):
    target = frame([(1, None)], "ID bigint, DAY date")
    source = frame([("1", "1/2/2023")], "id string, day string")
    merged = merge_upsert(target, source, ["id"], ["day"])
    assert merged.dtypes == target.dtypes
    assert_rows_equal(merged, [(1, date(2023, 1, 2))])


@pytest.mark.parametrize("on_conflict", ["update", "ignore"])
@pytest.mark.parametrize("target", [[], TARGET_ROWS])
def test_rejects_duplicate_source_keys(frame, target, on_conflict):
    source = frame([(1, "a", 1), (1, "a", 1)], SCHEMA)
    with pytest.raises(Exception, match=r"Repeated key in the merge source: \{1\}"):
        merge_upsert(
            frame(target, SCHEMA), source, ["id"], ["name"], on_conflict=on_conflict
        ).collect()


def test_rejects_columns_missing_from_source(frame):
    with pytest.raises(ValueError, match="merge source lacks"):
        merge_upsert(frame([], SCHEMA), frame([], "id int"), ["id"], ["name"])


def test_touched_returns_only_changed_and_inserted_rows(frame, at_any_size):
    source = frame([(1, None, 0), (2, "kept", 0), (3, "new", 40)], SCHEMA)
    touched = Merge(["id"], ["name"]).touched(
        frame(TARGET_ROWS, SCHEMA), source, ["id", "name", "amount"]
    )
    assert_rows_equal(
        touched, [*TARGET_ROWS[:2], (1, None, 10), (1, None, 11), (3, "new", 40)]
    )
    without_key = Merge(["id"], ["name"], ["name", "amount"]).touched(
        frame(TARGET_ROWS, SCHEMA), source, ["id"]
    )
    assert_rows_equal(without_key, [(1,)] * 4 + [(None,)])


@given(
    st.lists(ROW_STRATEGY, max_size=15),
    st.lists(ROW_STRATEGY, max_size=8, unique_by=lambda row: row[0]),
)
def test_matches_row_by_row_reference_and_is_idempotent(frame, target, source):
    names_by_key = {key: name for key, name, _ in source if key is not None}
    target_keys = {key for key, _, _ in target} - {None}
    expected = [
        (key, names_by_key.get(key, name), amount) for key, name, amount in target
    ]
    expected += [row for row in source if row[0] not in target_keys]

    merge = Merge(["id"], ["name"])
    merged = merge.apply(frame(target, SCHEMA), frame(source, SCHEMA))
    assert_rows_equal(merged, expected)
    assert collect_row_counts(
        merge.apply(merged, frame(source, SCHEMA)).dropna(subset="id")
    ) == collect_row_counts(merged.dropna(subset="id"))


@pytest.mark.parametrize(
    ("key_type", "stored", "source_type", "given"),
    [
        ("bigint", 7, "string", "7"),
        ("double", -0.0, "double", 0.0),
        ("string collate UTF8_LCASE", "a", "string", "A"),
    ],
)
def test_splitting_target_by_key_filter_preserves_all_matches(
    frame, key_type, stored, source_type, given
):
    rows = [(stored, 1), (stored, 1), (stored, 2), (stored, None), (None, 1)]
    target = frame(rows, f"id {key_type.split()[0]}, block int").withColumn(
        "id", col("id").cast(key_type)
    )
    source = frame(
        [(given, 1), (given, None), (None, 1)], f"id {source_type}, block int"
    )
    merge = Merge(["id", "block"])
    candidates, unmatched = merge.split(target, merge.key_filter(target, source))
    assert_rows_equal(candidates, rows[:2])
    assert_rows_equal(unmatched, rows[2:])


def make_skewed_target(spark, hot_key: int | None):
    """Return a 20,000-row target in which half of the rows are identical and have `hot_key` as their key."""
    key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id")).cast("int")
    return (
        spark.range(20_000, numPartitions=16)
        .select(key, lit("old"), lit(0))
        .toDF("id", "name", "amount")
    )


@pytest.mark.parametrize("hot_key", [1, 2, 6, 8, 10, None])
def test_duplicate_target_rows_are_distributed_across_tasks(
    spark, frame, as_if_large, hot_key
):
    source = [(1, "moved", 9), (4, "new", 9), (None, "no key", 9)]
    merged = merge_upsert(
        make_skewed_target(spark, hot_key), frame(source, SCHEMA), ["id"], ["name"]
    )
    target_keys = [hot_key] * 10_000 + list(range(1, 20_000, 2))
    assert_rows_equal(
        merged,
        [(key, "moved" if key == 1 else "old", 0) for key in target_keys] + source[1:],
    )
    assert get_max_task_share(merged) < 0.3


def test_hot_key_in_single_input_partition_is_distributed_across_tasks(
    spark, frame, as_if_large
):
    target = frame([(1, "old", amount) for amount in range(5000)], SCHEMA).coalesce(1)
    merged = merge_upsert(target, frame([(1, "moved", 9)], SCHEMA), ["id"], ["name"])
    assert get_max_task_share(merged) < 0.3


def test_large_source_and_target_use_single_shuffle_join(spark, frame, as_if_large):
    plan = get_physical_plan(
        merge_upsert(
            make_skewed_target(spark, None),
            frame(SOURCE_ROWS, SCHEMA),
            ["id"],
            ["name"],
        )
    )
    assert (plan.count("Join type: "), plan.count("Arguments: hashpartitioning")) == (
        1,
        2,
    )


def test_small_source_and_large_target_use_broadcast_joins(spark, frame):
    target = make_skewed_target(spark, 1)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        merged = merge_upsert(
            target, frame([(1, "moved", 9), (4, "new", 9)], SCHEMA), ["id"], ["name"]
        )
        plan = get_physical_plan(merged)
        assert (
            "BroadcastHashJoin LeftOuter" in plan
            and "BroadcastHashJoin LeftSemi" in plan
        )
        assert_rows_equal(
            merged.groupBy("name").count(),
            [("moved", 10_001), ("old", 9_999), ("new", 1)],
        )
