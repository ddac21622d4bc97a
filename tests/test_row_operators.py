"""Tests for the column, constraint, ranking, routing and scheduling operators."""

from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, count, desc

from tallymill.operators.columns import (
    cast_to_schema,
    flatten_fields,
    lowercase_columns,
    project_columns,
    unnest_array,
)
from tallymill.operators.constraints import require_not_null, split_on_nulls
from tallymill.operators.ranking import (
    best_per_group,
    max_row_per_key,
    preview,
    top_n_per_group,
)
from tallymill.operators.routing import route_rows, union_branches
from tallymill.operators.schedule import daily_increment, get_due_days
from tests.compare import assert_rows_equal
from tests.frames import at, get_physical_plan


def test_lowercases_column_names_and_rejects_collisions(frame):
    assert lowercase_columns(frame([], "ID int, `A.b` int")).columns == ["id", "a.b"]
    with pytest.raises(ValueError, match="collide"):
        lowercase_columns(frame([], "a int").select("a", col("a").alias("A")))


def test_projection_reorders_renames_and_reports_missing_columns(frame):
    df = frame([(1, 2, 3)], "a int, `b.c` int, d int")
    projected_df = project_columns(df, ["b.c", "a"], {"a": "first"})
    assert projected_df.first().asDict() == {"b.c": 2, "first": 1}
    with pytest.raises(ValueError, match=r"lacks the columns \['x'\]"):
        project_columns(df, ["a", "x"])


def test_cast_rounds_half_away_from_zero_and_parses_dates(frame):
    df = frame(
        [(Decimal("224.5"), "1/2/2023"), (Decimal("-0.5"), None)],
        "AMOUNT decimal(9,2), day string",
    )
    assert_rows_equal(
        cast_to_schema(df, "day date, amount decimal(38,0)"),
        [(date(2023, 1, 2), 225), (None, -1)],
    )


def test_invalid_cast_raises_only_in_strict_mode(frame, foreign_session):
    df = frame([("many",)], "n string")
    assert_rows_equal(cast_to_schema(df, "n int", strict=False), [(None,)])
    with pytest.raises(Exception, match="column n does not fit int"):
        cast_to_schema(df, "n int").collect()


def test_unnests_arrays_and_flattens_struct_fields(frame):
    df = frame(
        [(1, [{"n": "a"}, {"n": "b"}]), (2, []), (3, None)],
        "id int, results array<struct<n: string>>",
    )
    flattened_df = flatten_fields(
        unnest_array(df, "results"), {"name": "result.n"}, keep=["id"]
    )
    assert_rows_equal(flattened_df, [(1, "a"), (2, None), (3, None)])
    assert_rows_equal(
        unnest_array(df, "results", first_only=False), [(1, 0, ("a",)), (1, 1, ("b",))]
    )


def test_rejects_nulls_in_required_columns(frame):
    df = frame([(1, "", "x"), (2, None, None)], "id int, a string, b string")
    valid_df, rejected_df = split_on_nulls(df, ["b", "a"])
    assert_rows_equal(valid_df, [(1, "", "x")])
    assert_rows_equal(rejected_df, [(2, None, None, "b,a")])
    with pytest.raises(Exception, match="Null in required columns: a"):
        require_not_null(df, ["id", "a"]).select("id").count()


def test_not_null_check_ignores_rows_dropped_by_upstream_join(frame):
    df = frame([(1, "x"), (2, None)], "id int, a string").join(
        frame([(2,)], "id int"), "id", "left_anti"
    )
    assert_rows_equal(require_not_null(df, ["a"]), [(1, "x")])


def test_max_row_per_key_ranks_nulls_lowest(frame):
    df = frame(
        [("k", None, "z"), ("k", 1, None), ("k", 1, "a"), (None, 5, "n")],
        "key string, v int, tag string",
    )
    assert_rows_equal(
        max_row_per_key(df, ["key"], ["v"], n=count("*")),
        [("k", 1, "a", 3), (None, 5, "n", 1)],
    )


def test_best_per_group_skips_null_and_nan_and_breaks_ties(frame):
    scores = [
        ("r", "a", 9.64),
        ("r", "b", 9.64),
        ("r", "c", float("nan")),
        ("r", "d", 4.0),
        ("s", "a", None),
    ]
    df = frame(scores, "run string, model string, accuracy double")
    assert_rows_equal(
        best_per_group(df, ["run"], "accuracy", ["model"]), [("r", "b", 9.64, 3)]
    )


def test_limits_apply_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [desc("id")], 1)
    assert_rows_equal(top_df, [(98, 0, 1), (99, 1, 1)])
    assert "row_number(), 1, Partial" in get_physical_plan(top_df)
    assert "TakeOrderedAndProject" in get_physical_plan(preview(df, 2, ["key", "id"]))


def test_route_rows_uses_first_matching_condition(frame):
    value = col("value")
    routed_df = route_rows(
        frame([(42,), (50,), (1,), (None,)], "value int"),
        [(value == 42, "a"), (value > 9, "b")],
        "c",
    )
    assert_rows_equal(routed_df, [(42, "a"), (50, "b"), (1, "c"), (None, "c")])


def test_union_matches_columns_by_name_and_ignores_skipped_branches(frame):
    union_df = union_branches(
        frame([(1, "x")], "a int, b string"), None, frame([("y",), ("y",)], "b string")
    )
    assert_rows_equal(union_df, [(1, "x"), (None, "y"), (None, "y")])
    with pytest.raises(ValueError, match="skipped"):
        union_branches(None, None)


def test_daily_interval_is_due_once_it_ends_in_utc():
    start_date = date(2023, 1, 1)
    assert get_due_days(start_date, datetime(2023, 1, 1, 23, 59), catchup=True) == []
    assert get_due_days(start_date, datetime(2023, 1, 2, tzinfo=UTC)) == [start_date]
    assert (
        get_due_days(
            start_date, datetime(2023, 1, 2, tzinfo=timezone(timedelta(hours=1)))
        )
        == []
    )
    assert get_due_days(start_date, datetime(2024, 3, 19, 21, 30)) == [
        date(2024, 3, 18)
    ]
    assert (
        len(get_due_days(start_date, datetime(2024, 3, 19, 21, 30), catchup=True))
        == 443
    )


def test_daily_intervals_are_half_open(frame, foreign_session):
    df = frame(
        [(0, at(-1e-6)), (1, at()), (2, at(-1e-6, days=2)), (3, at(days=2))],
        "id int, ts timestamp_ntz",
    )

    def get_due_ids(as_of: datetime, catchup: bool) -> set[int]:
        return {
            row.id
            for row in daily_increment(
                df, "ts", date(2023, 1, 1), as_of, catchup
            ).collect()
        }

    assert (
        get_due_ids(at(days=2), False),
        get_due_ids(at(days=2), True),
        get_due_ids(at(hours=5), True),
    ) == ({2}, {1, 2}, set())
