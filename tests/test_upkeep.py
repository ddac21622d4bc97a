"""Tests for incremental maintenance: daily merges and loads, stored totals and required columns."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, to_date

from tallymill.jobs import reporting_upkeep as upkeep
from tallymill.jobs.daily_loads import DailyPartitionStore
from tallymill.jobs.orders import REPORTING_MERGE, build_merge_source
from tallymill.plans import merges
from tallymill.plans.workspace import Workspace
from tallymill.schemas import CUSTOMER_ACCOUNTS, ORDER_FEED, REPORTING_ORDERS
from tallymill.sources.table_writes import Batch, merge_into_table
from tallymill.sources.tables import ensure_table
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.frames import at, get_physical_plan, read_rows
from tests.stops import run_with_injected_failures

START_DATE = date(2023, 1, 1)


@pytest.fixture
def run(spark, odd_dir) -> Workspace:
    return Workspace(spark, odd_dir)


def test_catchup_matches_sequential_daily_merges(spark, run, odd_dir):
    table = run.link("reporting_orders")
    feed = run.read("order_feed")
    for day in sorted(
        {line["arrived_at"].date() for line in read_rows(odd_dir, "order_feed")}
    ):
        lines = feed.filter(to_date("arrived_at") == day)
        merge_into_table(
            build_merge_source(lines, run.read("customer_accounts")),
            table,
            REPORTING_MERGE,
        )
    assert_matches_sql(spark.table(table), merges.MERGE_DAILY_RUNS_SQL, odd_dir)


def test_catchup_resumes_after_last_merged_day(spark, run, odd_dir):
    table = run.link("reporting_orders")
    inputs = (run.read("order_feed"), run.read("customer_accounts"))
    run_with_injected_failures(
        lambda: upkeep.merge_days(*inputs, table, through=date(2023, 3, 12))
    )
    upkeep.merge_days(*inputs, table, through=date(2023, 1, 5))
    assert upkeep.get_last_merged_day(spark, table) == date(2023, 3, 12)
    for _ in range(2):
        upkeep.merge_days(*inputs, table, through=date(2024, 12, 31))
    assert_matches_sql(spark.table(table), merges.MERGE_DAILY_RUNS_SQL, odd_dir)


def test_incomplete_day_is_fully_merged_in_later_run(spark, frame, db):
    lines = [
        (hour, at(hours=hour), f"at {hour}", "c", None, 200) for hour in (-3, 9, 18)
    ]
    customers = frame([("c", "C", "retail")], CUSTOMER_ACCOUNTS)
    ensure_table(spark, f"{db}.reporting", REPORTING_ORDERS)
    upkeep.merge_days(
        frame(lines[:2], ORDER_FEED),
        customers,
        f"{db}.reporting",
        START_DATE - timedelta(days=1),
    )
    upkeep.merge_days(
        frame(lines, ORDER_FEED), customers, f"{db}.reporting", START_DATE
    )
    assert_rows_equal(
        spark.table(f"{db}.reporting").select("order_id"),
        [(line[2],) for line in lines],
    )


def test_applying_change_batch_to_totals_is_idempotent(spark, run, odd_dir):
    table = run.table("totals")
    upkeep.store_customer_totals(run.read("reporting_orders"), table)
    for _ in range(2):
        upkeep.apply_changes_to_totals(
            merges.merge_change_log(spark, odd_dir), table, Batch("merge", 1)
        )
    assert_matches_sql(
        upkeep.classify_high_value_transitions(spark.table(table)),
        merges.REFRESH_CUSTOMER_TOTALS_SQL,
        odd_dir,
    )


def test_customer_details_refresh_is_idempotent(spark, run, odd_dir):
    table = run.link("reporting_orders")
    customers = run.read("customer_accounts")
    run_with_injected_failures(
        lambda: upkeep.refresh_customer_details(customers, table)
    )
    expected_sql = (
        f"SELECT * EXCLUDE (changed) FROM ({merges.REFRESH_CUSTOMER_DETAILS_SQL})"
    )
    assert_matches_sql(spark.table(table), expected_sql, odd_dir)
    assert upkeep.refresh_customer_details(customers, table).filter("changed").isEmpty()


def test_strict_load_of_incomplete_rows_leaves_target_unchanged(spark, frame, db):
    df = frame([(1,), (None,)], "id int")
    load_args = (f"{db}.t", "id int not null", f"{db}.rejected")
    upkeep.load_complete_rows(df, *load_args, "monday")
    with pytest.raises(Exception, match="Null in required columns: id"):
        upkeep.load_complete_rows(df, *load_args, "tuesday", strict=True)
    assert_rows_equal(spark.table(f"{db}.t"), [(1,)])
    assert_rows_equal(spark.table(f"{db}.rejected"), [(None, "id")])


def make_order_feed(frame, amounts_by_day: dict[int, int]):
    return frame(
        [
            (n, at(days=n), "o", "c", None, Decimal(a))
            for n, a in amounts_by_day.items()
        ],
        ORDER_FEED,
    )


def test_interrupted_backfill_loads_each_day_exactly_once(spark, frame, tmp_path):
    store = DailyPartitionStore(spark, str(tmp_path))
    feed = make_order_feed(frame, {-1: 1, 0: 150, 2: 151, 3: 9})
    run_with_injected_failures(
        lambda: store.load_due_days(
            feed, START_DATE, at(days=3), catchup=True, days_per_step=2
        )
    )
    assert_rows_equal(
        store.summary(),
        [
            (START_DATE, 1, 0, 150),
            (date(2023, 1, 2), 0, 0, 0),
            (date(2023, 1, 3), 1, 1, 151),
        ],
    )
    assert store.load_due_days(feed, START_DATE, at(days=4), catchup=True) == [
        date(2023, 1, 4)
    ]


def test_backfill_skips_already_loaded_days(spark, frame, tmp_path):
    store = DailyPartitionStore(spark, str(tmp_path))
    assert (
        store.load_due_days(make_order_feed(frame, {0: 1}), START_DATE, at(hours=23))
        == []
    )
    store.load_due_days(make_order_feed(frame, {0: 1, 1: 1}), START_DATE, at(days=2))
    store.load_due_days(
        make_order_feed(frame, {0: 2, 1: 2, 2: 2}), START_DATE, at(days=3), catchup=True
    )
    assert_rows_equal(
        store.lines().select("line_id", "amount"), [(0, 2), (1, 1), (2, 2)]
    )


def test_reload_day_overwrites_only_its_partition(spark, frame, tmp_path):
    store = DailyPartitionStore(spark, str(tmp_path))
    store.load_due_days(
        make_order_feed(frame, {0: 1, 1: 1, 2: 1}), START_DATE, at(days=3), catchup=True
    )
    for n in (1, 2):
        store.reload_day(
            make_order_feed(frame, {0: 2, 1: 2}), START_DATE + timedelta(n)
        )
    assert_rows_equal(store.lines().select("line_id", "amount"), [(0, 1), (1, 2)])
    assert "PartitionFilters: [isnotnull(run_day" in get_physical_plan(
        store.lines().filter(col("run_day") == START_DATE)
    )
