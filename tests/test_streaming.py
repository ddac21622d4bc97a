"""Tests that streaming results are independent of batch boundaries, input order and restarts."""

import os
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col, year

from tallymill.jobs.order_files import FILE_COLUMNS
from tallymill.plans import streams
from tallymill.plans.workspace import Workspace
from tallymill.schemas import API_RESPONSES, DATASET_UPDATES, INPUT_TABLES, ORDER_FEED
from tallymill.sources import filesystem
from tallymill.sources.table_writes import append_table
from tallymill.sources.tables import ensure_table
from tallymill.streaming import orders, user_service
from tallymill.streaming.arrivals import append_available_rows, read_file_stream
from tallymill.streaming.batch_folders import BatchDateIndex, BatchStore
from tallymill.streaming.dataset_updates import ReadinessTracker, UpdateMatcher
from tallymill.streaming.order_files import load_order_file_stream
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.costs import measure_job
from tests.frames import at, read_rows
from tests.stops import run_with_injected_failures


@pytest.fixture
def run(spark, odd_dir) -> Workspace:
    return Workspace(spark, odd_dir)


@pytest.fixture
def land(spark, frame, tmp_path):
    """Return a function that appends rows to a landing directory and reads it as a stream."""

    def append_rows(rows: list[tuple], schema: str):
        frame(rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return read_file_stream(spark, str(tmp_path / "inbox"), schema)

    return append_rows


@pytest.fixture
def feed(land, odd_dir):
    """Return a function that runs a job on an edge-case table in four uneven batches.

    A failure is injected at every step of the second batch. Batch boundaries fall between rows
    with equal timestamps. Without `sort_columns`, the rows arrive unsorted.
    """

    def run_job(job, table: str, *sort_columns: str):
        rows = sorted(
            read_rows(odd_dir, table),
            key=lambda row: [row[column] for column in sort_columns],
        )
        bounds = [0, len(rows) // 4, 2 * len(rows) // 3, len(rows) - 1, len(rows)]
        for n in range(4):
            stream = land(
                [tuple(row.values()) for row in rows[bounds[n] : bounds[n + 1]]],
                INPUT_TABLES[table],
            )
            result = (
                run_with_injected_failures(partial(job, stream))
                if n == 1
                else job(stream)
            )
        return result

    return run_job


def split_by_dataset(updates):
    return [updates.filter(col("dataset") == name) for name in ("file_a", "file_b")]


def test_stream_merge_matches_reference_sql(feed, run, odd_dir):
    args = (
        run.read("customer_accounts"),
        run.link("reporting_orders"),
        run.path("job"),
    )
    merged = feed(
        lambda lines: orders.merge_order_stream(lines, *args),
        "order_feed",
        "arrived_at",
        "line_id",
    )
    assert_matches_sql(merged, streams.STREAM_MERGE_REPORTING_SQL, odd_dir)


def test_stream_merge_writes_batch_once_without_shuffling_unmatched_orders(
    spark, frame, land, run, as_if_large
):
    table = run.table("reporting")
    year_partition = {"year": year("purchase_date")}
    history = spark.sql(
        "SELECT 'old' AS customer_id, 'Old' AS customer_name, string(id) AS order_id, "
        "DATE'2023-01-01' AS purchase_date, CAST(200 AS decimal(18,2)) AS amount, 'retail' AS type FROM range(20000)"
    ).withColumns(year_partition)
    ensure_table(
        spark, table, history.schema.toNullable(), partition_by=list(year_partition)
    )
    append_table(history, table)
    order_ids = [*map(str, range(19_950, 20_049)), None]
    lines = land(
        [
            (n, at(n), order_id, "new", "1/2/2023", Decimal(300))
            for n, order_id in enumerate(order_ids)
        ],
        ORDER_FEED,
    )
    customers = frame([("new", "New", "retail")], INPUT_TABLES["customer_accounts"])

    merge = partial(
        orders.merge_order_stream,
        lines,
        customers,
        table,
        run.path("job"),
        partition_values=year_partition,
    )
    metrics = measure_job(spark, merge)
    counts = spark.table(table).groupBy("customer_name", "amount").count()
    assert_rows_equal(
        counts, [("Old", 200, 19_950), ("New", 200, 50), ("New", 300, 50)]
    )
    assert metrics.shuffled_rows < 2_000
    assert metrics.written_rows < 20_050 + 2 * len(order_ids)


def test_deduplication_matches_reference_sql(feed, run, odd_dir):
    deduped = feed(
        lambda lines: orders.deduplicate_order_lines(lines, run.path("job")),
        "order_feed",
        "arrived_at",
        "line_id",
    )
    assert_matches_sql(deduped, streams.STREAM_DEDUP_ORDERS_SQL, odd_dir)


def test_high_value_alerts_match_reference_sql(feed, run, odd_dir):
    alerts = feed(
        lambda lines: orders.alert_high_value(lines, run.path("job")),
        "order_feed",
        "arrived_at",
        "line_id",
    )
    assert_matches_sql(alerts, streams.STREAM_HIGH_VALUE_ALERTS_SQL, odd_dir)


def test_daily_revenue_handles_out_of_order_input(feed, run, odd_dir):
    args = (run.read("customer_accounts"), run.table("revenue"), run.path("job"))
    totals = feed(
        lambda lines: orders.maintain_daily_revenue(lines, *args), "order_feed"
    )
    assert_matches_sql(totals, streams.STREAM_DAILY_REVENUE_SQL, odd_dir)


def test_order_file_load_handles_out_of_order_input(spark, feed, run, odd_dir):
    args = (run.table("lines"), run.table("rejected"), run.path("job"))
    lines = feed(lambda files: load_order_file_stream(files, *args), "order_files")
    columns = ["file_path", "line_no", "file_id", *FILE_COLUMNS]
    assert_matches_sql(lines.select(columns), streams.STREAM_ORDER_FILES_SQL, odd_dir)
    rejected = spark.table(run.table("rejected"))
    assert rejected.count() == rejected.distinct().count() > 0


def test_user_ingestion_handles_out_of_order_input(spark, feed, run, odd_dir):
    args = (run.table("users"), run.table("rejected"), run.path("job"))
    users = feed(
        lambda responses: user_service.ingest_user_stream(responses, *args),
        "api_responses",
    )
    assert_matches_sql(users, streams.STREAM_INGEST_USERS_SQL, odd_dir)
    rejected = spark.table(run.table("rejected"))
    assert rejected.count() == rejected.distinct().count() > 0


def test_burst_detection_handles_out_of_order_input(feed, run, odd_dir):
    bursts = feed(
        lambda responses: user_service.detect_failure_bursts(
            responses, run.path("job")
        ),
        "api_responses",
    )
    assert_matches_sql(bursts, streams.STREAM_API_FAILURE_BURSTS_SQL, odd_dir)


def test_readiness_tracker_emits_signals_and_records_late_updates(
    spark, feed, run, odd_dir
):
    tracker = ReadinessTracker(spark, run.path("job"))
    feed(tracker.catch_up, "dataset_updates", "received_at")
    assert_matches_sql(tracker.finish(), streams.ALL_SOURCES_READY_SQL, odd_dir)
    delays = [
        row["received_at"] - row["updated_at"]
        for row in read_rows(odd_dir, "dataset_updates")
    ]
    assert tracker.late_updates.read().count() == sum(
        delay > timedelta(hours=1) for delay in delays
    )


def test_update_pairs_match_reference_sql(spark, feed, run, odd_dir):
    matcher = UpdateMatcher(spark, run.path("job"))
    feed(
        lambda updates: matcher.catch_up(*split_by_dataset(updates)),
        "dataset_updates",
        "received_at",
    )
    assert_matches_sql(matcher.finish(), streams.STREAM_UPDATE_PAIRS_SQL, odd_dir)


def test_consumer_appends_only_new_files_after_lost_commit(land, tmp_path):
    job_dir = tmp_path / "job"
    append_available_rows(land([(1,), (1,)], "n int"), str(job_dir))
    stream = land([(2,)], "n int")
    append_available_rows(stream, str(job_dir))
    for commit in (job_dir / "progress" / "commits").glob("*1*"):
        commit.unlink()
    for _ in range(2):
        assert_rows_equal(
            append_available_rows(stream, str(job_dir)), [(1,), (1,), (2,)]
        )


def test_consumer_reads_new_file_with_old_modification_time(land, tmp_path):
    append_available_rows(land([(1,)], "n int"), str(tmp_path / "job"))
    existing_files = set((tmp_path / "inbox").glob("part-*"))
    stream = land([(2,)], "n int")
    for file in set((tmp_path / "inbox").glob("part-*")) - existing_files:
        os.utime(file, (at().timestamp(),) * 2)
    assert_rows_equal(
        append_available_rows(stream, str(tmp_path / "job")), [(1,), (2,)]
    )


def test_daily_revenue_uses_latest_line_per_order_across_batches(
    spark, frame, land, db, tmp_path
):
    def make_line(hour: int, purchase_date: str, amount: int) -> tuple:
        return hour, at(hours=hour), "o", "c", purchase_date, amount

    def process_batches(*batches: list[tuple]):
        for lines in batches:
            land(lines, ORDER_FEED)
        stream = read_file_stream(
            spark, str(tmp_path / "inbox"), ORDER_FEED, max_batch_bytes=1
        )
        customers = frame([("c", "retail")], "customer_id string, type string")
        return orders.maintain_daily_revenue(
            stream, customers, f"{db}.revenue", str(tmp_path / "job")
        )

    expected = [(at(days=1).date(), "retail", 1, 300)]
    assert_rows_equal(
        process_batches(
            [make_line(1, "1/1/2023", 200)], [make_line(5, "1/2/2023", 300)]
        ),
        expected,
    )
    assert_rows_equal(process_batches([make_line(3, "1/3/2023", 400)]), expected)
    assert process_batches(
        [make_line(6, "1/4/2023", 500), make_line(7, "no date", 600)]
    ).isEmpty()


def test_alerts_once_when_total_crosses_threshold_twice(land, tmp_path):
    def process_lines(*lines: tuple[int, str, int]):
        stream = land(
            [
                (hour, at(hours=hour), order_id, "c", None, amount)
                for hour, order_id, amount in lines
            ],
            ORDER_FEED,
        )
        return orders.alert_high_value(stream, str(tmp_path / "job"))

    expected = [("c", 3, at(hours=3), 301, 2)]
    assert process_lines((1, "a", 200)).isEmpty()
    assert_rows_equal(
        process_lines((2, "a", 500), (3, "b", 101), (4, "c", -250)), expected
    )
    assert_rows_equal(process_lines((5, "d", 900)), expected)


def test_readiness_signal_waits_for_watermark(spark, land, tmp_path):
    def make_update(dataset: str, minute: int, received_minute: int) -> tuple:
        return minute, 1, dataset, at(minutes=minute), at(minutes=received_minute), None

    tracker = ReadinessTracker(spark, str(tmp_path / "job"))
    tracker.catch_up(
        land(
            [make_update("file_a", 0, 0), make_update("file_b", 30, 30)],
            DATASET_UPDATES,
        )
    )
    assert tracker.signals.read().isEmpty()
    stream = land(
        [make_update("file_b", 10, 70), make_update("file_a", 80, 80)], DATASET_UPDATES
    )
    tracker.catch_up(stream)
    assert_rows_equal(tracker.signals.read(), [(1, 1, at(minutes=10))])
    for _ in range(2):
        assert_rows_equal(
            tracker.finish(), [(1, 1, at(minutes=10)), (1, 2, at(minutes=80))]
        )
    with pytest.raises(RuntimeError, match="declared ended"):
        tracker.catch_up(stream)


def test_update_matcher_waits_for_lagging_stream(spark, land, tmp_path):
    def make_update(update_id: int, dataset: str, hour: float) -> tuple:
        return update_id, 1, dataset, at(hours=hour), at(hours=hour), None

    matcher = UpdateMatcher(spark, str(tmp_path / "job"))
    first_batch = [
        make_update(1, "file_b", 0),
        make_update(2, "file_a", 5),
        make_update(3, "file_a", 50),
    ]
    matcher.catch_up(*split_by_dataset(land(first_batch, DATASET_UPDATES)))
    assert matcher.pairs.read().isEmpty()
    matcher.catch_up(
        *split_by_dataset(
            land(
                [make_update(4, "file_b", 5.1), make_update(5, "file_b", 40)],
                DATASET_UPDATES,
            )
        )
    )
    assert_rows_equal(
        matcher.pairs.read().select("a_update_id", "b_update_id"), [(2, 4)]
    )


def test_each_duplicate_extends_deduplication_window(land, tmp_path):
    arrival_times = [at(), at(days=30), at(days=60), at(1e-6, days=90)]
    for n, arrived_at in enumerate(arrival_times):
        stream = land([(n, arrived_at, "o", None, None, Decimal(1))], ORDER_FEED)
        deduped = orders.deduplicate_order_lines(stream, str(tmp_path / "job"))
    assert_rows_equal(deduped.select("line_id"), [(0,), (3,)])


def test_date_index_skips_batches_outside_lookback(spark, tmp_path):
    index = BatchDateIndex(spark, str(tmp_path))
    for batch_id, day in enumerate([0, 9, 10, 10, 40], start=8):
        index.note(batch_id, at(days=day).date())
    lookbacks = [timedelta(days=29), timedelta(days=30), timedelta(days=30, hours=1)]
    assert [
        index.first_batch_within(lookback, of=at(days=40).date())
        for lookback in lookbacks
    ] == [12, 10, 9]


def test_late_failure_merges_adjacent_bursts(land, tmp_path):
    def process_failures(*minutes: int):
        failures = [
            (m, m % 2, 1, "https://a.test/", at(minutes=m), None, None) for m in minutes
        ]
        return user_service.detect_failure_bursts(
            land(failures, API_RESPONSES), str(tmp_path / "job")
        )

    assert process_failures(0, 1, 2, 12, 13, 14).count() == 2
    assert_rows_equal(process_failures(7), [("a.test", at(), at(minutes=14), 7, 2)])


def test_batch_writes_only_changed_bursts(spark, land, tmp_path):
    for hours in ([0, 1, 2], [5]):
        stream = land(
            [(h, h, 1, "https://a.test/", at(hours=h), None, None) for h in hours],
            API_RESPONSES,
        )
        bursts = user_service.detect_failure_bursts(
            stream, str(tmp_path / "job"), min_failures=1
        )
    assert bursts.count() == 4
    assert spark.read.parquet(str(tmp_path / "job" / "bursts" / "batch-1")).count() == 1


def test_day_closes_after_grace_period_and_is_restated_for_late_lines(land, tmp_path):
    def prepare_job(*hours: int):
        lines = land(
            [(hour, at(hours=hour), "o", "c", None, 200) for hour in hours], ORDER_FEED
        )
        return partial(
            orders.close_days, lines, str(tmp_path / "job"), grace=timedelta(hours=6)
        )

    first_day = (at().date(), 2, 2, 400, False)
    assert prepare_job(1, 25)().isEmpty()
    assert_rows_equal(prepare_job(2, 30)(), [first_day])
    all_rows = [
        first_day,
        (at().date(), 3, 3, 600, True),
        (at(days=1).date(), 2, 2, 400, False),
    ]
    assert_rows_equal(run_with_injected_failures(prepare_job(3, 60)), all_rows)
    assert_rows_equal(prepare_job(61)(), all_rows)


def test_batch_store_finds_previous_batch_without_listing_all_batches(
    spark, frame, tmp_path, monkeypatch
):
    store = BatchStore(spark, str(tmp_path), "n int")
    for batch_id in (0, 1, 4):
        store.write(frame([(batch_id,)], "n int"), batch_id)
    assert_rows_equal(store.latest(before=4), [(1,)])
    monkeypatch.delattr(filesystem, "list_names")
    assert_rows_equal(store.latest(before=5), [(4,)])
