"""Tests for the command-line interface."""

import pytest

from tallymill.cli import main
from tallymill.plans import datasets, order_report, streams
from tallymill.plans.registry import PLANS
from tallymill.plans.workspace import Workspace
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, odd_dir) -> Workspace:
    return Workspace(spark, odd_dir)


def run_cli(*args: str, **options: str) -> None:
    main(
        [
            *args,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_list_prints_all_plans_with_descriptions(capsys):
    run_cli("list")
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(PLANS)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_plan_output(spark, odd_dir, tmp_path):
    run_cli("run", "high_value_customers", data=odd_dir, output=str(tmp_path / "out"))
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        order_report.HIGH_VALUE_CUSTOMERS_SQL,
        odd_dir,
    )


def test_orders_writes_purchase_report(spark, run, odd_dir):
    inputs = {
        "customers": run.link("customer_accounts"),
        "reporting": run.link("reporting_orders"),
    }
    settings = {"run_id": "monday", "min_amount": "150.00"}
    run_cli(
        "orders",
        lines=run.link("order_feed"),
        report=run.table("report"),
        **inputs,
        **settings,
    )
    assert_matches_sql(
        spark.table(run.table("report")), order_report.PURCHASE_REPORT_SQL, odd_dir
    )


def test_users_loads_or_quarantines_every_request(spark, run):
    responses_table = run.link("api_responses")
    tables = {"target": run.table("users"), "quarantine": run.table("rejected")}
    run_cli(
        "users",
        requests=responses_table,
        recording=responses_table,
        run_folder=run.path("job"),
        **tables,
    )
    processed_count = sum(spark.table(name).count() for name in tables.values())
    assert (
        processed_count
        == spark.table(responses_table).select("request_id").distinct().count()
    )


def test_produce_then_consume_records_runs(spark, run, odd_dir):
    run_cli(
        "produce", updates=run.link("dataset_updates"), datasets=run.table("datasets")
    )
    run_cli("consume", datasets=run.table("datasets"), runs=run.table("runs"))
    assert_matches_sql(
        spark.table(run.table("runs")),
        datasets.PRODUCE_AND_CONSUME_DATASETS_SQL,
        odd_dir,
    )


def test_daily_backfills_and_reloads_requested_days(run, capsys):
    schedule = {"start": "2023-03-10", "as_of": "2023-03-14"}
    locations = {"feed": run.link("order_feed"), "folder": run.path("days")}
    run_cli("daily", "--catchup", **locations, **schedule)
    assert capsys.readouterr().out == "Loaded 4 days\n"
    run_cli(
        "daily",
        "--catchup",
        "--reload=2023-03-11",
        "--reload=2023-03-12",
        **locations,
        **schedule,
    )
    assert capsys.readouterr().out == "Loaded 2 days\n"


def prepare_inbox(workspace: Workspace, table: str) -> dict[str, str]:
    workspace.read(table).write.parquet(workspace.path("inbox"))
    return {"inbox": workspace.path("inbox"), "folder": workspace.path("job")}


def test_stream_orders_merges_into_reporting_table_and_compact_preserves_rows(
    spark, run, odd_dir, capsys
):
    tables = {
        "customers": run.link("customer_accounts"),
        "reporting": run.link("reporting_orders"),
    }
    run_cli("stream-orders", **tables, **prepare_inbox(run, "order_feed"))
    capsys.readouterr()
    run_cli("compact", table=tables["reporting"])
    assert capsys.readouterr().out.count("/reporting_orders.versions/") == 1
    assert_matches_sql(
        spark.table(tables["reporting"]), streams.STREAM_MERGE_REPORTING_SQL, odd_dir
    )


def test_stream_revenue_writes_daily_revenue(spark, run, odd_dir):
    tables = {
        "customers": run.link("customer_accounts"),
        "target": run.table("revenue"),
    }
    run_cli("stream-revenue", **tables, **prepare_inbox(run, "order_feed"))
    assert_matches_sql(
        spark.table(tables["target"]), streams.STREAM_DAILY_REVENUE_SQL, odd_dir
    )


def test_stream_files_ingests_order_lines(spark, run, odd_dir):
    run_cli(
        "stream-files",
        target=run.table("lines"),
        quarantine=run.table("rejected"),
        **prepare_inbox(run, "order_files"),
    )
    sql = f"SELECT file_id, line_no FROM ({streams.STREAM_ORDER_FILES_SQL})"
    assert_matches_sql(
        spark.table(run.table("lines")).select("file_id", "line_no"), sql, odd_dir
    )


def test_stream_users_ingests_api_responses(spark, run, odd_dir):
    tables = {"target": run.table("users"), "quarantine": run.table("rejected")}
    run_cli(
        "stream-users",
        batch_bytes="1000000",
        **tables,
        **prepare_inbox(run, "api_responses"),
    )
    assert_matches_sql(
        spark.table(tables["target"]), streams.STREAM_INGEST_USERS_SQL, odd_dir
    )
