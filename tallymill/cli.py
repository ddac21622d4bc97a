"""Run the jobs from a shell or a scheduler."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from tallymill.jobs import datasets
from tallymill.jobs.daily_loads import DailyPartitionStore
from tallymill.jobs.orders import MIN_AMOUNT, MIN_TOTAL
from tallymill.jobs.purchase_report import (
    ReportTables,
    run_purchase_report,
    run_purchase_report_from_files,
    run_warehouse_report,
)
from tallymill.jobs.users import ingest_users
from tallymill.plans.registry import PLANS
from tallymill.schemas import API_RESPONSES, ORDER_FEED, ORDER_FILES
from tallymill.session import build_session
from tallymill.sources.table_upkeep import (
    compact_partitions,
    compact_table,
    list_superseded_folders,
)
from tallymill.sources.warehouse import resolve_table
from tallymill.sources.web_service import (
    REQUESTS_PER_CHUNK,
    create_live_source,
    create_replay_source,
)
from tallymill.streaming.arrivals import read_file_stream
from tallymill.streaming.order_files import load_order_file_stream
from tallymill.streaming.orders import maintain_daily_revenue, merge_order_stream
from tallymill.streaming.user_service import ingest_user_stream

CommandHandler = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in PLANS.items():
            print(f"{name:30} {plan.__doc__}")
        return
    args.action(build_session(args.master, dict(args.conf)), args)


def _handle_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan on a data directory, and show or write its result."""
    result_df = PLANS[args.plan](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=40)


def _handle_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new orders into the reporting table and rebuild the purchase report."""
    tables = ReportTables(args.customers, args.reporting, args.report, args.enriched)
    settings = {
        "run_id": args.run_id,
        "min_amount": args.min_amount,
        "min_total": args.min_total,
    }
    if args.connection and (args.files or args.enriched):
        raise SystemExit("--connection cannot be combined with --files or --enriched")
    if args.files:
        quarantine_table, settings["receipts_table"] = (
            args.quarantine or f"{args.reporting}_quarantine",
            args.receipts,
        )
        report_df = run_purchase_report_from_files(
            spark, args.files, tables, quarantine_table, **settings
        )
    elif args.connection:
        table_names = (args.customers, args.reporting, args.report)
        connection = dict(args.connection)
        jdbc_tables = [resolve_table(spark, name, connection) for name in table_names]
        report_df = run_warehouse_report(
            spark.table(args.lines), *jdbc_tables, **settings
        )
    else:
        report_df = run_purchase_report(spark, args.lines, tables, **settings)
    print(f"{args.report} has {report_df.count()} rows")


def _handle_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch users from the user service and append them to the users table."""
    limits = {"max_tries": args.max_tries, "max_in_flight": args.max_in_flight}
    source = (
        create_replay_source(spark.table(args.recording), **limits)
        if args.recording
        else create_live_source(**limits)
    )
    requests_df = spark.table(args.requests)
    settings = {
        "strict": args.strict,
        "piece_requests": args.piece_requests,
        "connection": dict(args.connection),
    }
    users_df = ingest_users(
        requests_df, source, args.target, args.quarantine, args.run_folder, **settings
    )
    print(f"{args.target} has {users_df.count()} rows")


def _handle_produce(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append new updates to the stored datasets."""
    datasets.append_new_updates(spark.table(args.updates), args.datasets)
    print(f"{args.datasets} has {spark.table(args.datasets).count()} rows")


def _handle_consume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the consumer runs triggered by the stored dataset updates."""
    print(
        f"{args.runs} has {datasets.record_consumer_runs(spark, args.datasets, args.runs).count()} rows"
    )


def _handle_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each due day of the order feed into its own partition."""
    store = DailyPartitionStore(spark, args.folder)
    feed_df = spark.table(args.feed)
    for day in args.reload:
        store.reload_day(feed_df, day)
    loaded_days = store.load_due_days(feed_df, args.start, args.as_of, args.catchup)
    print(f"Loaded {len(args.reload) + len(loaded_days)} days")


def _handle_stream_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge order lines from a landing directory into the reporting table."""
    lines_df = read_file_stream(spark, args.inbox, ORDER_FEED, args.batch_bytes)
    merged_df = merge_order_stream(
        lines_df, spark.table(args.customers), args.reporting, args.folder
    )
    print(f"{args.reporting} has {merged_df.count()} rows")


def _handle_stream_revenue(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update daily revenue with order lines from a landing directory."""
    lines_df = read_file_stream(spark, args.inbox, ORDER_FEED, args.batch_bytes)
    revenue_df = maintain_daily_revenue(
        lines_df, spark.table(args.customers), args.target, args.folder
    )
    print(f"{args.target} has {revenue_df.count()} rows")


def _handle_stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load order file deliveries from a landing directory."""
    files_df = read_file_stream(spark, args.inbox, ORDER_FILES, args.batch_bytes)
    lines_df = load_order_file_stream(
        files_df, args.target, args.quarantine, args.folder
    )
    print(f"{args.target} has {lines_df.count()} rows")


def _handle_stream_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest users from the API responses in a landing directory."""
    responses_df = read_file_stream(spark, args.inbox, API_RESPONSES, args.batch_bytes)
    users_df = ingest_user_stream(
        responses_df, args.target, args.quarantine, args.folder
    )
    print(f"{args.target} has {users_df.count()} rows")


def _handle_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's files and list its superseded directories."""
    if args.file_rows:
        compact_partitions(spark, args.table, args.file_rows)
    else:
        compact_table(spark, args.table)
    print(*list_superseded_folders(spark, args.table), sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the plans.")

    def add_command(
        name: str, handler: CommandHandler, *tables: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="KEY=VALUE",
        )
        for table in tables:
            subparser.add_argument(f"--{table}", required=True, metavar="TABLE")
        return subparser

    _add_plan_options(add_command("run", _handle_run))
    _add_order_options(
        add_command("orders", _handle_orders, "customers", "reporting", "report")
    )
    _add_user_options(
        add_command("users", _handle_users, "requests", "target", "quarantine")
    )
    add_command("produce", _handle_produce, "updates", "datasets")
    add_command("consume", _handle_consume, "datasets", "runs")
    _add_daily_options(add_command("daily", _handle_daily, "feed"))
    _add_stream_options(
        add_command("stream-orders", _handle_stream_orders, "customers", "reporting")
    )
    _add_stream_options(
        add_command("stream-revenue", _handle_stream_revenue, "customers", "target")
    )
    _add_stream_options(
        add_command("stream-files", _handle_stream_files, "target", "quarantine")
    )
    _add_stream_options(
        add_command("stream-users", _handle_stream_users, "target", "quarantine")
    )
    add_command("compact", _handle_compact, "table").add_argument(
        "--file-rows",
        type=int,
        help="rewrite only the partitions that need it, in files of at most so many rows",
    )
    return parser


def _add_plan_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("plan", choices=PLANS, metavar="PLAN")
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="holds <table>.parquet for each input",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show without --output"
    )


def _add_order_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--lines", metavar="TABLE", help="loaded order lines")
    source_group.add_argument("--files", metavar="FOLDER", help="order CSV files")
    parser.add_argument(
        "--run-id", required=True, help="give the same id to resume a stopped run"
    )
    parser.add_argument(
        "--enriched",
        metavar="TABLE",
        help="also keep the reporting rows with their figures",
    )
    parser.add_argument(
        "--quarantine",
        metavar="TABLE",
        help="for the unusable files and lines of --files",
    )
    parser.add_argument(
        "--receipts", metavar="TABLE", help="for the outcome of each of the --files"
    )
    _add_connection_option(parser, "the customers, reporting and report tables")
    parser.add_argument(
        "--min-amount",
        type=Decimal,
        default=MIN_AMOUNT,
        help="report only larger orders",
    )
    parser.add_argument(
        "--min-total",
        type=Decimal,
        default=MIN_TOTAL,
        help="show only larger customer totals",
    )


def _add_user_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-folder",
        required=True,
        help="give the same folder to resume a stopped run",
    )
    parser.add_argument(
        "--recording",
        metavar="TABLE",
        help="recorded answers to use instead of the network",
    )
    parser.add_argument("--max-tries", type=int, default=3)
    parser.add_argument(
        "--max-in-flight",
        type=int,
        help="open requests at once; by default one per core",
    )
    parser.add_argument(
        "--piece-requests",
        type=int,
        default=REQUESTS_PER_CHUNK,
        help="store answers after so many",
    )
    _add_connection_option(parser, "the target")
    parser.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )


def _add_daily_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--folder", required=True, help="gets a subfolder for each day")
    parser.add_argument(
        "--start",
        required=True,
        type=date.fromisoformat,
        help="the schedule's first day",
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="by default now",
    )
    parser.add_argument(
        "--catchup",
        action="store_true",
        help="load all closed days, not just the latest",
    )
    parser.add_argument(
        "--reload",
        action="append",
        default=[],
        type=date.fromisoformat,
        metavar="DAY",
        help="replace a loaded day",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, metavar="FOLDER", help="where Parquet files land"
    )
    parser.add_argument(
        "--folder",
        required=True,
        help="keeps the job's progress; give the same one on every run",
    )
    parser.add_argument(
        "--batch-bytes", type=int, help="the most input that one micro-batch takes"
    )


def _add_connection_option(parser: argparse.ArgumentParser, tables: str) -> None:
    description = f"a JDBC option, such as url, of the SQL database that holds {tables}"
    parser.add_argument(
        "--connection",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help=description,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
