"""End-to-end tests for the order job. All customers, orders and malformed files are synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, raise_error, substring_index

from tallymill.jobs import purchase_figures as figures
from tallymill.jobs.order_files import validate_landed_files, validate_order_files
from tallymill.jobs.orders import filter_orders, build_merge_source
from tallymill.jobs.purchase_report import (
    ReportTables,
    purchase_report,
    rebuild_report,
    run_purchase_report,
    run_purchase_report_from_files,
)
from tallymill.plans.order_report import PURCHASE_REPORT_SQL
from tallymill.plans.workspace import read_input, read_inputs
from tallymill.schemas import (
    CUSTOMER_ACCOUNTS,
    ORDER_FEED,
    ORDER_FILES,
    REPORTING_ORDERS,
)
from tallymill.sources.landing import LandingFolder
from tallymill.sources.tables import save_table
from tests.compare import assert_matches_sql, assert_rows_equal, collect_row_counts
from tests.frames import at, get_physical_plan, read_rows
from tests.stops import run_with_injected_failures

ORDERS = [
    ("small", "ada", "3/4/2021", 90),
    ("known", "bo", "2/9/2022", 210),
    ("on the total", "cy", "5/3/2023", 300),
    ("half", "bo", "6/15/2022", 201),
    ("next year", "bo", "1/2/2023", 400),
    ("on the filter", "ada", "7/4/2021", 150),
    ("stranger", "zed", "8/8/2022", 500),
    ("unpriced", "cy", "9/9/2023", None),
    (None, "ada", "soon", 301),
]
CUSTOMERS = [("ada", "Ada", "retail"), ("bo", "Bo", "retail"), ("cy", "Cy", "public")]
HISTORY = [
    ("ada", "Old name", "known", date(2022, 2, 2), Decimal(248), "wholesale"),
    ("di", "Di", "old", date(2020, 5, 5), Decimal(50), "retail"),
]
EXPECTED_REPORT = [
    ("Bo", date(2022, 2, 2), 225, 849),
    ("Bo", date(2022, 6, 15), 225, 849),
    ("Bo", date(2023, 1, 2), 400, 849),
    ("Cy", date(2023, 5, 3), 300, None),
    ("Di", date(2020, 5, 5), 50, None),
    ("Ada", None, None, 301),
]


def uppercase_column_names(df):
    return df.toDF(*map(str.upper, df.columns))


@pytest.fixture
def tables(frame, db) -> ReportTables:
    """Create the input tables with uppercase column names and return the job's table names."""
    save_table(
        uppercase_column_names(
            frame([(n, at(n), *order) for n, order in enumerate(ORDERS)], ORDER_FEED)
        ),
        f"{db}.feed",
    )
    save_table(
        uppercase_column_names(frame(CUSTOMERS, CUSTOMER_ACCOUNTS)), f"{db}.customers"
    )
    save_table(
        uppercase_column_names(frame(HISTORY, REPORTING_ORDERS)), f"{db}.reporting"
    )
    return ReportTables(
        f"{db}.customers", f"{db}.reporting", f"{db}.report", f"{db}.enriched"
    )


def test_job_recovers_from_failure_at_every_step(spark, db, tables):
    assert_rows_equal(
        run_with_injected_failures(
            lambda: run_purchase_report(spark, f"{db}.feed", tables, "monday"), 8
        ),
        EXPECTED_REPORT,
    )
    table_names = {
        table.name for table in spark.catalog.listTables(db) if not table.isTemporary
    }
    assert table_names == {"feed", "customers", "reporting", "report", "enriched"}


def test_job_overwrites_report_and_applies_both_thresholds(spark, db, tables):
    run_purchase_report(spark, f"{db}.feed", tables, "monday", min_amount=1000)
    report_df = run_purchase_report(
        spark, f"{db}.feed", tables, "tuesday", min_amount=399, min_total=49
    )
    expected = [("Old name", 248, 248), ("Di", 50, 50), ("Bo", 400, 400)]
    assert_rows_equal(report_df.drop("purchase_date"), expected)


def test_csv_ingestion_produces_same_report_despite_failures(
    spark, db, tables, tmp_path
):
    landing_dir = tmp_path / "landing"
    (landing_dir / "shop").mkdir(parents=True)
    lines = [
        ",".join("" if value is None else str(value) for value in reversed(order))
        for order in ORDERS
    ]
    content = "\r\n".join(
        [
            "\ufeffAMOUNT,purchase_date,customer_id,order_id",
            *lines,
            "1e3,1/1/2022,bo,x",
            "1,2",
        ]
    )
    (landing_dir / "shop" / "orders.csv").write_bytes(content.encode())
    (landing_dir / "headless.csv").write_text("a,bo,1/1/2022,999\nb,bo,1/1/2022,999\n")

    def run_job():
        return run_purchase_report_from_files(
            spark, str(landing_dir), tables, f"{db}.quarantine", "monday"
        )

    assert_rows_equal(run_with_injected_failures(run_job, 12), EXPECTED_REPORT)
    assert spark.table(tables.enriched).count() == len(EXPECTED_REPORT)
    assert_rows_equal(
        spark.table(f"{db}.quarantine").select("line_no", "problem", "raw_text"),
        [
            (11, "amount", "1e3,1/1/2022,bo,x"),
            (12, "fields", "1,2"),
            (1, "header", "a,bo,1/1/2022,999"),
            (2, "header", "b,bo,1/1/2022,999"),
        ],
    )


def test_chunked_reads_match_whole_file_reads(spark, frame, odd_dir, tmp_path):
    header = "order_id,customer_id,purchase_date,amount"
    contents = [file["content"] for file in read_rows(odd_dir, "order_files")]
    contents += [f"{header}\no1,c,1/1/2021,200\r", f"\ufeff\ufeff{header}\no,c,d,1"]
    contents.append(f"{header}\n" + "\ufeffo,c,d,1\n" * 9)
    rows = [
        (n, f"file:{tmp_path}/{n}", at(n), content)
        for n, content in enumerate([*contents, "\n" * 70, "x" * 200])
    ]
    for file_id, _, _, content in rows:
        (tmp_path / str(file_id)).write_bytes((content or "").encode())
    files_df = frame(rows, ORDER_FILES)
    manifest_df = files_df.withColumn("file_name", files_df.file_id.cast("string"))
    expected = collect_row_counts(validate_order_files(files_df))
    for chunk_bytes in (7, 42, 1 << 20):
        assert (
            collect_row_counts(
                validate_landed_files(
                    LandingFolder(spark, str(tmp_path), manifest_df, chunk_bytes)
                )
            )
            == expected
        )


def test_records_receipt_for_every_landed_file_regardless_of_name(
    spark, db, tables, tmp_path
):
    (landing_dir := tmp_path / "landing").mkdir()
    header = "order_id,customer_id,purchase_date,amount\n"
    files = {
        "empty.csv": "",
        "UP.CSV": f"{header}known,bo,,200\nx",
        "_x.csv": f"{header}new,bo,,200",
        ".note": "a\nb",
    }
    for file_name, content in (files | {"bare.csv": header, "_SUCCESS": ""}).items():
        (landing_dir / file_name).write_text(content)
    run_purchase_report_from_files(
        spark,
        str(landing_dir),
        tables,
        f"{db}.rejected",
        "monday",
        receipts_table=f"{db}.seen",
    )
    file_name = substring_index("file_path", "/", -1)
    assert_rows_equal(
        spark.table(f"{db}.seen").withColumn("file_path", file_name).drop("file_id"),
        [
            ("empty.csv", "empty", 0, 0, 0, 0),
            ("UP.CSV", "loaded", 1, 1, 1, 0),
            ("_x.csv", "loaded", 1, 0, 0, 1),
            (".note", "bad_header", 0, 1, 0, 0),
            ("bare.csv", "loaded", 0, 0, 0, 0),
        ],
    )
    assert_rows_equal(
        spark.table(f"{db}.rejected").select(file_name).distinct(),
        [("empty.csv",), ("UP.CSV",), (".note",)],
    )


def test_failed_rebuild_preserves_existing_report(spark, db, tables):
    tables = replace(tables, enriched=None)
    run_purchase_report(spark, f"{db}.feed", tables, "monday")
    with pytest.raises(Exception, match="no report today"):
        rebuild_report(
            spark, tables, min_total=raise_error(lit("no report today")).cast("int")
        )
    assert_rows_equal(spark.table(tables.report), EXPECTED_REPORT)


def test_merge_source_scans_feed_once(spark, data_dir, as_if_large):
    source_df = build_merge_source(
        *read_inputs(spark, data_dir, "order_feed", "customer_accounts")
    )
    assert get_physical_plan(source_df).count("order_feed.parquet") == 1


def test_report_preview_matches_sql_without_python_udfs(spark, data_dir):
    report_df = purchase_report(
        *read_inputs(
            spark, data_dir, "order_feed", "customer_accounts", "reporting_orders"
        )
    )
    assert_matches_sql(report_df, PURCHASE_REPORT_SQL, data_dir)
    assert "Python" not in get_physical_plan(report_df)


def test_amount_filter_is_pushed_down_to_scan(spark, data_dir):
    plan = get_physical_plan(
        filter_orders(read_input(spark, data_dir, "order_feed")).select("order_id")
    )
    assert "GreaterThan(amount,150.00)" in plan
    assert "ReadSchema: struct<order_id:string,amount:decimal(18,2)>" in plan


def test_enrich_purchases_matches_stepwise_enrichment(spark, odd_dir):
    reporting_df = read_input(spark, odd_dir, "reporting_orders")
    with_year_df = figures.with_purchase_year(reporting_df)
    with_average_df = figures.attach_yearly_average(
        with_year_df, figures.compute_yearly_averages(with_year_df)
    )
    expected_df = figures.attach_high_value_total(
        with_average_df, figures.high_value_customers(reporting_df)
    )
    assert collect_row_counts(
        figures.enrich_purchases(reporting_df)
    ) == collect_row_counts(expected_df)


def test_merge_source_avoids_join_fanout_on_skewed_customer(spark):
    ids_df = spark.range(200_000)
    id_str = col("id").cast("string")
    lines_df = ids_df.select(
        "id", lit(at()), id_str, lit("hot"), lit("1/1/2023"), lit(200)
    )
    feed_df = lines_df.toDF(
        "line_id", "arrived_at", "order_id", "customer_id", "purchase_date", "amount"
    )
    accounts_df = ids_df.select(lit("hot"), id_str, id_str).toDF(
        "customer_id", "customer_name", "type"
    )
    assert_rows_equal(
        build_merge_source(feed_df, accounts_df).groupBy("customer_name").count(),
        [("99999", 200_000)],
    )
