"""The order job: merge new orders into the reporting table and rebuild the purchase report from it."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.money import UNROUNDED_MEAN_TYPE
from tallymill.jobs.order_files import (
    FILE_SORT_COLUMNS,
    FILE_RECEIPTS_SCHEMA,
    build_file_receipts,
    validate_landed_files,
    validate_order_files,
    quarantine_invalid_lines,
    filter_valid_lines,
    drop_valid_headers,
)
from tallymill.jobs.orders import (
    MIN_AMOUNT,
    MIN_TOTAL,
    REPORTING_MERGE,
    Threshold,
    build_merge_source,
)
from tallymill.jobs.purchase_figures import enrich_purchases
from tallymill.operators.columns import cast_to_schema, lowercase_columns
from tallymill.schemas import ORDER_FILES, PURCHASE_REPORT, REPORTING_ORDERS
from tallymill.session import run_concurrently
from tallymill.sources.landing import LandingFolder
from tallymill.sources.scratch import stored_briefly, materialize_if_large
from tallymill.sources.table_writes import (
    Batch,
    append_table,
    is_applied,
    merge_into_table,
    overwrite_table,
)
from tallymill.sources.tables import (
    resolve_database,
    ensure_table,
    save_table,
    temp_scope,
)
from tallymill.sources.warehouse import Table

FolderLayout = Literal["csv", "parquet"]


@dataclass(frozen=True)
class ReportTables:
    """Catalog table names for the order job.

    `customers` is read, `reporting` is the merge target, and `report` is overwritten. `enriched`, if set, is
    overwritten with the reporting rows and their customer metrics.
    """

    customers: str
    reporting: str
    report: str
    enriched: str | None = None


def purchase_report(
    orders: DataFrame,
    customers: DataFrame,
    reporting: DataFrame,
    min_amount: Threshold = MIN_AMOUNT,
    min_total: Threshold = MIN_TOTAL,
) -> DataFrame:
    """Return the report that merging `orders` would produce, without modifying any table."""
    source = build_merge_source(
        lowercase_columns(orders), lowercase_columns(customers), min_amount
    )
    merged = materialize_if_large(
        REPORTING_MERGE.apply(lowercase_columns(reporting), source), "merged"
    )
    return cast_to_schema(
        enrich_purchases(merged, min_total, UNROUNDED_MEAN_TYPE), PURCHASE_REPORT
    )


def run_purchase_report(
    spark: SparkSession,
    orders_table: str,
    tables: ReportTables,
    run_id: str,
    min_amount: Threshold = MIN_AMOUNT,
    min_total: Threshold = MIN_TOTAL,
) -> DataFrame:
    """Run the job on a table of loaded order lines and return the stored report.

    Retrying with the same `run_id` is idempotent: the reporting table tracks which runs have been
    applied, so even orders with a null id are not inserted twice.
    """
    orders = lowercase_columns(spark.table(orders_table))
    customers = lowercase_columns(spark.table(tables.customers))
    ensure_table(spark, tables.reporting, REPORTING_ORDERS)
    if not is_applied(spark, tables.reporting, Batch(run_id)):
        with temp_scope(spark, resolve_database(spark, tables.reporting)) as scope:
            source = scope.materialize(
                build_merge_source(orders, customers, min_amount)
            )
            merge_into_table(source, tables.reporting, REPORTING_MERGE, Batch(run_id))
    return rebuild_report(spark, tables, min_total)


def run_purchase_report_from_files(
    spark: SparkSession,
    input_folder: str,
    tables: ReportTables,
    quarantine_table: str,
    run_id: str,
    min_amount: Threshold = MIN_AMOUNT,
    min_total: Threshold = MIN_TOTAL,
    layout: FolderLayout = "csv",
    receipts_table: str | None = None,
    manifest: DataFrame | None = None,
) -> DataFrame:
    """Run the `run_purchase_report` job on order files, quarantining invalid files and lines with a reason.

    The input is a `LandingFolder` of CSV files with an optional `manifest` or, with `layout='parquet'`, an
    archive with one row per file. If `receipts_table` is set, the `build_file_receipts` result is appended to it.
    """
    customers = lowercase_columns(spark.table(tables.customers))
    batch = Batch(run_id)
    ensure_table(spark, tables.reporting, REPORTING_ORDERS)
    if not is_applied(spark, tables.reporting, batch):
        with temp_scope(spark, resolve_database(spark, tables.reporting)) as scope:
            validated = scope.materialize(
                _validate_folder(spark, input_folder, layout, manifest)
            )
            lines = drop_valid_headers(validated)
            source, _ = run_concurrently(
                spark,
                lambda: scope.materialize(
                    build_merge_source(
                        filter_valid_lines(lines),
                        customers,
                        min_amount,
                        FILE_SORT_COLUMNS,
                    )
                ),
                lambda: quarantine_invalid_lines(lines, quarantine_table, batch),
            )
            if receipts_table is not None:
                receipts = build_file_receipts(
                    validated, source, spark.table(tables.reporting)
                )
                append_table(
                    receipts, receipts_table, batch, create=FILE_RECEIPTS_SCHEMA
                )
            merge_into_table(source, tables.reporting, REPORTING_MERGE, batch)
    return rebuild_report(spark, tables, min_total)


def run_warehouse_report(
    orders: DataFrame,
    customers: Table,
    reporting: Table,
    report: Table,
    run_id: str,
    min_amount: Threshold = MIN_AMOUNT,
    min_total: Threshold = MIN_TOTAL,
) -> DataFrame:
    """Run the `run_purchase_report` job on tables from `resolve_table`, any of which may be in a SQL database."""
    reporting.ensure(REPORTING_ORDERS)
    if not reporting.has_taken(Batch(run_id)):
        source = build_merge_source(
            lowercase_columns(orders), customers.read(), min_amount
        )
        with stored_briefly(source, "merge-source") as materialized_source:
            reporting.merge(materialized_source, REPORTING_MERGE, Batch(run_id))
    report.replace(
        cast_to_schema(
            enrich_purchases(reporting.read(), min_total, UNROUNDED_MEAN_TYPE),
            PURCHASE_REPORT,
        )
    )
    return report.read()


def rebuild_report(
    spark: SparkSession, tables: ReportTables, min_total: Threshold = MIN_TOTAL
) -> DataFrame:
    """Overwrite the report with one row per reporting row, rounding the average and total to whole units.

    The old report stays readable until the new one is complete.
    """
    enriched = enrich_purchases(
        spark.table(tables.reporting), min_total, UNROUNDED_MEAN_TYPE
    )
    if tables.enriched is not None:
        enriched = save_table(enriched, tables.enriched)
    overwrite_table(cast_to_schema(enriched, PURCHASE_REPORT), tables.report)
    return spark.table(tables.report)


def _validate_folder(
    spark: SparkSession, folder: str, layout: FolderLayout, manifest: DataFrame | None
) -> DataFrame:
    if layout == "parquet":
        return validate_order_files(spark.read.schema(ORDER_FILES).parquet(folder))
    return validate_landed_files(LandingFolder(spark, folder, manifest))
