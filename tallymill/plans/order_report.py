"""Plans for the end-to-end order job and its individual steps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.dates import timestamp_ntz_literal
from tallymill.jobs import orders, purchase_figures
from tallymill.jobs import purchase_report as report_job
from tallymill.jobs.purchase_report import (
    ReportTables,
    run_purchase_report,
    run_purchase_report_from_files,
)
from tallymill.operators.transforms import sql_transform
from tallymill.plans import sql_parts as sql
from tallymill.plans.workspace import Workspace, input_path, read_input, read_inputs
from tallymill.sources.tables import save_table, temp_scope
from tallymill.sources.warehouse import resolve_table

SECOND_RUN_FROM = datetime(2023, 9, 1)

_REPORT = f"""{sql.MERGED_CTE}, {sql.enriched("merged", places=0)}
SELECT customer_name, purchase_date,
    CAST(mean AS DECIMAL(38,0)) AS avg_purchase_per_year, CAST(total AS DECIMAL(38,0)) AS total_purchase_amount
FROM enriched"""


def purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order feed into the reporting table and report yearly averages and high-value totals."""
    workspace = Workspace(spark, data_dir)
    tables = ReportTables(
        workspace.link("customer_accounts"),
        workspace.link("reporting_orders"),
        workspace.table("report"),
    )
    return run_purchase_report(
        spark, workspace.link("order_feed"), tables, workspace.run_id
    )


PURCHASE_REPORT_SQL = f"WITH {sql.FEED_SOURCE_CTE}, {_REPORT}"


def purchase_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchase report from raw CSV files, quarantining invalid files and lines."""
    workspace = Workspace(spark, data_dir)
    tables = ReportTables(
        workspace.link("customer_accounts"),
        workspace.link("reporting_orders"),
        workspace.table("report"),
        workspace.table("enriched"),
    )
    files_path = input_path(data_dir, "order_files")
    return run_purchase_report_from_files(
        spark,
        files_path,
        tables,
        workspace.table("quarantine"),
        workspace.run_id,
        layout="parquet",
    )


PURCHASE_REPORT_FROM_FILES_SQL = f"""
WITH {sql.FILE_LINES_CTE}, {sql.joined_cte("file_lines")},
    {sql.merge_source_cte("arrived_at DESC, file_id DESC, line_no DESC")}, {_REPORT}
"""


def warehouse_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job in two batches through a connection, using a catalog database to simulate the warehouse."""
    workspace = Workspace(spark, data_dir)
    input_names = ("customer_accounts", "reporting_orders")
    connection = {"database": workspace.database}
    for name in input_names:
        workspace.link(name)
    tables = [
        resolve_table(spark, name, connection) for name in (*input_names, "report")
    ]
    is_first_batch = col("arrived_at") < timestamp_ntz_literal(SECOND_RUN_FROM)
    for run_id, batch_filter in (
        ("first", is_first_batch),
        ("second", ~is_first_batch),
    ):
        report = report_job.run_warehouse_report(
            workspace.read("order_feed").where(batch_filter), *tables, run_id
        )
    return report


WAREHOUSE_ORDER_JOB_SQL = f"""
WITH first_run AS (
    WITH {sql.joined_cte(f"(FROM order_feed WHERE arrived_at < '{SECOND_RUN_FROM}')")},
        {sql.merge_source_cte(sql.LATEST_FIRST_ORDER)}, {sql.MERGED_CTE}
    FROM merged
)
FROM (
    WITH reporting_orders AS (FROM first_run),
        {sql.joined_cte(f"(FROM order_feed WHERE arrived_at >= '{SECOND_RUN_FROM}')")},
        {sql.merge_source_cte(sql.LATEST_FIRST_ORDER)}, {_REPORT}
)
"""


def purchase_report_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the post-merge purchase report without modifying any tables."""
    return report_job.purchase_report(
        *read_inputs(
            spark, data_dir, "order_feed", "customer_accounts", "reporting_orders"
        )
    )


PURCHASE_REPORT_DRY_RUN_SQL = PURCHASE_REPORT_SQL


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose amount exceeds the reporting threshold."""
    return orders.filter_orders(read_input(spark, data_dir, "order_feed"))


FILTER_ORDERS_SQL = "SELECT * FROM order_feed WHERE amount > 150"


def join_orders_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to their customer's name and type, without applying the amount filter."""
    return orders.join_orders_customers(
        *read_inputs(spark, data_dir, "order_feed", "customer_accounts")
    )


JOIN_ORDERS_CUSTOMERS_SQL = f"SELECT {sql.REPORTING_COLUMNS} FROM order_feed JOIN customer_accounts USING (customer_id)"


def sql_transform_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the amount filter and customer join as SQL transforms, staging the filtered rows in a temporary table."""
    workspace = Workspace(spark, data_dir)
    filter_sql = "SELECT * FROM {lines} WHERE amount > :min_amount"
    join_sql = """
        SELECT c.customer_id, c.customer_name, l.order_id, l.purchase_date, l.amount, c.type
        FROM {large} l JOIN {accounts} c USING (customer_id)
    """
    lines = workspace.read("order_feed")
    accounts = workspace.read("customer_accounts")
    with temp_scope(spark, workspace.database) as scope:
        filtered = sql_transform(
            spark, filter_sql, {"min_amount": orders.MIN_AMOUNT}, lines=lines
        )
        joined = sql_transform(
            spark, join_sql, large=scope.materialize(filtered), accounts=accounts
        )
        return scope.materialize(joined, workspace.table("large_orders"))


SQL_TRANSFORM_CHAIN_SQL = f"{JOIN_ORDERS_CUSTOMERS_SQL} WHERE amount > 150"


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and total purchase amount per customer."""
    return purchase_figures.compute_customer_totals(
        read_input(spark, data_dir, "reporting_orders")
    )


CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS orders, {sql.total("amount")} AS total_purchase_amount
FROM reporting_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose total purchase amount exceeds 300."""
    return purchase_figures.high_value_customers(
        read_input(spark, data_dir, "reporting_orders")
    )


HIGH_VALUE_CUSTOMERS_SQL = f"{CUSTOMER_TOTALS_SQL} HAVING sum(amount) > 300"


def yearly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average purchase amount per customer and year."""
    purchases = purchase_figures.with_purchase_year(
        read_input(spark, data_dir, "reporting_orders")
    )
    return purchase_figures.compute_yearly_averages(purchases)


YEARLY_AVERAGES_SQL = f"""
SELECT customer_id, CAST(year(purchase_date) AS INT) AS year,
    CAST({sql.rounded_mean_sql(6)} AS DECIMAL(22,6)) AS avg_purchase_per_year
FROM reporting_orders WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2
"""


def attach_yearly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reporting row with the customer's average purchase amount for that year."""
    purchases = purchase_figures.with_purchase_year(
        read_input(spark, data_dir, "reporting_orders")
    ).drop("date")
    return purchase_figures.attach_yearly_average(
        purchases, purchase_figures.compute_yearly_averages(purchases)
    )


ATTACH_YEARLY_AVERAGE_SQL = f"""
SELECT * FROM (SELECT *, CAST(year(purchase_date) AS INT) AS year FROM reporting_orders)
LEFT JOIN ({YEARLY_AVERAGES_SQL}) USING (customer_id, year)
"""


def attach_high_value_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reporting row with the customer's total purchase amount if it exceeds 300, or null otherwise."""
    purchases = read_input(spark, data_dir, "reporting_orders")
    return purchase_figures.attach_high_value_total(
        purchases, purchase_figures.high_value_customers(purchases)
    )


ATTACH_HIGH_VALUE_TOTAL_SQL = f"""
SELECT * EXCLUDE (orders) FROM reporting_orders LEFT JOIN ({HIGH_VALUE_CUSTOMERS_SQL}) USING (customer_id)
"""


def enrich_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save reporting rows enriched with the purchase year and the customer's yearly average and high-value total."""
    workspace = Workspace(spark, data_dir)
    return save_table(
        purchase_figures.enrich_purchases(workspace.read("reporting_orders")),
        workspace.table("enriched"),
    )


ENRICH_PURCHASES_SQL = f"""
WITH {sql.enriched("reporting_orders", places=6)}
SELECT {sql.REPORTING_COLUMNS}, CAST(purchase_date AS TIMESTAMP) AS date, CAST(year(purchase_date) AS INT) AS year,
    CAST(mean AS DECIMAL(22,6)) AS avg_purchase_per_year, CAST(total AS DECIMAL(28,2)) AS total_purchase_amount
FROM enriched
"""


def grouped_custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly averages and high-value totals with a pandas transform over complete customer groups."""
    return purchase_figures.compute_yearly_metrics_with_pandas(
        read_input(spark, data_dir, "reporting_orders")
    )


GROUPED_CUSTOM_TRANSFORM_SQL = f"""
WITH high_value AS ({HIGH_VALUE_CUSTOMERS_SQL})
SELECT customer_id, CAST(year(purchase_date) AS INT) AS year, count(*) AS orders,
    avg(amount) AS avg_purchase_per_year, CAST(any_value(total_purchase_amount) AS DOUBLE) AS total_purchase_amount
FROM reporting_orders LEFT JOIN high_value USING (customer_id)
WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY 1, 2
"""
