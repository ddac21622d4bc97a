"""Streaming plans that replay a stored table. Each job stops and resumes after every replayed batch."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from tallymill.jobs.datasets import CONSUMER_INPUTS
from tallymill.jobs.order_files import FILE_COLUMNS
from tallymill.plans import sql_parts as sql
from tallymill.plans.workspace import Workspace
from tallymill.streaming import arrivals, orders, user_service
from tallymill.streaming.dataset_updates import ReadinessTracker, UpdateMatcher
from tallymill.streaming.order_files import load_order_file_stream

_ON_TIME = "on_time AS (SELECT DISTINCT * FROM dataset_updates WHERE received_at <= updated_at + INTERVAL 1 HOUR)"


def consume_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each newly appended file of a dataset exactly once, across several consumer runs."""
    workspace = Workspace(spark, data_dir)
    for updates in _replay_table(workspace, "dataset_updates", "received_at"):
        consumed = arrivals.append_available_rows(updates, workspace.path("job"))
    return consumed


CONSUME_UPDATES_SQL = "SELECT * FROM dataset_updates"


def all_sources_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a readiness event each time both of a tenant's datasets have new updates."""
    workspace = Workspace(spark, data_dir)
    tracker = ReadinessTracker(spark, workspace.path("job"))
    for updates in _replay_table(workspace, "dataset_updates", "received_at"):
        tracker.catch_up(updates)
    return tracker.finish()


ALL_SOURCES_READY_SQL = f"WITH RECURSIVE {_ON_TIME}, {sql.consumer_cycles_cte('on_time')} FROM cycles WHERE cycle > 0"


def stream_update_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each update of the first dataset to the next update of the second, to detect incomplete runs."""
    workspace = Workspace(spark, data_dir)
    matcher = UpdateMatcher(spark, workspace.path("job"))
    for updates in _replay_table(workspace, "dataset_updates", "received_at"):
        matcher.catch_up(
            *[updates.filter(col("dataset") == name) for name in CONSUMER_INPUTS]
        )
    return matcher.finish()


STREAM_UPDATE_PAIRS_SQL = f"""
WITH {_ON_TIME}
SELECT a.update_id AS a_update_id, a.tenant_id, a.updated_at AS a_updated_at,
    b.update_id AS b_update_id, b.updated_at AS b_updated_at
FROM (FROM on_time WHERE dataset = 'file_a') a
LEFT JOIN (FROM on_time WHERE dataset = 'file_b') b
    ON b.tenant_id = a.tenant_id AND b.updated_at BETWEEN a.updated_at AND a.updated_at + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY a.update_id ORDER BY b.updated_at, b.update_id) = 1
"""


def stream_merge_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order lines into the reporting table as they arrive."""
    workspace = Workspace(spark, data_dir)
    customers = workspace.read("customer_accounts")
    partition_values = {"purchase_year": year("purchase_date")}
    table = workspace.partitioned_copy("reporting_orders", partition_values)
    for lines in _replay_table(workspace, "order_feed", "arrived_at"):
        merged = orders.merge_order_stream(
            lines,
            customers,
            table,
            workspace.path("job"),
            partition_values=partition_values,
        )
    return merged.drop(*partition_values)


STREAM_MERGE_REPORTING_SQL = f"""
WITH {sql.CURRENT_ACCOUNTS_CTE}, lines AS (
    SELECT * REPLACE ({sql.parse_date_sql("purchase_date")} AS purchase_date), if(order_id IS NULL, line_id, NULL) AS alone
    FROM order_feed JOIN current_accounts USING (customer_id) WHERE amount > 150
), source AS (
    SELECT * REPLACE (
        first_value(customer_id) OVER last_line AS customer_id,
        first_value(customer_name) OVER last_line AS customer_name
    )
    FROM lines WINDOW last_line AS (PARTITION BY order_id, alone ORDER BY {sql.LATEST_FIRST_ORDER})
    QUALIFY row_number() OVER (PARTITION BY order_id, alone ORDER BY arrived_at, line_id) = 1
), {sql.MERGED_CTE}
SELECT * FROM merged
"""


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order stream, dropping resent lines and keeping corrections."""
    workspace = Workspace(spark, data_dir)
    for lines in _replay_table(workspace, "order_feed", "arrived_at"):
        deduplicated = orders.deduplicate_order_lines(lines, workspace.path("job"))
    return deduplicated


STREAM_DEDUP_ORDERS_SQL = """
SELECT * FROM order_feed
WINDOW same AS (PARTITION BY order_id, customer_id, purchase_date, amount ORDER BY arrived_at, line_id)
QUALIFY order_id IS NULL OR coalesce(arrived_at > lag(arrived_at) OVER same + INTERVAL 720 HOUR, true)
"""


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain revenue totals by purchase day and customer type, including late and corrected orders."""
    workspace = Workspace(spark, data_dir)
    customers = workspace.read("customer_accounts")
    for lines in _replay_table(workspace, "order_feed", "arrived_at"):
        totals = orders.maintain_daily_revenue(
            lines, customers, workspace.table("daily_revenue"), workspace.path("job")
        )
    return totals


STREAM_DAILY_REVENUE_SQL = f"""
WITH types AS (
    SELECT customer_id, max(type) AS type FROM customer_accounts GROUP BY customer_id
), counted AS (
    SELECT {sql.parse_date_sql("purchase_date")} AS purchase_day, type, amount
    FROM order_feed JOIN types USING (customer_id) WHERE amount > 150
    QUALIFY order_id IS NULL OR row_number() OVER (PARTITION BY order_id ORDER BY {sql.LATEST_FIRST_ORDER}) = 1
)
SELECT purchase_day, type, count(*) AS orders, {sql.total("amount")} AS revenue
FROM counted WHERE purchase_day IS NOT NULL GROUP BY 1, 2
"""


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per customer, when their running purchase total first exceeds 300."""
    workspace = Workspace(spark, data_dir)
    for lines in _replay_table(workspace, "order_feed", "arrived_at"):
        alerts = orders.alert_high_value(lines, workspace.path("job"))
    return alerts


STREAM_HIGH_VALUE_ALERTS_SQL = """
WITH counted AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_id ORDER BY arrived_at, line_id) = 1
), running AS (
    SELECT customer_id, line_id, arrived_at, CAST(sum(amount) OVER so_far AS DECIMAL(28,2)) AS running_total,
        count(*) OVER so_far AS orders
    FROM counted WINDOW so_far AS (PARTITION BY customer_id ORDER BY arrived_at, line_id)
)
SELECT * FROM running WHERE running_total > 300 QUALIFY orders = min(orders) OVER (PARTITION BY customer_id)
"""


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each arrival day's control totals once, as soon as the stream advances past that day."""
    workspace = Workspace(spark, data_dir)
    for lines in _replay_table(workspace, "order_feed", "arrived_at"):
        daily_totals = orders.close_days(lines, workspace.path("job"))
    # Rows are replayed in arrival order, so no day is restated.
    return daily_totals.drop("restated")


STREAM_CLOSED_DAYS_SQL = f"""
SELECT CAST(arrived_at AS DATE) AS run_day, count(*) AS lines, count(*) FILTER (amount > 150) AS large_lines,
    {sql.total("amount")} AS amount
FROM order_feed GROUP BY run_day QUALIFY run_day < max(run_day) OVER ()
"""


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order files as they arrive, keeping only the latest version of each path."""
    workspace = Workspace(spark, data_dir)
    for files in _replay_table(workspace, "order_files", "arrived_at"):
        lines = load_order_file_stream(
            files,
            workspace.table("order_lines"),
            workspace.table("quarantine"),
            workspace.path("job"),
        )
    return lines.select("file_path", "line_no", "file_id", *FILE_COLUMNS)


STREAM_ORDER_FILES_SQL = f"""
WITH {sql.FILE_LINES_CTE}, latest AS (
    SELECT file_id FROM order_files
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC, file_id DESC) = 1
)
SELECT file_path, line_no, file_id, order_id, customer_id, purchase_date, amount
FROM file_lines JOIN latest USING (file_id) WHERE problem IS NULL
"""


def stream_ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest users from a stream of API responses, once per request, and quarantine invalid responses."""
    workspace = Workspace(spark, data_dir)
    for responses in _replay_table(workspace, "api_responses", "fetched_at"):
        users = user_service.ingest_user_stream(
            responses,
            workspace.table("users"),
            workspace.table("quarantine"),
            workspace.path("job"),
        )
    return users


STREAM_INGEST_USERS_SQL = f"WITH {sql.RESPONSES_CTE} SELECT DISTINCT request_id, {sql.USER_COLUMNS} FROM complete_answers"


def stream_api_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user service outages as bursts of failed attempts per host."""
    workspace = Workspace(spark, data_dir)
    for responses in _replay_table(workspace, "api_responses", "fetched_at"):
        bursts = user_service.detect_failure_bursts(responses, workspace.path("job"))
    return bursts


STREAM_API_FAILURE_BURSTS_SQL = """
WITH failures AS (
    SELECT regexp_extract(url, '://([^/]*)', 1) AS host, fetched_at, request_id,
        fetched_at > lag(fetched_at) OVER (PARTITION BY host ORDER BY fetched_at) + INTERVAL 5 MINUTE AS after_pause
    FROM api_responses WHERE status IS DISTINCT FROM 200
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY host ORDER BY fetched_at) AS burst FROM failures
)
SELECT host, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS failures,
    count(DISTINCT request_id) AS requests
FROM numbered GROUP BY host, burst HAVING count(*) >= 3
"""


def _replay_table(
    workspace: Workspace, table: str, arrival_col: str
) -> Iterator[DataFrame]:
    return arrivals.replay_history(
        workspace.read(table), arrival_col, workspace.path("replay")
    )
