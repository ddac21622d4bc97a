"""Ingestion and data quality checks for order files and the order feed."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.jobs import feed_quality, order_files
from tallymill.jobs.daily_loads import DailyPartitionStore
from tallymill.jobs.orders import FEED_SORT_COLUMNS
from tallymill.operators.ranking import preview
from tallymill.plans import sql_parts as sql
from tallymill.plans.workspace import Workspace, read_input, read_inputs

SCHEDULE_START = date(2023, 1, 1)
SCHEDULE_AS_OF = datetime(2024, 3, 19, 21, 30)


def load_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order files into a typed table, quarantine invalid lines and return the outcome of every data line."""
    workspace = Workspace(spark, data_dir)
    files = workspace.read("order_files")
    return order_files.load_order_files(
        files,
        workspace.table("order_lines"),
        workspace.table("quarantine"),
        workspace.run_id,
    )


LOAD_ORDER_FILES_SQL = f"""
WITH {sql.FILE_LINES_CTE}
SELECT file_id, line_no, order_id, customer_id, purchase_date, amount, problem FROM file_lines
"""


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each order file and compute its control totals before loading."""
    return order_files.audit_order_files(read_input(spark, data_dir, "order_files"))


ORDER_FILE_AUDIT_SQL = f"""
WITH {sql.FILE_LINES_CTE}
SELECT f.file_id, f.file_path,
    CASE WHEN coalesce(content, '') = '' THEN 'empty' WHEN usable THEN 'ok' ELSE 'bad_header' END AS verdict,
    count(line_no) AS data_lines, count(line_no) - count(problem) AS good_lines, {sql.total("amount")} AS amount
FROM order_files f LEFT JOIN headers USING (file_id) LEFT JOIN file_lines USING (file_id)
GROUP BY 1, 2, 3
"""


def infer_order_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each order file."""
    return order_files.infer_file_schemas(read_input(spark, data_dir, "order_files"))


INFER_ORDER_FILE_SCHEMAS_SQL = rf"""
WITH {sql.FILE_LINES_CTE}, header_columns AS (
    SELECT file_id, len(names) AS width, generate_subscripts(names, 1) AS position, unnest(names) AS column_name
    FROM headers
), cells AS (
    SELECT c.*, nullif(l.fields[position], '') AS value
    FROM header_columns c
    LEFT JOIN split_lines l ON l.file_id = c.file_id AND l.line_no > 1 AND len(l.fields) = c.width
)
SELECT file_id, CAST(position AS INT) AS position, column_name, count(value) AS filled, CASE
    WHEN count(value) = 0 THEN 'empty'
    WHEN bool_and(regexp_full_match(value, '-?[0-9]{{1,18}}')) THEN 'integer'
    WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
    WHEN count({sql.parse_timestamp_sql("value")}) = count(value) THEN 'date'
    ELSE 'string'
END AS inferred_type
FROM cells GROUP BY 1, 2, 3
"""


def compare_files_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order in the files against the feed, flagging missing orders and mismatched columns."""
    return order_files.compare_with_feed(
        *read_inputs(spark, data_dir, "order_files", "order_feed")
    )


COMPARE_FILES_WITH_FEED_SQL = f"""
WITH {sql.FILE_LINES_CTE}, filed AS (
    SELECT *, {sql.parse_date_sql("purchase_date")} AS day FROM file_lines WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
), fed AS (
    SELECT *, {sql.parse_date_sql("purchase_date")} AS day FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.LATEST_FIRST_ORDER}) = 1
), compared AS (
    SELECT order_id, file_id, line_no, line_id, CASE WHEN line_id IS NOT NULL THEN nullif(concat_ws(',',
        CASE WHEN filed.customer_id IS DISTINCT FROM fed.customer_id THEN 'customer_id' END,
        CASE WHEN filed.day IS DISTINCT FROM fed.day THEN 'purchase_date' END,
        CASE WHEN filed.amount IS DISTINCT FROM fed.amount THEN 'amount' END
    ), '') END AS differences
    FROM filed LEFT JOIN fed USING (order_id)
)
SELECT order_id, file_id, line_no, line_id,
    CASE WHEN line_id IS NULL THEN 'not_in_feed' WHEN differences IS NULL THEN 'same' ELSE 'different' END AS outcome,
    differences
FROM compared
"""


def repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered order files and stale user CSV files that duplicate an earlier file's content."""
    orders, users = read_inputs(spark, data_dir, "order_files", "user_csv_files")
    duplicate_order_files = feed_quality.find_duplicate_files(
        orders, "arrived_at"
    ).select(lit("orders").alias("source"), "*")
    return duplicate_order_files.union(
        feed_quality.find_duplicate_files(users, "written_at").select(lit("users"), "*")
    )


REPEATED_FILES_SQL = """
WITH files AS (
    SELECT 'orders' AS source, file_id, arrived_at, content FROM order_files
    UNION ALL SELECT 'users', file_id, written_at, content FROM user_csv_files
)
SELECT source, file_id, first_value(file_id) OVER same AS first_file_id, row_number() OVER same - 1 AS repeat_no,
    length(content) AS chars
FROM files WHERE content <> ''
WINDOW same AS (PARTITION BY source, content ORDER BY arrived_at, file_id)
QUALIFY repeat_no > 0
"""


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two lines of the order feed."""
    return preview(read_input(spark, data_dir, "order_feed"), 2, FEED_SORT_COLUMNS)


PREVIEW_ORDERS_SQL = "SELECT * FROM order_feed ORDER BY arrived_at, line_id LIMIT 2"


def parse_purchase_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each order line's purchase date string and flag invalid values."""
    return feed_quality.read_purchase_dates(read_input(spark, data_dir, "order_feed"))


PARSE_PURCHASE_DATES_SQL = f"""
WITH parsed AS (SELECT *, {sql.parse_timestamp_sql("purchase_date")} AS date FROM order_feed)
SELECT line_id, date, CAST(year(date) AS INT) AS year, CASE
    WHEN purchase_date IS NULL THEN 'missing'
    WHEN date IS NULL THEN 'invalid'
    WHEN purchase_date LIKE '%/%' THEN 'slash'
    WHEN purchase_date LIKE '%:%' THEN 'timestamp'
    ELSE 'iso'
END AS date_form
FROM parsed
"""


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent and corrected orders in the feed, keeping the latest version of each."""
    return feed_quality.get_latest_order_versions(
        read_input(spark, data_dir, "order_feed")
    )


LATEST_ORDER_VERSIONS_SQL = f"""
SELECT *, count(*) OVER whole AS deliveries,
    count(DISTINCT (customer_id, purchase_date, amount)) OVER whole AS versions,
    min(arrived_at) OVER whole AS first_arrived_at
FROM order_feed WHERE order_id IS NOT NULL
WINDOW whole AS (PARTITION BY order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.LATEST_FIRST_ORDER}) = 1
"""


def order_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late and resent order lines per arrival date."""
    return feed_quality.compute_daily_feed_quality(
        *read_inputs(spark, data_dir, "order_feed", "customer_accounts")
    )


ORDER_FEED_QUALITY_SQL = f"""
WITH lines AS (
    SELECT *, CAST(arrived_at AS DATE) AS arrival_day, {sql.parse_date_sql("purchase_date")} AS purchase_day,
        EXISTS (FROM customer_accounts c WHERE c.customer_id = f.customer_id) AS has_account,
        row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, line_id) AS delivery
    FROM order_feed f
)
SELECT arrival_day, count(*) AS lines,
    count(*) FILTER (order_id IS NULL) AS no_order_id,
    count(*) FILTER (customer_id IS NULL) AS no_customer_id,
    count(*) FILTER (amount IS NULL) AS no_amount,
    count(customer_id) FILTER (NOT has_account) AS unknown_customer,
    count(*) FILTER (amount <= 0) AS not_positive,
    count(*) FILTER (purchase_day IS NULL) AS bad_date,
    count(*) FILTER (arrival_day - purchase_day > 1) AS late,
    count(order_id) FILTER (delivery > 1) AS resent
FROM lines GROUP BY arrival_day
"""


def daily_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load without catch-up, writing only the partition for the latest complete day."""
    workspace = Workspace(spark, data_dir)
    store = DailyPartitionStore(spark, workspace.path("days"))
    store.load_due_days(workspace.read("order_feed"), SCHEDULE_START, SCHEDULE_AS_OF)
    return store.lines()


DAILY_INCREMENT_SQL = "SELECT CAST(arrived_at AS DATE) AS run_day, * FROM order_feed WHERE run_day = DATE '2024-03-18'"


def daily_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every complete day since the schedule start and return totals per daily partition."""
    workspace = Workspace(spark, data_dir)
    store = DailyPartitionStore(spark, workspace.path("days"))
    store.load_due_days(
        workspace.read("order_feed"), SCHEDULE_START, SCHEDULE_AS_OF, catchup=True
    )
    return store.summary()


DAILY_CATCHUP_SQL = f"""
WITH days AS (
    SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-03-18', INTERVAL 1 DAY)) AS DATE) AS run_day
)
SELECT run_day, count(line_id) AS lines, count(*) FILTER (amount > 150) AS large_lines,
    {sql.total("amount")} AS amount
FROM days LEFT JOIN order_feed ON CAST(arrived_at AS DATE) = run_day GROUP BY run_day
"""
