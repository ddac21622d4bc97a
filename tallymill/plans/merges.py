"""Plans that merge the order feed into the reporting table and audit the merge."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from tallymill.jobs import merge_audit, reporting_upkeep
from tallymill.jobs.orders import REPORTING_MERGE, build_merge_source
from tallymill.operators.merge import Merge
from tallymill.plans import sql_parts as sql
from tallymill.plans.workspace import Workspace, read_inputs
from tallymill.sources.table_writes import Batch, merge_into_table

_MERGE_INPUTS = ("order_feed", "customer_accounts", "reporting_orders")


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders into the reporting table, updating only the customer ID and name on matched rows."""
    return _merge_and_read_table(Workspace(spark, data_dir), REPORTING_MERGE)


MERGE_UPSERT_SQL = f"WITH {sql.FEED_SOURCE_CTE}, {sql.MERGED_CTE} SELECT * FROM merged"


def merge_into_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into a reporting table partitioned by purchase year, rewriting only the affected partitions."""
    workspace = Workspace(spark, data_dir)
    partition_exprs = {"purchase_year": year("purchase_date")}
    table = workspace.partitioned_copy("reporting_orders", partition_exprs)
    source = build_merge_source(
        workspace.read("order_feed"), workspace.read("customer_accounts")
    ).withColumns(partition_exprs)
    merge_into_table(source, table, REPORTING_MERGE, Batch(workspace.run_id))
    return spark.table(table)


MERGE_INTO_PARTITIONS_SQL = f"SELECT *, CAST(year(purchase_date) AS INT) AS purchase_year FROM ({MERGE_UPSERT_SQL})"


def merge_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge, leaving existing orders in the reporting table unchanged."""
    return _merge_and_read_table(
        Workspace(spark, data_dir), replace(REPORTING_MERGE, update_columns=())
    )


MERGE_IGNORE_SQL = f"""
WITH {sql.FEED_SOURCE_CTE}, {sql.MERGED_CTE}
SELECT * FROM reporting_orders UNION ALL SELECT {sql.REPORTING_COLUMNS} FROM inserted
"""


def merge_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge with the same column list for updates and inserts, so new rows have only a customer ID and name."""
    merge = replace(REPORTING_MERGE, insert_columns=REPORTING_MERGE.update_columns)
    return _merge_and_read_table(Workspace(spark, data_dir), merge)


MERGE_LISTED_COLUMNS_SQL = f"""
WITH {sql.FEED_SOURCE_CTE}, {sql.MERGED_CTE}
SELECT * FROM updated UNION ALL BY NAME SELECT customer_id, customer_name FROM inserted
"""


def merge_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the reporting table as if the merge had run once per arrival date."""
    workspace = Workspace(spark, data_dir)
    table = workspace.link("reporting_orders")
    feed = workspace.read("order_feed")
    # The feed in data_dir is static, so its last day can also be treated as complete.
    if last_day := feed.agg(F.max("arrived_at").cast("date")).first()[0]:
        reporting_upkeep.merge_days(
            feed, workspace.read("customer_accounts"), table, last_day
        )
    return spark.table(table)


MERGE_DAILY_RUNS_SQL = f"""
WITH {sql.joined_cte("order_feed")}, daily AS (
    SELECT * FROM joined WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, CAST(arrived_at AS DATE)
        ORDER BY {sql.LATEST_FIRST_ORDER}, customer_name DESC NULLS LAST, type DESC NULLS LAST
    ) = 1
), source AS (
    SELECT * REPLACE (
        first_value(customer_id) OVER last_day AS customer_id,
        first_value(customer_name) OVER last_day AS customer_name
    )
    FROM daily WINDOW last_day AS (PARTITION BY order_id ORDER BY arrived_at DESC)
    QUALIFY arrived_at = min(arrived_at) OVER (PARTITION BY order_id)
    UNION ALL SELECT * FROM joined WHERE order_id IS NULL
), {sql.MERGED_CTE}
SELECT * FROM merged
"""


def merge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order IDs in the merge source or target."""
    return merge_audit.find_merge_conflicts(
        *read_inputs(spark, data_dir, *_MERGE_INPUTS)
    )


MERGE_CONFLICTS_SQL = f"""
WITH {sql.joined_cte("order_feed")}, sides AS (
    SELECT order_id, line_id, customer_id FROM joined UNION ALL BY NAME SELECT order_id FROM reporting_orders
)
SELECT order_id, count(line_id) AS source_rows, count(DISTINCT line_id) AS source_lines,
    count(DISTINCT customer_id) AS source_customers, count(*) - count(line_id) AS target_rows
FROM sides WHERE order_id IS NOT NULL GROUP BY order_id HAVING source_rows > 1 OR target_rows > 1
"""


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of the merge's inserts and updates, with old and new values."""
    feed, customers, reporting = read_inputs(spark, data_dir, *_MERGE_INPUTS)
    return merge_audit.build_merge_change_log(
        build_merge_source(feed, customers), reporting
    )


MERGE_CHANGE_LOG_SQL = f"""
WITH {sql.FEED_SOURCE_CTE}
SELECT if(r.order_id IS NULL, 'insert', 'update') AS change_kind, s.order_id, s.line_id,
    r.customer_id AS old_customer_id, r.customer_name AS old_customer_name,
    s.customer_id AS new_customer_id, s.customer_name AS new_customer_name,
    if(r.order_id IS NULL, s.amount, r.amount) AS amount
FROM source s LEFT JOIN reporting_orders r ON r.order_id = s.order_id
WHERE r.order_id IS NULL
    OR r.customer_id IS DISTINCT FROM s.customer_id OR r.customer_name IS DISTINCT FROM s.customer_name
"""


def merge_lost_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount and date corrections in the feed that the merge does not apply to existing orders."""
    return merge_audit.find_unapplied_corrections(
        *read_inputs(spark, data_dir, "order_feed", "reporting_orders")
    )


MERGE_LOST_CORRECTIONS_SQL = f"""
WITH latest AS (
    SELECT order_id, line_id, {sql.parse_date_sql("purchase_date")} AS feed_date, amount AS feed_amount FROM order_feed
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.LATEST_FIRST_ORDER}) = 1
)
SELECT order_id, line_id, purchase_date AS stored_date, feed_date, amount AS stored_amount, feed_amount,
    CAST(CAST(feed_amount AS DECIMAL(19,2)) - amount AS DECIMAL(19,2)) AS amount_gap
FROM reporting_orders JOIN latest USING (order_id)
WHERE purchase_date IS DISTINCT FROM feed_date OR amount IS DISTINCT FROM feed_amount
"""


def order_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the line counts and amounts dropped, matched or inserted at each step of the order job."""
    return merge_audit.reconcile_order_lines(
        *read_inputs(spark, data_dir, *_MERGE_INPUTS)
    )


ORDER_LINE_ACCOUNTING_SQL = f"""
WITH screened AS (
    SELECT *, CASE
        WHEN amount IS NULL OR amount <= 150 THEN 'filtered'
        WHEN NOT EXISTS (FROM customer_accounts c WHERE c.customer_id = f.customer_id) THEN 'no_customer'
    END AS dropped
    FROM order_feed f
), fates AS (
    SELECT *, CASE
        WHEN dropped IS NOT NULL THEN dropped
        WHEN order_id IS NULL THEN 'inserted'
        WHEN row_number() OVER (PARTITION BY order_id, dropped ORDER BY {sql.LATEST_FIRST_ORDER}) > 1
        THEN 'superseded'
        WHEN order_id IN (SELECT order_id FROM reporting_orders) THEN 'matched'
        ELSE 'inserted'
    END AS fate
    FROM screened
)
SELECT CAST(date_trunc('month', arrived_at) AS DATE) AS arrival_month, fate, count(*) AS lines,
    {sql.total("amount")} AS amount
FROM fates GROUP BY 1, 2
"""


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List large orders dropped by the customer join, suggesting IDs that match after normalization."""
    return merge_audit.find_unmatched_orders(
        *read_inputs(spark, data_dir, "order_feed", "customer_accounts")
    )


_SPELLING = "translate(trim(customer_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
UNMATCHED_ORDERS_SQL = f"""
WITH spellings AS (
    SELECT {_SPELLING} AS spelling, min(customer_id) AS suggested_id FROM customer_accounts GROUP BY 1
)
SELECT line_id, order_id, customer_id, amount,
    CASE WHEN customer_id IS NULL THEN 'null_id' WHEN suggested_id IS NULL THEN 'unknown' ELSE 'spelling' END
        AS reason,
    suggested_id
FROM order_feed f LEFT JOIN spellings ON spelling = {_SPELLING}
WHERE amount > 150 AND NOT EXISTS (FROM customer_accounts c WHERE c.customer_id = f.customer_id)
"""


def refresh_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update customer totals from the merge change log and classify high-value status transitions."""
    workspace = Workspace(spark, data_dir)
    table = workspace.table("customer_totals")
    reporting_upkeep.store_customer_totals(workspace.read("reporting_orders"), table)
    reporting_upkeep.apply_changes_to_totals(
        merge_change_log(spark, data_dir), table, Batch(workspace.run_id)
    )
    return reporting_upkeep.classify_high_value_transitions(spark.table(table))


REFRESH_CUSTOMER_TOTALS_SQL = f"""
WITH {sql.FEED_SOURCE_CTE}, {sql.MERGED_CTE}, both_times AS (
    SELECT customer_id, amount AS earlier FROM reporting_orders
    UNION ALL BY NAME SELECT customer_id, amount AS later FROM merged
)
SELECT customer_id, {sql.total("earlier")} AS total_before, {sql.total("later")} AS total_after,
    if(total_before > 300, if(total_after > 300, 'stayed', 'left'), if(total_after > 300, 'entered', 'below'))
        AS movement
FROM both_times WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def refresh_customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stale customer names and types throughout the reporting table."""
    workspace = Workspace(spark, data_dir)
    return reporting_upkeep.refresh_customer_details(
        workspace.read("customer_accounts"), workspace.link("reporting_orders")
    )


REFRESH_CUSTOMER_DETAILS_SQL = f"""
WITH {sql.CURRENT_ACCOUNTS_CTE}
SELECT r.* REPLACE (
        if(c.customer_id IS NULL, r.customer_name, c.customer_name) AS customer_name,
        if(c.customer_id IS NULL, r.type, c.type) AS type
    ),
    c.customer_id IS NOT NULL
        AND (c.customer_name IS DISTINCT FROM r.customer_name OR c.type IS DISTINCT FROM r.type) AS changed
FROM reporting_orders r LEFT JOIN current_accounts c ON c.customer_id = r.customer_id
"""


def _merge_and_read_table(workspace: Workspace, merge: Merge) -> DataFrame:
    table = workspace.link("reporting_orders")
    source = build_merge_source(
        workspace.read("order_feed"), workspace.read("customer_accounts")
    )
    merge_into_table(source, table, merge, Batch(workspace.run_id))
    return workspace.spark.table(table)
