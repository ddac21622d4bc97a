"""Revenue and customer reports."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import customer_reports, revenue_reports
from tallymill.plans import sql_parts as sql
from tallymill.plans.workspace import read_input

MIN_AMOUNTS_TO_TRY = (0, 100, 150, 200, 300)
MIN_TOTALS_TO_TRY = (300, 1000, 5000)

_DATED = "dated AS (SELECT * FROM reporting_orders WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL)"


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers and revenue by customer type, year and month, with subtotals and a grand total."""
    return revenue_reports.compute_revenue_rollup(
        read_input(spark, data_dir, "reporting_orders")
    )


REVENUE_ROLLUP_SQL = f"""
WITH rows AS (
    SELECT *, CAST(year(purchase_date) AS INT) AS year, CAST(month(purchase_date) AS INT) AS month
    FROM reporting_orders
)
SELECT CASE grouping(type, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'type' ELSE 'all' END
        AS level,
    type, year, month, count(*) AS orders, count(DISTINCT customer_id) AS customers,
    {sql.total("amount")} AS revenue
FROM rows GROUP BY ROLLUP (type, year, month) HAVING count(*) > 0
"""


def top_customers_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue per year and customer type, with their share of the group's revenue."""
    return revenue_reports.get_top_customers_per_year(
        read_input(spark, data_dir, "reporting_orders")
    )


TOP_CUSTOMERS_PER_YEAR_SQL = f"""
WITH {_DATED}, totals AS (
    SELECT CAST(year(purchase_date) AS INT) AS year, type, customer_id, {sql.total("amount")} AS total_amount
    FROM dated WHERE amount IS NOT NULL AND type IS NOT NULL GROUP BY 1, 2, 3
)
SELECT year, type,
    CAST(row_number() OVER (PARTITION BY year, type ORDER BY total_amount DESC, customer_id) AS INT) AS place,
    customer_id, total_amount,
    CAST(total_amount AS DOUBLE) / nullif(sum(total_amount) OVER (PARTITION BY year, type), 0) AS share
FROM totals QUALIFY place <= 10
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    return revenue_reports.compute_cohort_retention(
        read_input(spark, data_dir, "reporting_orders")
    )


COHORT_RETENTION_SQL = f"""
WITH {_DATED}, cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(purchase_date)) AS DATE) AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dated GROUP BY customer_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, purchase_date) AS INT) AS months_since,
    count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
    {sql.total("amount")} AS revenue
FROM dated JOIN cohorts USING (customer_id) GROUP BY 1, 2, 4
"""


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate how alternative order amount and high-value thresholds would affect the report."""
    feed = read_input(spark, data_dir, "order_feed")
    return revenue_reports.simulate_thresholds(
        feed, MIN_AMOUNTS_TO_TRY, MIN_TOTALS_TO_TRY
    )


THRESHOLD_WHAT_IF_SQL = " UNION ALL ".join(f"""
    SELECT {min_amount} AS min_amount, {min_total} AS min_total, CAST(coalesce(sum(n), 0) AS BIGINT) AS orders,
        {sql.total("spent")} AS revenue, count(*) AS customers,
        count(*) FILTER (spent > {min_total}) AS high_value_customers,
        {sql.total(f"if(spent > {min_total}, spent, 0)")} AS high_value_revenue
    FROM (
        SELECT count(*) AS n, sum(amount) AS spent
        FROM (
            SELECT * FROM order_feed
            WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND amount > {min_amount}
            QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {sql.LATEST_FIRST_ORDER}) = 1
        )
        GROUP BY customer_id
    )
    """ for min_amount in MIN_AMOUNTS_TO_TRY for min_total in MIN_TOTALS_TO_TRY)


def customer_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's yearly average purchase, total spend and year-over-year growth."""
    return customer_reports.compute_year_over_year(
        read_input(spark, data_dir, "reporting_orders")
    )


CUSTOMER_YEAR_OVER_YEAR_SQL = f"""
WITH {_DATED}, years AS (
    SELECT customer_id, CAST(year(purchase_date) AS INT) AS year, count(*) AS orders,
        CAST({sql.rounded_mean_sql(6)} AS DECIMAL(22,6)) AS avg_purchase_per_year, {sql.total("amount")} AS year_total
    FROM dated GROUP BY 1, 2
)
SELECT y.*, p.year_total AS previous_total,
    CASE WHEN p.year_total > 0 THEN CAST(y.year_total - p.year_total AS DOUBLE) / p.year_total END AS growth
FROM years y LEFT JOIN years p ON p.customer_id = y.customer_id AND p.year = y.year - 1
"""


def trailing_year_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's trailing 365-day and cumulative spend as of each purchase date."""
    return customer_reports.compute_trailing_spend(
        read_input(spark, data_dir, "reporting_orders")
    )


TRAILING_YEAR_SPEND_SQL = f"""
WITH {_DATED}, days AS (
    SELECT customer_id, purchase_date, {sql.total("amount")} AS day_amount FROM dated GROUP BY 1, 2
)
SELECT d.customer_id, d.purchase_date, d.day_amount,
    {sql.total("if(d.purchase_date - e.purchase_date <= 364, e.day_amount, 0)")} AS trailing_amount,
    {sql.total("e.day_amount")} AS running_amount, running_amount > 300 AS high_value
FROM days d JOIN days e ON e.customer_id = d.customer_id AND e.purchase_date <= d.purchase_date
GROUP BY 1, 2, 3
"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customer_reports.compute_rfm_scores(
        read_input(spark, data_dir, "reporting_orders")
    )


CUSTOMER_RFM_SCORES_SQL = f"""
WITH {_DATED}, customers AS (
    SELECT customer_id, max(purchase_date) AS last_purchase, count(*) AS orders,
        {sql.total("amount")} AS total_amount
    FROM dated GROUP BY customer_id
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS INT) AS money_score
FROM customers
"""


def customer_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each customer's name and type history with validity periods (SCD Type 2)."""
    return customer_reports.build_name_history(
        read_input(spark, data_dir, "reporting_orders")
    )


CUSTOMER_NAME_HISTORY_SQL = f"""
WITH {_DATED}, days AS (
    SELECT * FROM dated
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, purchase_date ORDER BY customer_name DESC NULLS LAST, type DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM days WINDOW by_day AS (PARTITION BY customer_id ORDER BY purchase_date)
    QUALIFY row_number() OVER by_day = 1
        OR customer_name IS DISTINCT FROM lag(customer_name) OVER by_day
        OR type IS DISTINCT FROM lag(type) OVER by_day
)
SELECT customer_id, CAST(row_number() OVER by_day AS INT) AS version, customer_name, type,
    purchase_date AS valid_from, lead(purchase_date) OVER by_day AS valid_to
FROM changes WINDOW by_day AS (PARTITION BY customer_id ORDER BY purchase_date)
"""
