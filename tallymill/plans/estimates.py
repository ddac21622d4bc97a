"""Approximate analytics based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import estimates
from tallymill.operators.sketches import build_bloom_filter
from tallymill.plans.workspace import Workspace, read_input
from tallymill.sources.tables import save_table


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 30-day distinct buyer counts from persisted daily sketches."""
    workspace = Workspace(spark, data_dir)
    sketches = save_table(
        estimates.build_daily_buyer_sketches(workspace.read("order_feed")),
        workspace.table("daily_buyers"),
    )
    return estimates.estimate_rolling_buyers(sketches)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the order job's inputs with row, null and approximate distinct counts."""
    table_names = ("order_feed", "customer_accounts", "reporting_orders")
    return estimates.profile_columns(
        {name: read_input(spark, data_dir, name) for name in table_names}
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order amounts per customer type and year."""
    return estimates.estimate_amount_quantiles(
        read_input(spark, data_dir, "reporting_orders")
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly heavy hitters: customers with at least 0.5% of the month's order lines."""
    return estimates.find_frequent_customers(read_input(spark, data_dir, "order_feed"))


def approx_known_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders that may already be in the reporting table, using a persisted Bloom filter of its order IDs."""
    workspace = Workspace(spark, data_dir)
    bloom_filter = save_table(
        build_bloom_filter(workspace.read("reporting_orders"), "order_id"),
        workspace.table("order_keys"),
    )
    return estimates.flag_maybe_known_orders(workspace.read("order_feed"), bloom_filter)


def audit_sample_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 1% random sample of order lines, stratified by month."""
    return estimates.sample_for_audit(read_input(spark, data_dir, "order_feed"))
