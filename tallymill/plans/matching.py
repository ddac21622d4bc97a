"""Entity resolution for customer accounts and user logins."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import matching
from tallymill.plans.workspace import read_input, read_inputs


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer names one edit apart, which may indicate duplicate accounts."""
    return matching.find_similar_customer_names(
        read_input(spark, data_dir, "customer_accounts")
    )


def user_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user records into identities linked by shared usernames or emails."""
    return matching.resolve_user_identities(read_input(spark, data_dir, "stored_users"))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that are linked by reassigned orders."""
    feed, reporting = read_inputs(spark, data_dir, "order_feed", "reporting_orders")
    columns = ["customer_id", "order_id"]
    return matching.link_customer_accounts(
        feed.select(columns).union(reporting.select(columns))
    )
