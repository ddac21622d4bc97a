"""Reports on revenue across customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    grouping,
    inline,
    lit,
    month,
    months_between,
    struct,
    when,
    year,
)

from tallymill.functions.dates import month_start
from tallymill.functions.money import safe_divide, sum_amounts
from tallymill.jobs.orders import FEED_SORT_COLUMNS, filter_orders
from tallymill.operators.ranking import max_row_per_key, top_n_per_group
from tallymill.operators.sizes import repartition_for_sort
from tallymill.operators.skew import find_hot_keys


def compute_revenue_rollup(reporting: DataFrame) -> DataFrame:
    """Roll up order count, customer count and revenue by type, year and month, with subtotals.

    `level` ('month', 'year', 'type' or 'all') distinguishes a subtotal from a group whose type or date is null.
    """
    level = (
        when(grouping("month") == 0, "month")
        .when(grouping("year") == 0, "year")
        .when(grouping("type") == 0, "type")
        .otherwise("all")
    )
    return (
        reporting.withColumns(
            {"year": year("purchase_date"), "month": month("purchase_date")}
        )
        .rollup("type", "year", "month")
        .agg(
            level.alias("level"),
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            sum_amounts("amount").alias("revenue"),
        )
        .select("level", "type", "year", "month", "orders", "customers", "revenue")
    )


def get_top_customers_per_year(reporting: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` customers by revenue per year and customer type, with their `share` of the group total."""
    group_keys = ["year", "type"]
    totals = (
        reporting.dropna(subset=["customer_id", "purchase_date", "amount", "type"])
        .groupBy(year("purchase_date").alias("year"), "type", "customer_id")
        .agg(sum_amounts("amount").alias("total_amount"))
    )
    revenue = totals.groupBy(group_keys).agg(F.sum("total_amount").alias("revenue"))
    top_customers = top_n_per_group(
        totals, group_keys, [desc("total_amount"), asc("customer_id")], n
    )
    share = safe_divide(col("total_amount"), col("revenue")).alias("share")
    return top_customers.join(revenue, group_keys).select(
        *group_keys, "place", "customer_id", "total_amount", share
    )


def compute_cohort_retention(reporting: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first purchase month."""
    active_months = (
        reporting.dropna(subset=["customer_id", "purchase_date"])
        .groupBy("customer_id", month_start(col("purchase_date")).alias("month"))
        .agg(F.sum("amount").alias("amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    activity = active_months.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), sum_amounts("amount").alias("revenue")
    )
    # Every customer is active in their first month, so the maximum monthly count is the cohort size.
    cohorts = activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        retention,
        "revenue",
    )


def simulate_thresholds(
    feed: DataFrame, min_amounts: Sequence[int], min_totals: Sequence[int]
) -> DataFrame:
    """Compute order and high-value customer metrics for all combinations of the two thresholds at once.

    Each order is represented by its latest line above `min_amount`, so each threshold may select a different line.
    """
    total = col("total")
    lines = filter_orders(
        feed.dropna(subset=["order_id", "customer_id"]), min(min_amounts)
    )
    customer_totals = (
        _get_latest_lines_per_threshold(lines, min_amounts)
        .groupBy("min_amount", "customer_id")
        .agg(count("*").alias("orders"), F.sum("amount").alias("total"))
    )
    high_value_aggs = [
        struct(
            lit(min_total).alias("min_total"),
            count_if(total > min_total).alias("high_value_customers"),
            sum_amounts(when(total > min_total, total)).alias("high_value_revenue"),
        )
        for min_total in min_totals
    ]
    amount_thresholds = feed.sparkSession.range(1).select(
        explode(lit(list(min_amounts))).alias("min_amount")
    )
    results = (
        customer_totals.unionByName(amount_thresholds, allowMissingColumns=True)
        .groupBy("min_amount")
        .agg(
            coalesce(F.sum("orders"), lit(0)).alias("orders"),
            sum_amounts(total).alias("revenue"),
            count("customer_id").alias("customers"),
            array(high_value_aggs).alias("high_value"),
        )
        .select("*", inline("high_value"))
    )
    metric_columns = (
        "orders",
        "revenue",
        "customers",
        "high_value_customers",
        "high_value_revenue",
    )
    return results.select("min_amount", "min_total", *metric_columns)


def _get_latest_lines_per_threshold(
    lines: DataFrame, min_amounts: Sequence[int]
) -> DataFrame:
    """For each `min_amount`, return the latest line per order that exceeds it.

    Each line is shuffled and sorted once, regardless of how many thresholds it exceeds.
    """
    amount = col("amount")
    sort_columns = (*FEED_SORT_COLUMNS, "customer_id", "amount")
    candidates = _reduce_skewed_orders(
        lines.select("order_id", *sort_columns), min_amounts
    )
    latest_first_window = Window.partitionBy("order_id").orderBy(
        *map(desc, sort_columns)
    )
    max_later_amount = F.max(amount).over(
        latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    min_amount = col("min_amount")
    later_amount = col("later_amount")
    return (
        repartition_for_sort(candidates, "order_id")
        .select("customer_id", "amount", max_later_amount.alias("later_amount"))
        .withColumn("min_amount", explode(lit(list(min_amounts))))
        .filter(
            (amount > min_amount)
            & (later_amount.isNull() | (later_amount <= min_amount))
        )
    )


def _reduce_skewed_orders(lines: DataFrame, min_amounts: Sequence[int]) -> DataFrame:
    """For orders with too many lines for one task, keep only the latest line per set of exceeded thresholds."""
    hot_keys = find_hot_keys(lines, ["order_id"])
    if not hot_keys:
        return lines
    is_hot = hot_keys.parts() > 1
    threshold_flags = array([col("amount") > min_amount for min_amount in min_amounts])
    latest = max_row_per_key(
        lines.filter(is_hot).withColumn("passed", threshold_flags),
        ["order_id", "passed"],
        FEED_SORT_COLUMNS,
    )
    return lines.filter(~is_hot).union(latest.drop("passed"))
