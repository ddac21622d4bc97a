"""Transform raw order lines into merge sources for the reporting table."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from tallymill.functions.dates import parse_date
from tallymill.operators.merge import Merge
from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.skew import lookup_join

Threshold = int | Decimal

# Business thresholds. Both are exclusive: an order of 150 is dropped, a total of 300 is not high-value.
MIN_AMOUNT = 150
MIN_TOTAL = 300

# Sort columns that define the arrival order of feed lines.
FEED_SORT_COLUMNS = ("arrived_at", "line_id")
REPORTING_COLUMNS = (
    "customer_id",
    "customer_name",
    "order_id",
    "purchase_date",
    "amount",
    "type",
)

# An existing order can be reassigned to another customer, but keeps its original date, amount and type.
REPORTING_MERGE = Merge(
    keys=["order_id"], update_columns=["customer_id", "customer_name"]
)
_INSERT_ONLY_COLUMNS = ("purchase_date", "amount", "type")


def filter_orders(orders: DataFrame, min_amount: Threshold = MIN_AMOUNT) -> DataFrame:
    """Keep orders above `min_amount`. Orders with a null amount are dropped."""
    return orders.filter(col("amount") > min_amount)


def join_orders_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to customers, returning one row per order and matching account row."""
    return _join_accounts(orders, customers).select(*REPORTING_COLUMNS)


def deduplicate_accounts(customers: DataFrame) -> DataFrame:
    """Keep the row with the greatest (name, type) per customer id, since the customer table has no primary key."""
    accounts = customers.select("customer_id", "customer_name", "type").dropna(
        subset="customer_id"
    )
    return max_row_per_key(accounts, ["customer_id"], ["customer_name", "type"])


def flag_known_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add `has_account` to each order, avoiding join fan-out from duplicate account rows."""
    known_customers = (
        customers.select("customer_id").distinct().withColumn("has_account", lit(True))
    )
    return lookup_join(orders, known_customers, ["customer_id"]).fillna(
        {"has_account": False}
    )


def build_merge_source(
    orders: DataFrame,
    customers: DataFrame,
    min_amount: Threshold = MIN_AMOUNT,
    sort_columns: Sequence[str] = FEED_SORT_COLUMNS,
) -> DataFrame:
    """Join lines above `min_amount` to their customer and keep the latest line per order by `sort_columns`.

    The result has the reporting table's columns plus `sort_columns`.
    """
    lines = _filter_and_join_lines(orders, customers, min_amount, sort_columns)
    latest_line = F.max(struct(*sort_columns, *REPORTING_COLUMNS))
    return with_parsed_date(_aggregate_per_order(lines, latest_line))


def build_daily_merge_source(
    orders: DataFrame, customers: DataFrame, min_amount: Threshold = MIN_AMOUNT
) -> DataFrame:
    """Build one merge source equivalent to merging each arrival day's `build_merge_source` result in order."""
    lines = _filter_and_join_lines(orders, customers, min_amount, FEED_SORT_COLUMNS)
    first_day_latest_key = struct(
        -unix_date(col("arrived_at").cast("date")), *FEED_SORT_COLUMNS
    )
    return _collapse_merges(
        lines, inserted=max_by(struct(*_INSERT_ONLY_COLUMNS), first_day_latest_key)
    )


def build_per_line_merge_source(
    orders: DataFrame, accounts: DataFrame, min_amount: Threshold = MIN_AMOUNT
) -> DataFrame:
    """Build one merge source equivalent to merging line by line. `accounts` must have one row per customer."""
    lines = _join_accounts(filter_orders(orders, min_amount), accounts)
    return _collapse_merges(
        lines,
        inserted=min_by(struct(*_INSERT_ONLY_COLUMNS), struct(*FEED_SORT_COLUMNS)),
    )


def _collapse_merges(lines: DataFrame, inserted: Column) -> DataFrame:
    """Collapse successive merges per order, taking the latest customer and the insert-only values of `inserted`."""
    update_columns = REPORTING_MERGE.update_columns
    latest = max_by(struct(*update_columns), struct(*FEED_SORT_COLUMNS))
    values = {name: latest[name] for name in update_columns} | {
        name: inserted[name] for name in _INSERT_ONLY_COLUMNS
    }
    row_expr = struct(
        [values.get(name, col(name)).alias(name) for name in REPORTING_COLUMNS]
    )
    return with_parsed_date(_aggregate_per_order(lines, row_expr))


def _aggregate_per_order(lines: DataFrame, row_expr: Column) -> DataFrame:
    """Aggregate each order with `row_expr` in a single pass, preserving every line with a null order id.

    Those lines are grouped only with their exact duplicates, which are counted and restored afterwards.
    """
    is_null_key = col("order_id").isNull()
    grouped = lines.groupBy("order_id", when(is_null_key, struct(*lines.columns)))
    aggregated = grouped.agg(
        row_expr.alias("row"), greatest(count_if(is_null_key), lit(1)).alias("copies")
    )
    return aggregated.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def with_parsed_date(orders: DataFrame) -> DataFrame:
    """Parse the `purchase_date` string as a date. Unparseable values become null."""
    return orders.withColumn("purchase_date", parse_date(col("purchase_date")))


def _filter_and_join_lines(
    orders: DataFrame,
    customers: DataFrame,
    min_amount: Threshold,
    sort_columns: Sequence[str],
) -> DataFrame:
    """Keep lines above `min_amount` and join them to their customer.

    The merge keeps only one row per order id, so lines with an id are joined to the deduplicated accounts. This
    avoids join fan-out for a customer with many lines and many account rows.
    """
    lines = filter_orders(orders, min_amount).select(
        *sort_columns, "order_id", "customer_id", "purchase_date", "amount"
    )
    deduped = deduplicate_accounts(customers)
    accounts = deduped.withColumn("keyed", lit(True)).union(
        customers.select(*deduped.columns, lit(False))
    )
    flagged = lines.withColumn("keyed", col("order_id").isNotNull())
    return lookup_join(flagged, accounts, ["customer_id", "keyed"], "inner").drop(
        "keyed"
    )


def _join_accounts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup_join(
        orders,
        customers.select("customer_id", "customer_name", "type"),
        ["customer_id"],
        "inner",
    )
