"""Data quality checks for resends, corrections and invalid records in sender feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    length,
    lit,
    sha2,
    unhex,
    when,
)

from tallymill.functions.dates import (
    detect_date_format,
    extract_year,
    interval_literal,
    parse_timestamp,
)
from tallymill.jobs.orders import (
    FEED_SORT_COLUMNS,
    flag_known_customers,
    with_parsed_date,
)
from tallymill.operators.ordered import in_order
from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.sizes import prefilter_by_keys

# Lines that match on these columns are the same version of an order.
ORDER_VERSION_COLUMNS = ("order_id", "customer_id", "purchase_date", "amount")


def read_purchase_dates(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Return each line's parsed purchase `date`, its `year`, and the detected format as `date_form`."""
    raw_date = col("purchase_date")
    parsed_date = col("date")
    return feed.withColumn("date", parse_timestamp(raw_date, strict=strict)).select(
        "line_id",
        parsed_date,
        extract_year(parsed_date).alias("year"),
        detect_date_format(raw_date, parsed_date).alias("date_form"),
    )


def get_latest_order_versions(feed: DataFrame) -> DataFrame:
    """Return the latest line for each order, with its number of `deliveries` and distinct `versions`."""
    versions = max_row_per_key(
        feed.dropna(subset="order_id"),
        ORDER_VERSION_COLUMNS,
        FEED_SORT_COLUMNS,
        lines=count("*"),
        earliest=F.min("arrived_at"),
    )
    orders = max_row_per_key(
        versions,
        ["order_id"],
        FEED_SORT_COLUMNS,
        deliveries=F.sum("lines"),
        versions=count("*"),
        first_arrived_at=F.min("earliest"),
    )
    return orders.drop("lines", "earliest")


def find_resends(
    lines: DataFrame, prior_lines: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the `lines` that duplicate an order version seen at most `lookback` earlier in either input."""
    prior_lines = prefilter_by_keys(prior_lines, lines, ["order_id"])
    all_lines = lines.withColumn("is_new", lit(True)).unionByName(
        prior_lines.withColumn("is_new", lit(False))
    )
    arrived_at = col("arrived_at")
    return (
        in_order(
            all_lines.dropna(subset="order_id"),
            ORDER_VERSION_COLUMNS,
            FEED_SORT_COLUMNS,
        )
        .previous(last_seen=arrived_at)
        .frame()
        .filter(
            col("is_new")
            & (arrived_at <= col("last_seen") + interval_literal(lookback))
        )
        .select(lines.columns)
    )


def compute_daily_feed_quality(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Count the lines that fail each quality check per arrival day. A line may fail several checks.

    A line is `late` if it arrived more than a day after the purchase, and `resent` if it is not the first
    line for its order. Resends are counted as the lines with an order id minus the orders first seen that day.
    """
    lines = feed.withColumn("arrival_day", col("arrived_at").cast("date"))
    violations = {
        "no_order_id": col("order_id").isNull(),
        "no_customer_id": col("customer_id").isNull(),
        "no_amount": col("amount").isNull(),
        "unknown_customer": col("customer_id").isNotNull() & ~col("has_account"),
        "not_positive": col("amount") <= 0,
        "bad_date": col("purchase_date").isNull(),
        "late": datediff("arrival_day", "purchase_date") > 1,
    }
    daily_counts = (
        with_parsed_date(flag_known_customers(lines, customers))
        .groupBy("arrival_day")
        .agg(
            count("*").alias("lines"),
            *[count_if(condition).alias(name) for name, condition in violations.items()]
        )
    )
    first_arrivals = (
        lines.dropna(subset="order_id")
        .groupBy("order_id")
        .agg(F.min("arrival_day").alias("arrival_day"))
    )
    new_orders = first_arrivals.groupBy("arrival_day").agg(
        count("*").alias("new_orders")
    )
    resent_count = col("lines") - col("no_order_id") - coalesce("new_orders", lit(0))
    return (
        daily_counts.join(new_orders, "arrival_day", "left")
        .withColumn("resent", resent_count)
        .drop("new_orders")
    )


def find_duplicate_files(files: DataFrame, timestamp_column: str) -> DataFrame:
    """Return the files whose content duplicates an earlier file, with the original's id as `first_file_id`.

    Contents are compared by SHA-256, so only digests are shuffled. Empty files are ignored.
    """
    digests = files.filter(col("content") != "").select(
        unhex(sha2("content", 256)).alias("digest"),
        timestamp_column,
        "file_id",
        length("content").cast("bigint").alias("chars"),
    )
    ranked = (
        in_order(digests, ["digest"], [timestamp_column, "file_id"])
        .totals(copy_no=lit(1))
        .previous(first_file_id=when(col("copy_no") == 1, col("file_id")))
        .frame()
    )
    duplicates = ranked.filter(col("copy_no") > 1)
    return duplicates.select(
        "file_id", "first_file_id", (col("copy_no") - 1).alias("repeat_no"), "chars"
    )
