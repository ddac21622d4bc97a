"""Audit reports on what merging the order feed into the reporting table changes, drops and leaves unapplied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    inline,
    lit,
    struct,
    trim,
    when,
)

from tallymill.functions.dates import month_start, parse_date
from tallymill.functions.money import sum_amounts
from tallymill.functions.text import ascii_lower
from tallymill.jobs.orders import (
    FEED_SORT_COLUMNS,
    MIN_AMOUNT,
    REPORTING_MERGE,
    Threshold,
    filter_orders,
    flag_known_customers,
)
from tallymill.operators.merge import join_old_and_new
from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import materialize_if_large


def find_merge_conflicts(
    feed: DataFrame,
    customers: DataFrame,
    reporting: DataFrame,
    min_amount: Threshold = MIN_AMOUNT,
) -> DataFrame:
    """Return the order ids that are duplicated in the joined feed or in the reporting table.

    `source_rows` greater than `source_lines` indicates a duplicate account rather than a resent order. Account
    rows are aggregated to counts before the join, so duplicates never cause fan-out.
    """
    account_counts = customers.groupBy("customer_id").agg(
        count("*").alias("account_rows")
    )
    lines = filter_orders(feed, min_amount).select("order_id", "customer_id")
    source = lookup_join(lines, account_counts, ["customer_id"], "inner")
    return (
        source.unionByName(reporting.select("order_id"), allowMissingColumns=True)
        .dropna(subset="order_id")
        .groupBy("order_id")
        .agg(
            coalesce(F.sum("account_rows"), lit(0)).alias("source_rows"),
            count("account_rows").alias("source_lines"),
            count_distinct("customer_id").alias("source_customers"),
            count_if(col("account_rows").isNull()).alias("target_rows"),
        )
        .filter((col("source_rows") > 1) | (col("target_rows") > 1))
    )


def build_merge_change_log(source: DataFrame, reporting: DataFrame) -> DataFrame:
    """Return one row per reporting row that merging `build_merge_source` output inserts or actually changes."""
    update_columns = REPORTING_MERGE.update_columns
    audit_columns = ["order_id", *update_columns, "amount"]
    in_target = col("old").isNotNull()
    before, after = (
        array([col(side)[name] for name in update_columns]) for side in ("old", "new")
    )
    return (
        join_old_and_new(
            reporting.select(audit_columns),
            source.select(*audit_columns, "line_id"),
            REPORTING_MERGE.keys,
        )
        .filter(col("new").isNotNull() & (~in_target | (before != after)))
        .select(
            when(in_target, "update").otherwise("insert").alias("change_kind"),
            "order_id",
            "new.line_id",
            *[
                col(side)[name].alias(f"{side}_{name}")
                for side in ("old", "new")
                for name in update_columns
            ],
            when(in_target, col("old.amount"))
            .otherwise(col("new.amount"))
            .alias("amount"),
        )
    )


def find_unapplied_corrections(feed: DataFrame, reporting: DataFrame) -> DataFrame:
    """Return stored rows whose amount or date differs from the order's latest line; the merge updates neither."""
    lines = feed.dropna(subset="order_id").select(
        "order_id", *FEED_SORT_COLUMNS, "purchase_date", "amount"
    )
    latest = max_row_per_key(lines, ["order_id"], FEED_SORT_COLUMNS)
    stored = reporting.select(
        "order_id",
        col("purchase_date").alias("stored_date"),
        col("amount").alias("stored_amount"),
    )
    comparison = lookup_join(stored, latest, ["order_id"], "inner").select(
        "order_id",
        "line_id",
        "stored_date",
        parse_date(col("purchase_date")).alias("feed_date"),
        "stored_amount",
        col("amount").alias("feed_amount"),
        (col("amount") - col("stored_amount")).alias("amount_gap"),
    )
    return comparison.filter(
        ~(
            equal_null("stored_date", "feed_date")
            & equal_null("stored_amount", "feed_amount")
        )
    )


def reconcile_order_lines(
    feed: DataFrame,
    customers: DataFrame,
    reporting: DataFrame,
    min_amount: Threshold = MIN_AMOUNT,
) -> DataFrame:
    """Return line counts and amounts per arrival month and merge outcome (`fate`); they sum to the feed totals.

    The outcome is 'filtered', 'no_customer', 'superseded' (by a later line), 'matched' or 'inserted'. All merge
    candidates for an order are first counted as superseded. Offsetting entries then move each order's latest line
    to its actual outcome, which avoids ranking the lines.
    """
    outcome = (
        when(col("amount").isNull() | (col("amount") <= min_amount), "filtered")
        .when(~col("has_account"), "no_customer")
        .when(col("order_id").isNull(), "inserted")
        .otherwise("superseded")
    )
    classified = flag_known_customers(feed, customers).select(
        "order_id", *FEED_SORT_COLUMNS, "amount", outcome.alias("fate")
    )
    candidates = classified.filter(col("fate") == "superseded").drop("fate")
    target_keys = (
        reporting.select("order_id")
        .dropna()
        .distinct()
        .withColumn("real_fate", lit("matched"))
    )
    adjustments = array(
        struct(lit("superseded").alias("fate"), lit(-1).alias("sign")),
        struct(
            coalesce("real_fate", lit("inserted")).alias("fate"), lit(1).alias("sign")
        ),
    )
    latest = max_row_per_key(candidates, ["order_id"], FEED_SORT_COLUMNS).join(
        target_keys, "order_id", "left"
    )
    entries = classified.select(
        "arrived_at", "amount", "fate", lit(1).alias("sign")
    ).unionByName(latest.select("arrived_at", "amount", inline(adjustments)))
    return (
        entries.groupBy(month_start(col("arrived_at")).alias("arrival_month"), "fate")
        .agg(
            F.sum("sign").alias("lines"),
            sum_amounts(col("amount") * col("sign")).alias("amount"),
        )
        .filter(col("lines") > 0)
    )


def find_unmatched_orders(
    feed: DataFrame, customers: DataFrame, min_amount: Threshold = MIN_AMOUNT
) -> DataFrame:
    """Return large orders dropped by the customer join, with a `suggested_id` if only case or padding differs."""
    customer_ids = customers.select("customer_id").distinct()
    lines = filter_orders(feed, min_amount).select(
        "line_id", "order_id", "customer_id", "amount"
    )
    normalized_id = ascii_lower(trim("customer_id")).alias("spelling")
    unmatched = materialize_if_large(
        lookup_join(lines, customer_ids, ["customer_id"], "left_anti").select(
            "*", normalized_id
        ),
        "dropped",
    )
    suggestions = customer_ids.groupBy(normalized_id).agg(
        F.min("customer_id").alias("suggested_id")
    )
    reason = (
        when(col("customer_id").isNull(), "null_id")
        .when(col("suggested_id").isNotNull(), "spelling")
        .otherwise("unknown")
    )
    with_suggestions = lookup_join(unmatched, suggestions, ["spelling"])
    return with_suggestions.select(
        *lines.columns, reason.alias("reason"), "suggested_id"
    )
