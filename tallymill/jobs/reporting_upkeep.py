"""Maintain the reporting table and the customer totals derived from it."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, struct, when

from tallymill.functions.dates import timestamp_ntz_literal
from tallymill.functions.money import sum_amounts
from tallymill.jobs.orders import (
    MIN_AMOUNT,
    MIN_TOTAL,
    REPORTING_MERGE,
    Threshold,
    deduplicate_accounts,
    build_daily_merge_source,
)
from tallymill.jobs.purchase_figures import compute_customer_totals
from tallymill.operators.constraints import split_on_nulls
from tallymill.operators.skew import lookup_join
from tallymill.schemas import Schema
from tallymill.sources.scratch import materialize
from tallymill.sources.table_writes import (
    Batch,
    append_table,
    last_batch_number,
    merge_into_table,
    read_latest_snapshot,
    rewrite_table,
)
from tallymill.sources.tables import describe_table, ensure_table, save_table

_DAILY_MERGE = "daily merge"


def get_last_merged_day(spark: SparkSession, table: str) -> date | None:
    """Return the last arrival day that `merge_days` applied to the table, if any."""
    batch_number = last_batch_number(spark, table, _DAILY_MERGE)
    return None if batch_number is None else date.fromordinal(batch_number)


def merge_days(
    feed: DataFrame,
    customers: DataFrame,
    table: str,
    through: date,
    min_amount: Threshold = MIN_AMOUNT,
) -> None:
    """Merge pending arrival days in a single rewrite, with the same result as one merge per day.

    Covers the days after `get_last_merged_day` up to and including `through`, whose lines must all have arrived.
    That watermark is committed with the rows, so no day is applied twice. Later lines are left for a later call.
    """
    arrived_at = col("arrived_at")
    watermark = get_last_merged_day(feed.sparkSession, table)
    pending = (
        feed
        if watermark is None
        else feed.filter(arrived_at >= _midnight_after(watermark))
    )
    source = build_daily_merge_source(
        pending.filter(arrived_at < _midnight_after(through)), customers, min_amount
    )
    merge_into_table(
        source, table, REPORTING_MERGE, Batch(_DAILY_MERGE, through.toordinal())
    )


def with_current_details(reporting: DataFrame, customers: DataFrame) -> DataFrame:
    """Update each row with its customer's current name and type, and add a `changed` flag."""
    detail_columns = ("customer_name", "type")
    accounts = deduplicate_accounts(customers).select(
        "customer_id", struct(*detail_columns).alias("_account")
    )
    old_details = struct(*detail_columns)
    new_details = coalesce("_account", old_details)
    updates = {name: new_details[name] for name in detail_columns} | {
        "changed": new_details != old_details
    }
    return (
        lookup_join(reporting, accounts, ["customer_id"])
        .withColumns(updates)
        .drop("_account")
    )


def refresh_customer_details(customers: DataFrame, table: str) -> DataFrame:
    """Update stale names and types throughout the table, and return its rows with the `changed` flag."""
    spark = customers.sparkSession
    refreshed = materialize(
        with_current_details(read_latest_snapshot(spark, table), customers), "refreshed"
    )
    rewrite_table(spark, table, lambda _: refreshed)
    return refreshed


def store_customer_totals(reporting: DataFrame, table: str) -> None:
    """Initialize the totals table that `apply_changes_to_totals` maintains."""
    total = col("total_purchase_amount")
    totals = compute_customer_totals(reporting)
    save_table(
        totals.select(
            "customer_id", total.alias("total_before"), total.alias("total_after")
        ),
        table,
    )


def apply_changes_to_totals(changes: DataFrame, table: str, batch: Batch) -> None:
    """Incrementally update the stored totals from one merge's change log, without reading the reporting table.

    Afterwards, `total_before` and `total_after` hold the totals before and after this batch.
    """
    amount = col("amount")
    delta_pair = array(
        struct(
            col("old_customer_id").alias("customer_id"), (-amount).alias("total_after")
        ),
        struct(
            col("new_customer_id").alias("customer_id"), amount.alias("total_after")
        ),
    )
    deltas = changes.select(inline(delta_pair)).dropna(subset="customer_id")

    def apply_deltas(totals: DataFrame) -> DataFrame:
        return (
            totals.withColumn("total_before", col("total_after"))
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                *[
                    sum_amounts(name).alias(name)
                    for name in ("total_before", "total_after")
                ]
            )
        )

    rewrite_table(changes.sparkSession, table, apply_deltas, batch)


def classify_high_value_transitions(
    totals: DataFrame, min_total: Threshold = MIN_TOTAL
) -> DataFrame:
    """Add `movement`, the high-value transition in the last batch: 'entered', 'left', 'stayed' or 'below'."""
    was_above = col("total_before") > min_total
    is_above = col("total_after") > min_total
    transition = (
        when(was_above & is_above, "stayed")
        .when(is_above, "entered")
        .when(was_above, "left")
        .otherwise("below")
    )
    return totals.withColumn("movement", transition)


def load_complete_rows(
    df: DataFrame,
    table: str,
    schema: Schema,
    quarantine_table: str,
    run_id: str,
    strict: bool = False,
) -> None:
    """Append rows with no nulls in the table's required columns, and quarantine the rest.

    The table is created with `schema` if it does not exist. With `strict`, any incomplete row fails the load
    and leaves the table unchanged.
    """
    spark = df.sparkSession
    ensure_table(spark, table, schema)
    accepted, rejected = split_on_nulls(
        df, describe_table(spark, table).required_columns
    )
    append_table(df if strict else accepted, table, Batch(run_id))
    append_table(
        rejected, quarantine_table, Batch(run_id), create=rejected.schema.toNullable()
    )


def _midnight_after(day: date) -> Column:
    return timestamp_ntz_literal(datetime.combine(day + timedelta(days=1), time.min))
