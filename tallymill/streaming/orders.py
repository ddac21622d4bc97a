"""Streaming jobs for order lines. Each stores its checkpoints and intermediate data in its own `folder`."""

from collections.abc import Mapping
from contextlib import nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from tallymill.functions.dates import interval_literal, timestamp_ntz_literal
from tallymill.functions.money import sum_amounts
from tallymill.jobs.feed_quality import find_resends
from tallymill.jobs.orders import (
    FEED_SORT_COLUMNS,
    MIN_AMOUNT,
    MIN_TOTAL,
    REPORTING_MERGE,
    Threshold,
    deduplicate_accounts,
    filter_orders,
    build_per_line_merge_source,
    with_parsed_date,
)
from tallymill.operators.ordered import in_order
from tallymill.operators.ranking import max_row_per_key, min_row_per_key
from tallymill.operators.skew import find_hot_keys, lookup_join
from tallymill.schemas import ORDER_FEED
from tallymill.sources.scratch import stored_briefly
from tallymill.sources.table_writes import (
    Batch,
    merge_into_table,
    read_latest_snapshot,
    rewrite_table,
)
from tallymill.sources.tables import describe_table, ensure_table
from tallymill.streaming.arrivals import for_each_batch
from tallymill.streaming.batch_folders import BatchDateIndex, BatchStore
from tallymill.streaming.keyed_state import (
    deduplicate_by_key,
    for_each_update,
    track_latest_changes,
    store_updates,
)

DAILY_REVENUE_SCHEMA = (
    "purchase_day date, type string, orders bigint, revenue decimal(28,2)"
)
ALERT_SCHEMA = "customer_id string, line_id bigint, arrived_at timestamp_ntz, running_total decimal(28,2), orders bigint"
CLOSED_DAY_SCHEMA = "run_day date, lines bigint, large_lines bigint, amount decimal(28,2), restated boolean"

_ORDER_LINE_SCHEMA = (
    "order_id string, arrived_at timestamp_ntz, line_id bigint, amount decimal(18,2)"
)


def merge_order_stream(
    lines: DataFrame,
    customers: DataFrame,
    table: str,
    folder: str,
    min_amount: Threshold = MIN_AMOUNT,
    partition_values: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Upsert order lines into the reporting table and return its latest snapshot.

    Lines must be in arrival order. Each micro-batch runs one merge, equivalent to merging its lines sequentially.
    Partition large tables so that only changed partitions are rewritten; `partition_values` derives any
    partition columns that are not already in the reporting rows.
    """
    accounts = deduplicate_accounts(customers)
    is_partitioned = bool(describe_table(lines.sparkSession, table).partition_columns)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = build_per_line_merge_source(
            batch_df, accounts, min_amount
        ).withColumns(dict(partition_values or {}))
        # Materialize the batch so Spark knows its size and can merge a small one without shuffling the target table.
        # A partitioned merge already materializes its source.
        with (
            nullcontext(updates)
            if is_partitioned
            else stored_briefly(updates, "merge-source")
        ) as source:
            merge_into_table(source, table, REPORTING_MERGE, Batch(folder, batch_id))

    for_each_batch(filter_orders(lines, min_amount), folder, merge_batch)
    return read_latest_snapshot(lines.sparkSession, table)


def deduplicate_order_lines(
    lines: DataFrame, folder: str, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Deduplicate and store order lines, and return all lines retained so far.

    Lines must be in arrival order. A resend duplicates an order version last seen within `lookback`, whether or
    not that occurrence was retained; `dropDuplicatesWithinWatermark` would measure from the first occurrence instead.
    Resends are stored alongside the retained lines. Together they form the job's state, and each micro-batch
    reads only the recent part of it.
    """
    spark = lines.sparkSession
    unique_store, resend_store = (
        BatchStore(spark, f"{folder}/{name}", ORDER_FEED) for name in ("kept", "resent")
    )
    date_index = BatchDateIndex(spark, f"{folder}/calendar")

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_arrival, max_arrival = batch_df.agg(
            F.min("arrived_at"), F.max("arrived_at")
        ).first()
        if min_arrival is None:
            return
        date_index.note(batch_id, max_arrival.date())
        start_id = date_index.first_batch_within(lookback, of=min_arrival.date())
        recent = unique_store.read(start=start_id, before=batch_id).union(
            resend_store.read(start=start_id, before=batch_id)
        )
        history = recent.filter(
            col("arrived_at")
            >= timestamp_ntz_literal(min_arrival) - interval_literal(lookback)
        )
        resends = resend_store.write(
            find_resends(batch_df, history, lookback), batch_id
        )
        unique_store.write(batch_df.join(resends, "line_id", "left_anti"), batch_id)

    for_each_batch(lines, folder, deduplicate_batch)
    return unique_store.read()


def maintain_daily_revenue(
    lines: DataFrame,
    customers: DataFrame,
    table: str,
    folder: str,
    min_amount: Threshold = MIN_AMOUNT,
) -> DataFrame:
    """Incrementally update order counts and revenue per purchase day and customer type in `table`, and return it.

    Each order contributes its latest line above `min_amount`, even with late or out-of-order data. The first stream
    reduces each micro-batch to one line per order. The second holds those lines as state and, for each order in a
    batch, adds the current line to the totals and retracts the previous one.
    """
    spark = lines.sparkSession
    latest_store = BatchStore(
        spark,
        f"{folder}/reduced/output",
        f"{_ORDER_LINE_SCHEMA}, purchase_date date, type string",
    )
    customer_types = customers.groupBy("customer_id").agg(F.max("type").alias("type"))
    fallback_key = when(col("order_id").isNull(), col("line_id")).alias("alone")
    ensure_table(spark, table, DAILY_REVENUE_SCHEMA)

    def write_latest_lines(batch_df: DataFrame, batch_id: int) -> None:
        enriched = (
            lookup_join(batch_df, customer_types, ["customer_id"], "inner")
            .drop("customer_id")
            .select("*", fallback_key)
        )
        latest_store.write(
            with_parsed_date(
                max_row_per_key(enriched, ["order_id", "alone"], FEED_SORT_COLUMNS)
            ),
            batch_id,
        )

    def update_totals(changes: DataFrame, batch_id: int) -> None:
        deltas = _build_revenue_entries(changes.select("current.*"), 1).union(
            _build_revenue_entries(changes.select("former.*"), -1)
        )
        rewrite_table(
            spark,
            table,
            lambda totals: _aggregate_daily_revenue(totals.union(deltas)),
            Batch(folder, batch_id),
        )

    for_each_batch(
        filter_orders(lines, min_amount), f"{folder}/reduced", write_latest_lines
    )
    for_each_update(
        track_latest_changes(
            latest_store.as_stream(), ["order_id", fallback_key], FEED_SORT_COLUMNS
        ),
        f"{folder}/orders",
        update_totals,
    )
    return read_latest_snapshot(spark, table)


def alert_high_value(
    lines: DataFrame, folder: str, min_total: Threshold = MIN_TOTAL
) -> DataFrame:
    """Store one alert per customer, for the first line at which the running total exceeds `min_total`.

    Lines must be in arrival order, and each order is counted once per customer. Three chained stateful streams
    deduplicate orders, aggregate customer totals, and deduplicate alerts. Returns all alerts so far.
    """
    first_lines = deduplicate_by_key(
        lines.drop("purchase_date").dropna(),
        ["customer_id", "order_id"],
        FEED_SORT_COLUMNS,
    )
    unique_orders = store_updates(
        first_lines, f"{folder}/counted", f"customer_id string, {_ORDER_LINE_SCHEMA}"
    ).as_stream()
    unique_orders = unique_orders.withColumn("weight", lit(1))
    entries = unique_orders.unionByName(
        _sum_by_customer(unique_orders, lit(1)), allowMissingColumns=True
    )
    crossings = store_updates(
        entries,
        f"{folder}/above",
        ALERT_SCHEMA,
        lambda batch_df: _find_first_threshold_crossings(batch_df, min_total),
    )
    first_crossings = deduplicate_by_key(
        crossings.as_stream(), ["customer_id"], FEED_SORT_COLUMNS
    )
    return store_updates(first_crossings, f"{folder}/alerts", ALERT_SCHEMA).read()


def close_days(
    lines: DataFrame,
    folder: str,
    grace: timedelta = timedelta(0),
    min_amount: Threshold = MIN_AMOUNT,
) -> DataFrame:
    """Store each arrival day's control totals once arrival times reach `grace` past its end, and return all totals.

    Late data is always counted: lines for a closed day produce another row with the updated totals, flagged as
    `restated`. A watermark would drop those lines, and even without one the state is only one row per day.
    """
    output_store = BatchStore(lines.sparkSession, f"{folder}/closed", CLOSED_DAY_SCHEMA)
    running_totals = lines.groupBy(col("arrived_at").cast("date").alias("run_day")).agg(
        count("*").alias("lines"),
        count_if(col("amount") > min_amount).alias("large_lines"),
        sum_amounts("amount").alias("amount"),
        F.max("arrived_at").alias("last_arrival"),
    )

    def emit_changes(batch_df: DataFrame, batch_id: int) -> None:
        with stored_briefly(batch_df, "days") as daily_totals:
            (max_arrival,) = daily_totals.agg(F.max("last_arrival")).first()
            if max_arrival is None:
                return
            emitted_counts = (
                output_store.read(before=batch_id)
                .groupBy("run_day")
                .agg(F.max("lines").alias("stated"))
            )
            closed_days = daily_totals.filter(
                col("run_day") < (max_arrival - grace).date()
            ).join(emitted_counts, "run_day", "left")
            changed_days = closed_days.filter(col("lines") > zeroifnull("stated"))
            output_store.write(
                changed_days.withColumn("restated", col("stated").isNotNull()), batch_id
            )

    for_each_batch(running_totals, folder, emit_changes, output_mode="complete")
    return output_store.read()


def _find_first_threshold_crossings(
    entries: DataFrame, min_total: Threshold
) -> DataFrame:
    """Return each customer's first line whose running total exceeds `min_total`, given a batch's lines and closing totals."""
    is_line = col("line_id").isNotNull()
    # Opening totals have a null arrival time, so they sort before the customer's lines.
    opening_totals = _sum_by_customer(entries, when(is_line, -1).otherwise(1))
    increments = entries.filter(is_line).unionByName(
        opening_totals, allowMissingColumns=True
    )
    ordered = in_order(
        increments,
        ["customer_id"],
        FEED_SORT_COLUMNS,
        find_hot_keys(entries, ["customer_id"]),
    )
    running_totals = ordered.totals(
        running_total=col("amount"), orders=col("weight")
    ).frame()
    return min_row_per_key(
        running_totals.filter(col("running_total") > min_total).filter(is_line),
        ["customer_id"],
        FEED_SORT_COLUMNS,
    )


def _sum_by_customer(entries: DataFrame, sign: Column) -> DataFrame:
    return entries.groupBy("customer_id").agg(
        *[F.sum(sign * col(name)).alias(name) for name in ("amount", "weight")]
    )


def _build_revenue_entries(lines: DataFrame, sign: int) -> DataFrame:
    return lines.dropna(subset="purchase_date").select(
        "purchase_date", "type", lit(sign), col("amount") * sign
    )


def _aggregate_daily_revenue(entries: DataFrame) -> DataFrame:
    by_day = entries.groupBy("purchase_day", "type")
    return by_day.agg(
        F.sum("orders").alias("orders"), sum_amounts("revenue").alias("revenue")
    ).filter(col("orders") > 0)
