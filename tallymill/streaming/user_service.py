"""Streaming jobs for user service responses. Both handle out-of-order data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    regexp_extract,
    sequence,
    some,
)

from tallymill.functions.dates import epoch_micros, interval_literal
from tallymill.jobs.user_answers import USER_COLUMNS, classify_responses
from tallymill.operators.skew import lookup_join
from tallymill.schemas import USERS
from tallymill.session import run_concurrently
from tallymill.sources.scratch import stored_briefly
from tallymill.sources.table_writes import (
    Batch,
    append_distinct,
    append_table,
    read_latest_snapshot,
)
from tallymill.sources.tables import ensure_table
from tallymill.sources.web_service import HTTP_OK
from tallymill.streaming.arrivals import for_each_batch
from tallymill.streaming.batch_folders import BatchStore

INGESTED_USER_SCHEMA = f"request_id bigint not null, {USERS}"
REJECTED_RESPONSE_SCHEMA = (
    "response_id bigint, request_id bigint, verdict string, missing string"
)

_INTERVAL_SCHEMA = (
    "host string, started_at timestamp_ntz, ended_at timestamp_ntz, failures bigint"
)


def ingest_user_stream(
    responses: DataFrame, table: str, quarantine_table: str, folder: str
) -> DataFrame:
    """Append each request's user to `table` once, ignoring duplicate deliveries, and return the table.

    Responses without a valid user are quarantined. Duplicates can arrive arbitrarily late, so rows are
    deduplicated against the target table; streaming state would grow without bound.
    """
    spark = responses.sparkSession
    ensure_table(spark, table, INGESTED_USER_SCHEMA)
    ensure_table(spark, quarantine_table, REJECTED_RESPONSE_SCHEMA)
    is_ok = col("verdict") == "ok"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with stored_briefly(
            classify_responses(batch_df).drop("body"), "answers"
        ) as classified:
            users = classified.filter(is_ok).select("request_id", *USER_COLUMNS)
            run_concurrently(
                spark,
                lambda: append_distinct(
                    users, table, users.columns, Batch(folder, batch_id)
                ),
                lambda: append_table(
                    classified.filter(~is_ok), quarantine_table, Batch(folder, batch_id)
                ),
            )

    for_each_batch(responses, folder, write_batch)
    return read_latest_snapshot(spark, table)


def detect_failure_bursts(
    responses: DataFrame,
    folder: str,
    gap: timedelta = timedelta(minutes=5),
    min_failures: int = 3,
) -> DataFrame:
    """Sessionize each host's failed attempts into bursts, and return those with at least `min_failures` failures.

    Consecutive failures in a burst are at most `gap` apart. Failures in the same `gap`-sized time bucket always
    share a burst, so they are pre-aggregated by host and bucket, which spreads even a single host's outage over
    many tasks. A late failure may merge two bursts. Each micro-batch writes only the bursts it changes, recomputing
    their counts from the stored failures in their time range. Bursts only grow, so each new version covers the
    versions it replaces.
    """
    spark = responses.sparkSession
    failure_store = BatchStore(
        spark,
        f"{folder}/failures",
        f"{_INTERVAL_SCHEMA}, slot bigint, request_id bigint",
    )
    burst_store = BatchStore(
        spark,
        f"{folder}/bursts",
        f"{_INTERVAL_SCHEMA}, requests bigint, first_slot bigint, last_slot bigint",
    )

    def update_bursts(batch_df: DataFrame, batch_id: int) -> None:
        aggregated = batch_df.groupBy("host", "slot", "request_id").agg(
            *_aggregate_interval_bounds(), count("*").alias("failures")
        )
        new_failures = failure_store.write(aggregated, batch_id)
        min_bucket, max_bucket = new_failures.agg(
            F.min("slot") - 1, F.max("slot") + 1
        ).first()
        nearby_bursts = burst_store.read(before=batch_id).filter(
            (col("last_slot") >= min_bucket) & (col("first_slot") <= max_bucket)
        )
        intervals = nearby_bursts.unionByName(
            new_failures.groupBy("host", "slot").agg(*_aggregate_interval_bounds()),
            allowMissingColumns=True,
        )
        changed_bursts = _merge_intervals(
            intervals, gap, some(isnull("requests")).alias("gained")
        ).filter("gained")
        burst_store.write(
            _add_burst_counts(
                changed_bursts, failure_store.read(before=batch_id + 1), gap
            ),
            batch_id,
        )

    failed_attempts = responses.filter(~col("status").eqNullSafe(HTTP_OK)).select(
        regexp_extract("url", "://([^/]*)", 1).alias("host"),
        _get_time_bucket("fetched_at", gap).alias("slot"),
        "request_id",
        col("fetched_at").alias("started_at"),
        col("fetched_at").alias("ended_at"),
    )
    for_each_batch(failed_attempts, folder, update_bursts)
    current_bursts = _merge_intervals(
        burst_store.read(),
        gap,
        *[F.max(name).alias(name) for name in ("failures", "requests")],
    )
    return current_bursts.filter(col("failures") >= min_failures)


def _merge_intervals(
    intervals: DataFrame, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge each host's intervals that are at most `gap` apart."""
    host_window = Window.partitionBy("host").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_pause", col("started_at") > max_previous_end + interval_literal(gap)
        )
        .withColumn("burst", count_if("after_pause").over(host_window))
        .groupBy("host", "burst")
        .agg(*_aggregate_interval_bounds(), *aggregates)
        .drop("burst")
    )


def _add_burst_counts(
    bursts: DataFrame, failures: DataFrame, gap: timedelta
) -> DataFrame:
    bursts = bursts.withColumns(
        {
            "first_slot": _get_time_bucket("started_at", gap),
            "last_slot": _get_time_bucket("ended_at", gap),
        }
    )
    burst_buckets = bursts.withColumn(
        "slot", explode(sequence("first_slot", "last_slot"))
    )
    failures_in_range = failures.filter(
        col("slot").between(
            *bursts.agg(F.min("first_slot"), F.max("last_slot")).first()
        )
    )
    burst_failures = lookup_join(
        failures_in_range.drop("started_at", "ended_at"),
        burst_buckets,
        ["host", "slot"],
        "inner",
    )
    counts = [
        F.sum("failures").alias("failures"),
        count_distinct("request_id").alias("requests"),
    ]
    return burst_failures.groupBy(bursts.columns).agg(*counts)


def _get_time_bucket(timestamp_col: str, gap: timedelta) -> Column:
    micros = epoch_micros(col(timestamp_col))
    bucket_micros = lit(gap // timedelta(microseconds=1))
    return call_function("div", micros - pmod(micros, bucket_micros), bucket_micros)


def _aggregate_interval_bounds() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
