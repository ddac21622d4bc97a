"""Incrementally load order files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallymill.jobs.order_files import (
    LOADED_LINES_SCHEMA,
    parse_order_files,
    quarantine_invalid_lines,
    filter_valid_lines,
)
from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.skew import lookup_join
from tallymill.session import run_concurrently
from tallymill.sources.scratch import stored_briefly
from tallymill.sources.table_writes import Batch, read_latest_snapshot, rewrite_table
from tallymill.sources.tables import ensure_table
from tallymill.streaming.arrivals import for_each_batch
from tallymill.streaming.batch_folders import BatchStore

_DELIVERY_SCHEMA = (
    "file_path string, arrived_at timestamp_ntz, file_id bigint, loaded_in bigint"
)


def load_order_file_stream(
    files: DataFrame, table: str, quarantine_table: str, job_dir: str
) -> DataFrame:
    """Load the valid lines of each path's latest delivery into `table`, handling out-of-order deliveries.

    A newer delivery replaces the path's lines even if it is empty or invalid. The table is partitioned by batch ID,
    so each batch writes its own partition and scans only the partitions that may contain superseded lines.
    """
    spark = files.sparkSession
    deliveries = BatchStore(spark, f"{job_dir}/deliveries", _DELIVERY_SCHEMA)
    ensure_table(
        spark,
        table,
        f"{LOADED_LINES_SCHEMA}, loaded_in bigint",
        partition_by=["loaded_in"],
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = batch_df.select(
            "file_path", "arrived_at", "file_id", lit(batch_id).alias("loaded_in")
        )
        existing = deliveries.read(before=batch_id).join(
            incoming.select("file_path").distinct(), "file_path", "left_semi"
        )
        latest = max_row_per_key(
            incoming.unionByName(existing), ["file_path"], ["arrived_at", "file_id"]
        )
        prior_batch_ids = [
            prior_id
            for (prior_id,) in existing.select("loaded_in").distinct().collect()
        ]
        with stored_briefly(parse_order_files(batch_df), "order-lines") as parsed:
            batch = Batch(job_dir, batch_id)
            valid_lines = filter_valid_lines(parsed)
            run_concurrently(
                spark,
                lambda: quarantine_invalid_lines(parsed, quarantine_table, batch),
                lambda: _replace_lines(
                    valid_lines,
                    deliveries.write(latest, batch_id),
                    prior_batch_ids,
                    table,
                    batch,
                ),
            )

    for_each_batch(files, job_dir, load_batch)
    return read_latest_snapshot(spark, table)


def _replace_lines(
    lines: DataFrame,
    latest_deliveries: DataFrame,
    prior_batch_ids: list[int],
    table: str,
    batch: Batch,
) -> None:
    """Insert a batch's lines, keeping only the latest delivery's lines for each path in the batch."""
    current_files = latest_deliveries.select(
        "file_path", col("file_id").alias("current_id")
    )

    def filter_lines(df: DataFrame, superseded: bool) -> DataFrame:
        is_superseded = col("file_id") != coalesce("current_id", "file_id")
        return (
            lookup_join(df, current_files, ["file_path"])
            .filter(is_superseded == superseded)
            .drop("current_id")
        )

    new_lines = filter_lines(lines, False).withColumn("loaded_in", lit(batch.number))
    rewrite_table(
        latest_deliveries.sparkSession,
        table,
        change=lambda df: filter_lines(df, False).unionByName(new_lines),
        batch=batch,
        affected=lambda df: filter_lines(
            df.filter(col("loaded_in").isin(prior_batch_ids)), True
        ).unionByName(new_lines),
    )
