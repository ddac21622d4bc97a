"""Publish sender-submitted documents and customer profiles to search indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    from_json,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    when,
    year,
)

from tallymill.functions.dates import epoch_micros
from tallymill.functions.json_text import json_kind
from tallymill.functions.money import sum_amounts
from tallymill.jobs.orders import MIN_TOTAL, Threshold
from tallymill.operators.columns import with_column_evaluated_once
from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.skew import lookup_join
from tallymill.session import run_concurrently
from tallymill.sources.scratch import read_if_present
from tallymill.sources.search_index import (
    RECEIPT_SCHEMA,
    BulkEndpoint,
    Destination,
    index_documents,
)
from tallymill.sources.table_writes import Batch, append_table

# Request metadata that accompanies the document text.
REQUEST_DETAILS_SCHEMA = "send_id bigint, doc_key string, doc_type string, sends bigint"
REJECTED_DOCUMENTS_SCHEMA = (
    "send_id bigint, index_name string, doc_key string, doc string, reason string"
)


def publish_requests(
    requests: DataFrame,
    destination: Destination,
    receipts_path: str,
    quarantine_table: str,
    run_id: str,
) -> None:
    """Index the latest version of each requested document, and quarantine requests without a JSON object.

    A document is identified by its sender's key, falling back to a hash of its exact text. Superseded versions are
    not sent, so a frequently overwritten key costs the destination one write. Accepted requests are persisted under
    `receipts_path`, so the latest version by `(sent_at, send_id)` and the `sends` count are computed across all calls.
    """
    spark = requests.sparkSession
    history_path = f"{receipts_path}/_accepted"
    key_columns = ["index_name", "doc_id"]
    accepted, rejected = _split_valid_and_rejected(requests)
    doc_id = coalesce(
        concat(lit("key:"), "doc_key"), concat(lit("text:"), sha2("doc", 256))
    )
    versions = accepted.withColumns(
        {"doc_id": doc_id, "version": epoch_micros(col("sent_at"))}
    ).drop("sent_at")
    prior_versions = lookup_join(
        read_if_present(spark, history_path, versions.schema),
        versions.select(key_columns).distinct(),
        key_columns,
        "left_semi",
    )
    send_count = count_distinct("send_id")
    latest = max_row_per_key(
        versions.unionByName(prior_versions),
        key_columns,
        ["version", "send_id"],
        sends=send_count,
    )
    run_concurrently(
        spark,
        lambda: index_documents(latest, destination, receipts_path),
        lambda: versions.write.mode("append").parquet(history_path),
        lambda: append_table(
            rejected, quarantine_table, Batch(run_id), create=REJECTED_DOCUMENTS_SCHEMA
        ),
    )


def deliver_requests(
    requests: DataFrame,
    endpoint: BulkEndpoint,
    receipts_path: str,
    quarantine_table: str,
    run_id: str,
) -> DataFrame:
    """Index each request that contains a JSON object as a separate document, and quarantine the others.

    Returns the endpoint's stored response for each document: `send_id`, `status` and `result`. The `send_id` is the
    document id, so a retry or restart overwrites the document and never creates a duplicate.
    """
    spark = requests.sparkSession
    accepted, rejected = _split_valid_and_rejected(requests)
    documents = accepted.withColumns(
        {"doc_id": col("send_id").cast("string"), "version": lit(0).cast("bigint")}
    )
    run_concurrently(
        spark,
        lambda: index_documents(documents, endpoint, receipts_path),
        lambda: append_table(
            rejected, quarantine_table, Batch(run_id), create=REJECTED_DOCUMENTS_SCHEMA
        ),
    )
    items = from_json(
        "answer",
        "items array<struct<index struct<_id string, status int, result string>>>",
    )["items"]
    responses = read_if_present(spark, receipts_path, RECEIPT_SCHEMA).select(
        inline(items["index"])
    )
    responses = responses.select(
        col("_id").cast("bigint").alias("send_id"), "status", "result"
    )
    return max_row_per_key(responses, ["send_id"], ["status"])


def _split_valid_and_rejected(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    classified = with_column_evaluated_once(requests, "kind", json_kind(col("doc")))
    is_object = col("kind").eqNullSafe("object")
    reason = when(col("doc").isNull(), "no_document").when(
        col("kind").isNull(), "invalid_json"
    )
    rejected = classified.filter(~is_object).withColumn(
        "reason", reason.otherwise("not_an_object")
    )
    return classified.filter(is_object).drop("kind"), rejected


def build_customer_profiles(
    reporting: DataFrame, min_total: Threshold = MIN_TOTAL
) -> DataFrame:
    """Build one nested row per customer with the latest name, total amount, and yearly order counts and amounts."""
    yearly_totals = (
        reporting.dropna(subset="customer_id")
        .groupBy("customer_id", year("purchase_date").alias("year"))
        .agg(
            count("*").alias("orders"),
            sum_amounts("amount").alias("amount"),
            F.max(struct("purchase_date", "customer_name")).alias("latest"),
        )
    )
    year_summary = when(col("year").isNotNull(), struct("year", "orders", "amount"))
    return yearly_totals.groupBy("customer_id").agg(
        F.max("latest")["customer_name"].alias("customer_name"),
        sum_amounts("amount").alias("total_amount"),
        (sum_amounts("amount") > min_total).alias("high_value"),
        sort_array(collect_list(year_summary)).alias("years"),
    )
