"""Plans that publish documents to search indexes, using a file-backed fake of the search service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallymill.functions.json_text import parse_json
from tallymill.jobs.documents import (
    REQUEST_DETAILS_SCHEMA,
    build_customer_profiles,
    deliver_requests,
    publish_requests,
)
from tallymill.operators.columns import with_column_evaluated_once
from tallymill.plans import sql_parts as sql
from tallymill.plans.workspace import Workspace
from tallymill.sources import search_index


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the requested JSON documents to their indexes and return the resulting index contents."""
    workspace = Workspace(spark, data_dir)
    indexes = search_index.FolderIndex(workspace.path("indexes"))
    publish_requests(
        workspace.read("index_requests"),
        indexes,
        workspace.path("receipts"),
        workspace.table("quarantine"),
        workspace.run_id,
    )
    indexed_documents = indexes.read(spark, REQUEST_DETAILS_SCHEMA)
    return indexed_documents.select(
        "send_id", "index_name", "doc_id", "doc_key", "doc_type", "doc", "sends"
    )


INDEX_DOCUMENTS_SQL = """
WITH valid AS (
    SELECT *, coalesce('key:' || doc_key, 'text:' || sha256(doc)) AS doc_id FROM index_requests
    WHERE json_type(CASE WHEN json_valid(doc) THEN doc END) = 'OBJECT'
)
SELECT send_id, index_name, doc_id, doc_key, doc_type, doc, count(*) OVER (PARTITION BY index_name, doc_id) AS sends
FROM valid
QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY sent_at DESC, send_id DESC) = 1
"""


def deliver_documents_to_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver each requested document to a three-host service, with the first host down to exercise failover."""
    workspace = Workspace(spark, data_dir)
    hosts = search_index.FakeHosts(workspace.path("hosts"), down=["search1"])
    endpoint = search_index.BulkEndpoint.at_hosts("search1,search2,search3", post=hosts)
    requests = workspace.read("index_requests")
    quarantine_table = workspace.table("quarantine")
    responses = deliver_requests(
        requests,
        endpoint,
        workspace.path("receipts"),
        quarantine_table,
        workspace.run_id,
    )
    received = (
        hosts.read(spark)
        .withColumn("send_id", col("doc_id").cast("bigint"))
        .drop("doc_id")
    )
    delivered = responses.select("send_id", col("result").alias("outcome")).join(
        received, "send_id"
    )
    rejected = spark.table(quarantine_table).select(
        "send_id", lit("rejected").alias("outcome")
    )
    return delivered.unionByName(rejected, allowMissingColumns=True)


def index_customer_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one nested document per customer to the 'customers' index, then read the documents back."""
    workspace = Workspace(spark, data_dir)
    indexes = search_index.FolderIndex(workspace.path("indexes"))
    profiles = build_customer_profiles(workspace.read("reporting_orders"))
    documents = search_index.as_documents(profiles, "customers", id_col="customer_id")
    search_index.index_documents(documents, indexes, workspace.path("receipts"))
    parsed_profile = parse_json(col("doc"), profiles.schema, strict=True)
    return with_column_evaluated_once(
        indexes.read(spark), "profile", parsed_profile
    ).select("profile.*")


INDEX_CUSTOMER_DOCUMENTS_SQL = f"""
WITH years AS (
    SELECT customer_id, CAST(year(purchase_date) AS INT) AS year, count(*) AS orders,
        {sql.total("amount")} AS amount
    FROM reporting_orders GROUP BY 1, 2
), latest AS (
    SELECT customer_id, customer_name FROM reporting_orders
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY purchase_date DESC NULLS LAST, customer_name DESC NULLS LAST
    ) = 1
)
SELECT customer_id, customer_name, {sql.total("amount")} AS total_amount, sum(amount) > 300 AS high_value,
    coalesce(list(struct_pack(year, orders, amount) ORDER BY year) FILTER (year IS NOT NULL), []) AS years
FROM years JOIN latest USING (customer_id) GROUP BY 1, 2
"""
