"""Plans for appending to datasets, reading them and tracking their consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.dates import timestamp_ntz_literal
from tallymill.jobs import datasets
from tallymill.plans import sql_parts as sql
from tallymill.plans.workspace import Workspace, read_input
from tallymill.sources.text_files import append_text, scan_text

SECOND_APPEND_FROM = datetime(2023, 9, 1)

_UPDATES = "updates AS (SELECT DISTINCT * FROM dataset_updates)"


def produce_and_consume_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all updates to the stored datasets, then record each consumer run and its input counts."""
    workspace = Workspace(spark, data_dir)
    datasets.append_new_updates(
        workspace.read("dataset_updates"), workspace.table("datasets")
    )
    return datasets.record_consumer_runs(
        spark, workspace.table("datasets"), workspace.table("consumer_runs")
    )


PRODUCE_AND_CONSUME_DATASETS_SQL = f"""
WITH RECURSIVE {_UPDATES}, {sql.consumer_cycles_cte("updates")}
SELECT c.tenant_id, cycle, ready_at,
    count(*) FILTER (dataset = 'file_a') AS a_updates, count(*) FILTER (dataset = 'file_b') AS b_updates,
    CAST(coalesce(sum(length(payload)) FILTER (dataset = 'file_a'), 0) AS BIGINT) AS a_chars,
    CAST(coalesce(sum(length(payload)) FILTER (dataset = 'file_b'), 0) AS BIGINT) AS b_chars
FROM cycles c JOIN updates u ON u.tenant_id = c.tenant_id AND u.updated_at <= c.ready_at
GROUP BY 1, 2, 3
"""


def waiting_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each tenant's last consumer run, pending update counts and the datasets it is waiting for."""
    return datasets.get_consumer_wait_status(
        read_input(spark, data_dir, "dataset_updates")
    )


WAITING_CONSUMERS_SQL = f"""
WITH RECURSIVE {_UPDATES}, {sql.consumer_cycles_cte("updates")}, last_runs AS (
    SELECT tenant_id, max(cycle) AS cycles, max(ready_at) AS last_ready_at FROM cycles GROUP BY tenant_id
)
SELECT tenant_id, cycles, last_ready_at,
    count(*) FILTER (dataset = 'file_a' AND (cycles = 0 OR updated_at > last_ready_at)) AS pending_a,
    count(*) FILTER (dataset = 'file_b' AND (cycles = 0 OR updated_at > last_ready_at)) AS pending_b,
    CASE WHEN pending_a > 0 THEN 'file_b' WHEN pending_b > 0 THEN 'file_a' ELSE 'both' END AS waits_for
FROM last_runs JOIN updates USING (tenant_id) GROUP BY 1, 2, 3
"""


def dataset_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and redelivered update counts and the maximum delay per day and dataset."""
    return datasets.summarize_delivery_delays(
        read_input(spark, data_dir, "dataset_updates")
    )


DATASET_DELIVERY_DELAYS_SQL = """
SELECT CAST(received_at AS DATE) AS received_day, dataset, count(DISTINCT update_id) AS updates,
    count(*) - updates AS redeliveries,
    count(DISTINCT update_id) FILTER (received_at > updated_at + INTERVAL 1 HOUR) AS late,
    max(epoch_us(received_at) - epoch_us(updated_at)) / 1e6 AS max_delay_seconds
FROM dataset_updates GROUP BY 1, 2
"""


def append_and_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the payloads in two batches to text files partitioned by dataset, then read back all lines."""
    workspace = Workspace(spark, data_dir)
    updates_df = datasets.deduplicate_updates(
        workspace.read("dataset_updates"), "dataset", "received_at", "payload"
    )
    is_first_batch = col("received_at") < timestamp_ntz_literal(SECOND_APPEND_FROM)
    for batch_filter in (is_first_batch, ~is_first_batch):
        append_text(
            updates_df.filter(batch_filter),
            "payload",
            workspace.path("datasets"),
            by="dataset",
        )
    return scan_text(spark, workspace.path("datasets"), by="dataset")


APPEND_AND_SCAN_TEXT_SQL = rf"""
WITH {_UPDATES}
SELECT dataset, unnest(regexp_split_to_array(payload || chr(10), '\r\n|\r|\n')[:-2]) AS line FROM updates
"""


def read_whole_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's full text, as seen by a consumer reading the entire file."""
    return datasets.assemble_datasets(read_input(spark, data_dir, "dataset_updates"))


READ_WHOLE_DATASETS_SQL = f"""
WITH {_UPDATES}
SELECT tenant_id, dataset, count(*) AS updates, CAST(coalesce(sum(length(payload)), 0) AS BIGINT) AS chars,
    coalesce(string_agg(payload, '' ORDER BY updated_at, update_id), '') AS content
FROM updates GROUP BY 1, 2
"""


def read_dataset_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's full text as numbered 1,024-character chunks, regardless of dataset size."""
    return datasets.chunk_datasets_fixed_size(
        read_input(spark, data_dir, "dataset_updates"), part_chars=1024
    )


READ_DATASET_PARTS_SQL = f"""
WITH numbered AS (
    SELECT *, unnest(generate_series(1, greatest((chars + 1023) // 1024, 1))) AS part_no
    FROM ({READ_WHOLE_DATASETS_SQL})
), parts AS (
    SELECT *, substring(content, 1024 * part_no - 1023, 1024) AS part FROM numbered
)
SELECT tenant_id, dataset, part_no, length(part) AS chars, part AS content FROM parts
"""
