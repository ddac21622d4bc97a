"""Declared schemas of the tables that the jobs read and write.

Timestamps are timezone-naive and represent UTC. All monetary amounts use decimal types.
"""

from pyspark.sql.types import StructType

Schema = StructType | str

ORDER_FEED = (
    "line_id bigint, arrived_at timestamp_ntz, order_id string, customer_id string, "
    "purchase_date string, amount decimal(18,2)"
)
ORDER_FILES = (
    "file_id bigint, file_path string, arrived_at timestamp_ntz, content string"
)
CUSTOMER_ACCOUNTS = "customer_id string, customer_name string, type string"
REPORTING_ORDERS = (
    "customer_id string, customer_name string, order_id string, purchase_date date, "
    "amount decimal(18,2), type string"
)
PURCHASE_REPORT = (
    "customer_name string, purchase_date date, "
    "avg_purchase_per_year decimal(38,0), total_purchase_amount decimal(38,0)"
)
API_RESPONSES = (
    "response_id bigint, request_id bigint, attempt int, url string, "
    "fetched_at timestamp_ntz, status int, body string"
)
USERS = (
    "firstname string not null, lastname string not null, country string not null, "
    "username string not null, password string not null, email string not null"
)
USER_CSV_FILES = "file_id bigint, written_at timestamp_ntz, content string"
DATASET_UPDATES = (
    "update_id bigint, tenant_id bigint, dataset string, "
    "updated_at timestamp_ntz, received_at timestamp_ntz, payload string"
)
TASK_VALUES = "value_id bigint, run_id string, task_id string, pushed_at timestamp_ntz, payload string"
INDEX_REQUESTS = "send_id bigint, index_name string, doc_type string, doc_key string, sent_at timestamp_ntz, doc string"
MODEL_SCORES = "score_id bigint, run_id string, model_name string, finished_at timestamp_ntz, accuracy double"

INPUT_TABLES = {
    "order_feed": ORDER_FEED,
    "order_files": ORDER_FILES,
    "customer_accounts": CUSTOMER_ACCOUNTS,
    "reporting_orders": REPORTING_ORDERS,
    "api_responses": API_RESPONSES,
    "stored_users": USERS,
    "user_csv_files": USER_CSV_FILES,
    "dataset_updates": DATASET_UPDATES,
    "task_values": TASK_VALUES,
    "index_requests": INDEX_REQUESTS,
    "model_scores": MODEL_SCORES,
}


def as_struct(schema: Schema) -> StructType:
    """Return the schema as a `StructType`, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
