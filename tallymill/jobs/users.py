"""Load the users table from the user service or from CSV staging files.

The table has six required columns and no primary key, so loading a user twice creates a duplicate row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    get,
    lit,
    nullif,
    some,
    struct,
    substring_index,
    transform,
    when,
)

from tallymill.functions.csv_text import split_fields, split_records, unquote
from tallymill.functions.text import fold
from tallymill.jobs.user_answers import (
    USER_COLUMNS,
    extract_first_users,
    classify_responses,
)
from tallymill.operators.columns import with_column_evaluated_once
from tallymill.operators.constraints import fail_on
from tallymill.operators.ranking import max_row_per_key
from tallymill.operators.routing import union_branches
from tallymill.schemas import USERS
from tallymill.session import run_concurrently
from tallymill.sources.csv_files import bulk_load, export_csv
from tallymill.sources.jdbc import Connection
from tallymill.sources.scratch import materialize_once, stored_briefly
from tallymill.sources.table_writes import Batch, append_table, rewrite_table
from tallymill.sources.tables import describe_table, ensure_table
from tallymill.sources.warehouse import resolve_table
from tallymill.sources.web_service import (
    REQUESTS_PER_CHUNK,
    ResponseSource,
    fetch_with_checkpoint,
)

REJECTED_REQUESTS_SCHEMA = (
    "request_id bigint, url string, status int, reason string, missing string"
)
REJECTED_FILES_SCHEMA = "file_id bigint, reason string, content string"

# Represents null in CSV staging files. When quoted, it is treated as literal text.
_NULL_MARKER = r"\N"


def ingest_users(
    requests: DataFrame,
    source: ResponseSource,
    target: str,
    quarantine_table: str,
    run_folder: str,
    strict: bool = False,
    piece_requests: int = REQUESTS_PER_CHUNK,
    connection: Connection | None = None,
) -> DataFrame:
    """Send each request, append the first user in its response to `target`, and return that table.

    A request that yields no complete user is quarantined with a reason or, with `strict`, fails the job
    before anything is loaded. `run_folder` holds the responses and CSV staging files, and identifies the run:
    retrying with the same folder loads no request twice and repeats at most `piece_requests` calls.
    `target` is in the Spark catalog unless `connection` specifies otherwise.
    """
    spark = requests.sparkSession
    batch = Batch(run_folder)
    users = resolve_table(spark, target, connection)
    users.ensure(USERS)

    def fetch_and_classify() -> DataFrame:
        return classify_responses(
            fetch_with_checkpoint(
                requests, source, f"{run_folder}/answers", piece_requests
            )
        ).drop("body")

    classified = materialize_once(spark, f"{run_folder}/judged", fetch_and_classify)
    classified = classified.withColumn("reason", nullif("verdict", lit("ok")))

    def stage_and_load(accepted: DataFrame) -> None:
        if not users.has_taken(batch):
            export_csv(
                accepted.select(users.read().columns),
                f"{run_folder}/handoff",
                quote_all=True,
            )
            bulk_load(
                spark,
                f"{run_folder}/handoff",
                target,
                batch=batch,
                connection=connection,
            )

    _load_or_quarantine(
        classified,
        "request_id",
        quarantine_table,
        REJECTED_REQUESTS_SCHEMA,
        batch,
        strict,
        stage_and_load,
    )
    return users.read()


def load_user_files(
    files: DataFrame,
    target: str,
    quarantine_table: str,
    run_id: str,
    strict: bool = False,
) -> DataFrame:
    """Append headerless CSV files `(file_id, content)` to `target` by column position, and return that table.

    Each file loads in full or not at all. It is quarantined for invalid 'quoting', a wrong 'field_count' or a
    'null' in a required column. With `strict`, any invalid file fails the job and nothing is loaded.
    """
    spark = files.sparkSession
    ensure_table(spark, target, USERS)
    table_info = describe_table(spark, target)
    columns = table_info.schema.names

    def has_null_required_field(record: Column) -> Column:
        required_fields = [
            get(record, columns.index(name)) for name in table_info.required_columns
        ]
        return lit(_NULL_MARKER).isin(required_fields)

    records = transform(split_records(col("content")), split_fields)
    parsed = with_column_evaluated_once(
        files.filter(col("content") != ""), "records", records
    )
    reason = (
        when(col("records").isNull(), "quoting")
        .when(
            exists("records", lambda record: array_size(record) != len(columns)),
            "field_count",
        )
        .when(exists("records", has_null_required_field), "null")
    )
    fields = [
        nullif(get("record", position), lit(_NULL_MARKER))
        for position in range(len(columns))
    ]

    def append_records(accepted: DataFrame) -> None:
        users = (
            accepted.select(explode("records").alias("record"))
            .select(*map(unquote, fields))
            .toDF(*columns)
        )
        append_table(users, target, Batch(run_id))

    rejected_content = when(col("reason").isNotNull(), col("content"))
    with stored_briefly(
        parsed.withColumn("reason", reason).withColumn("content", rejected_content),
        "files",
    ) as validated:
        _load_or_quarantine(
            validated,
            "file_id",
            quarantine_table,
            REJECTED_FILES_SCHEMA,
            Batch(run_id),
            strict,
            append_records,
        )
    return spark.table(target)


def upsert_users(
    stored_users: DataFrame, responses: DataFrame, target: str
) -> DataFrame:
    """Upsert users into `target` by username, preferring the latest fetched record over a stored one.

    `outcome` is 'inserted' for a username that was only fetched, 'kept' if only stored, and 'updated' if both or
    if a later run fetched a newer response. Users from earlier runs are retained, and reruns are idempotent.
    """
    spark = stored_users.sparkSession
    recency_columns = ("fetched_at", "response_id")
    incoming = union_branches(
        extract_first_users(responses, *recency_columns),
        stored_users.withColumn("outcome", lit("kept")),
    )

    def merge_users(existing: DataFrame) -> DataFrame:
        latest = max_row_per_key(
            union_branches(existing, incoming),
            ["username"],
            [*recency_columns, "email", "firstname", "lastname", "country", "password"],
            was_stored=some(col("outcome") != "inserted"),
            held_answer=F.max(
                when(col("outcome") == "inserted", struct(*recency_columns))
            ),
        )
        is_update = col("was_stored") | (col("held_answer") < struct(*recency_columns))
        outcome = when(col("response_id").isNull(), "kept").when(is_update, "updated")
        return latest.withColumn("outcome", outcome.otherwise("inserted"))

    ensure_table(
        spark,
        target,
        f"{USERS}, outcome string not null, fetched_at timestamp_ntz, response_id bigint",
    )
    rewrite_table(spark, target, merge_users)
    return spark.table(target).drop(*recency_columns)


def count_users_by_country(users: DataFrame) -> DataFrame:
    """Count rows, distinct rows and distinct usernames per lowercased country and email domain."""
    domain = when(
        col("email").contains("@"), fold(substring_index("email", "@", -1))
    ).otherwise("")
    return (
        users.groupBy(*USER_COLUMNS)
        .count()
        .groupBy(fold(col("country")).alias("country"), domain.alias("mail_domain"))
        .agg(
            F.sum("count").alias("stored_rows"),
            count("*").alias("distinct_rows"),
            count_distinct("username").alias("usernames"),
        )
    )


def _load_or_quarantine(
    validated: DataFrame,
    id_col: str,
    quarantine_table: str,
    schema: str,
    batch: Batch,
    strict: bool,
    load: Callable[[DataFrame], None],
) -> None:
    """Load rows with no rejection `reason`. Rejected rows are quarantined, or fail the job if `strict`."""
    spark = validated.sparkSession
    reason = col("reason")
    if strict:
        ensure_table(spark, quarantine_table, schema)
        load(
            fail_on(
                validated,
                concat(reason, lit(f" at {id_col} "), col(id_col)),
                "Rejected input",
            )
        )
    else:
        run_concurrently(
            spark,
            lambda: append_table(
                validated.filter(reason.isNotNull()),
                quarantine_table,
                batch,
                create=schema,
            ),
            lambda: load(validated.filter(reason.isNull())),
        )
