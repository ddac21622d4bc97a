"""Plans to fetch, validate, load and export users, using recorded responses instead of the live user service."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs import service_health, user_answers, users
from tallymill.plans import sql_parts as sql
from tallymill.plans.workspace import Workspace, read_input
from tallymill.schemas import USERS
from tallymill.sources.csv_files import export_csv, read_export
from tallymill.sources.web_service import (
    fetch_with_checkpoint,
    create_recorded_outcome_source,
    create_replay_source,
)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest users end to end: fetch each response, stage its first user as CSV, and append it to the users table."""
    workspace = Workspace(spark, data_dir)
    responses = workspace.read("api_responses")
    requests = responses.select("request_id", "url")
    target = workspace.copy("stored_users")
    return users.ingest_users(
        requests,
        create_recorded_outcome_source(responses),
        target,
        workspace.table("quarantine"),
        workspace.path("job"),
    )


INGEST_USERS_SQL = f"""
WITH {sql.RESPONSES_CTE}, first_successes AS (
    SELECT response_id FROM api_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) = 1
)
SELECT * FROM stored_users
UNION ALL SELECT {sql.USER_COLUMNS} FROM complete_answers JOIN first_successes USING (response_id)
"""


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every request with at most three attempts, recording failures as rows."""
    workspace = Workspace(spark, data_dir)
    responses = workspace.read("api_responses")
    return fetch_with_checkpoint(
        responses.select("request_id", "url"),
        create_replay_source(responses),
        workspace.path("answers"),
    )


FETCH_WITH_RETRIES_SQL = """
WITH numbered AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) AS INT) AS tries
    FROM api_responses
)
SELECT request_id, url, tries, status, body,
    CASE WHEN status IS NULL THEN 'connection' WHEN status <> 200 THEN 'http' END AS error
FROM numbered WHERE tries <= 3
WINDOW request AS (PARTITION BY request_id)
QUALIFY tries = coalesce(min(tries) FILTER (status = 200) OVER request, max(tries) OVER request)
"""


def validate_user_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each response contains a valid user and, if not, why."""
    return user_answers.validate_user_payloads(
        read_input(spark, data_dir, "api_responses")
    )


_LACKING = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{path}' END"
    for name, path in user_answers.USER_PATHS.items()
)
VALIDATE_USER_PAYLOADS_SQL = f"""
WITH {sql.RESPONSES_CTE}, checked AS (
    SELECT *, CAST(nullif(len(results), 0) AS INT) AS users,
        CASE WHEN users > 0 THEN nullif(concat_ws(',', {_LACKING}), '') END AS missing
    FROM answers
)
SELECT response_id, CASE
    WHEN status IS NULL THEN 'no_answer'
    WHEN status <> 200 THEN 'http_error'
    WHEN coalesce(body, '') = '' THEN 'no_body'
    WHEN document IS NULL THEN 'invalid_json'
    WHEN users IS NULL THEN 'no_results'
    WHEN missing IS NOT NULL THEN 'missing_field'
    ELSE 'ok'
END AS verdict, users, missing
FROM checked
"""


def flatten_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all users in every response into a wide, typed table."""
    return user_answers.flatten_all_users(read_input(spark, data_dir, "api_responses"))


FLATTEN_ALL_USERS_SQL = f"""
WITH {sql.RESPONSES_CTE}, people AS (
    SELECT response_id, generate_subscripts(results, 1) - 1 AS position, unnest(results) AS person FROM results
)
SELECT response_id, CAST(position AS INT) AS position, {sql.user_fields_sql("person")},
    {sql.json_field_sql("person", "location.city")} AS city,
    {sql.json_field_sql("person", "location.postcode")} AS postcode,
    {sql.json_field_sql("person", "id.value")} AS id_value,
    TRY_CAST({sql.json_field_sql("person", "location.coordinates.latitude")} AS DOUBLE) AS latitude,
    TRY_CAST({sql.json_field_sql("person", "location.coordinates.longitude")} AS DOUBLE) AS longitude,
    CAST(try_strptime(left({sql.json_field_sql("person", "dob.date")}, 10), '%Y-%m-%d') AS DATE) AS birth_date,
    CASE WHEN json_type(person, '$.dob.age') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({sql.json_field_sql("person", "dob.age")} AS INT)
    END AS age
FROM people
"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in the responses to detect schema drift, such as new fields or changed types."""
    return service_health.profile_payload_paths(
        read_input(spark, data_dir, "api_responses")
    )


PAYLOAD_SCHEMA_DRIFT_SQL = rf"""
WITH {sql.RESPONSES_CTE}
SELECT regexp_replace(replace(node.fullkey, '"', ''), '\[[0-9]+\]', '[]', 'g') AS path,
    CASE WHEN node.type = 'VARCHAR' THEN 'string' WHEN node.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(node.type)
    END AS json_type,
    count(*) AS occurrences, count(DISTINCT response_id) AS responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM documents, json_tree(document) AS node GROUP BY 1, 2
"""


def api_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of requests that succeeded on the first attempt, succeeded on retry, or failed."""
    return service_health.compute_daily_availability(
        read_input(spark, data_dir, "api_responses")
    )


API_AVAILABILITY_SQL = """
WITH requests AS (
    SELECT CAST(fetched_at AS DATE) AS request_day, coalesce(status = 200, false) AS first_ok,
        bool_or(coalesce(status = 200, false)) OVER request AS any_ok, count(*) OVER request AS tries
    FROM api_responses WINDOW request AS (PARTITION BY request_id)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt, response_id) = 1
)
SELECT request_day, count(*) AS requests, count(*) FILTER (first_ok) AS at_once,
    count(*) FILTER (any_ok AND NOT first_ok) AS recovered, count(*) FILTER (NOT any_ok) AS failed,
    CAST(sum(tries) AS BIGINT) AS tries, at_once / count(*) AS availability
FROM requests GROUP BY request_day
"""


def retry_limit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate limits of one to five attempts, counting successful requests and total calls for each."""
    return service_health.simulate_retry_limits(
        read_input(spark, data_dir, "api_responses")
    )


RETRY_LIMIT_WHAT_IF_SQL = """
WITH tries AS (
    SELECT request_id, status, row_number() OVER in_turn AS place
    FROM api_responses WINDOW in_turn AS (PARTITION BY request_id ORDER BY attempt, response_id)
    QUALIFY count(*) FILTER (status = 200) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
)
SELECT CAST(max_tries AS INT) AS max_tries, count(DISTINCT request_id) AS requests,
    count(*) FILTER (status = 200) AS succeeded, count(*) AS calls
FROM (SELECT *, unnest(generate_series(place, 5)) AS max_tries FROM tries) GROUP BY 1
"""


def bulk_load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged CSV files into the users table, accepting or rejecting each file in full."""
    workspace = Workspace(spark, data_dir)
    files = workspace.read("user_csv_files")
    target = workspace.copy("stored_users")
    return users.load_user_files(
        files, target, workspace.table("quarantine"), workspace.run_id
    )


_FIELD = r'(?:"(?:[^"]|"")*"|[^",\n]*?)'
BULK_LOAD_USERS_SQL = rf"""
WITH ended AS (
    SELECT if(ends_with(content, chr(10)), content, content || chr(13) || chr(10)) AS content
    FROM user_csv_files WHERE content <> ''
), accepted AS (
    SELECT regexp_extract_all(content, '({_FIELD})(?:,|\r?\n)', 1) AS written FROM ended
    WHERE regexp_full_match(content, '({_FIELD}(,{_FIELD}){{5}}\r?\n)+') AND NOT list_contains(written, '\N')
), records AS (
    SELECT list_transform(written, {sql.UNQUOTE}) AS fields, unnest(range(0, len(written), 6)) AS n FROM accepted
)
SELECT * FROM stored_users
UNION ALL
SELECT fields[n + 1], fields[n + 2], fields[n + 3], fields[n + 4], fields[n + 5], fields[n + 6] FROM records
"""


def export_users_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the users table as headerless CSV twice to the same path, then read back the result."""
    workspace = Workspace(spark, data_dir)
    for _ in range(2):
        export_csv(
            workspace.read("stored_users"), workspace.path("export"), quote_all=True
        )
    return read_export(spark, workspace.path("export"), USERS)


EXPORT_USERS_CSV_SQL = "SELECT * FROM stored_users"


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge existing users with new API responses, storing the latest row per username."""
    workspace = Workspace(spark, data_dir)
    return users.upsert_users(
        workspace.read("stored_users"),
        workspace.read("api_responses"),
        workspace.table("current_users"),
    )


UPSERT_USERS_SQL = f"""
WITH {sql.RESPONSES_CTE}, versions AS (
    SELECT {sql.USER_COLUMNS}, fetched_at, response_id FROM complete_answers
    UNION ALL BY NAME SELECT * FROM stored_users
)
SELECT {sql.USER_COLUMNS}, CASE
    WHEN response_id IS NULL THEN 'kept'
    WHEN bool_or(response_id IS NULL) OVER (PARTITION BY username) THEN 'updated'
    ELSE 'inserted'
END AS outcome
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY username
    ORDER BY fetched_at DESC NULLS LAST, response_id DESC, (email, firstname, lastname, country, password) DESC
) = 1
"""


def users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by country and email domain, with total and distinct counts to measure duplication."""
    return users.count_users_by_country(read_input(spark, data_dir, "stored_users"))


USERS_BY_COUNTRY_SQL = """
SELECT lower(trim(country, ' ')) AS country,
    lower(trim(regexp_extract(email, '@([^@]*)$', 1), ' ')) AS mail_domain,
    count(*) AS stored_rows, count(DISTINCT u) AS distinct_rows, count(DISTINCT username) AS usernames
FROM stored_users u GROUP BY 1, 2
"""
