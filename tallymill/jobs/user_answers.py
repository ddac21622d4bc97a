"""Parse users from the user service's JSON responses.

A response body is `{"results": [user, ...]}`. Only the needed fields are parsed, and a malformed value
does not affect other fields or other users.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    lit,
    substring,
    when,
)

from tallymill.functions.dates import DATE_FORMAT_PATTERNS
from tallymill.functions.json_text import (
    unescape_numbers,
    parse_json_records,
    escape_numbers,
    is_escaped_number,
)
from tallymill.functions.text import concat_null_names
from tallymill.operators.columns import (
    flatten_fields,
    unnest_array,
    with_column_evaluated_once,
)
from tallymill.operators.constraints import fail_on
from tallymill.operators.sizes import repartition_for_parallelism
from tallymill.sources.web_service import HTTP_OK

# Maps each column of the users table to its JSON path in the service's user object.
USER_PATHS = {
    "firstname": "name.first",
    "lastname": "name.last",
    "country": "location.country",
    "username": "login.username",
    "password": "login.password",
    "email": "email",
}
USER_COLUMNS = tuple(USER_PATHS)
_DETAIL_PATHS = {
    "city": "location.city",
    "postcode": "location.postcode",
    "id_value": "id.value",
}

_IDENTITY_SCHEMA = "name struct<first: string, last: string>, login struct<username: string, password: string>, email string"
_USER_SCHEMA = f"{_IDENTITY_SCHEMA}, location struct<country: string>"
_DETAILED_USER_SCHEMA = f"""
    {_IDENTITY_SCHEMA},
    location struct<
        country: string, city: string, postcode: string,
        coordinates: struct<latitude: string, longitude: string>
    >,
    id struct<value: string>,
    dob struct<date: string, age: int>
"""


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add a `verdict` and the first user's `USER_COLUMNS` to each `(status, body)` response.

    The verdict is 'ok' or the first failed check: 'no_answer', 'http_error', 'no_body', 'invalid_json',
    'no_results' or 'missing_field'. `users` counts the results and `missing` lists the missing field paths.
    """
    with_counts = _with_results(responses, _USER_SCHEMA).withColumn(
        "users", array_size("results")
    )
    parsed = unnest_array(with_counts, "results", name="user")
    paths = {name: f"user.{path}" for name, path in USER_PATHS.items()}
    flat = flatten_fields(parsed, paths, keep=[*responses.columns, "envelope", "users"])

    has_users = coalesce(col("users") > 0, lit(False))
    missing = concat_null_names({path: col(name) for name, path in USER_PATHS.items()})
    verdict = (
        when(col("status").isNull(), "no_answer")
        .when(col("status") != HTTP_OK, "http_error")
        .when(coalesce("body", lit("")) == "", "no_body")
        .when(col("envelope").isNull(), "invalid_json")
        .when(~has_users, "no_results")
        .when(missing.isNotNull(), "missing_field")
        .otherwise("ok")
    )
    diagnostics = {
        "verdict": verdict,
        "users": when(has_users, col("users")),
        "missing": when(has_users, missing),
    }
    return flat.withColumns(
        diagnostics | {name: unescape_numbers(col(name)) for name in USER_COLUMNS}
    ).drop("envelope")


def validate_user_payloads(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return the `classify_responses` verdict per response. With `strict`, fail on an HTTP 200 that is not 'ok'."""
    classified = classify_responses(responses)
    if strict:
        is_invalid = (col("status") == HTTP_OK) & (col("verdict") != "ok")
        error_message = when(
            is_invalid, concat_ws(" in response ", "verdict", "response_id")
        )
        classified = fail_on(classified, error_message, "Unusable answer")
    return classified.select("response_id", "verdict", "users", "missing")


def extract_first_users(responses: DataFrame, *keep_columns: str) -> DataFrame:
    """Return `keep_columns` followed by the first user of each successful response, if that user is complete."""
    classified = classify_responses(responses.filter(col("status") == HTTP_OK))
    return classified.filter(col("verdict") == "ok").select(
        *keep_columns, *USER_COLUMNS
    )


def flatten_all_users(responses: DataFrame) -> DataFrame:
    """Return one typed row per user in each successful response. An invalid value nulls only its own column."""
    results = _with_results(
        responses.filter(col("status") == HTTP_OK), _DETAILED_USER_SCHEMA
    )
    users = unnest_array(
        results.select("response_id", "results"),
        "results",
        first_only=False,
        name="user",
    )
    dob_text = substring("user.dob.date", 1, 10)
    return users.select(
        "response_id",
        "position",
        *[
            unescape_numbers(col(f"user.{path}")).alias(name)
            for name, path in (USER_PATHS | _DETAIL_PATHS).items()
        ],
        *[
            _parse_coordinate(col("user.location.coordinates")[axis]).alias(axis)
            for axis in ("latitude", "longitude")
        ],
        when(
            dob_text.rlike(DATE_FORMAT_PATTERNS["iso"]), dob_text.try_cast("date")
        ).alias("birth_date"),
        "user.dob.age",
    )


def _with_results(responses: DataFrame, user_schema: str) -> DataFrame:
    """Add the parsed body as `envelope` and its users as `results`. Both are null unless the JSON is valid."""
    parsed = parse_json_records(escape_numbers(col("body")), "results", user_schema)
    envelope = when(col("status") == HTTP_OK, parsed)
    return with_column_evaluated_once(
        repartition_for_parallelism(responses), "envelope", envelope
    ).withColumn("results", col("envelope.results"))


def _parse_coordinate(value: Column) -> Column:
    """Parse a JSON number or plain decimal string as a double. Return null if it is invalid or overflows."""
    is_numeric = is_escaped_number(value) | value.rlike(
        r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
    )
    degrees = unescape_numbers(value).try_cast("double")
    return when(is_numeric & (F.abs(degrees) < float("inf")), degrees)
