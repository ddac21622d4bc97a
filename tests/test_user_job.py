"""Tests for user ingestion. All users, credentials and malformed responses are synthetic test data."""

import json
from datetime import date

import pytest

from tallymill.jobs.service_health import profile_payload_paths
from tallymill.jobs.user_answers import flatten_all_users, validate_user_payloads
from tallymill.jobs.users import ingest_users, load_user_files, upsert_users
from tallymill.schemas import API_RESPONSES, USERS
from tallymill.sources.table_writes import append_table
from tallymill.sources.tables import describe_table, ensure_table, save_table
from tallymill.sources.web_service import create_recorded_outcome_source
from tallymill.streaming.arrivals import read_file_stream
from tallymill.streaming.user_service import ingest_user_stream
from tests.compare import assert_rows_equal
from tests.frames import at
from tests.stops import run_with_injected_failures

STORED_USER_ROW = ("Old", "Timer", "Norvessa", "old", "placeholder", "old@mail.test")
FETCHED_USER_ROW = ("\ufeffZoë", 'a,"b"\r\n', "", "\\N", "1234", " zoe@mail.test ")
USER_PAYLOAD = {
    "name": {"first": FETCHED_USER_ROW[0], "last": FETCHED_USER_ROW[1]},
    "location": {"country": FETCHED_USER_ROW[2]},
    "login": {"username": FETCHED_USER_ROW[3], "password": 1234},
    "email": FETCHED_USER_ROW[5],
}


def answer(*users) -> str:
    return json.dumps({"results": users})


def make_responses_df(frame, *attempts: tuple):
    """Build a DataFrame of recorded API responses from one `(request_id, status, body)` tuple per attempt."""
    rows = [
        (n, request_id, n + 1, "https://people.test", at(n), *rest)
        for n, (request_id, *rest) in enumerate(attempts)
    ]
    return frame(rows, API_RESPONSES)


@pytest.fixture
def recording(frame):
    failed_attempts = [(1, 503, answer(USER_PAYLOAD))] * 5
    return make_responses_df(
        frame,
        *failed_attempts,
        (1, 200, answer(USER_PAYLOAD, {})),
        (1, 200, answer(USER_PAYLOAD)),
        (2, 200, answer(USER_PAYLOAD | {"email": None})),
        (2, 200, answer(USER_PAYLOAD)),
        (3, None, None),
    )


@pytest.fixture
def users(spark, frame, db) -> str:
    ensure_table(spark, f"{db}.users", USERS)
    append_table(frame([STORED_USER_ROW], USERS), f"{db}.users")
    return f"{db}.users"


def test_interrupted_ingestion_appends_each_request_exactly_once(
    spark, db, users, recording, tmp_path
):
    def run_job():
        return ingest_users(
            recording,
            create_recorded_outcome_source(recording),
            users,
            f"{db}.rejected",
            str(tmp_path / "run"),
        )

    assert_rows_equal(
        run_with_injected_failures(run_job, 8), [STORED_USER_ROW, FETCHED_USER_ROW]
    )
    assert_rows_equal(run_job(), [STORED_USER_ROW, FETCHED_USER_ROW])
    rejected = spark.table(f"{db}.rejected").select("request_id", "reason", "missing")
    assert_rows_equal(rejected, [(2, "missing_field", "email"), (3, "no_answer", None)])


def test_failed_strict_ingestion_creates_table_but_loads_no_rows(
    spark, db, recording, tmp_path
):
    with pytest.raises(
        Exception, match="Rejected input: (missing_field|no_answer) at request_id"
    ):
        ingest_users(
            recording,
            create_recorded_outcome_source(recording),
            f"{db}.new",
            f"{db}.q",
            f"{tmp_path}/run",
            strict=True,
        )
    assert spark.table(f"{db}.new").isEmpty()
    assert len(describe_table(spark, f"{db}.new").required_columns) == 6


def test_each_user_file_loads_atomically(spark, frame, db, users):
    valid_row = 'a,"b\nc",,"\\N",\\,f'
    contents = [
        f"{valid_row}\r\n{valid_row}",
        f"{valid_row}\n\n",
        f"{valid_row}\na,b,c,d,e,\\N\n",
        f'{valid_row}\n"open',
        "",
        None,
    ]
    files = frame(list(enumerate(contents)), "file_id bigint, content string")
    with pytest.raises(Exception, match="Rejected input"):
        load_user_files(files, users, f"{db}.rejected", "strict", strict=True)
    loaded = run_with_injected_failures(
        lambda: load_user_files(files, users, f"{db}.rejected", "monday")
    )
    assert_rows_equal(
        loaded, [STORED_USER_ROW, *[("a", "b\nc", "", "\\N", "\\", "f")] * 2]
    )
    assert_rows_equal(
        spark.table(f"{db}.rejected").drop("content"),
        [(1, "field_count"), (2, "null"), (3, "quoting")],
    )


def test_user_files_are_parsed_with_target_schema(frame, db):
    save_table(frame([], "id int, note string"), f"{db}.notes")
    files = frame([(1, "7,\\N\n")], "file_id bigint, content string")
    assert_rows_equal(
        load_user_files(files, f"{db}.notes", f"{db}.rejected", "monday"), [(7, None)]
    )


def test_upsert_is_idempotent(frame, db, recording):
    for _ in range(2):
        current = upsert_users(
            frame([STORED_USER_ROW] * 2, USERS), recording, f"{db}.current"
        )
        assert_rows_equal(
            current, [(*STORED_USER_ROW, "kept"), (*FETCHED_USER_ROW, "inserted")]
        )


def test_upsert_preserves_previously_loaded_users(frame, db):
    def upsert(second: int, username: str, email: str):
        user = USER_PAYLOAD | {
            "login": {"username": username, "password": "p"},
            "email": email,
        }
        responses = frame(
            [(second, second, 1, "u", at(second), 200, answer(user))], API_RESPONSES
        )
        return upsert_users(frame([], USERS), responses, f"{db}.current").select(
            "username", "email", "outcome"
        )

    upsert(2, "first", "a")
    assert_rows_equal(
        upsert(3, "second", "b"),
        [("first", "a", "inserted"), ("second", "b", "inserted")],
    )
    upsert(4, "first", "newer")
    assert_rows_equal(
        upsert(1, "second", "stale"),
        [("first", "newer", "updated"), ("second", "b", "inserted")],
    )


def test_all_jobs_preserve_json_number_formatting(frame, db, tmp_path):
    values = [
        "12345678901234567890.123",
        "1e999",
        "20230901.10",
        "1.50",
        "-0",
        '[1.0,{"a":"2.50, \\"","b":3E+0}]',
    ]
    template = answer(
        USER_PAYLOAD
        | {
            "location": {
                "country": "",
                "coordinates": {"latitude": 1234, "longitude": "1.50"},
            }
        }
    )
    bodies = [
        template.replace("1234", value)
        for value in [*values, "01.5", "1.", "{1.5:2}", "1.5.5"]
    ]
    bodies = [
        body.replace('"username": "', f'"username": "{n}')
        for n, body in enumerate(bodies)
    ]
    responses = make_responses_df(
        frame, *[(n, 200, body) for n, body in enumerate(bodies)]
    )
    expected = [(v,) for v in values]
    responses.write.parquet(f"{tmp_path}/inbox")
    stream = read_file_stream(
        responses.sparkSession, f"{tmp_path}/inbox", API_RESPONSES
    )
    for users_df in (
        flatten_all_users(responses),
        upsert_users(frame([], USERS), responses, f"{db}.current"),
        ingest_users(
            responses,
            create_recorded_outcome_source(responses),
            f"{db}.users",
            f"{db}.rejected",
            f"{tmp_path}/run",
        ),
        ingest_user_stream(
            stream, f"{db}.streamed", f"{db}.set_aside", f"{tmp_path}/job"
        ),
    ):
        assert_rows_equal(users_df.select("password"), expected)
    coordinates = (
        flatten_all_users(responses)
        .filter("response_id IN (1, 3)")
        .select("latitude", "longitude")
    )
    assert_rows_equal(coordinates, [(None, 1.5), (1.5, 1.5)])


def test_profiling_counts_all_paths_in_deeply_nested_payload(frame):
    assert (
        profile_payload_paths(
            make_responses_df(frame, (1, 200, "[" * 12_000 + "]" * 12_000))
        ).count()
        == 12_000
    )


def test_validation_classifies_unexpected_payload_structures(frame):
    all_paths = (
        "name.first,name.last,location.country,login.username,login.password,email"
    )
    expected = {
        answer(USER_PAYLOAD | {"email": {"at": [1]}, "dob": [[], {}]}, 7): (
            "ok",
            2,
            None,
        ),
        answer(USER_PAYLOAD | {"name": json.dumps(USER_PAYLOAD["name"])}): (
            "missing_field",
            1,
            "name.first,name.last",
        ),
        answer(USER_PAYLOAD | {"location": [USER_PAYLOAD["location"]]}): (
            "missing_field",
            1,
            "location.country",
        ),
        answer(json.dumps(USER_PAYLOAD)): ("missing_field", 1, all_paths),
        answer([USER_PAYLOAD]): ("missing_field", 1, all_paths),
        answer(None, USER_PAYLOAD): ("missing_field", 2, all_paths),
        json.dumps({"Results": [USER_PAYLOAD]}): ("no_results", None, None),
        json.dumps({"results": USER_PAYLOAD}): ("no_results", None, None),
        json.dumps({"results": json.dumps([USER_PAYLOAD])}): ("no_results", None, None),
        f"[{answer(USER_PAYLOAD)}]": ("no_results", None, None),
        answer(USER_PAYLOAD) + answer(USER_PAYLOAD): ("invalid_json", None, None),
        answer(USER_PAYLOAD | {"age": float("nan")}): ("invalid_json", None, None),
    }
    results = validate_user_payloads(
        make_responses_df(frame, *[(1, 200, body) for body in expected])
    )
    assert_rows_equal(
        results, [(n, *result) for n, result in enumerate(expected.values())]
    )


def test_strict_validation_fails_only_on_successful_response_with_invalid_payload(
    frame,
):
    assert (
        validate_user_payloads(
            make_responses_df(frame, (1, 500, ""), (1, 200, answer(USER_PAYLOAD))),
            strict=True,
        ).count()
        == 2
    )
    with pytest.raises(Exception, match="no_results in response 0"):
        validate_user_payloads(
            make_responses_df(frame, (1, 200, "{}")), strict=True
        ).count()


def test_invalid_value_nulls_only_its_own_column(frame):
    def make_user(latitude, birth_date, age) -> dict:
        return {
            "location": {"coordinates": {"latitude": latitude}},
            "dob": {"date": birth_date, "age": age},
            "email": "e",
        }

    payloads = [
        make_user(0.00001, "2000-02-29T01", 0),
        make_user("-1.50", "2001-02-29", 1.0),
        make_user("NaN", 5, "3"),
    ]
    payloads += [
        make_user("1e3", "2000-1-1", 2**31),
        make_user({"a": 1}, None, [1]),
        "text",
    ]
    flattened = flatten_all_users(make_responses_df(frame, (1, 200, answer(*payloads))))
    assert_rows_equal(
        flattened.select("position", "latitude", "birth_date", "age", "email"),
        [
            (0, 0.00001, date(2000, 2, 29), 0, "e"),
            (1, -1.5, None, None, "e"),
            *[(n, None, None, None, "e") for n in (2, 3, 4)],
            (5, None, None, None, None),
        ],
    )


def test_profiling_decodes_keys_and_keeps_last_duplicate_key(frame):
    bodies = [
        '{"a":{"x":1},"a":[[1,2],null],"b.\\u00e9":true}',
        '{"a":[]}',
        "NaN",
        "{} {}",
        '"text"',
    ]
    assert_rows_equal(
        profile_payload_paths(
            make_responses_df(frame, *[(1, 200, body) for body in bodies])
        ),
        [
            ("$", "object", 2, 2, at(0), at(1)),
            ("$", "string", 1, 1, at(4), at(4)),
            ("$.a", "array", 2, 2, at(0), at(1)),
            ("$.a[]", "array", 1, 1, at(0), at(0)),
            ("$.a[]", "null", 1, 1, at(0), at(0)),
            ("$.a[][]", "number", 2, 1, at(0), at(0)),
            ("$.b.é", "boolean", 1, 1, at(0), at(0)),
        ],
    )
