"""Fetch URLs in parallel with bounded retries, returning failures as rows."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from itertools import count, islice
from typing import Any, NamedTuple
from urllib import request as urllib_request
from urllib.error import HTTPError
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.operators.ranking import max_row_per_key, top_n_per_group
from tallymill.schemas import as_struct
from tallymill.sources import filesystem
from tallymill.sources.scratch import new_scratch_path, read_if_present

HTTP_OK = 200
_LAST_ATTEMPT_SCHEMA = (
    "request_id bigint, url string, tries int, status int, body string"
)
RESULT_SCHEMA = f"{_LAST_ATTEMPT_SCHEMA}, error string"

REQUESTS_PER_CHUNK = 64_000
_FILES_PER_CHUNK = 64
_TASK_COMMIT_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


class Response(NamedTuple):
    """The result of a single attempt. `status` is None if the connection failed."""

    url: str
    status: int | None
    body: str | None


# Takes a request row and yields one response per attempt. Attempts are made lazily.
Transport = Callable[[Mapping[str, Any]], Iterator[Response]]


class ResponseSource(NamedTuple):
    """Maps each distinct request `(request_id, url)` to one `RESULT_SCHEMA` row.

    `prepare` runs once over all requests and makes no network calls. `fetch` then processes its output in chunks.
    """

    fetch: Callable[[DataFrame], DataFrame]
    prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests


@dataclass(frozen=True)
class HttpTransport:
    """Sends HTTP GET requests with exponential backoff between attempts."""

    timeout_seconds: float = 30.0
    first_pause_seconds: float = 1.0
    headers: Mapping[str, str] = field(default_factory=dict)

    def __call__(self, request: Mapping[str, Any]) -> Iterator[Response]:
        for attempt in count():
            yield self._get(request["url"])
            time.sleep(self.first_pause_seconds * 2**attempt)

    def _get(self, url: str) -> Response:
        try:
            # URLs are untrusted input and must not give access to an executor's local files.
            if urlsplit(url).scheme not in ("http", "https"):
                return Response(url, None, None)
            with self._open(url) as response:
                return Response(
                    url,
                    response.status,
                    response.read().decode("utf-8", errors="replace"),
                )
        except (OSError, HTTPException, ValueError):
            return Response(url, None, None)

    def _open(self, url: str):
        try:
            request = urllib_request.Request(url, headers=dict(self.headers))
            return urllib_request.urlopen(request, timeout=self.timeout_seconds)
        except HTTPError as error_response:
            return error_response


def fetch_json(
    requests: DataFrame,
    transport: Transport,
    max_tries: int = 3,
    max_in_flight: int | None = None,
) -> DataFrame:
    """Send each request until it returns status 200, at most `max_tries` times, and return the last attempt.

    `error` is null for a 200, 'connection' if there is no status and 'http' otherwise; failed requests never fail
    the job. Each task sends one request at a time, so concurrency is limited to `max_in_flight` (default: one per
    core). The result is lazy and refetches on every action; use `fetch_with_checkpoint` to persist it.
    """
    if max_tries < 1:
        raise ValueError("max_tries must be at least 1")
    schema = to_arrow_schema(as_struct(_LAST_ATTEMPT_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _fetch_with_retries(request, transport, max_tries)
                for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, schema)

    num_tasks = max_in_flight or requests.sparkSession.sparkContext.defaultParallelism
    return _add_error_column(
        requests.repartition(num_tasks, "request_id").mapInArrow(
            fetch_partition, _LAST_ATTEMPT_SCHEMA
        )
    )


def fetch_with_checkpoint(
    requests: DataFrame,
    source: ResponseSource,
    folder: str,
    piece_requests: int = REQUESTS_PER_CHUNK,
) -> DataFrame:
    """Fetch the requests that have no result in `folder` yet, and return all results stored there.

    Pending requests are staged once, then fetched and written in chunks of at most `piece_requests`. An interruption
    loses at most one chunk, or only the output of the running tasks if the storage supports file renames.
    """
    spark = requests.sparkSession
    deduplicated = requests.groupBy("request_id").agg(F.min("url").alias("url"))
    pending = source.prepare(
        deduplicated.join(
            read_if_present(spark, folder, RESULT_SCHEMA), "request_id", "left_anti"
        )
    )
    files_per_chunk = min(_FILES_PER_CHUNK, piece_requests)
    with filesystem.temporary_folder(
        spark, new_scratch_path(spark, "requests")
    ) as staging_dir:
        pending.write.option(
            "maxRecordsPerFile", piece_requests // files_per_chunk
        ).parquet(staging_dir)
        files = [
            f"{staging_dir}/{name}"
            for name in filesystem.list_names(spark, staging_dir)
        ]
        for start in range(0, len(files), files_per_chunk):
            chunk = spark.read.schema(pending.schema).parquet(
                *files[start : start + files_per_chunk]
            )
            source.fetch(chunk).write.options(**_TASK_COMMIT_OPTIONS).mode(
                "append"
            ).parquet(folder)
    return read_if_present(spark, folder, RESULT_SCHEMA)


def create_live_source(
    transport: Transport | None = None,
    max_tries: int = 3,
    max_in_flight: int | None = None,
) -> ResponseSource:
    """Create a source that fetches responses over the network."""
    return ResponseSource(
        lambda requests: fetch_json(
            requests, transport or HttpTransport(), max_tries, max_in_flight
        )
    )


def create_replay_source(
    recording: DataFrame, max_tries: int = 3, max_in_flight: int | None = None
) -> ResponseSource:
    """Create a source that replays recorded responses in attempt order, for evaluating a retry policy."""
    first_attempts = top_n_per_group(
        recording, ["request_id"], [col("attempt"), col("response_id")], max_tries
    )
    responses_by_request = first_attempts.groupBy("request_id").agg(
        sort_array(collect_list(struct("place", *Response._fields))).alias("script")
    )

    def replay_responses(request: Mapping[str, Any]) -> Iterator[Response]:
        return (
            Response(attempt["url"], attempt["status"], attempt["body"])
            for attempt in request["script"] or ()
        )

    return ResponseSource(
        prepare=lambda requests: requests.join(
            responses_by_request, "request_id", "left"
        ),
        fetch=lambda prepared: fetch_json(
            prepared, replay_responses, max_tries, max_in_flight
        ),
    )


def create_recorded_outcome_source(recording: DataFrame) -> ResponseSource:
    """Create a source that returns each request's first recorded success (no retry limit), or else its last attempt."""
    succeeded = col("status").eqNullSafe(HTTP_OK)
    sort_keys = [
        when(succeeded, bitwise_not(c)).otherwise(col(c))
        for c in ("attempt", "response_id")
    ]
    attempts = recording.select(
        "request_id",
        struct(succeeded, *sort_keys).alias("rank"),
        col("attempt").alias("tries"),
        "status",
        "body",
    )
    outcomes = max_row_per_key(attempts, ["request_id"], ["rank"]).drop("rank")
    return ResponseSource(
        _add_error_column,
        lambda requests: requests.join(outcomes, "request_id", "left").fillna(
            0, "tries"
        ),
    )


def _fetch_with_retries(
    request: Mapping[str, Any], transport: Transport, max_tries: int
) -> dict[str, Any]:
    attempts = 0
    response = Response(request["url"], None, None)
    for response in islice(transport(request), max_tries):
        attempts += 1
        if response.status == HTTP_OK:
            break
    return {
        "request_id": request["request_id"],
        "tries": attempts,
        **response._asdict(),
    }


def _add_error_column(last_tries: DataFrame) -> DataFrame:
    status = col("status")
    return last_tries.withColumn(
        "error", when(status.isNull(), "connection").when(status != HTTP_OK, "http")
    )
