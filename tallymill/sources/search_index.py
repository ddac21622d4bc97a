"""Write JSON documents to search indexes.

Every document has a stable id, so task retries and job restarts upsert documents and never create
duplicates. The highest `version` of a document wins, with ties broken by the latest write.
"""

import hashlib
import json
import uuid
import zlib
from base64 import b64encode
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol, Self
from urllib import request as urllib_request
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    sha2,
    struct,
    to_json,
    translate,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.functions.json_text import NO_SIZE_LIMITS
from tallymill.operators.columns import require_columns
from tallymill.operators.constraints import require_not_null
from tallymill.operators.ranking import max_row_per_key
from tallymill.schemas import as_struct
from tallymill.sources import filesystem
from tallymill.sources.scratch import empty_dataframe
from tallymill.sources.task_storage import resolve_filesystem

DOCUMENT_COLUMNS = ("index_name", "doc_id", "version", "doc")
RECEIPT_SCHEMA = "batch_id string, documents bigint, bytes bigint, answer string"

# Takes a URL, a payload, headers and a timeout, and returns the response body.
Post = Callable[[str, bytes, Mapping[str, str], float], str]


class Destination(Protocol):
    """A document sink. It is serialized to the executors, so it must not hold open connections."""

    def for_tasks(self, spark: SparkSession) -> Self:
        """Return a destination that resolves to the same location on every executor."""

    def encode(self, columns: Sequence[str]) -> Column:
        """Return an expression that serializes one document as a batch entry, given the DataFrame's `columns`."""

    def send(self, batch_id: str, payload: bytes) -> str:
        """Send one batch and return the response. Raising an exception makes Spark retry the task."""


def as_documents(df: DataFrame, index: str, id_col: str | None = None) -> DataFrame:
    """Convert rows to JSON documents. Without `id_col` the id is a content hash, so duplicate rows share an id."""
    doc = to_json(struct("*"), {"ignoreNullFields": "false"})
    doc_id = sha2(doc, 256) if id_col is None else col(id_col).cast("string")
    return df.select(lit(index), doc_id, lit(0).cast("bigint"), doc).toDF(
        *DOCUMENT_COLUMNS
    )


def index_documents(
    documents_df: DataFrame,
    destination: Destination,
    receipts_path: str,
    batch_documents: int = 10_000,
    batch_bytes: int = 8 << 20,
) -> None:
    """Send a DataFrame with `DOCUMENT_COLUMNS` in size-limited batches and append each response to `receipts_path`.

    A single document larger than `batch_bytes` is sent in its own batch.
    """
    require_columns(documents_df, DOCUMENT_COLUMNS)
    schema, destination = to_arrow_schema(
        as_struct(RECEIPT_SCHEMA)
    ), destination.for_tasks(documents_df.sparkSession)

    def send_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for record_batch in record_batches
            for entry in record_batch.column(0).to_pylist()
        )
        for batch in _bounded_batches(entries, batch_documents, batch_bytes):
            payload = b"".join(batch)
            batch_id = hashlib.sha256(payload).hexdigest()
            response = destination.send(batch_id, payload)
            yield pa.record_batch(
                [[batch_id], [len(batch)], [len(payload)], [response]], schema=schema
            )

    entry_col = concat(destination.encode(documents_df.columns), lit("\n")).cast(
        "binary"
    )
    entries_df = require_not_null(documents_df, DOCUMENT_COLUMNS).select(
        entry_col.alias("entry")
    )
    entries_df.mapInArrow(send_partition, RECEIPT_SCHEMA).write.mode("append").parquet(
        receipts_path
    )


@dataclass(frozen=True)
class FolderIndex:
    """A stand-in for a search service, backed by a folder of JSON Lines files. Extra columns are stored too."""

    folder: str

    def for_tasks(self, spark: SparkSession) -> Self:
        return FolderIndex(filesystem.qualify_path(spark, self.folder))

    def encode(self, columns: Sequence[str]) -> Column:
        return to_json(
            struct(*columns, unix_micros(current_timestamp()).alias("delivered"))
        )

    def send(self, batch_id: str, payload: bytes) -> str:
        fs, folder = resolve_filesystem(self.folder)
        fs.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as file:
            file.write(payload)
        fs.move(temp_path, f"{folder}/{batch_id}.json")
        return json.dumps({"stored": f"{batch_id}.json"})

    def read(
        self, spark: SparkSession, extra_columns_ddl: str | None = None
    ) -> DataFrame:
        """Return the latest version of each document. `extra_columns_ddl` declares any extra columns to read."""
        base_schema = "index_name string, doc_id string, version bigint, doc string, delivered bigint"
        schema = (
            base_schema
            if extra_columns_ddl is None
            else f"{base_schema}, {extra_columns_ddl}"
        )
        if not filesystem.exists(spark, self.folder):
            return empty_dataframe(spark, schema).drop("delivered")
        documents_df = spark.read.options(**NO_SIZE_LIMITS).json(
            self.folder, schema, mode="FAILFAST"
        )
        return max_row_per_key(
            documents_df, ["index_name", "doc_id"], ["version", "delivered"]
        ).drop("delivered")


def post_over_http(
    url: str, payload: bytes, headers: Mapping[str, str], timeout_seconds: float
) -> str:
    """Send an HTTP POST request and return the response body."""
    request = urllib_request.Request(url, payload, dict(headers), method="POST")
    with urllib_request.urlopen(request, timeout=timeout_seconds) as response:
        return response.read().decode()


@dataclass(frozen=True)
class BulkEndpoint:
    """A search service that accepts NDJSON bulk requests, with an action line before each document.

    `urls` is a comma-separated list of hosts in the same cluster. Batches are load-balanced across them, with
    failover to the next host if a request fails. An optional `doc_type` column is sent as `_type` unless null.
    """

    urls: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60.0
    post: Post = post_over_http

    @classmethod
    def at_hosts(
        cls,
        hosts: str,
        port: int | None = None,
        credentials: tuple[str, str] | None = None,
        scheme: str = "https",
        post: Post = post_over_http,
    ) -> Self:
        """Create an endpoint for comma-separated `hosts`. `credentials` is a basic auth (username, password) pair."""
        urls = [
            f"{scheme}://{host.strip()}{f':{port}' if port else ''}/_bulk"
            for host in hosts.split(",")
        ]
        headers = (
            {
                "Authorization": f"Basic {b64encode(':'.join(credentials).encode()).decode()}"
            }
            if credentials
            else {}
        )
        return cls(",".join(urls), headers, post=post)

    def for_tasks(self, spark: SparkSession) -> Self:
        return self

    def encode(self, columns: Sequence[str]) -> Column:
        action_metadata = struct(
            col("index_name").alias("_index"),
            *([col("doc_type").alias("_type")] if "doc_type" in columns else []),
            col("doc_id").alias("_id"),
            "version",
            lit("external_gte").alias("version_type"),
        )
        single_line_doc = translate("doc", "\r\n", "  ")
        return concat(
            to_json(struct(action_metadata.alias("index"))), lit("\n"), single_line_doc
        )

    def send(self, batch_id: str, payload: bytes) -> str:
        response = self._post_to_any_host(batch_id, payload)
        statuses = {item["index"]["status"] for item in json.loads(response)["items"]}
        # A 409 (version conflict) counts as success because the index already has a newer version.
        error_statuses = sorted(statuses - {200, 201, 409})
        if error_statuses:
            raise OSError(
                f"The search service refused documents of batch {batch_id} with status {error_statuses}"
            )
        return response

    def _post_to_any_host(self, batch_id: str, payload: bytes) -> str:
        headers = {"Content-Type": "application/x-ndjson", **self.headers}
        urls = self.urls.split(",")
        start_index = zlib.crc32(batch_id.encode()) % len(urls)
        errors = []
        for url in urls[start_index:] + urls[:start_index]:
            try:
                return self.post(url, payload, headers, self.timeout_seconds)
            except (OSError, HTTPException) as error:
                errors.append(f"{url}: {error}")
        raise ConnectionError(
            f"No search host took batch {batch_id}. {'; '.join(errors)}"
        )


@dataclass(frozen=True)
class FakeHosts:
    """A fake `post` that records documents in a fully qualified `folder`. Hosts in `down` refuse connections."""

    folder: str
    down: Sequence[str] = ()

    def __call__(
        self,
        url: str,
        payload: bytes,
        headers: Mapping[str, str],
        timeout_seconds: float,
    ) -> str:
        host = urlsplit(url).hostname
        lines = payload.decode().split("\n")
        if host in self.down:
            raise ConnectionRefusedError(host)
        actions = [json.loads(line)["index"] for line in lines[:-1:2]]
        records = [
            json.dumps({**action, "doc": doc, "host": host})
            for action, doc in zip(actions, lines[1::2])
        ]
        FolderIndex(self.folder).send(
            hashlib.sha256(payload).hexdigest(), "\n".join(records).encode()
        )
        items = [
            {"index": {"_id": action["_id"], "status": 201, "result": "created"}}
            for action in actions
        ]
        return json.dumps({"items": items})

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per document: `index_name`, `doc_id`, `doc_type`, `doc` and the `host` that received it."""
        filesystem.make_folder(spark, self.folder)
        schema = "_index string, _id string, _type string, doc string, host string"
        raw_df = spark.read.options(**NO_SIZE_LIMITS).json(
            self.folder, schema, mode="FAILFAST"
        )
        documents_df = raw_df.toDF("index_name", "doc_id", "doc_type", "doc", "host")
        return max_row_per_key(documents_df, ["index_name", "doc_id"], ["host"])


def _bounded_batches(
    entries: Iterable[bytes], max_entries: int, max_bytes: int
) -> Iterator[list[bytes]]:
    batch, size = [], 0
    for entry in entries:
        if batch and (len(batch) == max_entries or size + len(entry) > max_bytes):
            yield batch
            batch, size = [], 0
        batch.append(entry)
        size += len(entry)
    if batch:
        yield batch
