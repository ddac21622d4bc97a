"""Tests for fetching from web services and publishing to search indexes. All hosts and responses are mocked."""

import io
import json
import time
from itertools import islice
from urllib import request as urllib_request
from urllib.error import HTTPError, URLError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from tallymill.jobs.documents import (
    REQUEST_DETAILS_SCHEMA,
    deliver_requests,
    publish_requests,
)
from tallymill.plans import publishing
from tallymill.schemas import INDEX_REQUESTS
from tallymill.sources import web_service
from tallymill.sources.search_index import (
    BulkEndpoint,
    FakeHosts,
    FolderIndex,
    as_documents,
    index_documents,
)
from tallymill.sources.web_service import (
    Response,
    HttpTransport,
    fetch_json,
    fetch_with_checkpoint,
    create_live_source,
)
from tests.compare import assert_rows_equal
from tests.frames import at, read_rows
from tests.stops import run_with_injected_failures

REQUEST_SCHEMA = "request_id bigint, url string"


def test_fetch_retries_until_success_or_attempts_exhausted(frame):
    statuses = {
        "ok": [200, 500],
        "late": [None, 503, 200],
        "down": [500, 500, None, 200],
        "gone": [404],
        "mute": [],
    }

    def transport(request):
        return (
            Response(request["url"], status, f"try {n}")
            for n, status in enumerate(statuses[request["url"]], 1)
        )

    assert_rows_equal(
        fetch_json(frame(list(enumerate(statuses)), REQUEST_SCHEMA), transport).drop(
            "request_id"
        ),
        [
            ("ok", 1, 200, "try 1", None),
            ("late", 3, 200, "try 3", None),
            ("down", 3, None, "try 3", "connection"),
            ("gone", 1, 404, "try 1", "http"),
            ("mute", 0, None, None, "connection"),
        ],
    )


def test_fetch_limits_concurrent_requests(frame):
    def transport(request):
        yield Response(request["url"], 200, str(TaskContext.get().partitionId()))

    responses_df = fetch_json(
        frame([(n, "u") for n in range(100)], REQUEST_SCHEMA),
        transport,
        max_in_flight=3,
    )
    assert responses_df.select("body").distinct().count() == 3


@pytest.mark.parametrize(
    "settings, most_repeated", [({}, 25), ({"piece_requests": 16}, 16)]
)
def test_fetch_resumes_from_checkpoint_after_restart(
    frame, tmp_path, settings, most_repeated
):
    call_log = tmp_path / "calls.log"
    checkpoint_dir = str(tmp_path / "answers")

    def transport(request):
        with call_log.open("a") as log:
            log.write(f"{request['request_id']}\n")
        yield Response(request["url"], 200, "")

    def fail_on_last_request(request):
        response = next(transport(request))
        if len(call_log.read_text().split()) == 40:
            # The other tasks have already sent their requests; give them time to finish.
            time.sleep(3)
            raise InterruptedError("stopped by the test")
        yield response

    requests_df = frame([(n, "u") for n in range(40)] * 2, REQUEST_SCHEMA)
    with pytest.raises(Exception, match="stopped by the test"):
        fetch_with_checkpoint(
            requests_df,
            create_live_source(fail_on_last_request, max_in_flight=8),
            checkpoint_dir,
            **settings,
        )
    responses_df = fetch_with_checkpoint(
        requests_df, create_live_source(transport), checkpoint_dir, **settings
    )
    assert sorted(row.request_id for row in responses_df.collect()) == list(range(40))
    logged_calls = call_log.read_text()
    assert 0 < len(logged_calls.split()) - 40 <= most_repeated
    assert (
        fetch_with_checkpoint(
            requests_df, create_live_source(transport), checkpoint_dir
        ).count()
        == 40
        and call_log.read_text() == logged_calls
    )


def test_transport_returns_errors_as_responses_and_backs_off(monkeypatch):
    url, delays = "https://people.test/api/", []
    errors = iter(
        [URLError("refused"), HTTPError(url, 503, "busy", {}, io.BytesIO(b"later"))]
    )

    def fake_urlopen(request, timeout):
        assert (request.full_url, request.get_header("Accept"), timeout) == (
            url,
            "application/json",
            5,
        )
        if error := next(errors, None):
            raise error
        return addinfourl(io.BytesIO('"é"'.encode()), {}, url, 200)

    monkeypatch.setattr(urllib_request, "urlopen", fake_urlopen)
    monkeypatch.setattr(web_service.time, "sleep", delays.append)
    responses = list(
        islice(HttpTransport(5, 0.5, {"Accept": "application/json"})({"url": url}), 3)
    )
    assert responses == [(url, None, None), (url, 503, "later"), (url, 200, '"é"')]
    assert delays == [0.5, 1.0]


def test_transport_rejects_non_http_and_malformed_urls(tmp_path):
    (tmp_path / "private.txt").write_text("private")
    for url in ((tmp_path / "private.txt").as_uri(), "nonsense", "http://["):
        assert next(HttpTransport()({"url": url})) == (url, None, None)


def test_indexing_limits_batch_size_and_records_responses(spark, frame, tmp_path):
    df = frame(
        [(n, "x" * (5000 if n == 0 else 10)) for n in range(50)], "id int, text string"
    ).coalesce(1)
    index = FolderIndex(str(tmp_path / "index"))
    index_documents(
        as_documents(df, "notes", "id"),
        index,
        str(tmp_path / "receipts"),
        7,
        batch_bytes=2000,
    )
    receipts = spark.read.parquet(str(tmp_path / "receipts")).collect()
    assert sorted(receipt.documents for receipt in receipts) == [1] + [7] * 7
    assert all(receipt.bytes <= 2000 or receipt.documents == 1 for receipt in receipts)
    assert {json.loads(r.answer)["stored"] for r in receipts} == {
        path.name for path in (tmp_path / "index").iterdir()
    }


def test_reindexing_upserts_documents_without_duplicates(spark, frame, tmp_path):
    index = FolderIndex(str(tmp_path / "index"))
    for text in ("z first", "a second"):
        df = frame([(1, text), (2, None), (2, None)], "id int, text string")
        index_documents(
            as_documents(df, "keyed", "id"), index, str(tmp_path / "receipts")
        )
        index_documents(
            as_documents(df.select("id"), "keyless"), index, str(tmp_path / "receipts")
        )
    assert_rows_equal(
        index.read(spark).select("index_name", "doc"),
        [
            ("keyed", '{"id":1,"text":"a second"}'),
            ("keyed", '{"id":2,"text":null}'),
            ("keyless", '{"id":1}'),
            ("keyless", '{"id":2}'),
        ],
    )


def test_restarts_and_stale_requests_leave_documents_unchanged(
    spark, frame, db, tmp_path
):
    index = FolderIndex(str(tmp_path / "index"))

    def publish(rows: list[tuple], run_id: str) -> None:
        publish_requests(
            frame(rows, INDEX_REQUESTS),
            index,
            str(tmp_path / "receipts"),
            f"{db}.rejected",
            run_id,
        )

    docs = ['{"v":1}', '{"v":2}', "[]", '{"v":', None]
    run_with_injected_failures(
        lambda: publish(
            [(n, "notes", None, "k", at(n), doc) for n, doc in enumerate(docs)],
            "monday",
        )
    )
    publish([(9, "notes", None, "k", at(-1), '{"v":0}')], "tuesday")
    assert_rows_equal(
        index.read(spark, REQUEST_DETAILS_SCHEMA).select("doc", "sends"),
        [('{"v":2}', 3)],
    )
    publish([(19, "notes", None, "k", at(5), '{"v":19}')], "wednesday")
    publish([(13, "notes", None, "k", at(5), '{"v":13}')], "thursday")
    assert_rows_equal(
        index.read(spark, REQUEST_DETAILS_SCHEMA).select("send_id", "doc", "sends"),
        [(19, '{"v":19}', 5)],
    )
    rejected_df = spark.table(f"{db}.rejected").select("send_id", "reason")
    assert_rows_equal(
        rejected_df, [(2, "not_an_object"), (3, "invalid_json"), (4, "no_document")]
    )


def test_bulk_endpoint_uses_stable_ids_and_raises_on_rejected_items(frame, monkeypatch):
    endpoint = BulkEndpoint("https://search.test/_bulk")
    schema = "index_name string, doc_id string, version long, doc string"
    documents_df = frame([("notes", "k", 5, '{\r\n"a":"\\n"}')], schema)
    action, doc = map(
        json.loads,
        documents_df.select(endpoint.encode(documents_df.columns))
        .first()[0]
        .split("\n"),
    )
    assert action == {
        "index": {
            "_index": "notes",
            "_id": "k",
            "version": 5,
            "version_type": "external_gte",
        }
    }
    assert doc == {"a": "\n"}

    def mock_bulk_response(*statuses: int) -> str:
        response_body = json.dumps(
            {"items": [{"index": {"status": status}} for status in statuses]}
        )
        monkeypatch.setattr(
            urllib_request,
            "urlopen",
            lambda request, timeout: io.BytesIO(response_body.encode()),
        )
        return response_body

    assert mock_bulk_response(201, 409) == endpoint.send("batch", b"")
    mock_bulk_response(201, 429)
    with pytest.raises(OSError, match=r"status \[429\]"):
        endpoint.send("batch", b"")


def test_delivery_uses_available_hosts_and_preserves_document_type(spark, any_dir):
    def try_parse_json(doc: str | None):
        try:
            return json.loads(doc or "", parse_constant=int)
        except ValueError:
            return None

    results_by_id = {
        row.send_id: row
        for row in publishing.deliver_documents_to_hosts(spark, any_dir).collect()
    }
    requests = read_rows(any_dir, "index_requests")
    assert len(results_by_id) == len(requests)
    for request in requests:
        row = results_by_id[request["send_id"]]
        if isinstance(try_parse_json(request["doc"]), dict):
            assert row[1:4] == ("created", request["index_name"], request["doc_type"])
            assert try_parse_json(row.doc) == try_parse_json(
                request["doc"]
            ) and row.host in ("search2", "search3")
        else:
            assert row[1:] == ("rejected", None, None, None, None)


def test_delivery_is_idempotent_and_raises_when_all_hosts_are_down(
    spark, frame, db, tmp_path
):
    hosts = FakeHosts(f"file:{tmp_path}/hosts", down=["a", "b"])
    requests_df = frame(
        [(n, "notes", "memo", None, at(), "{}") for n in range(3)], INDEX_REQUESTS
    )
    for hostnames, num_partitions in (("a,b,c", 1), ("d, a", 2)):
        endpoint = BulkEndpoint.at_hosts(hostnames, post=hosts)
        responses_df = deliver_requests(
            requests_df.repartition(num_partitions),
            endpoint,
            f"{tmp_path}/receipts",
            f"{db}.bad",
            "monday",
        )
        assert_rows_equal(responses_df, [(n, 201, "created") for n in range(3)])
    assert hosts.read(spark).count() == 3
    unreachable_endpoint = BulkEndpoint.at_hosts(
        "a,b", 9200, ("user", "made-up"), post=hosts
    )
    assert unreachable_endpoint.headers == {"Authorization": "Basic dXNlcjptYWRlLXVw"}
    with pytest.raises(
        ConnectionError, match="No search host took batch 1.*https://a:9200/_bulk"
    ):
        unreachable_endpoint.send("1", b"")


def test_index_path_must_be_fully_qualified_for_executors(spark, tmp_path):
    assert FolderIndex(str(tmp_path)).for_tasks(spark).folder == f"file:{tmp_path}"
    with pytest.raises(ValueError, match="which file system"):
        FolderIndex(str(tmp_path)).send("batch", b"")
