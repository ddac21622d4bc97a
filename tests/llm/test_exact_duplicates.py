import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill.llm import plans
from tallymill.llm.exact_duplicates import (
    StreamingDeduplicator,
    remove_exact_duplicates,
)
from tests.compare import assert_rows_equal
from tests.frames import make_arrow_table
from tests.llm.corpus import DOC_SCHEMA, connect_duckdb, make_edge_case_rows


@pytest.fixture
def inbox(tmp_path) -> Path:
    (input_dir := tmp_path / "in box [1]").mkdir()
    return input_dir


def write_inbox_file(inbox: Path, name: str, rows: list[tuple]) -> None:
    pq.write_table(make_arrow_table(rows, DOC_SCHEMA), inbox / f"{name}.parquet")


def get_dedup_results(deduplicator: StreamingDeduplicator):
    return deduplicator.groups().select("doc_id", "keep_id", "group_size", "kept")


def test_exact_duplicates_match_reference_sql(spark, data_dir, as_if_large):
    assert_rows_equal(
        plans.exact_duplicates(spark, data_dir),
        connect_duckdb(data_dir).sql(plans.EXACT_DUPLICATES_SQL).fetchall(),
    )


def test_state_persists_across_runs_and_hash_collisions_do_not_merge_groups(
    spark, inbox, tmp_path
):
    deduplicator = StreamingDeduplicator(
        spark,
        str(inbox),
        str(tmp_path / "job"),
        lambda text: text.substr(1, 1).cast("binary"),
    )
    write_inbox_file(
        inbox, "z first", [(5, "apple"), (6, "apricot"), (7, "berry"), (8, None)]
    )
    deduplicator.catch_up()
    write_inbox_file(
        inbox,
        "a second",
        [(1, "apricot"), (9, "apple"), (2, "Berry"), (3, "berry "), (4, "")],
    )
    os.utime(inbox / "a second.parquet", (1000, 1000))
    deduplicator.catch_up()
    deduplicator.catch_up()
    duplicates = [(5, 9), (9, 9), (6, 6), (1, 6), (8, 8), (4, 8)]
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (7, 2, 3)]
    assert_rows_equal(
        get_dedup_results(deduplicator),
        [(doc_id, keep_id, 2, doc_id == keep_id) for doc_id, keep_id in duplicates]
        + unique_rows,
    )
    assert list((tmp_path / "job").rglob("*.sst"))


def test_replaying_uncommitted_batch_is_idempotent(spark, inbox, tmp_path, monkeypatch):
    deduplicator = StreamingDeduplicator(spark, str(inbox), str(tmp_path / "job"))
    original_record = StreamingDeduplicator._record

    def record_then_fail(*args):
        original_record(*args)
        raise InterruptedError("stopped by the test")

    write_inbox_file(inbox, "first", [(1, "same"), (2, "same")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(StreamingDeduplicator, "_record", record_then_fail)
        deduplicator.catch_up()
    deduplicator.catch_up()
    assert_rows_equal(
        get_dedup_results(deduplicator), [(1, 2, 2, False), (2, 2, 2, True)]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduplicated = remove_exact_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        {row[:2] for row in make_edge_case_rows()} - {(1, None), (None, None)},
    )
    assert remove_exact_duplicates(no_docs).isEmpty()
