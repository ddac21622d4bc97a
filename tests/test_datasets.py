"""Tests for the dataset producer and consumer jobs."""

from collections import Counter

from tallymill.jobs.dataset_folders import append_updates, compact_datasets
from tallymill.jobs.datasets import (
    record_consumer_runs,
    chunk_datasets_by_update,
    chunk_datasets_fixed_size,
    append_new_updates,
)
from tallymill.schemas import DATASET_UPDATES
from tests.compare import assert_rows_equal
from tests.frames import at
from tests.stops import run_with_injected_failures


def updates(frame, datasets_by_second: dict[float, str]):
    rows = [
        (int(10 * s), 1, f"file_{name}", at(s), at(99), "é😀")
        for s, name in datasets_by_second.items()
    ]
    return frame(rows * 2, DATASET_UPDATES)


def test_restarts_do_not_duplicate_updates_or_runs(spark, frame, db):
    updates_df = updates(frame, dict(enumerate("aabbaa", start=1)))
    run_with_injected_failures(lambda: append_new_updates(updates_df, f"{db}.datasets"))
    assert spark.table(f"{db}.datasets").count() == 6
    runs = run_with_injected_failures(
        lambda: record_consumer_runs(spark, f"{db}.datasets", f"{db}.runs")
    )
    assert_rows_equal(runs, [(1, 1, at(3), 2, 1, 4, 2), (1, 2, at(5), 3, 2, 6, 4)])


def test_consumer_resumes_from_last_run_and_reads_late_arriving_updates(
    spark, frame, db
):
    append_new_updates(updates(frame, {1: "a", 3: "b", 4: "b"}), f"{db}.datasets")
    record_consumer_runs(spark, f"{db}.datasets", f"{db}.runs")
    existing_files = set(spark.table(f"{db}.datasets").inputFiles())

    append_new_updates(updates(frame, {2: "b", 4: "b", 5: "a"}), f"{db}.datasets")
    assert existing_files < set(spark.table(f"{db}.datasets").inputFiles())
    assert_rows_equal(
        record_consumer_runs(spark, f"{db}.datasets", f"{db}.runs"),
        [(1, 1, at(3), 1, 1, 2, 2), (1, 2, at(5), 2, 3, 4, 6)],
    )


def test_chunks_are_size_bounded_and_concatenate_to_full_text(frame, at_any_size):
    payloads = [None if n % 7 == 0 else f"<{n}>" for n in range(200)]
    rows = [
        (n, 1, "file_a", at(n // 3), at(-n), payload)
        for n, payload in enumerate(payloads)
    ]
    chunks = (
        chunk_datasets_by_update(frame(rows[::-1] * 2, DATASET_UPDATES), part_chars=50)
        .orderBy("part")
        .collect()
    )
    assert "".join(chunk.content for chunk in chunks) == "".join(filter(None, payloads))
    assert sum(chunk.updates for chunk in chunks) == 200
    assert max(chunk.chars for chunk in chunks) < 55


def test_fixed_size_chunks_split_updates_on_character_boundaries(frame, at_any_size):
    payloads = [None, "ab", "", "😀" * 11, "\r\n", "cdefg"]
    rows = [
        (n, 1, "a", at(n // 2), at(), payload) for n, payload in enumerate(payloads)
    ]
    rows.append((9, 1, "A", at(), at(), None))
    text = "".join(filter(None, payloads))
    expected = [
        (1, "a", 1 + start // 4, 4, text[start : start + 4])
        for start in range(0, 20, 4)
    ]
    assert_rows_equal(
        chunk_datasets_fixed_size(frame(rows[::-1] * 2, DATASET_UPDATES), 4),
        [*expected, (1, "A", 1, 0, "")],
    )


def test_compaction_is_restartable_and_idempotent_and_supports_appends(
    spark, frame, db
):
    table = f"{db}.datasets"
    rows = [(n, 1, ("a", "A", "a", "")[n % 4], at(), at(n), None) for n in range(120)]
    append_updates(frame(rows[:100], DATASET_UPDATES).repartition(20), table)
    compacted = run_with_injected_failures(
        lambda: compact_datasets(spark, table, 20), 4
    ).collect()
    assert sorted(row[:6] for row in compacted) == rows[:100]
    row_counts = Counter((row.dataset, row.stored_in) for row in compacted)
    assert max(row_counts.values()) <= 20 and len(row_counts) == len(
        {row.stored_in for row in compacted}
    )
    assert Counter(dataset for dataset, _ in row_counts) <= Counter(
        {"a": 6, "A": 4, "": 4}
    )
    assert_rows_equal(compact_datasets(spark, table, 20), compacted)
    append_updates(frame(rows[100:], DATASET_UPDATES), table)
    assert_rows_equal(compact_datasets(spark, table, 20).drop("stored_in"), rows)
