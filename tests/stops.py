"""Inject a failure before each of a job's side effects to verify that it recovers on restart."""

import traceback
from collections import Counter
from collections.abc import Callable
from functools import wraps
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

import tallymill
from tallymill.sources import filesystem

_PACKAGE_DIR = str(Path(tallymill.__file__).parent)
_FAILURE_MESSAGE = "stopped by the test"
_MAX_ATTEMPTS = 60


def run_with_injected_failures(job: Callable, min_failures: int = 2):
    """Retry `job` until it succeeds, failing each attempt at the first side effect not previously reached.

    Side effects are writes, catalog changes, file moves and micro-batch commits. Returns the result
    of the successful attempt, after asserting that at least `min_failures` failures were injected.
    """
    injected_failures: set[tuple] = set()
    call_counts: Counter[tuple] = Counter()

    def fail_once(*operation) -> None:
        call_stack = tuple(
            (f.filename, f.lineno)
            for f in traceback.extract_stack()
            if f.filename.startswith(_PACKAGE_DIR)
        )
        call_site = (call_stack, operation)
        # The call count distinguishes loop iterations, e.g. when moving several files.
        call_counts[call_site] += 1
        if (call_site, call_counts[call_site]) not in injected_failures:
            injected_failures.add((call_site, call_counts[call_site]))
            raise InterruptedError(_FAILURE_MESSAGE)

    def patch_with_failure(
        target, name: str, is_side_effect: Callable = lambda *_: True
    ) -> None:
        original = getattr(target, name)

        @wraps(original)
        def wrapper(*args, **kwargs):
            if is_side_effect(*args):
                fail_once(name)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)

    def patched_foreach_batch(
        writer, batch_handler, original=DataStreamWriter.foreachBatch
    ):
        def fail_before_commit(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            fail_once("commit", batch_id)

        return original(writer, fail_before_commit)

    with pytest.MonkeyPatch.context() as monkeypatch:
        for write_method in ("parquet", "csv", "text", "save", "saveAsTable"):
            patch_with_failure(DataFrameWriter, write_method)
        patch_with_failure(
            SparkSession,
            "sql",
            lambda _, query: query.startswith(("ALTER", "CREATE TABLE")),
        )
        patch_with_failure(filesystem, "move")
        patch_with_failure(filesystem, "write_note")
        monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)
        for _ in range(_MAX_ATTEMPTS):
            call_counts.clear()
            try:
                result = job()
            except Exception as error:
                if _FAILURE_MESSAGE not in str(error):
                    raise
            else:
                assert len(injected_failures) >= min_failures
                return result
    pytest.fail("Every restart of the job has further side effects")
