"""Test that operators that index or assign rows across tasks are deterministic under stage retries."""

import pytest

from tallymill.llm import plans
from tests.compare import assert_rows_equal
from tests.losses import run_with_shuffle_loss

PLANS = (
    plans.packed_pieces,
    plans.token_files,
    plans.near_duplicate_groups,
    plans.exact_duplicates,
    plans.document_shards,
)


@pytest.mark.parametrize("plan", PLANS)
def test_result_is_unchanged_after_shuffle_loss(spark, data_dir, plan):
    expected = [tuple(row) for row in plan(spark, data_dir).collect()]
    run_with_shuffle_loss(
        spark, lambda: assert_rows_equal(plan(spark, data_dir), expected)
    )
