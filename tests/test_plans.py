"""Tests that each plan's output matches its reference SQL, where defined."""

import pytest

from tallymill.plans.registry import PLANS, get_reference_sql
from tests.compare import assert_matches_sql
from tests.frames import get_physical_plan
from tests.losses import run_with_shuffle_loss

PLANS_WITH_SPEC = [name for name in PLANS if get_reference_sql(name)]


@pytest.mark.parametrize("name", PLANS_WITH_SPEC)
def test_plan_matches_sql_on_sample_data(spark, data_dir, name):
    assert_matches_sql(PLANS[name](spark, data_dir), get_reference_sql(name), data_dir)


@pytest.mark.parametrize("name", PLANS_WITH_SPEC)
def test_plan_matches_sql_on_edge_cases_with_large_input_settings(
    spark, odd_dir, as_if_large, foreign_session, name
):
    result_df = PLANS[name](spark, odd_dir)
    assert_matches_sql(result_df, get_reference_sql(name), odd_dir)
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "name",
    ["purchase_report", "produce_and_consume_datasets", "stream_high_value_alerts"],
)
def test_plan_matches_sql_after_shuffle_output_loss(spark, odd_dir, as_if_large, name):
    run_with_shuffle_loss(
        spark,
        lambda: assert_matches_sql(
            PLANS[name](spark, odd_dir), get_reference_sql(name), odd_dir
        ),
    )


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    if get_reference_sql(name):
        assert_matches_sql(result_df, get_reference_sql(name), empty_dir)
    else:
        expected_row_counts = {
            "approx_column_profile": 15,
            "customer_tier_projection": 30,
            "forecast_daily_orders": 56,
        }
        assert len(result_df.collect()) == expected_row_counts.get(name, 0)
