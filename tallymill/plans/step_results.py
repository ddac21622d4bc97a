"""Plans for staging, routing and ranking step results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.json_text import json_number_equals
from tallymill.jobs.step_values import stage_values, load_staged_values
from tallymill.operators.ranking import best_per_group
from tallymill.plans.workspace import Workspace, read_input
from tallymill.sources.branches import write_routes


def stage_values_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every valid step result as JSON, and read each back by its reference."""
    workspace = Workspace(spark, data_dir)
    references = stage_values(
        workspace.read("task_values"),
        workspace.path("staged"),
        workspace.table("quarantine"),
        workspace.run_id,
    )
    return load_staged_values(references)


def route_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route results equal to 42 to step 't2' and the rest to 't3', then read both branches back as one DataFrame."""
    workspace = Workspace(spark, data_dir)
    values = workspace.read("task_values").select("value_id", "run_id", "payload")
    return write_routes(
        values,
        [(json_number_equals(col("payload"), 42), "t2")],
        "t3",
        workspace.path("routes"),
    )


ROUTE_VALUES_SQL = """
SELECT value_id, run_id, payload,
    if(json_valid(payload) AND TRY_CAST(payload AS DOUBLE) = 42, 't2', 't3') AS route
FROM task_values
"""


def best_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest accuracy in each run."""
    scores = read_input(spark, data_dir, "model_scores").select(
        "run_id", "score_id", "model_name", "accuracy"
    )
    return best_per_group(
        scores, ["run_id"], "accuracy", tiebreak=["model_name", "score_id"]
    )


BEST_MODEL_PER_RUN_SQL = """
SELECT run_id, score_id, model_name, accuracy, count(*) OVER (PARTITION BY run_id) AS candidates
FROM model_scores WHERE NOT isnan(accuracy)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, model_name DESC, score_id DESC) = 1
"""
