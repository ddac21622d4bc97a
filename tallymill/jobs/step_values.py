"""Pass small results between pipeline steps as arbitrary JSON values.

To avoid the small files problem, values staged together share one JSON Lines dataset.
A value's reference is `<staging reference>#<run>/<task>/<value id>`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    url_encode,
    when,
)

from tallymill.functions.json_text import json_kind
from tallymill.operators.columns import with_column_evaluated_once
from tallymill.operators.constraints import fail_on
from tallymill.session import run_concurrently
from tallymill.sources.staging import (
    new_reference,
    stage_at,
    read_staged,
    read_staged_json,
)
from tallymill.sources.table_writes import Batch, append_table

STAGED_VALUES_SCHEMA = "value_id bigint, run_id string, task_id string, kind string, payload string, reference string"
REJECTED_VALUES_SCHEMA = (
    "value_id bigint, run_id string, task_id string, payload string, reason string"
)


def stage_values(
    values: DataFrame, root: str, quarantine_table: str, run_id: str
) -> DataFrame:
    """Stage every payload that is a single, strictly valid JSON value, and return `(value_id, reference)` for each.

    The JSON text is stored verbatim to preserve numeric precision. Other payloads are quarantined.
    """
    classified = with_column_evaluated_once(values, "kind", json_kind(col("payload")))
    reason = when(col("payload").isNull(), "no_payload").otherwise("invalid_json")
    rejected = classified.filter(col("kind").isNull()).withColumn("reason", reason)

    staging_ref = new_reference(root, run_id, "values", "json")
    fragment = concat_ws("/", url_encode("run_id"), url_encode("task_id"), "value_id")
    reference = concat(lit(f"{staging_ref}#"), fragment).alias("reference")
    valid = classified.dropna(subset="kind").select(
        "value_id", "run_id", "task_id", "kind", "payload", reference
    )
    run_concurrently(
        values.sparkSession,
        lambda: stage_at(valid, staging_ref),
        lambda: append_table(
            rejected, quarantine_table, Batch(run_id), create=REJECTED_VALUES_SCHEMA
        ),
    )
    return read_staged(values.sparkSession, staging_ref).select("value_id", "reference")


def load_staged_values(references: DataFrame) -> DataFrame:
    """Load the staged value for each distinct `reference`. A dangling reference fails the job."""
    spark = references.sparkSession
    distinct_refs = references.select("reference").distinct()
    staging_refs = (
        references.select(regexp_replace("reference", r"#[^#]*\z", ""))
        .distinct()
        .collect()
    )
    staged = read_staged_json(
        spark, [staging_ref for (staging_ref,) in staging_refs], STAGED_VALUES_SCHEMA
    )
    joined = distinct_refs.join(staged, "reference", "left")
    dangling_ref = when(col("kind").isNull(), col("reference"))
    return fail_on(joined, dangling_ref, "Nothing is staged under").select(
        staged.columns
    )
