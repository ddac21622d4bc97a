"""Simulate executor loss by dropping shuffle output while a job is running."""

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import SparkContext
from pyspark.sql import SparkSession

from tallymill.session import with_settings

_POLL_SECONDS = 0.01
_TASKS_PER_CORE = (2, 8, 32, 128)


def run_with_shuffle_loss(spark: SparkSession, check: Callable[[], None]) -> None:
    """Run `check`, dropping all shuffle output whenever a job's final stage is partially complete.

    Some tasks in that stage read the original output, while the rest read recomputed output. A short stage may
    finish before the loss is injected, so this repeats with more shuffle partitions until a stage is retried.
    """
    context = spark.sparkContext
    for tasks_per_core in _TASKS_PER_CORE:
        settings = {
            "spark.sql.shuffle.partitions": str(
                tasks_per_core * context.defaultParallelism
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        ended = threading.Event()
        with with_settings(spark, settings), ThreadPoolExecutor(1) as pool:
            injection_future = pool.submit(_inject_shuffle_loss, context, ended)
            try:
                check()
            finally:
                ended.set()
        stages = filter(
            None, map(context.statusTracker().getStageInfo, injection_future.result())
        )
        if any(stage.currentAttemptId for stage in stages):
            return
    pytest.fail("No stage was retried")


def _inject_shuffle_loss(context: SparkContext, ended: threading.Event) -> set[int]:
    tracker = context.statusTracker()
    spark_env = context._jsc.sc().env()
    affected_stage_ids = set()
    while not ended.wait(_POLL_SECONDS):
        for job in filter(None, map(tracker.getJobInfo, tracker.getActiveJobsIds())):
            stage = (
                tracker.getStageInfo(max(job.stageIds))
                if len(job.stageIds) > 1
                else None
            )
            if (
                stage
                and stage.stageId not in affected_stage_ids
                and 0 < stage.numCompletedTasks < stage.numTasks
            ):
                affected_stage_ids.add(stage.stageId)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
    return affected_stage_ids
