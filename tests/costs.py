"""Helpers for collecting job metrics from Spark's event log."""

import json
import tempfile
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class JobMetrics(NamedTuple):
    shuffled_rows: int
    written_rows: int
    task_memory: int


def measure_job(spark: SparkSession, job: Callable) -> JobMetrics:
    """Run `job` and return its shuffled row count, written row count and peak per-task execution memory."""
    task_metrics = [
        event["Task Metrics"]
        for event in _capture_spark_events(spark, job)
        if "Task Metrics" in event
    ]
    return JobMetrics(
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        ),
        sum(task["Output Metrics"]["Records Written"] for task in task_metrics),
        max(task["Peak Execution Memory"] for task in task_metrics),
    )


def _capture_spark_events(spark: SparkSession, job: Callable) -> list[dict]:
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "job", jvm.scala.Option.empty(), log_uri, conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            job()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        return [
            json.loads(line) for line in Path(log_dir, "job").read_bytes().splitlines()
        ]
