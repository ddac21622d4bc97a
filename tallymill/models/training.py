"""Shared model training utilities."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@contextmanager
def held_for_training(rows: DataFrame, *key: str) -> Iterator[DataFrame]:
    """Cache `rows` for iterative training, partitioned and sorted by a unique key so seeded fits are reproducible.

    Caching preserves lineage, so partitions on a lost executor can be recomputed.
    """
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    cached = rows.repartition(num_partitions, *key).sortWithinPartitions(*key).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def fit_regressor(
    rows: DataFrame, features: Sequence[str], regressor: Estimator
) -> PipelineModel:
    """Fit a pipeline that predicts `label` from `features` and adds a `prediction` column.

    If all labels are equal, return a constant model that predicts that value, or 0 for empty input.
    """
    min_label, max_label = rows.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        constant_sql = (
            f"SELECT *, double({float(min_label or 0)!r}) AS prediction FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            regressor,
        ]
    ).fit(rows)
