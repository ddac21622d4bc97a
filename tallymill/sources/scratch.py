"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.operators.sizes import is_small
from tallymill.schemas import Schema, as_struct
from tallymill.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique scratch path in the shared folder."""
    return _scratch_prefix(spark, label) + uuid.uuid4().hex


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, which truncates lineage and provides size statistics."""
    return _materialize_at(df, new_scratch_path(df.sparkSession, label))


def materialize_if_large(df: DataFrame, label: str) -> DataFrame:
    """Materialize a reused DataFrame, unless it is small enough that recomputing it is cheaper."""
    return df if is_small(df) else materialize(df, label)


@contextmanager
def stored_briefly(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block and delete the files on exit."""
    with filesystem.temporary_folder(
        df.sparkSession, _scratch_prefix(df.sparkSession, label)
    ) as folder:
        yield _materialize_at(df, folder)


def materialize_once(
    spark: SparkSession, folder: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize a restartable step, calling `build_fn` only if no earlier attempt finished writing `folder`."""
    if filesystem.has_success_marker(spark, folder):
        return spark.read.parquet(folder)
    result_df = build_fn()
    result_df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)


def read_if_present(spark: SparkSession, folder: str, schema: Schema) -> DataFrame:
    """Read a Parquet folder, or return an empty DataFrame if it does not exist."""
    if filesystem.exists(spark, folder):
        return spark.read.schema(schema).parquet(folder).select(as_struct(schema).names)
    return empty_dataframe(spark, schema)


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_struct(schema)
    ]
    return spark.range(0).select(columns).limit(0)


def _scratch_prefix(spark: SparkSession, label: str) -> str:
    return f"{get_shared_folder(spark)}/tallymill/{label}-"


def _materialize_at(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
