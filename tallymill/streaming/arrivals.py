"""Read a directory as a file stream, and run streaming queries with the `availableNow` trigger."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.dates import timestamp_ntz_literal
from tallymill.schemas import Schema
from tallymill.sources import filesystem

BatchHandler = Callable[[DataFrame, int], None]

# By default, the file source ignores files more than a week older than the latest file it has read.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: Schema,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under `input_dir` in arrival order."""
    reader = spark.readStream.schema(schema).options(**ALL_FILES_OPTIONS)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(input_dir)


def append_available_rows(stream: DataFrame, job_dir: str) -> DataFrame:
    """Append the stream's available rows to the output under `job_dir`, stop, and return the full output.

    The checkpoint is also kept under `job_dir`, so every row is written exactly once across runs and failures.
    """
    output_dir = f"{job_dir}/output"
    _run_available_now(
        stream.writeStream.format("parquet").option("path", output_dir), job_dir
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(output_dir)


def for_each_batch(
    stream: DataFrame, job_dir: str, handler: BatchHandler, output_mode: str = "append"
) -> None:
    """Call `handler(batch_df, batch_id)` for each available micro-batch, checkpointing under `job_dir`, then stop.

    After a failure, the last batch is replayed with the same ID, so `handler` must be idempotent.
    """
    _run_available_now(
        stream.writeStream.outputMode(output_mode).foreachBatch(handler), job_dir
    )


def replay_history(
    history: DataFrame, arrival_col: str, job_dir: str, num_chunks: int = 3
) -> Iterator[DataFrame]:
    """Replay historical data into an input directory in chunks, to backfill or test a streaming job.

    Each chunk covers an equal range of the `timestamp_ntz` column `arrival_col`. After delivering each chunk,
    yield a stream over the input directory for the job to run on.
    """
    spark = history.sparkSession
    staging_dir = f"{job_dir}/waiting"
    input_dir = f"{job_dir}/inbox"
    min_ts, max_ts = history.agg(F.min(arrival_col), F.max(arrival_col)).first()
    bounds = (
        [min_ts + (max_ts - min_ts) * n / num_chunks for n in range(1, num_chunks)]
        if min_ts
        else []
    )
    chunk_id = coalesce(
        *[
            when(col(arrival_col) < timestamp_ntz_literal(bound), n)
            for n, bound in enumerate(bounds)
        ],
        lit(num_chunks - 1),
    )
    history.withColumn("delivery", chunk_id).write.partitionBy("delivery").parquet(
        staging_dir
    )
    filesystem.make_folder(spark, input_dir)
    for n in range(num_chunks):
        if filesystem.exists(spark, f"{staging_dir}/delivery={n}"):
            filesystem.move(
                spark, f"{staging_dir}/delivery={n}", f"{input_dir}/delivery-{n}"
            )
        yield read_file_stream(spark, input_dir, history.schema)


def _run_available_now(writer: DataStreamWriter, job_dir: str) -> None:
    writer.option("checkpointLocation", f"{job_dir}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()
