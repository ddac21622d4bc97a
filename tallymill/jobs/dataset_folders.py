"""Dataset storage with one partition per dataset, to which producers append small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from tallymill.schemas import DATASET_UPDATES, as_struct
from tallymill.sources.table_upkeep import compact_partitions
from tallymill.sources.table_writes import read_latest_snapshot
from tallymill.sources.tables import ensure_table


def append_updates(updates_df: DataFrame, table: str) -> None:
    """Append updates to their dataset's partition. The partition key is a hash, so any dataset name is path-safe."""
    ensure_table(
        updates_df.sparkSession,
        table,
        f"{DATASET_UPDATES}, folder string",
        partition_by=["folder"],
    )
    columns = read_latest_snapshot(updates_df.sparkSession, table).columns
    updates_df.withColumn("folder", sha2("dataset", 256)).select(
        columns
    ).write.insertInto(table)


def compact_datasets(
    spark: SparkSession, table: str, max_rows_per_file: int
) -> DataFrame:
    """Compact each dataset's partition and return the updates with their file path in `stored_in`."""
    compact_partitions(spark, table, max_rows_per_file)
    return spark.table(table).select(
        *as_struct(DATASET_UPDATES).names, col("_metadata.file_path").alias("stored_in")
    )
