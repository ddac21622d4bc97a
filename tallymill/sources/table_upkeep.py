"""Compaction and maintenance for frequently written tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, pmod, struct

from tallymill.operators.skew import lookup_join, row_salt
from tallymill.sources import filesystem
from tallymill.sources.scratch import stored_briefly
from tallymill.sources.table_writes import read_latest_snapshot, rewrite_table
from tallymill.sources.tables import describe_table, get_versions_dir


def compact_table(spark: SparkSession, name: str) -> None:
    """Compact the small files left by repeated appends by rewriting the table into well-sized files."""
    partition_columns = describe_table(spark, name).partition_columns
    rewrite_table(
        spark,
        name,
        lambda df: df.hint("rebalance", *partition_columns),
        affected=lambda df: df,
    )


def compact_partitions(spark: SparkSession, name: str, file_rows: int) -> None:
    """Compact each partition to at most `file_rows` rows per file and at most twice the minimum file count.

    Partitions that already meet both limits are skipped, so compaction is idempotent.
    """
    keys = describe_table(spark, name).partition_columns
    files_df = (
        read_latest_snapshot(spark, name).groupBy(*keys, "_metadata.file_path").count()
    )
    min_files = ceil(F.sum("count") / file_rows)
    over_limit = (count("*") > 2 * min_files) | (F.max("count") > file_rows)
    stats_df = files_df.groupBy(struct(*keys).alias("_key")).agg(
        min_files.alias("_files"), over_limit.alias("_due")
    )

    with stored_briefly(stats_df.filter("_due"), "partitions") as plan_df:

        def rebalance_files(df: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                df.withColumn("_key", struct(*keys)), plan_df, ["_key"], "inner"
            )
            return joined_df.withColumn(
                "_file", pmod(row_salt(df), "_files")
            ).repartition("_key", "_file")

        if not plan_df.isEmpty():
            rewrite_table(
                spark,
                name,
                rebalance_files,
                affected=lambda _: plan_df.select("_key.*"),
                file_rows=file_rows,
            )


def list_superseded_folders(spark: SparkSession, name: str) -> list[str]:
    """List the version folders that a table no longer references.

    Nothing is deleted: the table's owner must decide whether running queries or a rollback still need them.
    Call this only when no write is in progress, since an uncommitted version would be listed too.
    """
    files = read_latest_snapshot(spark, name).inputFiles()
    in_use = {
        part
        for path in (*files, describe_table(spark, name).location)
        for part in unquote(path).split("/")
    }
    base_dir = get_versions_dir(spark, name)
    return [
        f"{base_dir}/{version}"
        for version in filesystem.list_names(spark, base_dir)
        if version not in in_use
    ]
