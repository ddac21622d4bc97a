"""Read and write append-only directories of UTF-8 text files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    pmod,
    regexp_replace,
    row_number,
    url_decode,
    url_encode,
    when,
)

from tallymill.operators.sizes import shuffle_partitions
from tallymill.operators.skew import row_salt
from tallymill.sources import filesystem

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def append_text(df: DataFrame, col: str, path: str, by: str | None = None) -> None:
    """Write each non-null value of `col`, followed by a line feed, to new files. Existing files are unchanged.

    If `by` is set, the output is partitioned by that column.
    """
    partition_cols = [] if by is None else [by]
    # Escape a leading underscore to avoid colliding with Spark's default partition name for empty values.
    encoded_cols = [
        regexp_replace(url_encode(name), r"\A_", "%5F").alias(name)
        for name in partition_cols
    ]
    text_df = df.dropna(subset=col).select(*encoded_cols, col)
    if not text_df.filter(F.col(col).startswith(_BYTE_ORDER_MARK)).isEmpty():
        text_df = _escape_leading_bom(text_df, col, partition_cols)
    text_df.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(
        partition_cols
    ).text(path)


def _escape_leading_bom(
    df: DataFrame, col: str, partition_cols: list[str]
) -> DataFrame:
    """Double a byte-order mark (BOM) at the start of an output file, since readers strip the first one."""
    num_tasks = shuffle_partitions(df)
    text = F.col(col)
    salted = df.withColumn(
        "_task", pmod(row_salt(df), lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, "_task")
    ranked = salted.withColumn(
        "_place",
        row_number().over(Window.partitionBy("_task", *partition_cols).orderBy(text)),
    )
    prefix = when(
        (F.col("_place") == 1) & text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    return ranked.sortWithinPartitions(*partition_cols, "_place").select(
        *partition_cols, concat(prefix, text).alias(col)
    )


def scan_text(
    spark: SparkSession,
    paths: str | Sequence[str],
    whole: bool = False,
    by: str | None = None,
) -> DataFrame:
    """Read text files as one `line` per row, or as one `path` and `content` per file if `whole` is set.

    LF, CRLF and a lone CR are all line terminators. `by` restores the partition column written by `append_text`.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if by is None:
        df = spark.read.text(paths, wholetext=whole)
    elif any(filesystem.list_names(spark, path) for path in paths):
        df = spark.read.schema(f"value string, {by} string").text(
            paths, wholetext=whole
        )
    else:
        # With no partition directories to discover, Spark would treat `by` as a data column.
        df = spark.read.text(paths, wholetext=whole).withColumn(by, lit(""))
    partition_cols = [] if by is None else [coalesce(url_decode(by), lit("")).alias(by)]
    if whole:
        content = regexp_replace(df.value, rf"\A{_BYTE_ORDER_MARK}", "")
        return df.select(
            *partition_cols,
            F.col("_metadata.file_path").alias("path"),
            content.alias("content"),
        )
    return df.select(*partition_cols, df.value.alias("line"))
