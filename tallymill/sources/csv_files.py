"""Reading and writing CSV files.

All output uses the same dialect: UTF-8, LF line endings, double quotes escaped by doubling, an unquoted
empty field for null and a quoted one for the empty string. Whitespace is preserved.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.columns import lowercase_columns
from tallymill.schemas import Schema
from tallymill.sources import filesystem
from tallymill.sources.jdbc import Connection
from tallymill.sources.table_writes import Batch
from tallymill.sources.warehouse import resolve_table

MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
DIALECT = {
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    **MICROSECOND_FORMATS,
}

# Multiline CSV files cannot be split across tasks, so limit their size.
RECORDS_PER_FILE = 2_000_000


def load_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files that share a schema, lowercasing column names and treating empty fields as null.

    Large files are split across tasks unless `multi_line` allows line breaks in quoted fields. A malformed
    record, or a header that differs from `schema`, fails the job. Without a schema the types are inferred,
    which costs an extra pass over the files.
    """
    options = {
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": False,
        "inferSchema": schema is None,
    }
    return lowercase_columns(
        spark.read.csv(path, schema, header=header, multiLine=multi_line, **options)
    )


def export_csv(
    df: DataFrame, path: str, header: bool = False, quote_all: bool = False
) -> None:
    """Write CSV files to `path`, overwriting any previous export. Raise if the directory has other content.

    Use `quote_all` only for tables without nulls, since it writes null and the empty string identically.
    """
    names = filesystem.list_names(df.sparkSession, path)
    unexpected_names = [
        name
        for name in names
        if not (name.startswith("part-") and name.endswith(".csv"))
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{path} is not an earlier export: it holds {unexpected_names[0]}"
        )
    writer = df.write.mode("overwrite").options(
        **DIALECT, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, header=header, quoteAll=quote_all)


def read_export(
    spark: SparkSession, path: str, schema: Schema, header: bool = False, sep: str = ","
) -> DataFrame:
    """Read files written by `export_csv`, matching columns by position."""
    # Spark reads any field equal to `nullValue` as null, even if quoted, so use a sentinel that matches no real data.
    return spark.read.options(**DIALECT).csv(
        path, schema, header=header, sep=sep, nullValue=uuid.uuid4().hex
    )


def bulk_load(
    spark: SparkSession,
    path: str,
    target: str,
    sep: str = ",",
    batch: Batch | None = None,
    connection: Connection | None = None,
) -> None:
    """Append headerless CSV to a table by column position. Nothing is appended if any record is invalid."""
    table = resolve_table(spark, target, connection)
    table.append(read_export(spark, path, table.read().schema, sep=sep), batch)
