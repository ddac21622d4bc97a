"""Row-level constraints, which Parquet tables do not enforce natively."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from tallymill.functions.text import concat_null_names
from tallymill.operators.columns import quoted, require_columns


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with the rejection reason."""

    accepted: DataFrame
    rejected: DataFrame


def fail_on(df: DataFrame, violation: Column, message: str) -> DataFrame:
    """Pass rows through unchanged, failing the job on the first row with a non-null `violation` string.

    The check is a filter, so it needs no extra scan and survives column pruning. Referencing the partition
    ID prevents predicate pushdown, which could otherwise apply the check to rows that a join drops.
    """
    error = raise_error(concat(lit(f"{message}: "), violation))
    return df.filter(
        when(violation.isNotNull(), error).otherwise(spark_partition_id() >= 0)
    )


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pass rows through unchanged, failing the job if a required column contains a null."""
    return (
        fail_on(df, _null_column_names(df, columns), "Null in required columns")
        if columns
        else df
    )


def split_on_nulls(df: DataFrame, columns: Sequence[str]) -> ValidationResult:
    """Split off rows with nulls in required columns as rejected, listing those columns in `missing`."""
    missing = _null_column_names(df, columns)
    return ValidationResult(
        df.filter(missing.isNull()),
        df.withColumn("missing", missing).filter(missing.isNotNull()),
    )


def _null_column_names(df: DataFrame, columns: Sequence[str]) -> Column:
    require_columns(df, columns)
    return concat_null_names({name: col(quoted(name)) for name in columns})
