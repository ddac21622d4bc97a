"""Selecting, renaming, casting and unnesting columns."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    posexplode,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType

from tallymill.functions.dates import parse_timestamp
from tallymill.schemas import Schema, as_struct


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def contains_column(name: str, columns: Iterable[str]) -> bool:
    """Return whether `name` is in `columns`, ignoring case as Spark does."""
    return name.lower() in map(str.lower, columns)


def require_columns(df: DataFrame, columns: Iterable[str], role: str = "input") -> None:
    """Raise `ValueError` listing any `columns` missing from `df`. Matching is case-insensitive."""
    missing = [
        name for name in dict.fromkeys(columns) if not contains_column(name, df.columns)
    ]
    if missing:
        raise ValueError(f"The {role} lacks the columns {missing}; it has {df.columns}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising `ValueError` if that produces duplicates."""
    lowercase_names = [name.lower() for name in df.columns]
    duplicates = sorted(
        name for name, count in Counter(lowercase_names).items() if count > 1
    )
    if duplicates:
        raise ValueError(f"Column names collide in lower case: {duplicates}")
    return df.toDF(*lowercase_names)


def project_columns(
    df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Select `columns` in the given order, renaming those in `rename`."""
    require_columns(df, columns)
    return df.select(
        [col(quoted(name)).alias((rename or {}).get(name, name)) for name in columns]
    )


def cast_to_schema(df: DataFrame, schema: Schema, strict: bool = True) -> DataFrame:
    """Select columns by name in `schema` order and cast them to its types.

    Decimals round half away from zero, and date strings are parsed with `parse_timestamp`. A value that
    cannot be cast fails the job if `strict` is set, and becomes null otherwise.
    """
    target_schema = as_struct(schema)
    require_columns(df, target_schema.names)
    source_types = {field.name.lower(): field.dataType for field in df.schema}
    return df.select(
        [
            _cast_column(
                f.name, source_types[f.name.lower()], f.dataType, strict
            ).alias(f.name)
            for f in target_schema
        ]
    )


def unnest_array(
    df: DataFrame, array_col: str, first_only: bool = True, name: str = "result"
) -> DataFrame:
    """Replace an array with its first element (null if empty), or explode it into rows with a `position`."""
    if first_only:
        return df.withColumn(name, get(array_col, 0)).drop(array_col)
    return df.select("*", posexplode(array_col).alias("position", name)).drop(array_col)


def flatten_fields(
    df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten nested fields into top-level columns; `mapping` maps each output name to its dotted path."""
    return df.select(*keep, *[col(path).alias(name) for name, path in mapping.items()])


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column whose expression must be evaluated only once per row, such as a parse.

    Spark inlines a column's expression into every downstream filter that references it. Generator output
    is not inlined, so the value is passed through a single-element explode.
    """
    return df.select("*", explode(array(value)).alias(name))


def _cast_column(
    name: str, source_type: DataType, target_type: DataType, strict: bool
) -> Column:
    value = col(quoted(name))
    if source_type.simpleString() == target_type.simpleString():
        return value
    if isinstance(source_type, StringType) and isinstance(
        target_type, DateType | TimestampNTZType
    ):
        return parse_timestamp(value, strict=strict).cast(target_type)
    if not strict:
        return value.try_cast(target_type)
    cast_error = raise_error(
        lit(f"A value of column {name} does not fit {target_type.simpleString()}")
    )
    return coalesce(value.try_cast(target_type), when(value.isNotNull(), cast_error))
