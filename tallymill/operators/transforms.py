"""Run user-defined SQL or pandas transformations as a job step."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.operators.columns import require_columns
from tallymill.schemas import Schema, as_struct

Transform = Callable[[pd.DataFrame], pd.DataFrame]


def sql_transform(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    **tables: DataFrame | str,
) -> DataFrame:
    """Run parameterized SQL, resolving `{name}` from `tables` and `:name` from `args`.

    Each table is a DataFrame, such as an earlier step's output, or a catalog name. Values are bound rather than
    interpolated. Chained steps stay lazy and are optimized as one query. The SQL runs as written, so skewed
    join keys are left to adaptive query execution (AQE), which splits oversized partitions.
    """
    dataframes = {
        name: spark.table(table) if isinstance(table, str) else table
        for name, table in tables.items()
    }
    return spark.sql(sql, args=dict(args or {}), **dataframes)


def pandas_transform(
    df: DataFrame,
    transform: Transform,
    schema: Schema,
    by: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Apply a pandas DataFrame transformation in parallel. Its output columns must match `schema`.

    Without `by`, the function receives arbitrary batches of rows. With `by`, it receives one complete group
    per call, or thousands of complete groups if `many_groups` is set, which is much faster for a function
    that does its own groupby on these columns. Each group must fit in memory, so pre-aggregate potential
    hot keys in Spark.
    """
    output_schema = as_struct(schema)
    arrow_schema = to_arrow_schema(output_schema)
    require_columns(df, by)

    def apply_to_table(table: pa.Table) -> pa.Table:
        return _conformed(transform(table.to_pandas()), arrow_schema)

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches) if by else batches:
            yield from apply_to_table(batch).to_batches()

    if not by:
        return df.mapInArrow(apply_to_batches, output_schema)
    if not many_groups:
        return df.groupBy(*by).applyInArrow(apply_to_table, output_schema)
    sorted_df = (
        df.repartition(*by)
        .withColumn("_group", xxhash64(*by))
        .sortWithinPartitions("_group")
    )
    return sorted_df.mapInArrow(apply_to_batches, output_schema)


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by `_group` so that no group spans multiple batches."""
    buffered_batches: list[pa.RecordBatch] = []
    for batch in batches:
        group_hashes = batch["_group"].to_numpy()
        last_group_start = int(group_hashes.searchsorted(group_hashes[-1]))
        if last_group_start > 0:
            yield pa.Table.from_batches(
                [*buffered_batches, batch[:last_group_start]]
            ).drop_columns("_group")
            buffered_batches = []
        buffered_batches.append(batch[last_group_start:])
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches).drop_columns("_group")


def _conformed(result: pd.DataFrame, expected_schema: pa.Schema) -> pa.Table:
    if not isinstance(result, pd.DataFrame):
        raise TypeError(
            f"The transform must return a pandas DataFrame, not {type(result).__name__}"
        )
    if sorted(map(str, result.columns)) != sorted(expected_schema.names):
        raise ValueError(
            f"The transform returned the columns {list(result.columns)}, not {expected_schema.names}"
        )
    try:
        return pa.Table.from_pandas(
            result, expected_schema, preserve_index=False
        ).replace_schema_metadata()
    except (pa.ArrowException, ValueError) as error:
        raise ValueError(
            f"The transform's result does not fit its schema: {error}"
        ) from error
