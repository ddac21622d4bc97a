"""Crash-safe, idempotent writes to Parquet tables.

A change is first staged in a new folder that the table does not read. A single catalog update then commits
that folder and its `Batch`, and finally the new version is activated. A failure before the commit leaves
the table unchanged; after the commit, the next write to the table completes the activation. A table must
have only one writer at a time.
"""

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, md5, struct, to_json, when

from tallymill.operators.columns import (
    cast_to_schema,
    contains_column,
    project_columns,
    quoted,
    require_columns,
)
from tallymill.operators.constraints import fail_on, require_not_null
from tallymill.operators.merge import Merge
from tallymill.operators.sizes import is_small, prefilter_by_keys
from tallymill.schemas import Schema
from tallymill.sources import filesystem
from tallymill.sources.scratch import stored_briefly
from tallymill.sources.tables import (
    TableInfo,
    describe_table,
    ensure_table,
    generate_version_id,
    save_table,
    set_properties,
    get_version_path,
)

Change = Callable[[DataFrame], DataFrame]
Split = Callable[[DataFrame], tuple[DataFrame, DataFrame]]

_PENDING_PROPERTY = "tallymill.pending"


class Batch(NamedTuple):
    """An idempotency key for a write. A table skips batch numbers at or below the last one applied for `writer`.

    A one-off run uses its run id as the writer; a stream uses its name and its micro-batch number.
    """

    writer: str
    number: int = 0


def last_batch_number(spark: SparkSession, name: str, writer: str) -> int | None:
    """Return the number of the last batch that this writer committed to the table."""
    return _last_applied_batch_number(_recover_table(spark, name), writer)


def is_applied(spark: SparkSession, name: str, batch: Batch) -> bool:
    """Return whether the batch is already applied to the table, so that callers can skip preparing it."""
    return _has_applied_batch(_recover_table(spark, name), batch)


def read_latest_snapshot(spark: SparkSession, name: str) -> DataFrame:
    """Read a table's latest committed state, even after a write from another session or an interrupted write."""
    _recover_table(spark, name)
    return spark.table(name)


def append_table(
    df: DataFrame, name: str, batch: Batch | None = None, create: Schema | None = None
) -> None:
    """Append rows, matching columns by name. A null in a required column fails and leaves the table unchanged.

    If `create` is given and the table does not exist, it is first created with that schema.
    """
    if create is not None:
        ensure_table(df.sparkSession, name, create)
    append_missing(df.sparkSession, name, lambda _: df, batch)


def append_missing(
    spark: SparkSession, name: str, get_new_rows: Change, batch: Batch | None = None
) -> None:
    """Append `get_new_rows(current_df)`, for inserts that depend on the table's current contents."""
    table = _recover_table(spark, name)
    if _has_applied_batch(table, batch):
        return
    new_df = _conformed(get_new_rows(spark.table(name)), table)
    if table.is_linked or table.partition_columns:
        rewrite_table(
            spark,
            name,
            lambda current_df: current_df.union(new_df),
            batch,
            affected=lambda _: new_df,
        )
        return
    # Once the commit is recorded, recovery needs these files to complete it.
    with filesystem.temporary_folder(
        spark, _staging_prefix(table), keep_after_failure=True
    ) as staging_dir:
        new_df.write.parquet(staging_dir)
        if (
            not spark.read.schema(new_df.schema)
            .parquet(f"{staging_dir}/part-*")
            .isEmpty()
        ):
            _commit(
                spark,
                table,
                "append",
                staging_dir.removeprefix(_staging_prefix(table)),
                batch,
            )
        elif batch:
            set_properties(spark, name, _batch_properties(batch))


def append_distinct(
    df: DataFrame, name: str, keys: Sequence[str], batch: Batch | None = None
) -> None:
    """Append distinct rows whose `keys` are not yet in the table, to deduplicate input that may be redelivered.

    A large table is scanned only within the input's min/max range of the first key. If that key increases over
    time, as request and update ids do, file statistics let the scan skip all older files.
    """

    def get_new_rows(current_df: DataFrame) -> DataFrame:
        if not is_small(current_df):
            current_df = current_df.filter(
                col(keys[0]).between(*df.agg(F.min(keys[0]), F.max(keys[0])).first())
            )
        return df.distinct().join(
            prefilter_by_keys(current_df, df, keys), list(keys), "left_anti"
        )

    append_missing(df.sparkSession, name, get_new_rows, batch)


def append_columns(
    source: DataFrame,
    target: str,
    columns: Sequence[str],
    strict: bool = True,
    batch: Batch | None = None,
) -> None:
    """Append only the listed columns, cast to the table's types, and fill its other columns with nulls.

    A value that cannot be cast fails the append if `strict`, and becomes null otherwise.
    """
    target_df = source.sparkSession.table(target)
    require_columns(target_df, columns, f"table {target}")
    null_cols = {
        f.name: lit(None).cast(f.dataType)
        for f in target_df.schema
        if not contains_column(f.name, columns)
    }
    projected_df = project_columns(source, columns).withColumns(null_cols)
    append_table(cast_to_schema(projected_df, target_df.schema, strict), target, batch)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Overwrite a table with `df`. The table stays readable throughout, unless its schema changes too."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        rewrite_table(spark, name, lambda _: df)
    else:
        save_table(df, name)


def rewrite_table(
    spark: SparkSession,
    name: str,
    change: Change,
    batch: Batch | None = None,
    affected: Change | None = None,
    file_rows: int | None = None,
) -> None:
    """Replace a table's rows with `change(current_df)`, writing at most `file_rows` rows per file if given.

    For a partitioned table, the optional `affected(current_df)` returns the rows to be deleted, updated or
    inserted. Only their partitions are then passed to `change` and rewritten.
    """
    table = _recover_table(spark, name)
    if _has_applied_batch(table, batch):
        return
    version = generate_version_id()
    folder = get_version_path(spark, name, version)
    options = {"maxRecordsPerFile": file_rows} if file_rows else {}
    if table.partition_columns:
        _write_partitions(spark, table, change, affected, folder, options)
    else:
        _conformed(change(spark.table(name)), table).write.options(**options).parquet(
            folder
        )
    _commit(
        spark,
        table,
        "partitions" if table.partition_columns else "replace",
        version,
        batch,
    )


def merge_into_table(
    source: DataFrame, name: str, merge: Merge, batch: Batch | None = None
) -> None:
    """Merge `source` into a table, rewriting as little data as its partitioning allows.

    An insert-only merge runs as an append. In a partitioned table, unchanged partitions are skipped,
    and only the target rows that may match the source are joined to it.
    """
    spark = source.sparkSession
    partition_columns = describe_table(spark, name).partition_columns
    if not merge.update_columns:
        append_missing(spark, name, lambda df: merge.inserted(df, source), batch)
    elif not partition_columns:
        rewrite_table(spark, name, lambda df: merge.apply(df, source), batch)
    else:
        _merge_into_partitions(source, name, merge, batch, partition_columns)


def _merge_into_partitions(
    source: DataFrame,
    name: str,
    merge: Merge,
    batch: Batch | None,
    partition_columns: Sequence[str],
) -> None:
    spark = source.sparkSession
    with stored_briefly(source, "merge-source") as staged_df, _prepare_merge_split(
        spark.table(name), staged_df, merge
    ) as split:

        def get_affected_rows(df: DataFrame) -> DataFrame:
            candidates_df, _ = split(df)
            return merge.touched(candidates_df, staged_df, partition_columns)

        def apply_merge(df: DataFrame) -> DataFrame:
            candidates_df, unmatched_df = split(df)
            # A key may already exist in an unaffected partition, so check inserts against the whole table.
            all_candidates_df, _ = split(spark.table(name))
            return unmatched_df.union(merge.updated(candidates_df, staged_df)).union(
                merge.inserted(all_candidates_df, staged_df)
            )

        rewrite_table(spark, name, apply_merge, batch, get_affected_rows)


@contextmanager
def _prepare_merge_split(
    target: DataFrame, source: DataFrame, merge: Merge
) -> Iterator[Split]:
    """Yield `Merge.split` for this source. If either side is small, joins are cheap and all rows are candidates."""
    if is_small(source) or is_small(target):
        yield lambda df: (df, df.limit(0))
    else:
        with stored_briefly(
            merge.key_filter(target, source), "merge-keys"
        ) as key_filter:
            yield lambda df: merge.split(df, key_filter)


def _write_partitions(
    spark: SparkSession,
    table: TableInfo,
    change: Change,
    affected: Change | None,
    folder: str,
    options: dict[str, int],
) -> None:
    """Write each affected partition to a subfolder and list them in a manifest, including any that are now empty."""
    current_df = spark.table(table.name)
    affected_df = (
        affected(current_df)
        if affected
        else current_df.union(_conformed(change(current_df), table))
    )
    partition_schema = current_df.select(table.partition_columns).schema
    partitions_df = cast_to_schema(affected_df, partition_schema).distinct()
    partition_values = array(
        [col(column).cast("string") for column in table.partition_columns]
    )
    partitions = dict(
        partitions_df.select(_partition_id(table), partition_values).collect()
    )

    is_affected = _partition_id(table).isin(list(partitions))
    df = _conformed(change(current_df.filter(is_affected)), table)
    df = fail_on(
        df,
        when(~is_affected, partition_values.cast("string")),
        "Row outside the affected partitions",
    )
    df.withColumn("_part", _partition_id(table)).write.options(**options).partitionBy(
        "_part"
    ).parquet(folder)
    filesystem.write_note(spark, f"{folder}/_partitions.json", json.dumps(partitions))


def _commit(
    spark: SparkSession,
    table: TableInfo,
    operation: str,
    version: str,
    batch: Batch | None,
) -> None:
    set_properties(
        spark,
        table.name,
        {_PENDING_PROPERTY: f"{operation} {version}", **_batch_properties(batch)},
    )
    _activate_version(spark, table, operation, version)


def _batch_properties(batch: Batch | None) -> dict[str, str]:
    return {_writer_property(batch.writer): str(batch.number)} if batch else {}


def _activate_version(
    spark: SparkSession, table: TableInfo, operation: str, version: str
) -> None:
    """Make a committed version visible to readers. Every step is idempotent."""
    name = table.name
    if operation == "append":
        staging_dir = _staging_prefix(table) + version
        for file in filesystem.list_names(spark, staging_dir):
            filesystem.move(spark, f"{staging_dir}/{file}", f"{table.location}/{file}")
    elif operation == "replace":
        _alter_table(
            spark,
            name,
            "SET LOCATION :folder",
            folder=get_version_path(spark, name, version),
        )
    else:
        _set_partition_locations(spark, table, get_version_path(spark, name, version))
    _alter_table(spark, name, "UNSET TBLPROPERTIES (:key)", key=_PENDING_PROPERTY)
    spark.catalog.refreshTable(name)


def _set_partition_locations(
    spark: SparkSession, table: TableInfo, folder: str
) -> None:
    spec = ", ".join(
        f"{quoted(column)} = :value{n}"
        for n, column in enumerate(table.partition_columns)
    )
    for partition, values in json.loads(
        filesystem.read_text_file(spark, f"{folder}/_partitions.json")
    ).items():
        args = {"folder": f"{folder}/_part={partition}"} | {
            f"value{n}": v for n, v in enumerate(values)
        }
        filesystem.make_folder(spark, args["folder"])
        _alter_table(
            spark,
            table.name,
            f"ADD IF NOT EXISTS PARTITION ({spec}) LOCATION :folder",
            **args,
        )
        _alter_table(
            spark, table.name, f"PARTITION ({spec}) SET LOCATION :folder", **args
        )


def _recover_table(spark: SparkSession, name: str) -> TableInfo:
    """Complete any pending commit left by an interrupted writer, then return the table's metadata."""
    spark.catalog.refreshTable(name)
    table = describe_table(spark, name)
    if (table.provider or "").lower() != "parquet":
        raise ValueError(f"{name} is not a Parquet table")
    if _PENDING_PROPERTY not in table.properties:
        return table
    _activate_version(spark, table, *table.properties[_PENDING_PROPERTY].split())
    return describe_table(spark, name)


def _conformed(df: DataFrame, table: TableInfo) -> DataFrame:
    return require_not_null(cast_to_schema(df, table.schema), table.required_columns)


def _has_applied_batch(table: TableInfo, batch: Batch | None) -> bool:
    last_applied = _last_applied_batch_number(table, batch.writer) if batch else None
    return last_applied is not None and batch.number <= last_applied


def _last_applied_batch_number(table: TableInfo, writer: str) -> int | None:
    number = table.properties.get(_writer_property(writer))
    return None if number is None else int(number)


def _writer_property(writer: str) -> str:
    return f"tallymill.batch.{hashlib.sha256(writer.encode()).hexdigest()[:32]}"


def _staging_prefix(table: TableInfo) -> str:
    """Return the append staging prefix: hidden from readers, but in the table folder so files can be moved by rename."""
    return f"{table.location}/_appending-"


def _partition_id(table: TableInfo) -> Column:
    return md5(to_json(struct(*table.partition_columns)))


def _alter_table(
    spark: SparkSession, name: str, clause: str, **args: str | None
) -> None:
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) {clause}", args={"name": name, **args})
