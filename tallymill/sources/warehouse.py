"""A common interface to Spark catalog and SQL database tables, resolved by name and connection."""

import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.operators.columns import cast_to_schema, lowercase_columns
from tallymill.operators.merge import Merge
from tallymill.operators.skew import lookup_join
from tallymill.schemas import Schema, as_struct
from tallymill.sources.jdbc import (
    Connection,
    append_to_database,
    column_type,
    scan_table,
)
from tallymill.sources.scratch import stored_briefly
from tallymill.sources.table_writes import (
    Batch,
    append_table,
    is_applied,
    merge_into_table,
    overwrite_table,
    read_latest_snapshot,
)
from tallymill.sources.tables import ensure_table

# Tracks the batches committed to each table in a database.
_COMMITTED_BATCHES_TABLE = "tallymill_batches"
_CUSTOM_OPTIONS = ("slice_by", "text_type")


def resolve_table(
    spark: SparkSession, name: str, connection: Connection | None = None
) -> "Table":
    """Return a JDBC table if the connection has a `url`, otherwise a Spark catalog table in its `database`.

    In addition to Spark's JDBC options, a connection accepts `slice_by`, the partition column for parallel reads,
    and `text_type`, the SQL type for string columns (default VARCHAR(32000)).
    """
    connection = connection or {}
    if "url" in connection:
        custom_opts = {
            key: value for key, value in connection.items() if key in _CUSTOM_OPTIONS
        }
        return DatabaseTable(
            spark,
            name,
            {key: connection[key] for key in connection if key not in custom_opts},
            **custom_opts,
        )
    return CatalogTable(
        spark, f"{connection['database']}.{name}" if "database" in connection else name
    )


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the Spark catalog."""

    spark: SparkSession
    name: str

    def read(self) -> DataFrame:
        """Read the table with lowercase column names."""
        return lowercase_columns(read_latest_snapshot(self.spark, self.name))

    def ensure(self, schema: Schema) -> None:
        """Create the table if it does not exist. Its `not null` constraints are enforced."""
        ensure_table(self.spark, self.name, schema)

    def has_taken(self, batch: Batch) -> bool:
        """Return whether an append or merge of this batch has been committed."""
        return is_applied(self.spark, self.name, batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append the rows. Idempotent when `batch` is given."""
        append_table(df, self.name, batch)

    def merge(self, source: DataFrame, merge: Merge, batch: Batch) -> None:
        """Merge `source` into the table. Idempotent per batch."""
        merge_into_table(source, self.name, merge, batch)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table. The existing rows stay readable until the write completes."""
        overwrite_table(df, self.name)


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with the same interface as `CatalogTable`.

    Tasks write rows with unique IDs to a staging table in parallel. A single transaction then inserts them into
    the target, drops duplicates from task retries, and records the batch as committed.
    """

    spark: SparkSession
    name: str
    jdbc: Connection
    slice_by: str | None = None
    text_type: str = "VARCHAR(32000)"

    def read(self) -> DataFrame:
        return lowercase_columns(
            scan_table(self.spark, self.name, self.jdbc, self.slice_by)
        )

    def ensure(self, schema: Schema) -> None:
        self._create_if_absent(
            self.name, self._column_list(as_struct(schema), self.text_type)
        )

    def has_taken(self, batch: Batch) -> bool:
        self._create_if_absent(
            _COMMITTED_BATCHES_TABLE, "batch_key CHAR(64) PRIMARY KEY"
        )
        with self._transaction() as statement:
            return statement.executeQuery(
                f"SELECT 1 FROM {_COMMITTED_BATCHES_TABLE} WHERE batch_key = '{self._key(batch)}'"
            ).next()

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not (batch and self.has_taken(batch)):
            self._move_in(df, lambda _: [self._note(batch)] if batch else [])

    def merge(self, source: DataFrame, merge: Merge, batch: Batch) -> None:
        """Merge by delete and insert on the merge keys, writing only matched and new rows to the database."""

        def build_pre_insert_sql(subquery: str) -> list[str]:
            join_condition = " AND ".join(
                f"staged.{key} = {self.name}.{key}" for key in merge.keys
            )
            exists_clause = f"EXISTS (SELECT 1 FROM {subquery} WHERE {join_condition})"
            return [self._note(batch), f"DELETE FROM {self.name} WHERE {exists_clause}"]

        if not self.has_taken(batch):
            with stored_briefly(self.read(), "database-rows") as target:
                matched = lookup_join(
                    target, source.select(*merge.keys), merge.keys, "left_semi"
                )
                self._move_in(merge.apply(matched, source), build_pre_insert_sql)

    def replace(self, df: DataFrame) -> None:
        self.ensure(df.schema.toNullable())
        self._move_in(df, lambda _: [f"DELETE FROM {self.name}"])

    def _move_in(
        self, df: DataFrame, build_pre_insert_sql: Callable[[str], list[str]]
    ) -> None:
        """Stage `df`, then run the pre-insert SQL (built from the `staged` subquery) and insert in one transaction."""
        schema = self.read().schema.toNullable()
        staging_table = f"tallymill_{uuid.uuid4().hex[:16]}"
        with_row_ids = cast_to_schema(df, schema).withColumn(
            "row_no", monotonically_increasing_id()
        )
        # Spark chooses its own JDBC type for strings, and some databases cannot compare values of that type.
        casts = ", ".join(
            f"CAST({f.name} AS {self._sql_type(f, self.text_type)}) AS {f.name}"
            for f in schema
        )
        subquery = f"(SELECT DISTINCT row_no, {casts} FROM {staging_table}) staged"
        columns = ", ".join(schema.names)
        self._execute(
            f"CREATE TABLE {staging_table} ({self._column_list(schema)}, row_no BIGINT)"
        )
        try:
            # Materialize the row IDs first so they are stable across task retries.
            with stored_briefly(with_row_ids, "staged-rows") as materialized:
                append_to_database(materialized, staging_table, self.jdbc)
            self._execute(
                *build_pre_insert_sql(subquery),
                f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {subquery}",
            )
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _create_if_absent(self, name: str, columns: str) -> None:
        try:
            self._execute(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError:
            self._execute(f"CREATE TABLE {name} ({columns})")

    def _column_list(self, schema: StructType, text_type: str | None = None) -> str:
        return ", ".join(
            f"{f.name} {self._sql_type(f, text_type)}{'' if f.nullable else ' NOT NULL'}"
            for f in schema
        )

    def _sql_type(self, field: StructField, text_type: str | None) -> str:
        is_text = isinstance(field.dataType, StringType)
        return (
            text_type
            if is_text and text_type
            else column_type(self.spark, self.jdbc, field.dataType)
        )

    def _key(self, batch: Batch) -> str:
        return hashlib.sha256(repr((self.name.lower(), *batch)).encode()).hexdigest()

    def _note(self, batch: Batch) -> str:
        return f"INSERT INTO {_COMMITTED_BATCHES_TABLE} VALUES ('{self._key(batch)}')"

    def _execute(self, *statements: str) -> None:
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.jdbc.items():
            properties.setProperty(key, value)
        with closing(
            java.sql.DriverManager.getConnection(self.jdbc["url"], properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection.createStatement()
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


Table = CatalogTable | DatabaseTable
