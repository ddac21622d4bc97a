"""Create and describe Parquet tables in the Spark catalog.

A table's data is stored in a folder under `<database>/<table>.versions/`. An overwrite writes a new version
folder and points the table at it, so readers never see a partial write and nothing is deleted.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.operators.columns import quoted
from tallymill.schemas import Schema, as_struct
from tallymill.sources import filesystem

# Required columns are stored by position, because Spark redacts any property that mentions a password.
_REQUIRED_COLUMNS_PROPERTY = "tallymill.required"
_EXTERNAL_TABLE_PROPERTY = "tallymill.linked"


@dataclass(frozen=True)
class TableInfo:
    """Catalog metadata for a table."""

    name: str
    schema: StructType
    provider: str | None
    location: str | None
    partition_columns: list[str]
    properties: dict[str, str]

    @property
    def required_columns(self) -> list[str]:
        """The columns declared `not null` when the table was created."""
        return [
            self.schema.names[int(n)]
            for n in self.properties.get(_REQUIRED_COLUMNS_PROPERTY, "").split()
        ]

    @property
    def is_linked(self) -> bool:
        """Whether the table still points to the files passed to `register_external_table`."""
        return (
            _EXTERNAL_TABLE_PROPERTY in self.properties
            and f"/{_get_unqualified_name(self.name)}.versions/" not in self.location
        )


def describe_table(spark: SparkSession, name: str) -> TableInfo:
    """Fetch a table's metadata from the catalog without scanning its data."""
    statement = "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
    metadata = json.loads(spark.sql(statement, args={"name": name}).collect()[0][0])
    return TableInfo(
        name=name,
        schema=spark.table(name).schema,
        provider=metadata.get("provider"),
        location=metadata.get("location"),
        partition_columns=metadata.get("partition_columns", []),
        properties=metadata.get("table_properties", {}),
    )


def ensure_table(
    spark: SparkSession, name: str, schema: Schema, partition_by: Sequence[str] = ()
) -> None:
    """Create an empty table if it does not exist. Its `not null` constraints are enforced on later writes."""
    if not spark.catalog.tableExists(name):
        folder = get_version_path(spark, name, generate_version_id())
        filesystem.make_folder(spark, folder)
        _create_table(spark, name, as_struct(schema), folder, partition_by)


def replace_table(
    spark: SparkSession, name: str, schema: Schema, partition_by: Sequence[str] = ()
) -> None:
    """Drop the table if it exists and create an empty one with this schema."""
    _drop_table(spark, name)
    ensure_table(spark, name, schema, partition_by)


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a table from a DataFrame and return the saved table.

    An existing table with that name stays readable until the data is written, so `df` may derive from it.
    """
    spark = df.sparkSession
    folder = get_version_path(spark, name, generate_version_id())
    df.write.parquet(folder)
    _drop_table(spark, name)
    _create_table(spark, name, df.schema.toNullable(), folder)
    return spark.table(name)


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: Schema
) -> None:
    """Register existing Parquet files as an external table without copying them.

    The source files are never modified: rewriting the table points it at a new copy (copy-on-write).
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(path)
    _create_table(
        spark,
        name,
        as_struct(schema),
        filesystem.qualify_path(spark, path),
        properties={_EXTERNAL_TABLE_PROPERTY: "true"},
    )


def generate_version_id() -> str:
    """Generate a globally unique table version id."""
    return uuid.uuid4().hex


def get_versions_dir(spark: SparkSession, name: str) -> str:
    """Return the directory that holds a table's versions, one subfolder per version."""
    database_location = unquote(
        spark.catalog.getDatabase(resolve_database(spark, name)).locationUri
    )
    return f"{database_location}/{_get_unqualified_name(name)}.versions"


def get_version_path(spark: SparkSession, name: str, version: str) -> str:
    """Return the path to the data files of one table version."""
    return f"{get_versions_dir(spark, name)}/{version}"


def resolve_database(spark: SparkSession, name: str) -> str:
    """Return the database in a table name, or the current database if the name is unqualified."""
    return name.rpartition(".")[0] or spark.catalog.currentDatabase()


def set_properties(
    spark: SparkSession, name: str, properties: Mapping[str, str]
) -> None:
    """Set several table properties in one catalog update."""
    clause, args = _build_properties_clause(properties)
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET {clause}", args={"name": name, **args}
    )


@dataclass(frozen=True)
class TempScope:
    """Materializes the results of a job's steps as tables. See `temp_scope`."""

    database: str
    cleanup: ExitStack

    def materialize(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """Save `df` as a table and read it back. The table is permanent if named, otherwise dropped on scope exit."""
        if name is not None:
            return save_table(df, name)
        temp_table = f"{self.database}.tmp_{generate_version_id()}"
        self.cleanup.callback(_drop_table, df.sparkSession, temp_table)
        df.write.format("parquet").saveAsTable(temp_table)
        return df.sparkSession.table(temp_table)


@contextmanager
def temp_scope(spark: SparkSession, database: str | None = None) -> Iterator[TempScope]:
    """Yield a scope that drops its temporary tables on exit, even after a failure."""
    with ExitStack() as cleanup:
        yield TempScope(database or spark.catalog.currentDatabase(), cleanup)


def _create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    partition_by: Sequence[str] = (),
    properties: Mapping[str, str] | None = None,
) -> None:
    fields = [f for f in schema if f.name not in partition_by] + [
        schema[column] for column in partition_by
    ]
    required_positions = " ".join(
        str(n) for n, field in enumerate(fields) if not field.nullable
    )
    clause, args = _build_properties_clause(
        {_REQUIRED_COLUMNS_PROPERTY: required_positions, **(properties or {})}
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({StructType(fields).toNullable().toDDL()}) "
        f"USING parquet {partition_clause} LOCATION :location {clause}",
        args={"name": name, "location": location, **args},
    )


def _drop_table(spark: SparkSession, name: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def _build_properties_clause(
    properties: Mapping[str, str],
) -> tuple[str, dict[str, str]]:
    args = {}
    for n, (key, value) in enumerate(properties.items()):
        args |= {f"key{n}": key, f"value{n}": value}
    pairs = ", ".join(f":key{n} = :value{n}" for n in range(len(properties)))
    return f"TBLPROPERTIES ({pairs})", args


def _get_unqualified_name(name: str) -> str:
    return name.rpartition(".")[2].strip("`").lower()
