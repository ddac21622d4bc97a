"""Input table readers and a per-run workspace for tables and files."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallymill.schemas import INPUT_TABLES
from tallymill.sources import filesystem
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.table_writes import Batch, append_table
from tallymill.sources.tables import ensure_table, register_external_table


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(input_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables with their declared schemas."""
    return [read_input(spark, data_dir, name) for name in names]


def input_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


class Workspace:
    """A per-run directory on shared storage, with a catalog database that stores its tables there."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = filesystem.qualify_path(spark, new_scratch_path(spark, "run"))
        self.run_id = self.folder.rpartition("/")[2].replace("-", "_")

    @cached_property
    def database(self) -> str:
        """The name of the database, which is created on first use."""
        args = {"name": f"tallymill_{self.run_id}", "location": self.path("tables")}
        self.spark.sql(
            "CREATE DATABASE IDENTIFIER(:name) LOCATION :location", args=args
        )
        return args["name"]

    def path(self, name: str) -> str:
        """Return a path under the workspace directory."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> str:
        """Return the qualified name of a table in the workspace database."""
        return f"{self.database}.{name}"

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.data_dir, name)

    def link(self, name: str) -> str:
        """Register an external table over an input's files. The first write copies it into the workspace."""
        register_external_table(
            self.spark,
            self.table(name),
            input_path(self.data_dir, name),
            INPUT_TABLES[name],
        )
        return self.table(name)

    def copy(self, name: str) -> str:
        """Copy an input into a workspace table and return its name. Repeated calls leave the table unchanged."""
        append_table(
            self.read(name),
            self.table(name),
            Batch("initial copy"),
            create=INPUT_TABLES[name],
        )
        return self.table(name)

    def partitioned_copy(self, name: str, partition_values: dict[str, Column]) -> str:
        """Copy an input as `copy` does, partitioning the table by derived columns."""
        df = self.read(name).withColumns(partition_values)
        ensure_table(
            self.spark, self.table(name), df.schema, partition_by=list(partition_values)
        )
        append_table(df, self.table(name), Batch("initial copy"))
        return self.table(name)
