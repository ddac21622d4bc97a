"""Write the output of a job's branches and read it back as a single DataFrame."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.operators.routing import Case, route_rows, union_branches
from tallymill.session import run_concurrently
from tallymill.sources.tables import save_table

Extract = Callable[[], DataFrame]


def write_routes(
    df: DataFrame, cases: Sequence[Case], default_route: str, output_dir: str
) -> DataFrame:
    """Route rows, write them partitioned by `route` in a single pass, and read back the result.

    Empty routes get no partition directory. Filters on `route` benefit from partition pruning.
    """
    routed = route_rows(df, cases, default_route)
    routed.write.partitionBy("route").parquet(output_dir)
    return df.sparkSession.read.schema(routed.schema).parquet(output_dir)


def load_branches(
    spark: SparkSession, branches: Mapping[str, Extract | None], table_prefix: str
) -> DataFrame:
    """Load independent branches concurrently into `<table_prefix>_<branch>` tables and union them.

    Branches mapped to None are skipped. A table exists only once its branch completes, so a restart with
    the same prefix reruns only unfinished branches. The `branch` column identifies each row's source.
    """

    def load_branch(branch: str) -> DataFrame | None:
        extract = branches[branch]
        table = f"{table_prefix}_{branch}"
        if extract is None:
            return None
        df = (
            spark.table(table)
            if spark.catalog.tableExists(table)
            else save_table(extract(), table)
        )
        return df.select(lit(branch).alias("branch"), "*")

    return union_branches(
        *run_concurrently(spark, *[partial(load_branch, branch) for branch in branches])
    )
