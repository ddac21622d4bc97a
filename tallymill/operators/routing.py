"""Route rows to conditional branches and union the branch outputs."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

Case = tuple[Column, str]


def route_rows(df: DataFrame, cases: Sequence[Case], default: str) -> DataFrame:
    """Add a `route` column with the label of the first matching case, or `default` if none matches."""
    route_exprs = [when(condition, route) for condition, route in cases]
    return df.withColumn("route", coalesce(*route_exprs, lit(default)))


def union_branches(*branches: DataFrame | None) -> DataFrame:
    """Union the branch outputs by column name, ignoring skipped branches (passed as None)."""
    active_branches = [branch for branch in branches if branch is not None]
    if not active_branches:
        raise ValueError("Every branch was skipped")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        active_branches,
    )
