"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans import (
    datasets,
    estimates,
    matching,
    merges,
    order_intake,
    order_report,
    predictions,
    publishing,
    reports,
    step_results,
    streams,
    users,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    order_report,
    order_intake,
    merges,
    reports,
    users,
    datasets,
    step_results,
    publishing,
    streams,
    estimates,
    matching,
    predictions,
)

PLANS: dict[str, Plan] = {
    name: plan
    for module in MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL that defines a plan's expected result, or None if it has none."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
