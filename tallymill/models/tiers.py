"""Markov chain forecast of yearly customer counts in the high-value, low-value and idle tiers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, posexplode, some, when

from tallymill.jobs.orders import MIN_TOTAL, Threshold

TIERS = ("high", "low", "idle")


def count_tier_transitions(
    reporting: DataFrame,
    first_year: int,
    last_year: int,
    min_total: Threshold = MIN_TOTAL,
) -> DataFrame:
    """Count year-over-year transitions from `tier` to `next_tier`, starting at each customer's first active year.

    Rows with a null `next_tier` hold the customer count per tier in `last_year`.
    """
    year = F.year("purchase_date")

    def assign_tier(target_year: int) -> Column:
        return (
            when(F.sum(when(year == target_year, col("amount"))) > min_total, "high")
            .when(some(year == target_year), "low")
            .when(F.min(year) < target_year, "idle")
        )

    return (
        reporting.filter(
            col("customer_id").isNotNull() & year.between(first_year, last_year)
        )
        .groupBy("customer_id")
        .agg(
            array(
                [
                    assign_tier(target_year)
                    for target_year in range(first_year, last_year + 1)
                ]
            ).alias("tiers")
        )
        .select("tiers", posexplode("tiers").alias("position", "tier"))
        .dropna(subset="tier")
        .groupBy("tier", get("tiers", col("position") + 1).alias("next_tier"))
        .agg(F.count("*").alias("customers"))
    )


def forecast_tier_counts(
    transitions: DataFrame, last_year: int, horizon_years: int = 10
) -> DataFrame:
    """Forecast the expected `customers` per tier after `last_year`, assuming constant transition probabilities.

    No new customers are added, and a tier with no observed outgoing transitions is an absorbing state.
    `transitions` has at most twelve rows, so the Markov chain is computed on the driver.
    """
    transition_counts, tier_counts = np.zeros((len(TIERS), len(TIERS))), np.zeros(
        len(TIERS)
    )
    for tier, next_tier, count in transitions.collect():
        if next_tier is None:
            tier_counts[TIERS.index(tier)] = count
        else:
            transition_counts[TIERS.index(tier), TIERS.index(next_tier)] = count
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)

    rows = []
    for year in range(last_year + 1, last_year + horizon_years + 1):
        tier_counts = tier_counts @ transition_matrix
        rows += [
            {"year": year, "tier": tier, "customers": n}
            for tier, n in zip(TIERS, tier_counts, strict=True)
        ]
    return transitions.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows), "year int, tier string, customers double"
    )
