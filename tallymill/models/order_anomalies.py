"""Anomaly scoring of new order lines against customer baselines, to flag them for review before the merge."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    datediff,
    greatest,
    hypot,
    lag,
    lit,
    log,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tallymill.jobs.orders import with_parsed_date
from tallymill.operators.skew import find_hot_keys, lookup_join
from tallymill.session import run_concurrently
from tallymill.sources.scratch import materialize

# Weight of the global prior, expressed as an equivalent number of a customer's own observations.
_PRIOR_WEIGHT = 5

# Variance floor, so that a constant history does not turn tiny deviations into extreme z-scores.
_MIN_VARIANCE = 0.01


def score_order_lines(
    feed: DataFrame, reporting: DataFrame, review_threshold: float = 4.0
) -> DataFrame:
    """Compute an `anomaly_score` for every feed line and set `needs_review` if it exceeds `review_threshold`.

    `amount_score` is the per-customer z-score of the order or refund amount, and `timing_score` that of the
    gap since the customer's previous purchase date. Both use log-scale baselines fitted on the reporting
    table. That table holds mostly large orders, so scores are one-sided: smaller amounts and shorter gaps
    are not penalized. Either score is null if its inputs are missing.
    """
    hot_keys = find_hot_keys(feed, ["customer_id"])
    lines = with_parsed_date(feed).select(
        "line_id", "order_id", "customer_id", "purchase_date", "amount"
    )
    log_abs_amount = log1p(F.abs("amount"))
    log_gap = log("days_since_last")
    amount_baseline, gap_baseline = run_concurrently(
        feed.sparkSession,
        lambda: _fit_baseline(reporting, log_abs_amount),
        lambda: _fit_baseline(_compute_purchase_gaps(reporting), log_gap),
    )

    day_keys = ["customer_id", "purchase_date"]
    gaps = _compute_purchase_gaps(
        reporting.select(day_keys).union(lines.select(day_keys))
    ).join(gap_baseline.per_customer, "customer_id", "left")
    timing_scores = gaps.select(
        *day_keys, "days_since_last", gap_baseline.excess(log_gap).alias("timing_score")
    )
    with_stats = lookup_join(
        lines, amount_baseline.per_customer, ["customer_id"], hot=hot_keys
    )
    amount_scores = with_stats.select(
        *lines.columns, amount_baseline.excess(log_abs_amount).alias("amount_score")
    )

    score = F.round(hypot(zeroifnull("amount_score"), zeroifnull("timing_score")), 4)
    scored = lookup_join(
        amount_scores, timing_scores, day_keys, hot=hot_keys
    ).withColumn("anomaly_score", score)
    return scored.withColumn("needs_review", col("anomaly_score") > review_threshold)


class _Baseline(NamedTuple):
    """Per-customer `observations`, `mean` and `variance` of a measure, plus its global mean and variance."""

    per_customer: DataFrame
    common_mean: float
    common_variance: float

    def excess(self, measure: Column) -> Column:
        """Return the z-score of `measure`, floored at zero, for rows joined to `per_customer`.

        Each customer's mean and variance are shrunk towards the global values, more strongly for shorter
        histories, so new and unknown customers are scored against the global baseline.
        """
        count = zeroifnull("observations")

        def shrink_to_prior(stat_col: str, prior: float) -> Column:
            return (count * zeroifnull(stat_col) + _PRIOR_WEIGHT * prior) / (
                count + _PRIOR_WEIGHT
            )

        stddev = sqrt(
            greatest(
                shrink_to_prior("variance", self.common_variance), lit(_MIN_VARIANCE)
            )
        )
        z_score = (measure - shrink_to_prior("mean", self.common_mean)) / stddev
        return F.round(when(z_score < 0, 0.0).otherwise(z_score), 4)


def _fit_baseline(history: DataFrame, measure: Column) -> _Baseline:
    """Compute per-customer statistics and derive the global ones from them, scanning `history` only once."""
    stats = history.groupBy("customer_id").agg(
        F.count(measure).alias("observations"),
        avg(measure).alias("mean"),
        var_pop(measure).alias("variance"),
    )
    per_customer = materialize(stats, "habits")

    def weighted_mean(value: Column) -> Column:
        return zeroifnull(
            try_divide(F.sum(value * col("observations")), F.sum("observations"))
        )

    mean, mean_square = per_customer.agg(
        weighted_mean(col("mean")), weighted_mean(col("variance") + F.pow("mean", 2))
    ).first()
    return _Baseline(per_customer, mean, mean_square - mean**2)


def _compute_purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Compute the days between each customer's purchase dates, deduplicating so the window has one row per day."""
    purchase_dates = (
        purchases.select("customer_id", "purchase_date").distinct().dropna()
    )
    previous_date = lag("purchase_date").over(
        Window.partitionBy("customer_id").orderBy("purchase_date")
    )
    return purchase_dates.withColumn(
        "days_since_last", datediff("purchase_date", previous_date)
    )
