"""Per-customer time series reports.

Purchases are pre-aggregated by customer and day or year, so each window partition has at most one row per
calendar day, regardless of how many orders a customer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    lag,
    lead,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    year,
)

from tallymill.functions.money import (
    MEAN_TYPE,
    TOTAL_TYPE,
    average_amounts,
    safe_divide,
    sum_amounts,
)
from tallymill.jobs.orders import MIN_TOTAL, Threshold
from tallymill.operators.quantiles import compute_exact_quantiles
from tallymill.sources.scratch import materialize


def compute_year_over_year(reporting_df: DataFrame) -> DataFrame:
    """Compute each customer's yearly order count, mean, total and `growth` over the previous calendar year."""
    yearly_df = (
        _filter_with_customer_and_date(reporting_df)
        .groupBy("customer_id", year("purchase_date").alias("year"))
        .agg(
            count("*").alias("orders"),
            average_amounts("amount").cast(MEAN_TYPE).alias("avg_purchase_per_year"),
            sum_amounts("amount").alias("year_total"),
        )
    )
    prev_year_window = (
        Window.partitionBy("customer_id").orderBy("year").rangeBetween(-1, -1)
    )
    prev_total = col("previous_total")
    yoy_df = yearly_df.withColumn(
        "previous_total", F.max("year_total").over(prev_year_window)
    )
    return yoy_df.withColumn(
        "growth",
        when(prev_total > 0, safe_divide(col("year_total") - prev_total, prev_total)),
    )


def compute_trailing_spend(
    reporting_df: DataFrame, days: int = 365, min_total: Threshold = MIN_TOTAL
) -> DataFrame:
    """Compute each customer's daily, trailing (last `days` days) and cumulative spend as of each purchase date."""
    daily_df = (
        _filter_with_customer_and_date(reporting_df)
        .groupBy("customer_id", "purchase_date")
        .agg(sum_amounts("amount").alias("day_amount"))
    )
    window = Window.partitionBy("customer_id").orderBy(unix_date("purchase_date"))
    frame_starts = {
        "trailing_amount": 1 - days,
        "running_amount": Window.unboundedPreceding,
    }
    sums = {
        name: F.sum("day_amount").over(window.rangeBetween(start, 0)).cast(TOTAL_TYPE)
        for name, start in frame_starts.items()
    }
    return daily_df.withColumns(sums).withColumn(
        "high_value", col("running_amount") > min_total
    )


def compute_rfm_scores(reporting_df: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Assign each customer quantile-based recency, frequency and monetary (RFM) scores from 1 to `num_buckets`.

    A score is 1 + floor(num_buckets * fraction of customers with a strictly smaller value), so ties get equal scores.
    """
    metrics_df = (
        _filter_with_customer_and_date(reporting_df)
        .groupBy("customer_id")
        .agg(
            F.max("purchase_date").alias("last_purchase"),
            count("*").alias("orders"),
            sum_amounts("amount").alias("total_amount"),
        )
    )
    customers_df = materialize(metrics_df, "customers")
    measures = {
        "recency_score": unix_date("last_purchase").cast(TOTAL_TYPE),
        "frequency_score": col("orders").cast(TOTAL_TYPE),
        "money_score": col("total_amount"),
    }
    quantiles = compute_exact_quantiles(customers_df, measures, num_buckets)

    def compute_score(name: str) -> Column:
        return sum(
            ((measures[name] > boundary).cast("int") for boundary in quantiles[name]),
            lit(1),
        )

    return customers_df.withColumns({name: compute_score(name) for name in measures})


def build_name_history(reporting_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer name and type. `valid_from` is inclusive and `valid_to` is exclusive."""
    window = Window.partitionBy("customer_id").orderBy("purchase_date")
    daily_df = (
        _filter_with_customer_and_date(reporting_df)
        .groupBy("customer_id", "purchase_date")
        .agg(F.max(struct("customer_name", "type")).alias("state"))
    )
    changes_df = daily_df.withColumn("before", lag("state").over(window)).filter(
        ~equal_null("state", "before")
    )
    return changes_df.select(
        "customer_id",
        row_number().over(window).alias("version"),
        "state.*",
        col("purchase_date").alias("valid_from"),
        lead("purchase_date").over(window).alias("valid_to"),
    )


def _filter_with_customer_and_date(reporting_df: DataFrame) -> DataFrame:
    return reporting_df.filter(
        col("customer_id").isNotNull() & col("purchase_date").isNotNull()
    )
