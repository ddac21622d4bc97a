"""Compute each customer's yearly average and overall total, as aggregates or joined to every purchase.

Rows with a null customer id are excluded from aggregation and get null metrics.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, year

from tallymill.functions.dates import extract_year, parse_timestamp
from tallymill.functions.money import (
    MEAN_TYPE,
    TOTAL_TYPE,
    average_amounts,
    sum_amounts,
)
from tallymill.jobs.orders import MIN_TOTAL, Threshold
from tallymill.operators.columns import lowercase_columns
from tallymill.operators.skew import lookup_join
from tallymill.operators.transforms import pandas_transform

_NULL_YEAR_SENTINEL = -(2**31)


def compute_customer_totals(
    df: DataFrame, key_col: str = "customer_id", value_col: str = "amount"
) -> DataFrame:
    """Compute the order count (`orders`) and `total_purchase_amount` per customer."""
    by_customer = df.dropna(subset=key_col).groupBy(key_col)
    return by_customer.agg(
        count("*").alias("orders"),
        sum_amounts(value_col).alias("total_purchase_amount"),
    )


def high_value_customers(df: DataFrame, min_total: Threshold = MIN_TOTAL) -> DataFrame:
    """Return the `compute_customer_totals` rows whose total is strictly above `min_total`."""
    return compute_customer_totals(df).where(col("total_purchase_amount") > min_total)


def compute_yearly_averages(
    df: DataFrame,
    keys: Sequence[str] = ("customer_id", "year"),
    value_col: str = "amount",
) -> DataFrame:
    """Compute `avg_purchase_per_year`, the mean amount per customer and year, to six decimal places."""
    by_year = df.dropna(subset=list(keys)).groupBy(*keys)
    return by_year.agg(
        average_amounts(value_col).cast(MEAN_TYPE).alias("avg_purchase_per_year")
    )


def attach_yearly_average(df: DataFrame, averages: DataFrame) -> DataFrame:
    """Left join the result of `compute_yearly_averages`. Unmatched rows get a null average."""
    return lookup_join(df, averages, ["customer_id", "year"])


def attach_high_value_total(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join the totals from `high_value_customers`. Other customers' rows get a null total."""
    return lookup_join(
        df, totals.select("customer_id", "total_purchase_amount"), ["customer_id"]
    )


def with_purchase_year(df: DataFrame) -> DataFrame:
    """Add `date`, the purchase date as a timestamp, and its `year`."""
    parsed = df.withColumn("date", parse_timestamp(col("purchase_date")))
    return parsed.withColumn("year", extract_year(col("date")))


def enrich_purchases(
    df: DataFrame, min_total: Threshold = MIN_TOTAL, average_type: str = MEAN_TYPE
) -> DataFrame:
    """Add `date`, `year`, `avg_purchase_per_year` and `total_purchase_amount`, keeping every row.

    The total is null unless it is above `min_total`; the mean is rounded to `average_type`. Both come from
    one row per customer and year, so the purchases are aggregated once and joined once. A window over the
    raw purchases would send all rows of the largest customer to a single task.
    """
    purchases = with_purchase_year(lowercase_columns(df))
    keyed = purchases.withColumn("_year", coalesce("year", lit(_NULL_YEAR_SENTINEL)))
    yearly_stats = (
        keyed.dropna(subset="customer_id")
        .groupBy("customer_id", "_year")
        .agg(
            average_amounts("amount").alias("mean"),
            sum_amounts("amount").alias("total"),
        )
        .withColumn(
            "total",
            F.sum("total").over(Window.partitionBy("customer_id")).cast(TOTAL_TYPE),
        )
    )
    metrics = yearly_stats.select(
        "customer_id",
        "_year",
        when(col("_year") != _NULL_YEAR_SENTINEL, col("mean").cast(average_type)).alias(
            "avg_purchase_per_year"
        ),
        when(col("total") > min_total, col("total")).alias("total_purchase_amount"),
    )
    return lookup_join(keyed, metrics, ["customer_id", "_year"]).drop("_year")


def compute_yearly_metrics_with_pandas(
    purchases: DataFrame, min_total: Threshold = MIN_TOTAL
) -> DataFrame:
    """Compute the `enrich_purchases` metrics per customer and year with pandas, over complete customer groups.

    Use this as a template for custom per-customer logic: Spark pre-aggregates each customer to one row per
    year, so even the largest customer reaches pandas as only a few rows.
    """

    def compute_metrics(pdf: pd.DataFrame) -> pd.DataFrame:
        total = pdf.groupby("customer_id")["amount"].transform("sum")
        result = pdf[["customer_id", "year", "orders"]].assign(
            avg_purchase_per_year=pdf["amount"].astype(float)
            / pdf["priced"].where(pdf["priced"] > 0),
            total_purchase_amount=total.astype(float).where(total > min_total),
        )
        return result.dropna(subset="year")

    yearly_stats = (
        purchases.dropna(subset="customer_id")
        .groupBy("customer_id", year("purchase_date").alias("year"))
        .agg(
            count("*").alias("orders"),
            count("amount").alias("priced"),
            sum_amounts("amount").alias("amount"),
        )
    )
    schema = "customer_id string, year int, orders bigint, avg_purchase_per_year double, total_purchase_amount double"
    return pandas_transform(
        yearly_stats, compute_metrics, schema, by=["customer_id"], many_groups=True
    )
