"""Per-customer features as of the start of a year, with that year's spend as the target."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit, try_divide, when

from tallymill.functions.money import log_amount, sum_amounts

BASIC_FEATURES = ("idle_days", "last_year_orders", "last_year_spend")
ALL_FEATURES = (
    *BASIC_FEATURES,
    "last_quarter_orders",
    "yearly_orders",
    "yearly_spend",
    "mean_amount",
)

# Added to customer tenure when annualizing, so a single order from a new customer does not inflate the rates.
_SETTLING_PERIOD_DAYS = 90


def filter_complete_purchases(reporting: DataFrame) -> DataFrame:
    """Select customer ID, purchase date and amount, dropping rows where any of them is null."""
    return reporting.select("customer_id", "purchase_date", "amount").dropna()


def build_yearly_features(reporting: DataFrame, year: int) -> DataFrame:
    """Compute log-scaled `ALL_FEATURES` and the `spend` in `year` for each customer with an earlier purchase.

    Features use only purchases before `year` to avoid target leakage. Later years are not read.
    """
    age_days = datediff(lit(date(year, 1, 1)), "purchase_date")
    amount = col("amount")
    is_prior = age_days > 0
    is_last_year = age_days.between(1, 365)
    prior_orders = count_if(is_prior)
    prior_spend = sum_amounts(when(is_prior, amount))
    tenure_years = (F.max(when(is_prior, age_days)) + _SETTLING_PERIOD_DAYS) / 365
    features: dict[str, Column] = {
        "idle_days": F.min(when(is_prior, age_days)),
        "last_year_orders": count_if(is_last_year),
        "last_year_spend": sum_amounts(when(is_last_year, amount)),
        "last_quarter_orders": count_if(age_days.between(1, 92)),
        "yearly_orders": prior_orders / tenure_years,
        "yearly_spend": prior_spend / tenure_years,
        "mean_amount": try_divide(prior_spend, prior_orders),
    }
    return (
        filter_complete_purchases(
            reporting.filter(col("purchase_date") < date(year + 1, 1, 1))
        )
        .groupBy("customer_id")
        .agg(
            *[log_amount(value).alias(name) for name, value in features.items()],
            sum_amounts(when(~is_prior, amount)).alias("spend"),
            prior_orders.alias("earlier_orders"),
        )
        .filter(col("earlier_orders") > 0)
        .drop("earlier_orders")
    )
