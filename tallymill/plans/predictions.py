"""Customer and order predictions, run on a historical period to allow backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.models import next_year, order_forecast, tiers
from tallymill.models.customer_type import predict_customer_types
from tallymill.models.order_anomalies import score_order_lines
from tallymill.models.segments import segment_customers
from tallymill.plans.workspace import Workspace, read_input, read_inputs

FIRST_FULL_YEAR = 2019
LAST_FULL_YEAR = 2022
FORECAST_FROM = date(2022, 10, 1)


def train_and_choose_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three classifiers for next-year spend above 300 and score customers with the best one."""
    workspace = Workspace(spark, data_dir)
    reporting = workspace.read("reporting_orders")
    return next_year.train_and_select_model(
        reporting, LAST_FULL_YEAR - 2, workspace.path("model")
    ).score(reporting, LAST_FULL_YEAR)


def predict_next_year_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how much each existing customer will spend in the coming year."""
    return next_year.predict_spend(
        read_input(spark, data_dir, "reporting_orders"), LAST_FULL_YEAR
    )


def predict_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict customer types from names and orders to impute missing types and flag likely mislabeled ones."""
    return predict_customer_types(
        *read_inputs(spark, data_dir, "customer_accounts", "order_feed")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_input(spark, data_dir, "reporting_orders"))


def customer_tier_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of high-value, low-value and inactive customers over a ten-year horizon."""
    transitions = tiers.count_tier_transitions(
        read_input(spark, data_dir, "reporting_orders"), FIRST_FULL_YEAR, LAST_FULL_YEAR
    )
    return tiers.forecast_tier_counts(transitions, LAST_FULL_YEAR)


def forecast_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily order counts over an eight-week horizon and return them alongside the actuals."""
    return order_forecast.forecast_daily_orders(
        read_input(spark, data_dir, "reporting_orders"), FORECAST_FROM
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each order line from the customer's typical amounts and timing."""
    return score_order_lines(
        *read_inputs(spark, data_dir, "order_feed", "reporting_orders")
    )
