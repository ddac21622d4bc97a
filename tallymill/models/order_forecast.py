"""Daily order count forecasting."""

import math
from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sin,
    weekday,
)

from tallymill.models.training import fit_regressor
from tallymill.sources.scratch import materialize

_DAYS_PER_YEAR = 365.25

# Half-life of the exponentially decaying sample weights, which let the trend adapt to recent data.
_HALF_LIFE_DAYS = 180

# Clamp the trend feature to this many years back, so a mistyped date far in the past cannot cause an overflow.
_TREND_YEARS = 10


def forecast_daily_orders(
    reporting: DataFrame, start_date: date, horizon_days: int = 56
) -> DataFrame:
    """Return `forecast_orders` and `actual_orders` for `horizon_days` from `start_date`, training on earlier days.

    Fits a Poisson regression on the weekday, adding trend and seasonality given at least two years of history.
    """
    daily_orders = materialize(
        _count_daily_orders(
            reporting, start_date, start_date + timedelta(horizon_days - 1)
        ),
        "daily-orders",
    )
    offset = datediff("purchase_date", lit(start_date))
    history_days = -daily_orders.agg(F.min(offset)).first()[0]
    features = _weekday_features() | (
        _trend_and_season_features(offset) if history_days >= 2 * _DAYS_PER_YEAR else {}
    )
    df = daily_orders.withColumns(
        features
        | {"label": col("actual_orders"), "weight": F.pow(2, offset / _HALF_LIFE_DAYS)}
    )
    poisson = GeneralizedLinearRegression(
        family="poisson", weightCol="weight", regParam=1e-4, tol=1e-4
    )
    forecast = fit_regressor(df.filter(offset < 0), list(features), poisson).transform(
        df.filter(offset >= 0)
    )
    return forecast.select(
        "purchase_date",
        "actual_orders",
        F.round("prediction", 4).alias("forecast_orders"),
    )


def _count_daily_orders(
    reporting: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count orders per day, zero-filled, from the earlier of the first order and `start_date` through `end_date`."""
    counts = (
        reporting.filter(col("purchase_date") <= end_date)
        .groupBy("purchase_date")
        .count()
    )
    date_range = sequence(least(F.min("purchase_date"), lit(start_date)), lit(end_date))
    date_spine = counts.agg(date_range.alias("days")).select(explode("days"), lit(0))
    return (
        counts.union(date_spine)
        .groupBy("purchase_date")
        .agg(F.sum("count").alias("actual_orders"))
    )


def _weekday_features() -> dict[str, Column]:
    return {
        f"weekday_{n}": (weekday("purchase_date") == n).cast("double")
        for n in range(1, 7)
    }


def _trend_and_season_features(offset: Column) -> dict[str, Column]:
    years = offset / _DAYS_PER_YEAR
    trend = greatest(years, lit(-_TREND_YEARS))
    return {
        "trend": trend,
        "season_sin": sin(2 * math.pi * years),
        "season_cos": cos(2 * math.pi * years),
    }
