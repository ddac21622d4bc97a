"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from tallymill.functions.money import log_amount, sum_amounts
from tallymill.models.cases import filter_complete_purchases
from tallymill.sources.scratch import materialize

_RESTARTS = 10


def segment_customers(
    reporting: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's `orders`, `total_amount`, `idle_days` and k-means `segment`.

    Order counts and amounts are log-scaled for clustering, and all three features are standardized for equal weight.
    """
    rfm = (
        filter_complete_purchases(reporting)
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            sum_amounts("amount").alias("total_amount"),
            unix_date(F.max("purchase_date")).alias("last_day"),
        )
    )
    customers = materialize(rfm.sortWithinPartitions("customer_id"), "customers")
    features = [log1p("orders"), log_amount(F.col("total_amount")), -F.col("last_day")]
    last_day, *stats = customers.agg(
        F.max("last_day"), *map(_mean_and_stddev, features)
    ).first()
    idle_days = (lit(last_day) - F.col("last_day")).alias("idle_days")
    if last_day is None:
        segmented = customers.withColumn("segment", lit(0))
    else:
        scaled = [
            (col - mean) / sd if sd else lit(0.0)
            for col, (mean, sd) in zip(features, stats, strict=True)
        ]
        points = customers.withColumn("features", array_to_vector(array(scaled)))
        segmented = _fit_kmeans(
            points.select("features"), num_segments, seed
        ).transform(points)
    return segmented.select(
        "customer_id", "orders", "total_amount", idle_days, "segment"
    )


def _mean_and_stddev(axis: Column) -> Column:
    """Aggregate a feature into a struct of its mean and standard deviation (null if all values are equal)."""
    return struct(avg(axis), when(F.min(axis) < F.max(axis), stddev_pop(axis)))


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
    )
    model = kmeans.fit(points)
    if _count_nonempty_clusters(model) == num_segments:
        return model
    # The default initialization can miss clusters when most points are duplicates; retry on weighted distinct points.
    distinct_points = points.groupBy("features").count()
    max_clusters = min(num_segments, distinct_points.count())
    kmeans.setParams(initMode="random", weightCol="count")
    for attempt in range(_RESTARTS):
        if _count_nonempty_clusters(model) == max_clusters:
            break
        model = kmeans.setSeed(seed + attempt).fit(distinct_points)
    return model


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
