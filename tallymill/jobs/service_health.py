"""Monitor the user service's availability and response schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    some,
    struct,
    when,
)

from tallymill.operators.json_paths import profile_json_paths
from tallymill.operators.ranking import top_n_per_group
from tallymill.sources.web_service import HTTP_OK


def compute_daily_availability(responses: DataFrame) -> DataFrame:
    """Count requests that succeeded `at_once`, `recovered` on retry or `failed`, by day of first attempt."""
    succeeded = col("status").eqNullSafe(HTTP_OK)
    requests = responses.groupBy("request_id").agg(
        F.min(
            struct("attempt", "response_id", "fetched_at", succeeded.alias("succeeded"))
        ).alias("first"),
        some(succeeded).alias("answered"),
        count("*").alias("tries"),
    )
    first_succeeded = col("first.succeeded")
    any_succeeded = col("answered")
    return requests.groupBy(
        col("first.fetched_at").cast("date").alias("request_day")
    ).agg(
        count("*").alias("requests"),
        count_if(first_succeeded).alias("at_once"),
        count_if(any_succeeded & ~first_succeeded).alias("recovered"),
        count_if(~any_succeeded).alias("failed"),
        F.sum("tries").alias("tries"),
        (count_if(first_succeeded) / count("*")).alias("availability"),
    )


def simulate_retry_limits(responses: DataFrame, max_attempts: int = 5) -> DataFrame:
    """Count the successful requests and total `calls` under each attempt limit from 1 to `max_attempts`."""
    attempts = responses.select("request_id", "attempt", "response_id", "status")
    requests = (
        top_n_per_group(
            attempts, ["request_id"], [col("attempt"), col("response_id")], max_attempts
        )
        .groupBy("request_id")
        .agg(
            F.min(when(col("status") == HTTP_OK, col("place"))).alias("needed"),
            count("*").alias("recorded"),
        )
    )
    return (
        requests.withColumn("max_tries", explode(sequence(lit(1), lit(max_attempts))))
        .groupBy("max_tries")
        .agg(
            count("*").alias("requests"),
            count_if(col("needed") <= col("max_tries")).alias("succeeded"),
            F.sum(least("needed", "recorded", "max_tries")).alias("calls"),
        )
    )


def profile_payload_paths(responses: DataFrame) -> DataFrame:
    """Return every JSON path and type in successful responses, with how often and when it was seen.

    A new field shows as a late `first_seen`, and a type change as a second row for its path.
    """
    successful_responses = responses.filter(col("status") == HTTP_OK)
    return profile_json_paths(
        successful_responses, "body", "fetched_at"
    ).withColumnRenamed("texts", "responses")
