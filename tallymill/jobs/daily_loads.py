"""Incremental loads of the order feed, partitioned by arrival date."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, some, split

from tallymill.functions.money import sum_amounts
from tallymill.jobs.orders import MIN_AMOUNT, Threshold
from tallymill.operators.schedule import get_due_days, filter_by_date_range
from tallymill.operators.sizes import repartition_for_write
from tallymill.schemas import ORDER_FEED
from tallymill.sources.scratch import read_if_present


@dataclass(frozen=True)
class DailyPartitionStore:
    """A directory with one `lines/run_day=<day>` partition per loaded day and a log of completed days."""

    spark: SparkSession
    folder: str

    def load_due_days(
        self,
        feed_df: DataFrame,
        start: date,
        as_of: datetime,
        catchup: bool = False,
        days_per_step: int = 366,
    ) -> list[date]:
        """Load the days from `get_due_days` that are not yet complete, and return them.

        Each scan of the feed loads up to `days_per_step` days, so an interruption loses at most one batch.
        """
        completed_days = {row.run_day for row in self.finished_days().collect()}
        pending_days = [
            day
            for day in get_due_days(start, as_of, catchup)
            if day not in completed_days
        ]
        for offset in range(0, len(pending_days), days_per_step):
            days = pending_days[offset : offset + days_per_step]
            lines_df = filter_by_date_range(
                feed_df, "arrived_at", days[0], days[-1]
            ).filter(col("run_day").isin(days))
            writer = repartition_for_write(lines_df, "run_day").write.partitionBy(
                "run_day"
            )
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self._lines_folder)
            self._record(days)
        return pending_days

    def reload_day(self, feed_df: DataFrame, day: date) -> None:
        """Overwrite only the partition for `day`, even if the feed has no rows for it."""
        lines_df = filter_by_date_range(feed_df, "arrived_at", day, day).drop("run_day")
        lines_df.write.mode("overwrite").parquet(
            f"{self._lines_folder}/run_day={day.isoformat()}"
        )
        self._record([day])

    def lines(self) -> DataFrame:
        """Read all stored order lines with their `run_day`. Filtering on that column prunes partitions."""
        return read_if_present(
            self.spark, self._lines_folder, f"run_day date, {ORDER_FEED}"
        )

    def finished_days(self) -> DataFrame:
        """Return the days whose load is complete, including days with no order lines."""
        return read_if_present(
            self.spark, self._record_folder, "run_day date"
        ).distinct()

    def summary(self, min_amount: Threshold = MIN_AMOUNT) -> DataFrame:
        """Compute control totals for each completed day, including days with no order lines."""
        completed_df = self.finished_days().withColumn("finished", lit(True))
        return (
            self.lines()
            .select("run_day", "amount")
            .unionByName(completed_df, allowMissingColumns=True)
            .groupBy("run_day")
            .agg(
                count_if(col("finished").isNull()).alias("lines"),
                count_if(col("amount") > min_amount).alias("large_lines"),
                sum_amounts("amount").alias("amount"),
                some("finished").alias("finished"),
            )
            .filter("finished")
            .drop("finished")
        )

    @property
    def _lines_folder(self) -> str:
        return f"{self.folder}/lines"

    @property
    def _record_folder(self) -> str:
        return f"{self.folder}/finished"

    def _record(self, days: list[date]) -> None:
        days_array = split(lit(" ".join(map(date.isoformat, days))), " ").cast(
            "array<date>"
        )
        completed_df = self.spark.range(1, numPartitions=1).select(
            explode(days_array).alias("run_day")
        )
        completed_df.write.mode("append").parquet(self._record_folder)
