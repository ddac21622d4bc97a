"""Store streaming output in one directory per micro-batch, so that replays are idempotent."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.columns import cast_to_schema
from tallymill.sources import filesystem
from tallymill.sources.scratch import empty_dataframe
from tallymill.streaming.arrivals import read_file_stream

_CLOSING_BATCH = 2**63 - 1


@dataclass(frozen=True)
class BatchStore:
    """Stores each micro-batch as Parquet under `<root>/batch-<batch_id>`.

    A batch reads only the output of earlier batches, and a committed directory is never rewritten.
    A replayed batch therefore sees the same data as its first attempt and completes only the unfinished writes.
    """

    spark: SparkSession
    root: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not filesystem.has_success_marker(self.spark, self._folder(batch_id)):
            cast_to_schema(df, self.schema).write.mode("overwrite").parquet(
                self._folder(batch_id)
            )
        return self._read([batch_id])

    def read(self, start: int = 0, before: int | None = None) -> DataFrame:
        """Read all committed batches, or those from `start` (inclusive) to `before` (exclusive)."""
        return self._read(
            [batch_id for batch_id in self._numbers(before) if batch_id >= start]
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read only the latest committed batch, for state carried over between batches."""
        if before and filesystem.has_success_marker(
            self.spark, self._folder(before - 1)
        ):
            return self._read([before - 1])
        return self._read(self._numbers(before)[-1:])

    def as_stream(self) -> DataFrame:
        """Read all batches as a stream. Run it only after the writer has caught up and committed every batch."""
        filesystem.make_folder(self.spark, self.root)
        return read_file_stream(self.spark, self.root, self.schema)

    def close(self, final_df: DataFrame) -> DataFrame:
        """Write the final rows after the stream has ended, and return the full output."""
        self.write(final_df, _CLOSING_BATCH)
        return self.read()

    def require_open(self) -> None:
        """Raise if `close` has been called, since the final rows assume there is no further input."""
        if filesystem.exists(self.spark, self._folder(_CLOSING_BATCH)):
            raise RuntimeError(f"The stream into {self.root} was declared ended")

    def _numbers(self, before: int | None) -> list[int]:
        all_ids = sorted(
            int(name.removeprefix("batch-"))
            for name in filesystem.list_names(self.spark, self.root)
        )
        batch_ids = [
            batch_id for batch_id in all_ids if before is None or batch_id < before
        ]
        # Batches run sequentially, so only the last one can be uncommitted.
        if batch_ids and not filesystem.has_success_marker(
            self.spark, self._folder(batch_ids[-1])
        ):
            batch_ids.pop()
        return batch_ids

    def _read(self, batch_ids: list[int]) -> DataFrame:
        if not batch_ids:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/batch-{batch_id}"


@dataclass(frozen=True)
class BatchDateIndex:
    """Indexes the batches of an ordered stream by end date, so that reads can skip old batches."""

    spark: SparkSession
    root: str

    def note(self, batch_id: int, end_date: date) -> None:
        """Record a batch's end date. Idempotent for replayed batches."""
        filesystem.make_folder(
            self.spark, f"{self.root}/{end_date.isoformat()}_{batch_id}"
        )

    def first_batch_within(self, lookback: timedelta, of: date) -> int:
        """Return the ID of the first batch that may have rows at or after the start of day `of` minus `lookback`."""
        entries = [
            name.split("_") for name in filesystem.list_names(self.spark, self.root)
        ]
        recent_ids = [
            int(batch_id)
            for day, batch_id in entries
            if of - date.fromisoformat(day) < lookback + timedelta(days=1)
        ]
        return min(recent_ids, default=0)
