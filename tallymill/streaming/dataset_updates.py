"""Streaming jobs for dataset updates, which arrive in `received_at` order and use `updated_at` as event time.

An update received more than `allowed_delay` after its event time is late and is excluded. Results before the
watermark (the latest `received_at` minus `allowed_delay`) are therefore final and can be emitted; the rest is
carried over as state to the next batch. Once a stream has ended, `finish` flushes the remaining results.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from tallymill.functions.dates import timestamp_ntz_literal
from tallymill.jobs.datasets import (
    ALLOWED_DELAY,
    CONSUMER_INPUTS,
    match_next_updates,
    is_late,
)
from tallymill.operators.barrier import all_sources_ready
from tallymill.operators.sizes import is_small
from tallymill.operators.skew import HotKeys, find_hot_keys, lookup_join
from tallymill.session import run_concurrently
from tallymill.sources.scratch import stored_briefly
from tallymill.streaming.arrivals import for_each_batch
from tallymill.streaming.batch_folders import BatchStore

SIGNAL_SCHEMA = "tenant_id bigint, cycle bigint, ready_at timestamp_ntz"
PAIR_SCHEMA = "a_update_id bigint, tenant_id bigint, a_updated_at timestamp_ntz, b_update_id bigint, b_updated_at timestamp_ntz"

_UPDATE_SCHEMA = "update_id bigint, tenant_id bigint, updated_at timestamp_ntz, received_at timestamp_ntz"


@dataclass(frozen=True)
class ReadinessTracker:
    """Emits a signal whenever all of a tenant's `required` datasets have been updated since its last signal."""

    spark: SparkSession
    folder: str
    required: Sequence[str] = CONSUMER_INPUTS
    allowed_delay: timedelta = ALLOWED_DELAY

    @property
    def signals(self) -> BatchStore:
        """The signals emitted so far."""
        return BatchStore(self.spark, f"{self.folder}/signals", SIGNAL_SCHEMA)

    @property
    def late_updates(self) -> BatchStore:
        """The updates excluded for arriving late."""
        return BatchStore(
            self.spark, f"{self.folder}/late", f"{_UPDATE_SCHEMA}, dataset string"
        )

    def catch_up(self, updates: DataFrame) -> None:
        """Process the available updates and emit the signals that are now final."""
        self.signals.require_open()
        for_each_batch(updates.drop("payload"), self.folder, self._add_batch)

    def finish(self) -> DataFrame:
        """Mark the stream as ended, flush pending signals, and return all signals."""
        state = self._carried.latest()
        return self.signals.close(
            self._signals_of(state, find_hot_keys(state, ["tenant_id"]))
        )

    @property
    def _carried(self) -> BatchStore:
        """Carryover state: updates not yet consumed by a signal, plus one row per tenant with its `cycles` count."""
        schema = (
            "tenant_id bigint, dataset string, updated_at timestamp_ntz, cycles bigint"
        )
        return BatchStore(self.spark, f"{self.folder}/carried", schema)

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Several steps read the batch, so materialize a large one to avoid rescanning the source.
        with (
            nullcontext(batch_df)
            if is_small(batch_df)
            else stored_briefly(batch_df, "updates")
        ) as updates:
            self._settle(updates, batch_id)

    def _settle(self, batch_df: DataFrame, batch_id: int) -> None:
        is_late_update = is_late(self.allowed_delay)
        (max_received_at,), _ = run_concurrently(
            self.spark,
            batch_df.agg(F.max("received_at")).first,
            lambda: self.late_updates.write(batch_df.filter(is_late_update), batch_id),
        )
        if max_received_at is None:
            return
        watermark = timestamp_ntz_literal(max_received_at - self.allowed_delay)
        eligible_updates = batch_df.filter(
            ~is_late_update & col("dataset").isin(*self.required)
        )
        state = self._carried.latest(before=batch_id).unionByName(
            eligible_updates.select("tenant_id", "dataset", "updated_at"),
            allowMissingColumns=True,
        )
        hot_keys = find_hot_keys(state, ["tenant_id"])
        emitted = self.signals.write(
            self._signals_of(state, hot_keys).filter(col("ready_at") < watermark),
            batch_id,
        )
        self._carried.write(
            _build_carryover_state(state, emitted, watermark, hot_keys), batch_id
        )

    def _signals_of(self, state: DataFrame, hot_keys: HotKeys) -> DataFrame:
        signals = all_sources_ready(
            state, "tenant_id", "dataset", "updated_at", self.required, hot_keys
        )
        with_cycles = lookup_join(
            signals,
            state.select("tenant_id", "cycles").dropna(),
            ["tenant_id"],
            hot=hot_keys,
        )
        return with_cycles.withColumn("cycle", col("cycle") + zeroifnull("cycles"))


@dataclass(frozen=True)
class UpdateMatcher:
    """Pairs each update on one stream with the same tenant's next update on another, at most `within` later."""

    spark: SparkSession
    folder: str
    within: timedelta = timedelta(minutes=10)
    allowed_delay: timedelta = ALLOWED_DELAY

    @property
    def pairs(self) -> BatchStore:
        """The pairs emitted so far."""
        return BatchStore(self.spark, f"{self.folder}/pairs", PAIR_SCHEMA)

    def catch_up(self, first: DataFrame, second: DataFrame) -> None:
        """Process the available updates and emit the pairs that are now final. The slower stream sets the watermark."""
        self.pairs.require_open()
        combined = first.withColumn("is_first", lit(True)).unionByName(
            second.withColumn("is_first", lit(False))
        )
        on_time = combined.filter(~is_late(self.allowed_delay))
        for_each_batch(on_time.drop("dataset", "payload"), self.folder, self._add_batch)

    def finish(self) -> DataFrame:
        """Mark both streams as ended, flush pending pairs, and return all pairs."""
        return self.pairs.close(match_next_updates(self._carried.latest(), self.within))

    @property
    def _carried(self) -> BatchStore:
        return BatchStore(
            self.spark, f"{self.folder}/carried", f"{_UPDATE_SCHEMA}, is_first boolean"
        )

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = self._carried.latest(before=batch_id).unionByName(batch_df)
        # Each stream's latest update is never evicted, so the carryover state still reflects that stream's progress.
        max_exprs = [
            F.max(when(col("is_first") == side, col("received_at")))
            for side in (True, False)
        ]
        max_received = updates.agg(*max_exprs).first()
        watermark = (
            timestamp_ntz_literal(min(max_received) - self.allowed_delay - self.within)
            if all(max_received)
            else lit(None)
        )
        finalized = match_next_updates(updates, self.within).filter(
            col("a_updated_at") < watermark
        )
        pending = updates.filter(coalesce(col("updated_at") >= watermark, lit(True)))
        run_concurrently(
            self.spark,
            lambda: self.pairs.write(finalized, batch_id),
            lambda: self._carried.write(pending, batch_id),
        )


def _build_carryover_state(
    state: DataFrame, emitted: DataFrame, watermark: Column, hot_keys: HotKeys
) -> DataFrame:
    """Build the next batch's state, reducing a dataset's unconsumed updates before the watermark to the earliest."""
    latest_signals = emitted.groupBy("tenant_id").agg(
        F.max("cycle").alias("cycle"), F.max("ready_at").alias("ready_at")
    )
    updated_at = col("updated_at")
    ready_at = col("ready_at")
    return (
        lookup_join(state, latest_signals, ["tenant_id"], hot=hot_keys)
        .filter(ready_at.isNull() | (updated_at > ready_at))
        .groupBy(
            "tenant_id",
            "dataset",
            when(updated_at >= watermark, updated_at).alias("unsettled"),
        )
        .agg(F.min(updated_at).alias("updated_at"), F.max("cycles").alias("cycles"))
        .unionByName(
            latest_signals.select("tenant_id", col("cycle").alias("cycles")),
            allowMissingColumns=True,
        )
    )
