"""Per-key barrier that detects when all required sources have new updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, when

from tallymill.operators.ordered import in_order
from tallymill.operators.skew import HotKeys, find_hot_keys


def all_sources_ready(
    updates: DataFrame,
    key: str,
    source_col: str,
    timestamp_col: str,
    required: Sequence[str],
    hot: HotKeys | None = None,
    **measures: Column,
) -> DataFrame:
    """Return a `(key, cycle, ready_at)` row each time all `required` sources (one or two) have new updates.

    A key is first ready when every required source has an update, and again whenever each has one
    strictly after the previous `ready_at`. Each of `measures` is summed over the key's updates from those
    sources up to and including `ready_at`. Pass precomputed `hot` keys to skip hot key detection.

    Cycles are detected without recursion. A source that updates alone at a timestamp is guaranteed to be
    pending if the previous timestamp had the same source or both sources, or if there is none. The sources
    then alternate until the next such timestamp, and every update from the other source completes a cycle.
    """
    if not 1 <= len(set(required)) == len(required) <= 2:
        raise ValueError(
            f"Expected one or two different required sources, not {list(required)}"
        )
    source_bit = coalesce(
        *[when(col(source_col) == name, 1 << bit) for bit, name in enumerate(required)]
    )
    updates_by_timestamp = (
        updates.filter(col(source_col).isin(*required) & col(timestamp_col).isNotNull())
        .groupBy(key, col(timestamp_col).alias("ready_at"))
        .agg(
            bit_or(source_bit).alias("_sources"),
            *[F.sum(v).alias(f"_{name}") for name, v in measures.items()],
        )
    )
    full_mask = (1 << len(required)) - 1
    source_mask = col("_sources")
    previous_mask = col("_before")
    starts_waiting = (
        previous_mask.isNull()
        | (previous_mask == full_mask)
        | (previous_mask == source_mask)
    )
    is_ready = (source_mask == full_mask) | (
        ~starts_waiting & (source_mask != col("_waiting"))
    )
    with_cycles = (
        in_order(
            updates_by_timestamp,
            [key],
            ["ready_at"],
            find_hot_keys(updates, [key]) if hot is None else hot,
        )
        .previous(_before=source_mask)
        .previous(_waiting=when(starts_waiting, source_mask))
        .totals(
            cycle=is_ready.cast("int"), **{name: col(f"_{name}") for name in measures}
        )
        .frame()
    )
    return with_cycles.filter(is_ready).select(key, "cycle", "ready_at", *measures)
