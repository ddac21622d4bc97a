"""Partition a corpus into contiguous shards, minimizing the largest shard without splitting any group."""

from collections import deque
from collections.abc import Iterator
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallymill.llm.steps import with_running_totals, working_tables

# Limits on the boundaries prefetched per lookup, the fetch radius around each one and the number of cached
# lookups. Together they bound driver memory regardless of the number of groups.
_CUTS_PER_LOOKUP = 32
_MAX_REACH = 1 << 19
_LOOKUPS_KEPT = 12
_REACH_IN_MEAN_GROUPS = 256


def shard_contiguously(
    rows: DataFrame, n_shards: int, size: Column, group_key: Column, *extra_cols: Column
) -> DataFrame:
    """Return each row's `doc_id`, `size` and `extra_cols` with a zero-based `shard` and a consecutive `slot` in it.

    Rows are sorted by `group_key`, then `doc_id`, nulls first, and each shard is a contiguous range of that order.
    Rows with the same `group_key` stay together, and the largest shard is minimized under these constraints. Within
    that capacity, shards are as balanced as possible. Trailing shards are empty only if there are fewer groups than
    shards. A size that is null or below 1 counts as 1. Duplicate rows get adjacent slots.

    Large groups are pre-aggregated before the shuffle and numbered across many tasks, which avoids skew.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    columns = [
        "doc_id",
        greatest(size.cast("long"), lit(1)).alias("size"),
        group_key.alias("group"),
    ]
    with working_tables(rows.sparkSession, "sharding") as store:
        members = rows.select(
            *columns, lit(1).alias("one"), struct("doc_id", *extra_cols).alias("row")
        )
        members = store(members.withColumn("tie_break", monotonically_increasing_id()))
        groups = members.groupBy("group").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
        groups = with_running_totals(
            groups, ["group"], {"start": "size", "first_row": "rows"}, store
        )
        group_index = _GroupIndex(
            store(groups.drop("group").withColumn("end", col("start") + col("size")))
        )
        first_rows = np.array(
            [
                boundary.row
                for boundary in _find_balanced_boundaries(
                    group_index, n_shards, _find_min_capacity(group_index, n_shards)
                )
            ]
        )
        numbered_df = with_running_totals(
            members, ["group", "doc_id", "tie_break"], {"number": "one"}
        )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_numbers = batch["number"].to_numpy()
            shard_ids = np.searchsorted(first_rows, row_numbers, "right") - 1
            batch = batch.append_column("shard", pa.array(shard_ids, pa.int32()))
            yield batch.append_column(
                "slot", pa.array(row_numbers - first_rows[shard_ids])
            )

    numbered_df = numbered_df.select("row", "size", "number")
    schema = numbered_df.withColumns({"shard": lit(0), "slot": col("number")}).schema
    return numbered_df.mapInArrow(assign_shards, schema).select(
        "row.*", "size", "shard", "slot"
    )


class _Boundary(NamedTuple):
    """A boundary between groups: the cumulative size and row count before it."""

    at: int
    row: int


class _GroupIndex:
    """Looks up sorted groups by cumulative size. Only groups near candidate boundaries are collected to the driver."""

    def __init__(self, groups: DataFrame) -> None:
        self._groups = groups
        self._fetched: deque[np.ndarray] = deque(maxlen=_LOOKUPS_KEPT)
        totals = groups.agg(
            F.sum("size"), F.sum("rows"), F.max("size"), count("*")
        ).first()
        self.total, self._rows, self.largest, n_groups = (
            value or 0 for value in totals
        )
        self._reach = min(
            _REACH_IN_MEAN_GROUPS * self.total // max(n_groups, 1), _MAX_REACH
        )

    def around(self, offset: int, stride: int) -> tuple[_Boundary, _Boundary]:
        """Return the floor and ceiling boundaries of `offset`. `stride` is the expected distance between lookups."""
        if not 0 < offset < self.total:
            edge = _Boundary(0, 0) if offset <= 0 else _Boundary(self.total, self._rows)
            return edge, edge
        if not (group := self._fetched_group(offset)):
            self._fetch(offset, stride)
            group = self._fetched_group(offset)
        start, end, first_row, n_rows = group
        before = _Boundary(start, first_row)
        return before, before if start == offset else _Boundary(end, first_row + n_rows)

    def _fetched_group(self, offset: int) -> list[int] | None:
        for groups in self._fetched:
            index = np.searchsorted(groups[0], offset, "right") - 1
            if index >= 0 and offset < groups[1, index]:
                return groups[:, index].tolist()
        return None

    def _fetch(self, offset: int, stride: int) -> None:
        """Prefetch groups near upcoming offsets. The table is sorted by `start`, so the range filters skip most data."""
        targets = [
            target
            for step in range(_CUTS_PER_LOOKUP)
            if 0 <= (target := offset + step * stride) <= self.total
        ]
        predicates = [
            (col("start") <= target + self._reach) & (col("end") > target - self._reach)
            for target in targets
        ]
        table = (
            self._groups.filter(reduce(or_, predicates))
            .select("start", "end", "first_row", "rows")
            .toArrow()
        )
        self._fetched.appendleft(
            np.array([column.to_numpy() for column in table.sort_by("start").columns])
        )


def _find_min_capacity(group_index: _GroupIndex, n_shards: int) -> int:
    """Binary search for the minimum shard capacity at which greedy filling fits every group.

    Each trial also tightens a bound: the upper bound drops to the trial's largest shard size, or the lower bound
    rises to the smallest capacity that would have fit one more group into any shard.
    """
    low = max(-(-group_index.total // n_shards), group_index.largest)
    high = group_index.total // n_shards + group_index.largest
    while low < high:
        capacity = (low + high) // 2
        start = 0
        max_shard_size = 0
        next_capacity = high
        for _ in range(n_shards):
            end = group_index.around(start + capacity, capacity)[0].at
            if end < group_index.total:
                next_capacity = min(
                    next_capacity, group_index.around(end + 1, capacity)[1].at - start
                )
            start, max_shard_size = end, max(max_shard_size, end - start)
        low, high = (
            (low, max_shard_size)
            if start == group_index.total
            else (next_capacity, high)
        )
    return low


def _find_balanced_boundaries(
    group_index: _GroupIndex, n_shards: int, capacity: int
) -> list[_Boundary]:
    """Return balanced shard start boundaries. Greedy filling would leave the last shards small or empty."""
    earliest = [group_index.total]
    latest = [group_index.total]
    for _ in range(n_shards - 1):
        earliest.append(group_index.around(earliest[-1] - capacity, -capacity)[1].at)
        latest.append(group_index.around(latest[-1] - 1, -capacity)[0].at)

    boundaries = [_Boundary(0, 0)]
    for remaining_shards in range(n_shards - 1, 0, -1):
        start = boundaries[-1].at
        target_size = (group_index.total - start) // (remaining_shards + 1)
        # The remaining shards must fit the rest of the data, and each should get at least one group.
        low = max(
            earliest[remaining_shards], group_index.around(start + 1, target_size)[1].at
        )
        high = min(
            latest[remaining_shards],
            group_index.around(start + capacity, target_size)[0].at,
        )
        target_end = max(low, min(start + target_size, high))
        before, after = group_index.around(target_end, target_size)
        boundaries.append(
            before if target_end - before.at <= after.at - target_end else after
        )
    return boundaries
