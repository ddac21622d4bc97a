"""Running totals and previous values within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallymill.operators.skew import HotKeys, find_hot_keys
from tallymill.sources.scratch import materialize


def in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot: HotKeys | None = None,
) -> OrderedGroups:
    """Define a skew-aware window per group, ascending by `order_by`, which must be unique within a group.

    Chain `totals` and `previous` on the result, then call `frame`. Regular groups use standard window
    functions. Hot groups are range-partitioned into slices of similar size; each slice is windowed separately,
    then combined with the carryover from earlier slices. Pass `hot` to avoid a scan of `df`, as in `lookup_join`.
    """
    return OrderedGroups(
        df, keys, order_by, find_hot_keys(df, keys) if hot is None else hot
    )


class _WindowStep(NamedTuple):
    """Window columns to compute and the functions that carry their state across slices."""

    values: Mapping[str, Column]
    last_row: int
    over_ordered_rows: Callable[[Column], Column]
    over_whole_slice: Callable[[Column], Column]
    with_carried: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Builder returned by `in_order`. Each step can reference columns added by earlier steps."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotKeys
    steps: tuple[_WindowStep, ...] = ()

    def totals(self, **values: Column) -> OrderedGroups:
        """Add a running total of each value, including the current row. Nulls count as 0."""
        addends = {name: zeroifnull(value) for name, value in values.items()}
        step = _WindowStep(
            addends,
            Window.currentRow,
            F.sum,
            F.sum,
            lambda local_total, carryover: local_total + zeroifnull(carryover),
        )
        return replace(self, steps=(*self.steps, step))

    def previous(self, **values: Column) -> OrderedGroups:
        """Add the last non-null value of each expression from the group's preceding rows."""

        def last_non_null_in_slice(value: Column) -> Column:
            return max_by(value, when(value.isNotNull(), struct(*self.order)))

        step = _WindowStep(
            values,
            -1,
            lambda value: last(value, ignorenulls=True),
            last_non_null_in_slice,
            coalesce,
        )
        return replace(self, steps=(*self.steps, step))

    def frame(self) -> DataFrame:
        """Return the input DataFrame with all window columns added."""
        if not self.hot:
            return self._in_whole_groups(self.rows)
        is_hot = self.hot.parts() > 1
        return self._in_whole_groups(self.rows.filter(~is_hot)).unionByName(
            self._in_slices(self.rows.filter(is_hot))
        )

    def _in_whole_groups(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = df.withColumns(self._windowed(step, *self.keys))
        return df

    def _in_slices(self, df: DataFrame) -> DataFrame:
        sliced_df = df.repartitionByRange(*self.keys, *self.order).withColumn(
            "_slice", spark_partition_id()
        )
        # Range boundaries are sampled, so materialize the slices to keep them consistent across reads.
        df = materialize(sliced_df, "slices").withColumn("_group", struct(*self.keys))
        for step in self.steps:
            combined_cols = {
                name: step.with_carried(local_value, col("_carried")[name])
                for name, local_value in self._windowed(
                    step, "_group", "_slice"
                ).items()
            }
            # Safe to broadcast: at most one row per hot key plus one per slice, both bounded by the shuffle partition count.
            carryover_df = broadcast(_compute_slice_carryover(df, step))
            df = (
                df.join(carryover_df, ["_group", "_slice"], "left")
                .withColumns(combined_cols)
                .drop("_carried")
            )
        return df.drop("_group", "_slice")

    def _windowed(self, step: _WindowStep, *partition_by: str) -> dict[str, Column]:
        ordered_window = Window.partitionBy(*partition_by).orderBy(*self.order)
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, step.last_row
        )
        return {
            name: step.over_ordered_rows(value).over(running_window)
            for name, value in step.values.items()
        }


def _compute_slice_carryover(df: DataFrame, step: _WindowStep) -> DataFrame:
    """For each group and slice, aggregate the group's preceding slices."""
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_cols = [
        step.over_ordered_rows(col(name)).over(preceding_window).alias(name)
        for name in step.values
    ]
    return (
        df.groupBy("_group", "_slice")
        .agg(
            *[
                step.over_whole_slice(value).alias(name)
                for name, value in step.values.items()
            ]
        )
        .select("_group", "_slice", struct(*carryover_cols).alias("_carried"))
    )
