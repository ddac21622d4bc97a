"""Merge (upsert) a source DataFrame into a target on key columns."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, count, inline, lit, struct, when, xxhash64
from pyspark.sql.types import StructField

from tallymill.operators.columns import (
    cast_to_schema,
    contains_column,
    quoted,
    require_columns,
)
from tallymill.operators.constraints import fail_on
from tallymill.operators.sizes import is_small, prefilter_by_keys
from tallymill.operators.sketches import build_bloom_filter, split_by_bloom_filter
from tallymill.operators.skew import find_hot_keys, lookup_join, row_salt

OnConflict = Literal["update", "ignore"]

# Size limit for the Bloom filter of source keys, which is broadcast to every executor.
_KEY_FILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class Merge:
    """Specification for upserting source rows into a target.

    Target rows that match a source row on `keys` have their `update_columns` overwritten, even with nulls.
    Unmatched source rows are inserted with their `insert_columns` (default: all target columns).
    Null keys never match. Duplicate target keys are allowed; duplicate source keys fail the job because
    the result would depend on row order.
    """

    keys: Sequence[str]
    update_columns: Sequence[str] = ()
    insert_columns: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("A merge needs at least one key column")

    def apply(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the target with all updates and inserts applied."""
        if not self.update_columns:
            return target.unionByName(self.inserted(target, source))
        merged_cols = [
            self._merged_value(field).alias(field.name) for field in target.schema
        ]
        return join_old_and_new(
            target, self._conformed(target, source), self.keys
        ).select(merged_cols)

    def updated(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return all existing target rows with updates applied, including unchanged rows."""
        updated_cols = [
            self._updated_value(field).alias(field.name) for field in target.schema
        ]
        # Including `_scatter` in the join keys reuses the source partitioning from the duplicate key check.
        old_df = _pack_non_key_columns(
            target,
            self.keys,
            "old",
            when(_has_key(self.keys), 0).cast("bigint").alias("_scatter"),
        )
        new_df = _prepare_source(self._conformed(target, source), self.keys)
        return lookup_join(old_df, new_df, [*self.keys, "_scatter"]).select(
            updated_cols
        )

    def touched(
        self, target: DataFrame, source: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Return `columns` for inserted rows and for the before and after images of changed rows.

        Reads only these columns and those needed for change detection.
        """
        required_columns = [*self.keys, *self.update_columns, *columns]
        target = target.select(
            [
                quoted(name)
                for name in target.columns
                if contains_column(name, required_columns)
            ]
        )
        fields = target.select(*columns).schema
        before = struct(
            [self._value("old", field.name).alias(field.name) for field in fields]
        )
        after = struct(
            [self._merged_value(field).alias(field.name) for field in fields]
        )
        exists_in_target = col("old").isNotNull()
        equality_checks = [
            self._value("old", name).eqNullSafe(self._value("new", name))
            for name in self.update_columns
        ]
        return (
            join_old_and_new(
                target, self._within(target)._conformed(target, source), self.keys
            )
            .filter(
                col("new").isNotNull()
                & ~reduce(and_, equality_checks, exists_in_target)
            )
            .select(
                inline(
                    when(exists_in_target, array(before, after)).otherwise(array(after))
                )
            )
        )

    def inserted(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Return the rows to insert, conformed to the target schema."""
        unmatched_df = _find_unmatched_rows(
            target,
            _prepare_source(self._conformed(target, source), self.keys),
            self.keys,
        )
        return unmatched_df.select(
            [self._inserted_value(field).alias(field.name) for field in target.schema]
        )

    def key_filter(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Build a size-limited Bloom filter of the source keys for use with `split`."""
        conformed_df = self._conformed(target, source)
        return build_bloom_filter(
            conformed_df.select(_key_hash(conformed_df, self.keys).alias("key")),
            "key",
            max_bytes=_KEY_FILTER_BYTES,
        )

    def split(
        self, target: DataFrame, key_filter: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split the target into possible matches and definite non-matches, without a shuffle."""
        return split_by_bloom_filter(target, _key_hash(target, self.keys), key_filter)

    def _within(self, target: DataFrame) -> Self:
        """Return this merge with `insert_columns` restricted to those in a column-pruned target."""
        if self.insert_columns is None:
            return self
        return replace(
            self,
            insert_columns=[
                name
                for name in self.insert_columns
                if contains_column(name, target.columns)
            ],
        )

    def _conformed(self, target: DataFrame, source: DataFrame) -> DataFrame:
        """Select the source columns used by the merge and cast them to the target types."""
        insert_columns = (
            target.columns if self.insert_columns is None else self.insert_columns
        )
        required_columns = [*self.keys, *self.update_columns, *insert_columns]
        require_columns(target, required_columns, "merge target")
        require_columns(source, required_columns, "merge source")
        return cast_to_schema(
            source,
            target.select(
                [
                    quoted(c)
                    for c in target.columns
                    if contains_column(c, required_columns)
                ]
            ).schema,
        )

    def _merged_value(self, field: StructField) -> Column:
        return when(col("old").isNotNull(), self._updated_value(field)).otherwise(
            self._inserted_value(field)
        )

    def _updated_value(self, field: StructField) -> Column:
        old_value = self._value("old", field.name)
        if not contains_column(field.name, self.update_columns):
            return old_value
        return when(col("new").isNotNull(), self._value("new", field.name)).otherwise(
            old_value
        )

    def _inserted_value(self, field: StructField) -> Column:
        if self.insert_columns is None or contains_column(
            field.name, self.insert_columns
        ):
            return self._value("new", field.name)
        return lit(None).cast(field.dataType)

    def _value(self, side: str, name: str) -> Column:
        return col(
            quoted(name)
            if contains_column(name, self.keys)
            else f"{side}.{quoted(name)}"
        )


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    insert_columns: Sequence[str] | None = None,
    on_conflict: OnConflict = "update",
) -> DataFrame:
    """Upsert `source` into `target` using `Merge`. With `on_conflict='ignore'`, matched rows are not updated."""
    if on_conflict not in ("update", "ignore"):
        raise ValueError(
            f"on_conflict must be 'update' or 'ignore', not {on_conflict!r}"
        )
    return Merge(
        keys, update_columns if on_conflict == "update" else (), insert_columns
    ).apply(target, source)


def join_old_and_new(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join on `keys`, packing the non-key columns into the structs `old` (target) and `new` (source).

    A struct is null when its side has no matching row. Duplicate source keys fail the job.

    The default plan is a single full outer join, which reads and shuffles each side once but cannot be
    broadcast or salted. If only the source is small or the target has hot keys, a left lookup join is
    used instead, and the unmatched source rows are computed separately.
    """
    old_df = _pack_non_key_columns(target, keys, "old")
    new_df = _prepare_source(source, keys)
    only_source_is_small = is_small(source) and not is_small(target)
    hot_keys = (
        None
        if only_source_is_small
        else find_hot_keys(target.filter(_has_key(keys)), keys)
    )
    if only_source_is_small or hot_keys:
        existing_df = lookup_join(old_df, new_df.drop("_scatter"), keys, hot=hot_keys)
        return existing_df.unionByName(
            _find_unmatched_rows(target, new_df, keys), allowMissingColumns=True
        )
    return (
        _pack_and_salt_null_keys(target, keys, "old")
        .join(new_df, [*keys, "_scatter"], "full")
        .drop("_scatter")
    )


def _prepare_source(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pack the source, salt null keys and fail on duplicate keys. The downstream join reuses the check's shuffle."""
    key_count = count("*").over(Window.partitionBy(*keys, "_scatter"))
    counted_df = _pack_and_salt_null_keys(source, keys, "new").withColumn(
        "_copies", key_count
    )
    duplicate_key = when(
        _has_key(keys) & (col("_copies") > 1), struct(*keys).cast("string")
    )
    return fail_on(counted_df, duplicate_key, "Repeated key in the merge source").drop(
        "_copies"
    )


def _find_unmatched_rows(
    target: DataFrame, prepared_source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows from `_prepare_source` that have no matching key in the target."""
    target_keys_df = (
        _pack_and_salt_null_keys(
            prefilter_by_keys(target.select(*keys), prepared_source, keys), keys, "old"
        )
        .drop("old")
        .distinct()
    )
    return prepared_source.join(target_keys_df, [*keys, "_scatter"], "left_anti").drop(
        "_scatter"
    )


def _pack_non_key_columns(
    df: DataFrame, keys: Sequence[str], struct_name: str, *extra_cols: Column
) -> DataFrame:
    non_key_columns = [
        quoted(column) for column in df.columns if not contains_column(column, keys)
    ]
    return df.select(*keys, struct(*non_key_columns).alias(struct_name), *extra_cols)


def _pack_and_salt_null_keys(
    df: DataFrame, keys: Sequence[str], struct_name: str
) -> DataFrame:
    """Pack non-key columns into a struct and add a join salt that spreads null-key rows across tasks."""
    return _pack_non_key_columns(
        df,
        keys,
        struct_name,
        when(_has_key(keys), 0).otherwise(row_salt(df)).alias("_scatter"),
    )


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, or return null if any is null. Skips collated strings, which can match without being identical."""
    hashable_cols = [
        df[quoted(f.name)]
        for f in df.select(*keys).schema
        if " collate " not in f.dataType.simpleString()
    ]
    return when(
        reduce(and_, [df[key].isNotNull() for key in keys]),
        xxhash64(lit(0), *hashable_cols),
    )


def _has_key(keys: Sequence[str]) -> Column:
    return reduce(and_, [col(key).isNotNull() for key in keys])
