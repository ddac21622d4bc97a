"""Detect and mitigate data skew caused by hot keys, including null keys."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DoubleType, FloatType, StructType, VariantType

from tallymill.operators.columns import quoted
from tallymill.operators.sizes import estimate_input_bytes, is_small, shuffle_partitions

# A key is hot if its rows exceed this fraction of an average shuffle partition.
_HOT_SHARE = 0.25

_SAMPLE_BYTES_PER_PARTITION = 64 << 10
_MIN_SAMPLE_FRACTION = 1e-4
_MIN_SAMPLED_ROWS = 10

_INEXACT_TYPES = (DoubleType, FloatType, VariantType)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets for each.

    Hot keys are estimated from a sample, so they must only affect partitioning, never query results. Their
    count is bounded in terms of the shuffle partition count, regardless of data size.
    """

    columns: StructType
    hashes_by_parts: Mapping[int, Sequence[int]]

    def __bool__(self) -> bool:
        return bool(self.hashes_by_parts)

    def parts(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        key_hash = _key_hash(self.columns)
        bucket_counts = [
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in self.hashes_by_parts.items()
        ]
        return coalesce(*bucket_counts, lit(1))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys from sampled key counts. Small DataFrames are not scanned and report no hot keys."""
    key_schema = df.select(*keys).schema
    if is_small(df):
        return HotKeys(key_schema, {})
    num_partitions = shuffle_partitions(df)
    fraction = (
        num_partitions * _SAMPLE_BYTES_PER_PARTITION / max(estimate_input_bytes(df), 1)
    )
    sample_df = df.select(_key_hash(key_schema).alias("key")).sample(
        min(max(fraction, _MIN_SAMPLE_FRACTION), 1.0), seed=0
    )
    max_hot_keys = math.ceil(num_partitions / _HOT_SHARE)
    key_counts = dict(
        sample_df.rollup("key").count().orderBy(desc("count")).take(max_hot_keys + 1)
    )

    sample_size = key_counts.pop(None, 0)
    rows_per_bucket = max(sample_size * _HOT_SHARE / num_partitions, _MIN_SAMPLED_ROWS)
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, count in key_counts.items():
        if count > rows_per_bucket:
            hashes_by_bucket_count[
                2 ** math.ceil(math.log2(count / rows_per_bucket))
            ].append(key_hash)
    return HotKeys(key_schema, dict(hashes_by_bucket_count))


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, salting hot keys to avoid skew.

    Fact rows with a hot key are spread across salt buckets, and the matching lookup rows are replicated to
    each bucket. Salting is skipped if the lookup table is small enough to broadcast.

    Detecting hot keys requires a scan of `fact_df`. If that is expensive, set `hot` to the hot keys of its
    upstream table, computed on all or a subset of `keys`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup join cannot be {how!r}")
    lookup_columns = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in lookup_df.columns if name not in keys]
    )
    output_columns = [quoted(name) for name in (*fact_df.columns, *lookup_columns)]
    if fact_df.isStreaming or is_small(lookup_df):
        hot = None
    elif hot is None:
        keeps_null_keys = how in ("left", "left_anti")
        hot = find_hot_keys(
            fact_df if keeps_null_keys else fact_df.dropna(subset=list(keys)), keys
        )
    if not hot:
        return fact_df.join(lookup_df, list(keys), how).select(output_columns)
    salted_df = fact_df.withColumn(
        "_salt", pmod(row_salt(fact_df), hot.parts()).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot.parts() - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).select(output_columns)


def row_salt(df: DataFrame) -> Column:
    """Return a per-row salt that, unlike a random value, is stable across task retries.

    Identical rows in adjacent partitions get different low bits, so even duplicates spread evenly across
    salt buckets. Floating-point columns are excluded because a recomputed sum can differ in its last digit.
    """
    return xxhash64(lit("salt"), *_exact_field_paths(df.schema)).bitwiseXOR(
        spark_partition_id()
    )


def _exact_field_paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        path = prefix + quoted(field.name)
        if isinstance(field.dataType, StructType):
            yield from _exact_field_paths(field.dataType, f"{path}.")
        elif isinstance(field.dataType, AtomicType) and not isinstance(
            field.dataType, _INEXACT_TYPES
        ):
            yield path


def _key_hash(key_schema: StructType) -> Column:
    """Hash the key columns, casting to `key_schema` so that narrower or wider types hash identically."""
    return xxhash64(
        *[col(quoted(field.name)).try_cast(field.dataType) for field in key_schema]
    )
