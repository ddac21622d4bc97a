"""Probabilistic data structures: HyperLogLog sketches and Bloom filters."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from tallymill.operators.skew import lookup_join

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8 percent.
_HLL_PRECISION = 14

# A split-block Bloom filter: each key sets one bit in each 64-bit word of one block.
_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch supports only a few types and skips empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_PRECISION)


def estimate_distinct(sketch: Column) -> Column:
    """Estimate the distinct count from a `distinct_sketch`.

    An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself makes the
    estimate depend only on the set of values, so it is deterministic across runs.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def build_bloom_filter(
    df: DataFrame, key: str, bits_per_key: int = 14, max_bytes: float = math.inf
) -> DataFrame:
    """Build a Bloom filter of the non-null keys, with a default false positive rate of about 0.2 percent.

    The filter is a DataFrame with one row per block, built by an aggregation and probed by a join, so it
    can exceed a single machine's memory. Capping it with `max_bytes` raises the false positive rate but
    never causes false negatives.
    """
    keys_df = df.select(key).dropna()
    approx_key_count = keys_df.agg(approx_count_distinct(key)).first()[0]
    num_blocks = max(
        1, math.ceil(min(approx_key_count * bits_per_key, 8 * max_bytes) / _BLOCK_BITS)
    )
    word_aggs = [bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    return (
        keys_df.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*word_aggs)
        .withColumn("blocks", lit(num_blocks))
    )


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean `output_col`: true if the key might be in the filter, false if it is definitely absent."""
    indexed_df = df.withColumn("block", _block_index(key, _block_count(bloom_filter)))
    bit_checks = [
        col(word).bitwiseAND(mask) != 0 for word, mask in _bit_masks(key).items()
    ]
    might_contain = coalesce(reduce(and_, bit_checks, col(key).isNotNull()), lit(False))
    return lookup_join(indexed_df, bloom_filter, ["block"]).select(
        *df.columns, might_contain.alias(output_col)
    )


def split_by_bloom_filter(
    df: DataFrame, key: Column, bloom_filter: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose key might be in the filter and the remaining rows.

    The filter is broadcast to avoid a shuffle, so build it with `max_bytes` to limit its size.
    """
    block_matches = bloom_filter["block"] == _block_index(
        key, _block_count(bloom_filter)
    )
    bit_checks = [
        bloom_filter[word].bitwiseAND(mask) != 0
        for word, mask in _bit_masks(key).items()
    ]
    might_contain = reduce(and_, [block_matches, *bit_checks, key.isNotNull()])
    broadcast_filter = broadcast(bloom_filter)
    return df.join(broadcast_filter, might_contain, "left_semi"), df.join(
        broadcast_filter, might_contain, "left_anti"
    )


def _block_count(bloom_filter: DataFrame) -> int:
    first_row = bloom_filter.select("blocks").first()
    return first_row.blocks if first_row else 1


def _block_index(key: Column | str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_masks(key: Column | str) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, derived from consecutive 6-bit chunks of a second hash."""
    second_hash = xxhash64(lit("bits"), key)
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft", one, shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        for i, word in enumerate(_WORD_COLUMNS)
    }
