"""Find pairs of strings with a Levenshtein distance of 1."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, levenshtein, struct, xxhash64

from tallymill.operators.sizes import repartition_for_parallelism

# The polynomial hash base (odd) and a wildcard value outside the Unicode code point range.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.uint64(1 << 21)


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return all row pairs, as structs `(a, b)`, whose strings differ by one insertion, deletion or substitution.

    Strings must be distinct; `a` holds the one that sorts first. Each string is expanded into all patterns with
    one wildcard inserted or replacing a character. Two strings share a pattern if and only if they are one
    edit apart, so the self-join yields only true matches, and each pattern matches at most one string per
    character of the alphabet. Patterns are shuffled as hashes, each computed in constant time from prefix sums.
    """
    records_df = df.select(
        xxhash64(text_col).alias("id"), struct(*df.columns).alias("row")
    )
    patterns_df = (
        repartition_for_parallelism(df.select(col(text_col).alias("text")))
        .dropna()
        .withColumn("id", xxhash64("text"))
    )
    patterns_df = patterns_df.mapInArrow(
        _hash_wildcard_patterns, "pattern bigint, id bigint"
    ).hint("merge")
    pairs_df = (
        patterns_df.toDF("pattern", "id_a")
        .join(patterns_df.toDF("pattern", "id_b"), "pattern")
        .filter(col("id_a") != col("id_b"))
        .select("id_a", "id_b")
        .distinct()
        .join(records_df.toDF("id_a", "a"), "id_a")
        .join(records_df.toDF("id_b", "b"), "id_b")
    )
    text_a = col("a")[text_col]
    text_b = col("b")[text_col]
    return pairs_df.filter(
        (text_a < text_b) & (levenshtein(text_a, text_b, threshold=1) == 1)
    ).select("a", "b")


def _hash_wildcard_patterns(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the polynomial hash of each wildcard pattern: the sum of code_point * base ** position."""
    for batch in batches:
        # Append a sentinel so that a wildcard can also be inserted at the end of each string.
        padded_texts = pc.binary_join_element_wise(batch["text"], "$", "")
        code_points = np.frombuffer(
            "".join(padded_texts.to_pylist()).encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(padded_texts).to_numpy()
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        ends = np.cumsum(lengths)
        starts = (ends - lengths)[row_indices]
        weights = np.cumprod(np.full(lengths.max(), _BASE))[
            np.arange(len(row_indices)) - starts
        ]
        prefix_sums = np.cumsum(np.append(np.uint64(0), code_points * weights))
        prefix_hashes = prefix_sums[:-1] - prefix_sums[starts] + _BLANK * weights
        end_sums = prefix_sums[ends[row_indices]]
        insertion_hashes = prefix_hashes + _BASE * (end_sums - prefix_sums[:-1])
        substitution_hashes = prefix_hashes + end_sums - prefix_sums[1:]
        pattern_row_indices = np.append(row_indices, np.delete(row_indices, ends - 1))
        pattern_hashes = np.append(
            insertion_hashes, np.delete(substitution_hashes, ends - 1)
        )
        yield pa.record_batch(
            {
                "pattern": pattern_hashes.view(np.int64),
                "id": batch["id"].take(pattern_row_indices),
            }
        )
