import random
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, md5, octet_length

from tallymill.llm import plans, sharding
from tallymill.llm.sharding import shard_contiguously
from tests.frames import read_rows
from tests.llm.corpus import make_edge_case_rows


def reference_min_max_shard_size(sizes: list[int], num_shards: int) -> int:
    """Return the minimum possible size of the largest shard by trying every split point."""

    @cache
    def min_max_size(start: int, remaining_shards: int) -> int:
        split_points = range(start, len(sizes) + 1)
        return (
            sum(sizes[start:])
            if remaining_shards == 1
            else min(
                max(sum(sizes[start:end]), min_max_size(end, remaining_shards - 1))
                for end in split_points
            )
        )

    return min_max_size(0, num_shards)


def get_shard_sizes(rows: list) -> Counter:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    sizes, counts = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == counts[row.shard]
        sizes[row.shard] += row.size
        counts[row.shard] += 1
    return sizes


@pytest.mark.parametrize(
    "groups, shards, hot_rows",
    [(60, 7, 0), (40, 9, 60), (3, 5, 0), (6, 6, 9), (9, 1, 0)],
)
def test_sharding_minimizes_max_shard_size(
    frame, monkeypatch, groups, shards, hot_rows
):
    monkeypatch.setattr(sharding, "_REACH_IN_MEAN_GROUPS", 2)
    rng = random.Random(groups)
    keys = [
        *range(groups),
        *rng.choices(range(groups), k=groups),
        *[groups // 2] * hot_rows,
    ]
    rows = [(doc_id, key, rng.randint(1, 100)) for doc_id, key in enumerate(keys)]
    df = frame(rows, "doc_id long, key long, bytes long")
    assignments = shard_contiguously(
        df, shards, col("bytes"), col("key"), col("key")
    ).collect()

    sorted_rows = sorted(assignments, key=lambda row: (row.shard, row.slot))
    assert [(row.key, row.doc_id) for row in sorted_rows] == sorted(
        (key, doc_id) for doc_id, key, _ in rows
    )
    assert len({(row.key, row.shard) for row in assignments}) == groups
    sizes = get_shard_sizes(assignments)
    assert sorted(sizes) == list(range(min(groups, shards)))
    group_sizes = [
        sum(size for _, key, size in rows if key == group) for group in range(groups)
    ]
    assert max(sizes.values()) == reference_min_max_shard_size(group_sizes, shards)


def test_min_capacity_matches_reference_for_random_sizes():
    class InMemoryBoundaryIndex:
        def __init__(self, sizes: list[int]) -> None:
            self.bounds = list(accumulate(sizes, initial=0))
            self.total = sum(sizes)
            self.largest = max(sizes)

        def around(self, offset: int, stride: int) -> list:
            offset = min(max(offset, 0), self.total)
            indices = (
                bisect_right(self.bounds, offset) - 1,
                bisect_left(self.bounds, offset),
            )
            return [sharding._Boundary(self.bounds[i], i) for i in indices]

    rng = random.Random(0)
    for _ in range(1500):
        sizes = [
            rng.randint(1, rng.choice([2, 20, 500])) for _ in range(rng.randint(1, 14))
        ]
        index, num_shards = InMemoryBoundaryIndex(sizes), rng.randint(1, 8)
        capacity = sharding._find_min_capacity(index, num_shards)
        shard_sizes = np.diff(
            [
                *(
                    boundary.at
                    for boundary in sharding._find_balanced_boundaries(
                        index, num_shards, capacity
                    )
                ),
                index.total,
            ]
        )
        assert (
            capacity
            == shard_sizes.max()
            == reference_min_max_shard_size(sizes, num_shards)
        )
        assert shard_sizes[: len(sizes)].min() > 0


def test_corpus_shards_are_balanced_and_duplicates_are_colocated(
    spark, data_dir, as_if_large
):
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in read_rows(data_dir, "documents")
    }
    assignments = plans.document_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    sizes = get_shard_sizes(assignments)
    assert len(sizes) == 24 and max(sizes.values()) < 1.3 * min(sizes.values())


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assignments = shard_contiguously(
        odd_docs, 3, octet_length("text"), md5("text")
    ).collect()
    assert Counter(row.doc_id for row in assignments) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert sum(get_shard_sizes(assignments).values()) == sum(
        len((row[1] or "-").encode()) for row in make_edge_case_rows()
    )
    assert shard_contiguously(no_docs, 3, octet_length("text"), md5("text")).isEmpty()
