import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa

from tallymill.llm import plans
from tallymill.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    remove_near_duplicates,
)
from tallymill.llm.shingles import ShingleSets, compute_min_collections
from tests.compare import assert_rows_equal
from tests.frames import read_rows
from tests.llm.corpus import (
    DOC_SCHEMA,
    replace_words,
    make_edge_case_rows,
    generate_text,
    split_normalized_words,
)


def reference_near_duplicates(rows: list[tuple], threshold_pct: int) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = split_normalized_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    ]


def test_corpus_groups_match_brute_force(spark, data_dir):
    expected = reference_near_duplicates(
        [(doc["doc_id"], doc["text"]) for doc in read_rows(data_dir, "documents")], 85
    )
    assert_rows_equal(plans.near_duplicate_groups(spark, data_dir), expected)


def test_skewed_buckets_transitive_chains_and_borderline_pairs_match_brute_force(
    frame, as_if_large
):
    rng = random.Random(0)
    base_text = generate_text(1, 110)
    shared_prefix = generate_text(2, 60)
    long_text_words = generate_text(3, 400).split()
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *(
            replace_words(
                base_text,
                *rng.sample(range(110), rng.randint(1, 4)),
                mark=rng.choice("abc"),
            )
            for _ in range(200)
        ),
        *(
            f"{shared_prefix} {generate_text(100 + i, rng.randint(3, 25))}"
            for i in range(150)
        ),
        *(
            " ".join(long_text_words[start : start + 100])
            for start in range(0, 300, 10)
        ),
        *[generate_text(4, 50)] * 150,
        *(
            " ".join(words)
            for words in (unique_words, unique_words[:84], unique_words[21:])
        ),
        *("a b", "A\tB\n", "a b a", "É", "é", "", " ", None),
    ]
    rows = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    assert_rows_equal(
        find_near_duplicates(frame(rows, DOC_SCHEMA), SimilarityConfig(0.8)),
        reference_near_duplicates(rows, 80),
    )


def test_half_key_collision_rate_matches_theoretical_probability():
    texts = [
        " ".join(f"w{pair}-{n}" for n in range(length))
        for pair in range(500)
        for length in (104, 84)
    ]
    keys = ShingleSets.of(pa.array(texts), 5).half_keys(
        compute_min_collections(0.8, 1e-6)
    )
    collisions = (keys[::2] == keys[1::2]).sum(axis=1)
    assert abs(collisions.mean() / keys.shape[1] - 0.8**3) < 0.02
    assert abs(collisions.std() - np.sqrt(keys.shape[1] * 0.8**3 * (1 - 0.8**3))) < 0.3
    assert compute_min_collections(0.85, 1e-6) == 19


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    deduplicated_df = remove_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        {row[:2] for row in make_edge_case_rows()},
    )
    assert find_near_duplicates(no_docs).isEmpty()
