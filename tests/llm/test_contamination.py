import random
import re
from collections import Counter

import numpy as np

from tallymill.llm import plans
from tallymill.llm.alignment import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    compute_score_upper_bounds,
)
from tallymill.llm.contamination import (
    find_contamination,
    remove_contaminated_documents,
)
from tallymill.llm.ragged import lengths_to_offsets
from tests.compare import assert_rows_equal
from tests.frames import read_rows
from tests.llm.corpus import (
    DOC_SCHEMA,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_alignment_score(passage: list, item: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (MATCH if word == item_word else -MISMATCH),
                    prev_row[i + 1] - GAP,
                    row[-1] - GAP,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def test_batched_alignment_matches_reference():
    rng = random.Random(0)
    passages, items = (
        [rng.choices(range(4), k=rng.randint(1, 30)) for _ in range(300)]
        for _ in range(2)
    )
    items.sort(key=len, reverse=True)
    lengths = np.array([len(item) for item in items])
    offsets = lengths_to_offsets(np.array([len(p) for p in passages]))
    alignments = align(
        np.concatenate(passages),
        offsets,
        np.concatenate(items),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )
    for passage, item, score, start, end in zip(passages, items, *alignments):
        assert (
            score
            == reference_alignment_score(passage, item)
            == reference_alignment_score(passage[start:end], item)
        )


def test_alignment_score_never_exceeds_upper_bound():
    rng = random.Random(0)
    passages, items = (
        [rng.choices(range(12), k=rng.randint(1, 20)) for _ in range(300)]
        for _ in range(2)
    )
    match_masks = [np.isin(passage, item) for passage, item in zip(passages, items)]
    bounds = compute_score_upper_bounds(
        np.concatenate(match_masks),
        lengths_to_offsets(np.array([len(p) for p in passages])),
    )
    for passage, item, mask, bound in zip(passages, items, match_masks, bounds):
        assert reference_alignment_score(passage, item) <= bound <= MATCH * mask.sum()


def test_detects_edited_and_frequent_copies_across_blocks(frame):
    items = [(item_id, generate_text(1000 + item_id, 40)) for item_id in range(6)]
    text = items[5][1]
    edited_words = items[3][1].split()
    edited_words[5:5], edited_words[20:22] = ["well", "indeed"], []
    contaminated_docs = {
        0: f"{generate_text(0, 50)} {text} {generate_text(1, 50)}",
        1: text.upper().replace(" ", ",\n"),
        2: replace_words(text, *range(3, 40, 5)),
        3: f"{generate_text(3, 5000)} {' '.join(edited_words)}",
        4: " ".join(text.split()[10:24]),
        5: replace_words(items[0][1], 4, 13, 22, 31),
        **{
            doc_id: f"{generate_text(doc_id, 20)} {items[0][1]}"
            for doc_id in range(10, 110)
        },
    }
    shuffled = " ".join(random.Random(0).sample(text.split(), 40))
    clean_docs = {
        200: shuffled,
        201: " ".join(text.split()[:8]),
        **{n: generate_text(n, 200) for n in range(202, 300)},
    }
    benchmark = frame([*items, (7, None), (8, "ka ve"), (9, "")], ITEM_SCHEMA)
    results = find_contamination(
        frame(list((contaminated_docs | clean_docs).items()), DOC_SCHEMA),
        benchmark,
        block_bytes=1000,
    )
    results = {row.doc_id: row for row in results.collect()}
    assert {doc_id for doc_id, row in results.items() if row.contaminated} == set(
        contaminated_docs
    )
    assert results[0][2:] == (80, 1.0, 5, 50, 90)
    assert [results[doc_id].item_id for doc_id in (1, 2, 3, 4, 5, 10, 201)] == [
        5,
        5,
        3,
        5,
        0,
        0,
        None,
    ]


def test_detects_edited_copies_regardless_of_document_frequency(frame):
    # The edits are synthetic. The second copy retains one trigram of its item, and the third is too short to flag.
    items = [generate_text(1005, 40), generate_text(1006, 40), generate_text(1007, 40)]
    passages = [
        replace_words(items[0], *range(3, 40, 5)),
        replace_words(items[1], *range(3, 40, 3)),
        " ".join(items[2].split()[:5]),
    ]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, doc_id)} {passages[doc_id % 3]} {generate_text(-1, 20)}",
        )
        for doc_id in range(300)
    ]
    flagged_rows = (
        find_contamination(
            frame(docs, DOC_SCHEMA), frame(list(enumerate(items)), ITEM_SCHEMA)
        )
        .filter("contaminated")
        .collect()
    )
    assert {row.doc_id: row.item_id for row in flagged_rows} == {
        doc_id: doc_id % 3 for doc_id in range(300) if doc_id % 3 < 2
    }
    for row in flagged_rows:
        doc_words, item_words = (
            text.replace(".", "").split()
            for text in (docs[row.doc_id][1], items[row.item_id])
        )
        assert row.score == reference_alignment_score(doc_words, item_words)


def test_flags_documents_sharing_long_ngrams_with_benchmark(spark, data_dir):
    def extract_ngrams(text: str, n: int) -> set:
        words = re.sub(r"[^\w\s]", "", text.lower()).split()
        return set(zip(*[words[i:] for i in range(n)]))

    docs = read_rows(data_dir, "documents")
    items = read_rows(data_dir, "benchmark")

    def find_overlapping_doc_ids(n: int) -> set[int]:
        benchmark_ngrams = set().union(
            *[extract_ngrams(item["text"], n) for item in items]
        )
        return {
            doc["doc_id"]
            for doc in docs
            if benchmark_ngrams & extract_ngrams(doc["text"] or "", n)
        }

    flagged_ids = {
        row.doc_id
        for row in plans.benchmark_leaks(spark, data_dir).collect()
        if row.contaminated
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(5)
    )


def test_handles_edge_cases_and_empty_input(frame, odd_docs, no_docs):
    benchmark = frame(
        [
            (None, generate_text(8, 40)),
            (1, generate_text(7, 40)),
            (1, generate_text(7, 40)),
            (2, generate_text(7, 40)),
        ],
        ITEM_SCHEMA,
    )
    results = find_contamination(odd_docs, benchmark).collect()
    assert Counter(row.doc_id for row in results) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert {(row.doc_id, row.item_id) for row in results if row.contaminated} == {
        (None, None),
        (6, 2),
    }
    assert_rows_equal(
        remove_contaminated_documents(odd_docs, frame([], ITEM_SCHEMA)),
        make_edge_case_rows(),
    )
    assert find_contamination(no_docs, benchmark).isEmpty()
