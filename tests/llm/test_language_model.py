import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import plans, word_classes
from tallymill.llm.exchange import (
    find_best_classes,
    count_class_bigrams,
    exchange_clustering,
)
from tallymill.llm.language_model import train_class_model
from tests.llm.corpus import (
    DOC_SCHEMA,
    connect_duckdb,
    make_edge_case_rows,
    generate_text,
    split_normalized_words,
)

WORD_CLASSES = (
    ("the", "a", "some"),
    ("cat", "dog", "bird", "horse"),
    ("sees", "likes", "follows"),
)


def compute_log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    class_bigrams = count_class_bigrams(bigrams, classes, 5)
    return sum(n * math.log(n) for n in class_bigrams.flat if n) - 2 * sum(
        n * math.log(n) for n in class_bigrams.sum(axis=0) if n
    )


def test_exchange_clustering_reaches_local_optimum():
    sequence = np.random.default_rng(0).zipf(1.3, 3000) % 20
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    classes = exchange_clustering(bigrams, 5, max_sweeps=50)
    assert classes[0] == 0 and classes[1:].all()
    neighbors = (
        np.where(np.arange(20) == unit, target, classes)
        for unit in range(1, 20)
        for target in range(1, 5)
    )
    assert (
        max(compute_log_likelihood(bigrams, neighbor) for neighbor in neighbors)
        <= compute_log_likelihood(bigrams, classes) + 1e-6
    )


@pytest.mark.parametrize("seed", range(10))
def test_find_best_classes_maximizes_likelihood_per_word(seed):
    rng = np.random.default_rng(seed)
    bigrams = np.zeros((20, 20), np.int64)
    sequence = rng.zipf(1.3, 30 << seed) % 20
    classes = np.append(0, rng.integers(1, 5, 19))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    membership = np.eye(5, dtype=np.int64)[classes]
    contexts = np.column_stack(
        [off_diagonal @ membership, off_diagonal.T @ membership, bigrams.diagonal()]
    )
    best_classes = find_best_classes(
        count_class_bigrams(bigrams, classes, 5), classes, contexts
    )
    assert best_classes[0] == 0
    for word in range(1, 20):
        log_likelihoods = {
            target: compute_log_likelihood(
                bigrams, np.where(np.arange(20) == word, target, classes)
            )
            for target in range(1, 5)
        }
        assert log_likelihoods[best_classes[word]] == pytest.approx(
            max(log_likelihoods.values()), abs=1e-6
        )


@pytest.mark.parametrize("lexicon_size", [1 << 18, 100])
def test_words_are_clustered_by_context_regardless_of_suffix(frame, lexicon_size):
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(1200)] for prefix in "nv")
    texts = [f"the {noun} is {verb}" for noun, verb in zip(nouns, verbs)] * 2
    model = train_class_model(
        frame(list(enumerate(texts)), DOC_SCHEMA),
        n_classes=5,
        lexicon_size=lexicon_size,
    )
    assert set(model.classes_of(nouns)).isdisjoint(model.classes_of(verbs))


def test_bigram_counts_and_scores_use_rare_word_classes_across_blocks(
    frame, as_if_large, monkeypatch
):
    monkeypatch.setattr(word_classes, "_BLOCK_TOKENS", 300)
    texts = [generate_text(seed, 200) for seed in range(10)]
    docs_df = frame(list(enumerate(texts)), DOC_SCHEMA)
    model = train_class_model(
        docs_df, n_classes=5, own_units=4, bundles=3, lexicon_size=8
    )
    counts = Counter(
        token for text in texts for token in [*split_normalized_words(text), ""]
    )
    class_by_token = dict(zip(counts, model.classes_of(list(counts))))
    class_bigrams = np.zeros((5, 5))
    sequences = [
        np.array(
            [class_by_token[token] for token in ["", *split_normalized_words(text), ""]]
        )
        for text in texts
    ]
    for sequence in sequences:
        np.add.at(class_bigrams, (sequence[:-1], sequence[1:]), 1)
    assert np.array_equal(model.class_pairs, class_bigrams)

    class_totals = class_bigrams.sum(axis=0)
    transition_scores = np.log10(
        (class_bigrams + 1)
        / (class_totals[:, None] + 5)
        / (class_totals + np.bincount(list(class_by_token.values())) + 1)
    )
    scores = dict(model.score(docs_df).select("doc_id", "score").collect())
    for doc_id, sequence in enumerate(sequences):
        emissions = sum(
            math.log10(counts[token] + 1)
            for token in [*split_normalized_words(texts[doc_id]), ""]
        )
        assert scores[doc_id] == pytest.approx(
            emissions + transition_scores[sequence[:-1], sequence[1:]].sum()
        )


def test_corpus_counts_match_sql_and_held_out_scores_beat_unigram_baseline(
    spark, data_dir
):
    scores = {
        row.doc_id: row
        for row in plans.language_model_scores(spark, data_dir).collect()
    }
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scores]
    assert [row.held_out for row in scores.values()] == held_out
    conn = connect_duckdb(data_dir).register(
        "folds", pa.table({"doc_id": list(scores), "held_out": held_out})
    )
    expected = conn.sql(plans.UNIGRAM_SCORES_SQL).fetchall()
    assert len(expected) == len(scores) == len(conn.sql("FROM documents").fetchall())
    for doc_id, *metrics in expected:
        assert list(scores[doc_id][2:6]) == pytest.approx(metrics, rel=1e-10)
    held_out_rows = [row for row in scores.values() if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_scores_match_formula_when_lexicon_is_smaller_than_vocabulary(
    frame, as_if_large
):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice(WORD_CLASSES[class_id]) for class_id in (0, 1, 2, 0, 1))
        for _ in range(300)
    ]
    model = train_class_model(
        frame(list(enumerate(texts)), DOC_SCHEMA), n_classes=4, lexicon_size=5
    )
    counts = Counter(token for text in texts for token in [*text.split(), ""])
    class_by_token = dict(
        zip([*counts, "unseen"], model.classes_of([*counts, "unseen"]))
    )
    assert sorted(
        len({class_by_token[word] for word in words}) for words in WORD_CLASSES
    ) == [1, 1, 1]
    class_bigrams = Counter(
        pair
        for text in texts
        for pair in pairwise(map(class_by_token.get, ["", *text.split(), ""]))
    )

    def bigram_probability(prev_token: str, token: str) -> float:
        prev_class = class_by_token[prev_token]
        token_class = class_by_token[token]
        member_counts = [
            count
            for word, count in counts.items()
            if class_by_token[word] == token_class
        ]
        transition = (class_bigrams[prev_class, token_class] + 1) / (
            sum(class_bigrams[prev_class, next_class] for next_class in range(4)) + 4
        )
        return (
            transition
            * (counts[token] + 1)
            / (sum(member_counts) + len(member_counts) + 1)
        )

    eval_texts = [
        "The cat sees a dog",
        "dog a sees cat the",
        "the unseen likes some horse",
        "",
    ]
    scores = dict(
        model.score(frame(list(enumerate(eval_texts)), DOC_SCHEMA))
        .select("doc_id", "score")
        .collect()
    )
    for doc_id, text in enumerate(eval_texts):
        expected = sum(
            math.log10(bigram_probability(*pair))
            for pair in pairwise(["", *split_normalized_words(text), ""])
        )
        assert scores[doc_id] == pytest.approx(expected)
    assert scores[0] > scores[1] + 3


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = train_class_model(odd_docs)
    scores = model.score(odd_docs).collect()
    expected = Counter(
        (row[0], len(split_normalized_words(row[1])) + 1)
        for row in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.n_known) for row in scores) == expected
    assert all(-math.inf < row.score < 0 for row in scores)
    assert model.score(no_docs).isEmpty()
    untrained_scores = train_class_model(no_docs).score(odd_docs).collect()
    assert {
        (row.n_known, row.train_tokens, row.base_score, row.score)
        for row in untrained_scores
    } == {(0, 0, 0, 0)}
