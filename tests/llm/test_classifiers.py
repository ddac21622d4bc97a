"""Tests for the quality and toxicity classifiers. The insults and low-quality text are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import plans
from tallymill.llm.examples import Examples, SampleLimits, fit_on_sample
from tallymill.llm.quality import QualityModel, train_quality_model
from tallymill.llm.string_kernel import (
    DECAY,
    SUBSEQUENCE_LENGTHS,
    MAX_SKIPPED,
    LandmarkIndex,
)
from tallymill.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity_model
from tests.compare import assert_rows_equal
from tests.frames import read_rows
from tests.llm.corpus import DOC_SCHEMA, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ("blockhead", "nitwit", "dimwitted", "numbskull")


@pytest.fixture(scope="module")
def toxicity() -> ToxicityModel:
    toxic_texts = [
        f"{generate_text(n, 4)} {INSULTS[n % 4]} {generate_text(-n, 3)}"
        for n in range(1, 81)
    ]
    clean_texts = [
        f"{generate_text(n, 8)} {('block', 'witness', 'number', 'ahead')[n % 4]}"
        for n in range(100, 400)
    ]
    return ToxicityModel.fit(
        Examples(pa.array(toxic_texts + clean_texts), np.array([1] * 80 + [0] * 300))
    )


@pytest.mark.parametrize(
    "plan, column, folds, fold, threshold, least",
    [
        (plans.quality_scores, "quality", 3, 1, 0.5, 0.95),
        (plans.toxicity_scores, "toxic", 4, 2, 0.3, 0.8),
    ],
)
def test_held_out_balanced_accuracy_meets_minimum(
    spark, data_dir, plan, column, folds, fold, threshold, least
):
    scores = {row.doc_id: row for row in plan(spark, data_dir).collect()}
    assert set(scores) == {doc["doc_id"] for doc in read_rows(data_dir, "documents")}
    for doc_id, held_out, score, predicted in scores.values():
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    labelled = [
        (row[column], scores[row["doc_id"]]) for row in read_rows(data_dir, "labels")
    ]
    correct_by_class = [
        [
            row.predicted == target
            for label, row in labelled
            if row.held_out and label == target
        ]
        for target in (0, 1)
    ]
    assert np.mean([np.mean(correct) for correct in correct_by_class]) >= least


def test_string_kernel_matches_brute_force_reference():
    def compute_subsequence_weights(word: str) -> Counter:
        padded, weights = f"<{word}>", Counter()
        for positions in (
            indices
            for length in SUBSEQUENCE_LENGTHS
            for indices in combinations(range(len(padded)), length)
        ):
            if (
                skipped := positions[-1] - positions[0] + 1 - len(positions)
            ) <= MAX_SKIPPED:
                weights["".join(padded[i] for i in positions)] += DECAY**skipped
        return weights

    def cosine_similarity(a: Counter, b: Counter) -> float:
        return sum(a[key] * b[key] for key in a) / (
            math.hypot(*a.values()) * math.hypot(*b.values()) or 1
        )

    words = [
        "nitwit",
        "niitwit",
        "nitxwit",
        "witnit",
        "banana",
        "bananas",
        "ñandú",
        "ab",
        "a",
        "",
    ]
    similarities = LandmarkIndex.of(pa.array(words)).similarities(pa.array(words))
    matrix = np.zeros((10, 10))
    matrix[similarities.rows, similarities.columns] = similarities.values
    assert np.allclose(
        matrix,
        [
            [
                cosine_similarity(
                    compute_subsequence_weights(a), compute_subsequence_weights(b)
                )
                for b in words
            ]
            for a in words
        ],
    )


@pytest.mark.parametrize(
    "spelling",
    [
        "NITWIT!",
        "blockkhead",
        "blocxkhead",
        "dimwiitted",
        "numbskul",
        "nit-wit",
        "b.l.o.c.k.h.e.a.d",
        "n i t w i t",
    ],
)
def test_detects_obfuscated_insults(toxicity, spelling):
    toxic_score, clean_score = toxicity.probabilities(
        pa.array([f"kave {spelling} zomu", "kave block number zomu"])
    )
    assert clean_score < THRESHOLD <= toxic_score


def test_scores_full_text_independently_of_batch(toxicity):
    rng = random.Random(0)
    toxic_suffix = " ".join(
        f"{generate_text(n, 8)} {rng.choice(INSULTS)}." for n in range(100)
    )
    texts = pa.array(
        [
            generate_text(1, 3000),
            f"{generate_text(1, 3000)} {toxic_suffix}",
            "",
            "n i t",
            "w i t",
            "x" * 200,
        ]
    )
    assert (toxicity.probabilities(texts) >= THRESHOLD).tolist() == [
        False,
        True,
        False,
        False,
        False,
        False,
    ]
    low_quality_texts = [
        f"{generate_text(n, 30).upper()} $$$".replace(" ", "!! ") for n in range(30)
    ]
    examples = Examples(
        pa.array(low_quality_texts + [generate_text(n, 30) for n in range(30)]),
        np.repeat([0, 1], 30),
    )
    for model in (toxicity, QualityModel.fit(examples, updates=500).folded()):
        assert np.allclose(
            model.probabilities(texts),
            [model.probabilities(texts[n : n + 1])[0] for n in range(6)],
        )


def test_detects_toxic_passage_in_long_clean_text():
    def make_text(seed: int, n_insults: int) -> str:
        return " ".join(
            f"{generate_text(100 * seed + n, 8)} {INSULTS[(seed + n) % 4] * (n < n_insults)}."
            for n in range(15)
        )

    # Some non-toxic texts contain one insult, so the model must rely on the insult count.
    texts = [make_text(seed, 5) for seed in range(40)] + [
        make_text(seed, seed % 8 == 0) for seed in range(40, 240)
    ]
    model = ToxicityModel.fit(Examples(pa.array(texts), np.repeat([1, 0], [40, 200])))
    non_toxic_text, toxic_text = (
        f"{generate_text(1, 10_000)} {make_text(300, n_insults)} {generate_text(2, 10_000)}"
        for n_insults in (1, 7)
    )
    assert (
        model.probabilities(pa.array([non_toxic_text, toxic_text])) >= THRESHOLD
    ).tolist() == [False, True]


def test_sample_respects_limits_without_truncating_text(frame):
    rows = [
        (doc_id, generate_text(doc_id, 2000 if doc_id % 10 == 0 else 20))
        for doc_id in range(200)
    ]
    labels = frame(
        [(doc_id, int(doc_id < 30)) for doc_id in range(200)]
        + [(None, 1), (5, None), (6, 7)],
        LABEL_SCHEMA,
    )
    limits = SampleLimits(documents=25, bytes=3000)
    sample = Examples(
        *fit_on_sample(
            frame(rows, DOC_SCHEMA),
            labels,
            lambda examples: (examples.texts, examples.labels),
            limits,
        )
    )
    assert set(sample.texts.to_pylist()) < {text for _, text in rows}
    for label in (0, 1):
        texts = sample.texts.filter(sample.labels == label).to_pylist()
        assert 15 <= len(texts) <= 25 and len("".join(texts).encode()) <= 3000


@pytest.mark.parametrize(
    "train, untrained_score", [(train_quality_model, 0.5), (train_toxicity_model, 0.0)]
)
def test_handles_edge_cases_and_empty_input(
    frame, odd_docs, no_docs, train, untrained_score
):
    labels = frame(
        [(1, 0), (2, 1), (3, None), (4, 0), (5, 0), (6, 1), (6, 1), (None, 0), (99, 1)],
        LABEL_SCHEMA,
    )
    model = train(odd_docs, labels)
    scores = model.score(odd_docs).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert model.score(no_docs).isEmpty()
    assert_rows_equal(
        train(no_docs, labels).score(odd_docs).select("score").distinct(),
        [(untrained_score,)],
    )
