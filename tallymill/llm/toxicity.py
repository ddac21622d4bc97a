"""Toxicity classification using a sentence-level support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of the word kernel over all pairs of their distinct words. It is approximated
by the Nyström method, with the most toxic words and their benign look-alikes as landmarks. Each word then makes
a fixed contribution to a sentence's margin, which is computed once per distinct word.

A label may apply to one sentence or to a longer text. All sentences in a clean text are clean, while the toxic
sentences in a toxic text are inferred during training (Andrews et al., "Support vector machines for multiple-instance
learning", 2002). A text's score combines its most toxic sentence with the density of toxic sentences, either overall
or in its most toxic passage, so that a large amount of clean text cannot mask an abusive section.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.llm.examples import Examples, SampleLimits, fit_on_sample
from tallymill.llm.linear_models import fit_platt_scaling, fit_linear_svm, logistic
from tallymill.llm.ragged import get_parent_indices, reduce_lists, flag_run_starts
from tallymill.llm.sentences import Sentences
from tallymill.llm.string_kernel import (
    SUBSEQUENCE_BITS,
    LandmarkIndex,
    iter_feature_vectors,
)
from tallymill.llm.tasks import BoundedCache, broadcast, apply_text_udf
from tallymill.operators.sizes import repartition_for_parallelism

THRESHOLD = 0.3

# Word similarities below this value are treated as zero, which keeps the kernel sparse.
_SIMILARITY_FLOOR = 0.15
_SUBSEQUENCE_WEIGHT = 2
_STRONG_TOXIC_LOG_RATIO = np.log(50)
_TRAINING_PASSES = 3
_CLEAN_SENTENCES_PER_PASS = 1000
# Smoothing term added to a text's word count, so that one sentence cannot give a short text a high density.
_DENSITY_PRIOR_WORDS = 100
_PASSAGE_WORDS = 200
# The more passages a text has, the more false positives its top-scoring passage contains by chance.
_FALSE_POSITIVES_PER_LOG10 = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. A sentence's margin is `bias` plus the weighted sum of its landmark kernel values.

    `text_weights` map the summary features of a text's margins to log odds.
    """

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    text_weights: np.ndarray

    @staticmethod
    def fit(
        examples: Examples, n_landmarks: int = 384, cost: float = 0.5
    ) -> ToxicityModel:
        """Train on labelled sentences or texts. `cost` (the SVM's C) trades margin violations against weight size.

        If either class has no words, the model has no landmarks and scores every text as 0.
        """
        sentences = Sentences.of(examples.texts)
        labels = examples.labels
        text_indices = get_parent_indices(sentences.text_offsets)
        if len(np.unique(labels[text_indices])) < 2:
            return ToxicityModel(
                LandmarkIndex.of(pa.array([], pa.string())),
                np.zeros(0),
                0.0,
                np.array([-np.inf, 0, 0]),
            )

        # The SVM scores its training texts as cleaner than unseen ones, so hold out some clean texts for calibration.
        holdout = np.unique(text_indices[labels[text_indices] == 0])[1::3]
        train_set = _TrainingSet(
            sentences,
            np.where(np.isin(np.arange(len(labels)), holdout), -1, labels),
            n_landmarks,
            cost,
        )
        initial_svm = train_set.machine(train_set.suspects)
        svm = train_set.machine(
            np.union1d(train_set.suspects, train_set.look_alikes(initial_svm))
        )

        original, obfuscated = (
            _summarize_margins(variant, svm.margins(variant))
            for variant in (sentences, train_set.disguised)
        )
        clean_features = original[
            np.append(np.flatnonzero(labels == 0), np.tile(holdout, 3))
        ]
        toxic_features = np.vstack([original[labels == 1], obfuscated[labels == 1]])
        return ToxicityModel(
            svm.landmarks,
            svm.weights,
            svm.bias,
            fit_platt_scaling(clean_features, toxic_features),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        sentences = Sentences.of(texts)
        margins = (
            sentences.sums(self._word_shares(sentences.vocabulary).to_numpy())
            + self.bias
        )
        return logistic(_summarize_margins(sentences, margins) @ self.text_weights)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return each row's `doc_id`, its `score` in [0, 1], and `predicted` (1 if `score >= threshold`, else 0).

        A text with no words scores the same as one whose words match no landmark.
        """
        scored_df = repartition_for_parallelism(docs.select("doc_id", "text")).select(
            "doc_id", self._score(docs.sparkSession).alias("score")
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def without_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the documents that score below `threshold`."""
        return repartition_for_parallelism(docs).filter(
            self._score(docs.sparkSession) < threshold
        )

    def _score(self, spark: SparkSession) -> Column:
        model_bc = broadcast(spark, self)
        return apply_text_udf(
            lambda texts: pa.array(model_bc.value.probabilities(texts)),
            "double",
            "text",
        )

    @cached_property
    def _word_shares(self) -> BoundedCache:
        def compute_contributions(words: pa.Array) -> pa.Array:
            return pa.array(
                self.landmarks.similarities(words, _SIMILARITY_FLOOR).times(
                    self.weights, len(words)
                )
            )

        return BoundedCache(compute_contributions)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Fit the classifier on a sample of the documents labelled in `labels` (`doc_id`, `label`), capped by `bound`."""

    def fit(examples: Examples) -> tuple:
        model = ToxicityModel.fit(examples.without_copies())
        return model.landmarks.words, model.weights, model.bias, model.text_weights

    words, *parameters = fit_on_sample(docs, labels, fit, bound)
    return ToxicityModel(LandmarkIndex.of(words), *parameters)


class _KernelClassifier(NamedTuple):
    """A trained SVM, with the margin contribution of each word in the training vocabulary."""

    landmarks: LandmarkIndex
    weights: np.ndarray
    bias: float
    word_shares: np.ndarray

    def margins(self, sentences: Sentences) -> np.ndarray:
        return sentences.sums(self.word_shares) + self.bias


@dataclass(frozen=True)
class _TrainingSet:
    """Sentences with one label per text. Texts labelled -1 are excluded from training."""

    sentences: Sentences
    labels: np.ndarray
    n_landmarks: int
    cost: float

    @cached_property
    def suspects(self) -> np.ndarray:
        return np.argsort(-self._suspicion, kind="stable")[: self.n_landmarks // 2]

    @cached_property
    def disguised(self) -> Sentences:
        return self.sentences.disguised(self.suspects)

    def look_alikes(self, svm: _KernelClassifier) -> np.ndarray:
        """Return the top false-positive words in clean texts. They must be landmarks to be separable from insults."""
        clean_counts = np.bincount(
            self.sentences.ids[
                self._sentence_labels[get_parent_indices(self.sentences.offsets)] == 0
            ]
        )
        false_positive_scores = (
            np.maximum(svm.word_shares[: len(clean_counts)], 0) ** 4 * clean_counts
        )
        return np.argsort(-false_positive_scores, kind="stable")[
            : self.n_landmarks // 2
        ]

    def machine(self, landmark_ids: np.ndarray) -> _KernelClassifier:
        """Train the SVM, reselecting the training sentences and refitting on each pass.

        Positives come from toxic texts: the top-scoring sentence of each, sentences whose words score as high as in
        most of those, and sentences that outscore nearly all clean ones. Negatives are an evenly spaced sample of
        clean sentences plus the hard negatives near the margin; the rest cannot be support vectors, so their
        features are not computed.
        """
        sentences = self.sentences
        labels = self._sentence_labels
        landmarks = LandmarkIndex.of(sentences.vocabulary.take(landmark_ids))
        words = self.disguised.vocabulary
        kernel = landmarks.similarities(words, _SIMILARITY_FLOOR)
        whitening = _compute_whitening_matrix(landmarks)

        margins = reduce_lists(
            np.maximum, self._suspicion[sentences.ids], sentences.offsets
        )
        top_indices = _argmax_per_list(margins, sentences.text_offsets)
        is_candidate = has_toxic_word = margins >= min(
            np.quantile(margins[top_indices[labels[top_indices] == 1]], 0.25),
            _STRONG_TOXIC_LOG_RATIO,
        )
        clean_indices = np.flatnonzero(labels == 0)
        negatives = clean_indices[
            :: 1 + len(clean_indices) // _CLEAN_SENTENCES_PER_PASS
        ]
        for _ in range(_TRAINING_PASSES):
            positives = np.union1d(top_indices, np.flatnonzero(is_candidate))
            positives = positives[labels[positives] == 1]
            negatives = np.union1d(
                negatives,
                clean_indices[
                    np.argsort(-margins[clean_indices])[:_CLEAN_SENTENCES_PER_PASS]
                ],
            )
            subsets = (
                (sentences, positives),
                (self.disguised, positives),
                (sentences, negatives),
            )
            features = [
                source.kernel_sums(indices, kernel, len(landmarks)) @ whitening
                for source, indices in subsets
            ]
            targets = np.repeat([1, -1], [2 * len(positives), len(negatives)])
            coefficients, bias = fit_linear_svm(np.vstack(features), targets, self.cost)

            weights = whitening @ coefficients
            svm = _KernelClassifier(
                landmarks, weights, bias, kernel.times(weights, len(words))
            )
            margins = svm.margins(sentences)
            top_indices = _argmax_per_list(margins, sentences.text_offsets)
            is_candidate = has_toxic_word | (
                margins > max(np.quantile(margins[clean_indices], 0.999), 0)
            )
        return svm

    @cached_property
    def _suspicion(self) -> np.ndarray:
        return _suspicion(self.sentences, self.labels)

    @cached_property
    def _sentence_labels(self) -> np.ndarray:
        return self.labels[get_parent_indices(self.sentences.text_offsets)]


def _argmax_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index into `values` of each non-empty list's maximum."""
    parent_indices = get_parent_indices(offsets)
    max_indices = np.flatnonzero(
        values == reduce_lists(np.maximum, values, offsets)[parent_indices]
    )
    return max_indices[flag_run_starts(parent_indices[max_indices])]


def _suspicion(sentences: Sentences, labels: np.ndarray) -> np.ndarray:
    """Compute the word scores that initialize training: a word's toxicity log ratio plus its subsequences' average."""
    ids, offsets = sentences.words_of_texts()
    n_words = len(sentences.vocabulary)
    word_labels = labels[get_parent_indices(offsets)]
    word_counts = np.array(
        [np.bincount(ids[word_labels == label], minlength=n_words) for label in (0, 1)],
        np.float64,
    )
    subseq_counts = np.zeros((2, 1 << SUBSEQUENCE_BITS))
    for chunk, vectors in iter_feature_vectors(sentences.vocabulary):
        for label in (0, 1):
            np.add.at(
                subseq_counts[label],
                vectors.columns,
                word_counts[label, chunk][vectors.rows],
            )

    word_scores = _toxicity_log_ratio(word_counts)
    subseq_scores = _toxicity_log_ratio(subseq_counts)
    candidate_ids = np.flatnonzero(word_counts[1])
    for chunk, vectors in iter_feature_vectors(
        sentences.vocabulary.take(candidate_ids)
    ):
        weights = vectors._replace(values=vectors.values**2)
        word_scores[candidate_ids[chunk]] += _SUBSEQUENCE_WEIGHT * weights.times(
            subseq_scores, chunk.stop - chunk.start
        )
    return word_scores


def _toxicity_log_ratio(counts: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of counts observed in toxic texts to those expected from clean texts."""
    clean_counts, toxic_counts = counts
    return np.log(
        (toxic_counts + 1)
        / (clean_counts * toxic_counts.sum() / max(clean_counts.sum(), 1) + 1)
    )


def _compute_whitening_matrix(landmarks: LandmarkIndex) -> np.ndarray:
    """Return the inverse square root of the landmark Gram matrix, which maps kernel values to Nyström features."""
    similarities = landmarks.similarities(landmarks.words)
    gram_matrix = np.zeros((len(landmarks), len(landmarks)))
    gram_matrix[similarities.rows, similarities.columns] = similarities.values
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    is_stable = eigenvalues > 1e-2
    return (eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])).astype(
        np.float32
    )


def _summarize_margins(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept, the maximum sentence toxicity, and overall or passage toxic density."""
    toxicity = np.clip((margins + 1) / 2, 0, 1)
    text_offsets = sentences.text_offsets
    n_words = np.diff(sentences.offsets[text_offsets])
    overall_density = reduce_lists(np.add, toxicity**2, text_offsets) / (
        1 + n_words / _DENSITY_PRIOR_WORDS
    )
    max_passage_hits = reduce_lists(
        np.maximum, sentences.passage_sums(toxicity**2, _PASSAGE_WORDS), text_offsets
    )
    expected_false_positives = _FALSE_POSITIVES_PER_LOG10 * np.log10(
        1 + n_words / _PASSAGE_WORDS
    )
    density = np.maximum(
        overall_density,
        (max_passage_hits - expected_false_positives)
        / (1 + _PASSAGE_WORDS / _DENSITY_PRIOR_WORDS),
    )
    return np.column_stack(
        [
            np.ones(len(n_words)),
            reduce_lists(np.maximum, toxicity, text_offsets),
            np.sqrt(density),
        ]
    )
