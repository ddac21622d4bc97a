"""A fastText-style quality classifier based on supervised subword embeddings.

Each text is represented by the mean embedding of its hashed words, word bigrams and character n-grams. A softmax
layer maps that to label probabilities (Joulin et al., "Bag of tricks for efficient text classification", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.examples import Examples, SampleLimits, fit_on_sample
from tallymill.llm.linear_models import logistic
from tallymill.llm.ragged import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
)
from tallymill.llm.tasks import broadcast, apply_text_udf
from tallymill.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    hash_strings,
    encode_with_boundary_markers,
)
from tallymill.operators.sizes import repartition_for_parallelism

_BUCKET_BITS = 18
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> np.uint64(32))
# All bigrams of a repeated word share one bucket, since repetition is the same signal regardless of the word.
_REPEATED_WORD_BUCKET = 0


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, plus the softmax layer's weights and biases for labels 0 and 1."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @staticmethod
    def fit(
        examples: Examples,
        dimensions: int = 8,
        updates: int = 6000,
        learning_rate: float = 0.1,
    ) -> QualityModel:
        """Minimize cross-entropy with SGD, one text per update, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(0)
        embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
        weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
        biases = np.zeros(2, np.float32)
        bags = _Features.of(examples.texts).bags()
        targets = np.eye(2, dtype=np.float32)[examples.labels]

        indices = rng.permutation(updates) % len(bags) if bags else []
        for index, lr in zip(
            indices,
            np.linspace(learning_rate, 0, len(indices), False, dtype=np.float32),
            strict=True,
        ):
            buckets, frequencies = bags[index]
            vectors = embeddings.take(buckets, axis=0)
            hidden = frequencies @ vectors
            error = _softmax(hidden @ weights + biases) - targets[index]
            # Scale the update so the text's mean embedding moves by the same amount regardless of its feature count.
            embeddings[buckets] = vectors - np.outer(
                frequencies / (frequencies @ frequencies), lr * (weights @ error)
            )
            weights -= lr * np.outer(hidden, error)
            biases -= lr * error
        return QualityModel(embeddings, weights, biases)

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, `score` (the probability of label 1) and `predicted` (1 if `score >= threshold`).

        A text without words is scored by the biases alone. A model trained on no examples scores 0.5.
        """
        broadcast_model = broadcast(docs.sparkSession, self.folded())
        score = apply_text_udf(
            lambda texts: pa.array(broadcast_model.value.probabilities(texts)),
            "double",
            "text",
        )
        scored_df = repartition_for_parallelism(docs.select("doc_id", "text")).select(
            "doc_id", score.alias("score")
        )
        return scored_df.withColumn(
            "predicted", (col("score") >= threshold).cast("int")
        )

    def folded(self) -> FoldedModel:
        """Fold the output layer into the embeddings to get an equivalent model for fast inference."""
        logit_contrast = np.array([-1.0, 1.0])
        return FoldedModel(
            self.embeddings @ (self.weights @ logit_contrast),
            float(self.biases @ logit_contrast),
        )


@dataclass(frozen=True)
class FoldedModel:
    """An inference model. Pooling and the output layer are linear, so each embedding reduces to a log-odds weight."""

    bucket_odds: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the softmax probability of label 1 for each text."""
        return logistic(_Features.of(texts).means(self.bucket_odds) + self.bias)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, bound: SampleLimits = SampleLimits()
) -> QualityModel:
    """Train the classifier on a sample of the documents in `labels` (`doc_id`, `label`), limited by `bound`."""

    def fit(examples: Examples) -> tuple:
        model = QualityModel.fit(examples.without_copies())
        return model.embeddings, model.weights, model.biases

    return QualityModel(*fit_on_sample(docs, labels, fit, bound))


@dataclass(frozen=True)
class _Features:
    """Hashed features of a batch: buckets for each distinct word and for the bigram ending at each position."""

    words: Words
    word_buckets: np.ndarray
    word_offsets: np.ndarray
    pair_buckets: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> _Features:
        words = Words.of(texts)
        hashes = hash_strings(words.vocabulary)
        return _Features(
            words,
            *_compute_word_buckets(words.vocabulary, hashes),
            _compute_bigram_buckets(words, hashes),
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average `bucket_values` over each text's features, returning 0 for a text with no features."""
        ids, offsets = self.words.ids, self.words.offsets
        word_sums = reduce_lists(
            np.add, bucket_values[self.word_buckets], self.word_offsets
        )
        text_sums = reduce_lists(
            np.add, word_sums[ids] + bucket_values[self.pair_buckets], offsets
        )
        return text_sums / reduce_lists(
            np.add, (np.diff(self.word_offsets) + 1)[ids], offsets, empty=1
        )

    def bags(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's bag of features: its distinct buckets and their relative frequencies."""
        sizes, bags = np.diff(self.word_offsets), []
        for start, end in pairwise(self.words.offsets):
            ids = self.words.ids[start:end]
            word_features = self.word_buckets[
                concat_ranges(self.word_offsets[ids], sizes[ids])
            ]
            features = np.append(word_features, self.pair_buckets[start:end])
            buckets, counts = np.unique(features, return_counts=True)
            bags.append((buckets, (counts / len(features)).astype(np.float32)))
        return bags


def _compute_word_buckets(
    vocabulary: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return buckets and offsets per word: its character n-grams of length two and up, then the word itself."""
    characters, offsets = encode_with_boundary_markers(vocabulary)
    remaining_chars = (
        offsets[1:][get_parent_indices(offsets)] - np.arange(len(characters)) - 1
    )
    ngrams = np.empty((len(characters), _MAX_NGRAM_LENGTH - 1), np.uint32)
    running_hash = characters * _NGRAM_HASH_MULTIPLIER
    for shift in range(1, _MAX_NGRAM_LENGTH):
        running_hash = ngrams[:, shift - 1] = (
            running_hash ^ np.roll(characters, -shift)
        ) * _NGRAM_HASH_MULTIPLIER
    is_valid = remaining_chars[:, None] >= np.arange(1, _MAX_NGRAM_LENGTH)
    # No n-gram starts at the end-of-word marker, so its slot is free for the whole-word hash.
    ngrams[offsets[1:] - 1, 0], is_valid[offsets[1:] - 1, 0] = (
        hashes >> np.uint64(32),
        True,
    )
    counts = reduce_lists(
        np.add, np.clip(remaining_chars, 1, _MAX_NGRAM_LENGTH - 1), offsets
    )
    return (ngrams[is_valid] >> (32 - _BUCKET_BITS)).view(np.int32), lengths_to_offsets(
        counts
    )


def _compute_bigram_buckets(words: Words, hashes: np.ndarray) -> np.ndarray:
    current = hashes[words.ids]
    previous = np.roll(current, 1)
    previous[words.offsets[:-1][words.lengths > 0]] = 0
    buckets = (
        (previous * GOLDEN_RATIO_64 + current) * GOLDEN_RATIO_64
        >> np.uint64(64 - _BUCKET_BITS)
    ).astype(np.int32)
    buckets[previous == current] = _REPEATED_WORD_BUCKET
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exponentials = np.exp(logits - logits.max())
    return exponentials / exponentials.sum()
