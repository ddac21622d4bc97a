"""A class-based bigram language model (Brown et al., "Class-based n-gram models of natural language", 1992).

A token's probability is P(class | previous class) * P(token | class). Both terms use add-one smoothing, and each
class reserves one pseudo-count for out-of-vocabulary words. A text is tokenized into words, with ASCII letters
lowercased, followed by one end token.

Every training word is counted exactly and reassigned between classes based on its own contexts. The initial classes
come from clustering a fixed number of *units*: each frequent word is its own unit, and all other words are hashed
into suffix buckets (`bundles`). In the trained model, only out-of-vocabulary words fall back to their bucket's class.

Token IDs are assigned in order: the end token, the suffix buckets, the lexicon, then all remaining rare words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    size,
    zeroifnull,
)

from tallymill.llm.exchange import count_class_bigrams, exchange_clustering
from tallymill.llm.ragged import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    reduce_lists,
    flag_run_starts,
)
from tallymill.llm.tasks import (
    broadcast,
    select_id_and_text,
    slice_batches,
    find_indices,
)
from tallymill.llm.word_classes import Blocks, refine_word_classes
from tallymill.llm.words import Words, hash_strings
from tallymill.operators.sizes import repartition_for_parallelism
from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import materialize, stored_briefly

_END_UNIT = 0
_SUFFIX_LENGTH = 3
_LEVELS_PER_DOUBLING = 4
# `monotonically_increasing_id` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class _Lexicon:
    """The most frequent tokens and their counts, in descending order. The first `own_units` each get their own unit."""

    tokens: pa.Array
    counts: np.ndarray
    own_units: int
    bundles: int

    @property
    def n_units(self) -> int:
        return 1 + self.bundles + min(self.own_units, len(self.tokens))

    @property
    def n_numbers(self) -> int:
        return 1 + self.bundles + len(self.tokens)

    def units(self, tokens: pa.Array) -> np.ndarray:
        return self.numbers(tokens, find_indices(self.tokens[: self.own_units], tokens))

    def numbers(self, tokens: pa.Array, indices: np.ndarray) -> np.ndarray:
        """Convert lexicon indices to token IDs. A token with a negative index gets the ID of its suffix bucket."""
        buckets = _assign_suffix_buckets(tokens, self.bundles)
        return np.where(
            (indices < 0) | (buckets == _END_UNIT), buckets, 1 + self.bundles + indices
        )


@dataclass(frozen=True)
class ClassModel:
    """The model returned by `train_class_model`. `counts` holds every training `token` with its `count`.

    `rare_words` holds the tokens outside the lexicon along with their token ID (`number`), and `classes` maps each
    token ID to its class.
    """

    counts: DataFrame
    lexicon: _Lexicon
    rare_words: DataFrame
    classes: np.ndarray
    class_pairs: np.ndarray
    class_types: np.ndarray

    def classes_of(self, words: list[str]) -> list[int]:
        """Return the class of each word. The words must be distinct."""
        tokens = pa.array(words, pa.string())
        token_ids = self.lexicon.numbers(
            tokens, find_indices(self.lexicon.tokens, tokens)
        )
        rare_ids = dict(
            self.rare_words.filter(col("token").isin(words))
            .select("token", "number")
            .collect()
        )
        return [
            int(self.classes[rare_ids.get(word, token_id)])
            for word, token_id in zip(words, token_ids, strict=True)
        ]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `train_tokens` and three metrics for each row.

        `score` is the log10 probability of the text, and `perplexity` is derived from it. `base_score` is the log10
        probability under an add-one unigram baseline. An empty text consists of just the end token. A model trained
        on an empty corpus has no known tokens and assigns probability 1 to every text.
        """
        encoded_df = _with_rare_words(
            materialize(_encode_with_lexicon(docs, self.lexicon), "scores"),
            self.rare_words,
        )
        model_bc = broadcast(docs.sparkSession, (self.classes, self._log_steps()))

        def score_transitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            classes, log_steps = model_bc.value
            for batch in slice_batches(batches, ["sequence"]):
                sequence = classes[_resolve_token_ids(batch)]
                offsets = lengths_to_offsets(batch["n_tokens"].to_numpy())
                scores = reduce_lists(
                    np.add, log_steps[_get_previous_tokens(sequence), sequence], offsets
                )
                yield batch.select(
                    ["doc_id", "n_tokens", "n_known", "log_counts"]
                ).append_column("log_steps", scores)

        schema = "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double"
        n_tokens = int(self.class_pairs.sum())
        n_types = int(self.class_types.sum())
        log_counts = col("log_counts")
        score = log_counts + col("log_steps")
        return encoded_df.mapInArrow(score_transitions, schema).select(
            "doc_id",
            "n_tokens",
            "n_known",
            lit(n_tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * log10(lit(n_tokens + n_types + 1))).alias(
                "base_score"
            ),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )

    def _log_steps(self) -> np.ndarray:
        """Return log10(transition probability / emission denominator) for each pair of classes."""
        in_use = np.bincount(self.classes, minlength=len(self.class_types)) > 0
        transitions = (self.class_pairs + 1) / (
            self.class_pairs.sum(axis=1, keepdims=True) + in_use.sum()
        )
        return np.log10(
            transitions / (self.class_pairs.sum(axis=0) + self.class_types + 1)
        )


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    own_units: int = 1024,
    bundles: int = 512,
    lexicon_size: int = 1 << 18,
) -> ClassModel:
    """Train the model on all documents in three passes. Duplicate rows are counted each time they occur.

    The driver holds up to `lexicon_size` of the most frequent tokens, the bigram counts of `own_units + bundles` units,
    and the class of every word (one byte each for up to 256 classes). The lexicon size determines which counts are
    broadcast and which are joined; it does not affect their values.
    """
    if n_classes < 2 or bundles < 1:
        raise ValueError("The model needs two classes and one bundle at least")
    texts = repartition_for_parallelism(select_id_and_text(docs).select("text"))
    counts = materialize(_count_tokens(texts, bundles), "token-counts")

    frequency_level = floor(_LEVELS_PER_DOUBLING * log2("count")).alias("level")
    histogram = counts.groupBy(frequency_level).count().toArrow()
    levels, n_types = (column.to_numpy() for column in histogram.columns)
    n_types_at_or_above = np.cumsum(np.bincount(levels, n_types)[::-1])[::-1]
    is_common = frequency_level >= int(np.sum(n_types_at_or_above > lexicon_size))
    common_counts = (
        counts.filter(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )
    tokens = common_counts["token"].cast(pa.string()).combine_chunks()
    lexicon = _Lexicon(tokens, common_counts["count"].to_numpy(), own_units, bundles)

    bigrams = _count_unit_pairs(texts, lexicon)
    unit_classes = (
        exchange_clustering(bigrams, n_classes)
        if bigrams.any()
        else np.zeros(lexicon.n_units, np.int64)
    )
    class_bigrams = count_class_bigrams(bigrams, unit_classes, n_classes)
    rare_words, n_ids = _assign_token_ids(counts.filter(~is_common), lexicon.n_numbers)
    classes = _initialize_classes(
        unit_classes.astype(np.min_scalar_type(n_classes - 1)),
        lexicon,
        rare_words,
        n_ids,
    )
    if bigrams.any():
        with stored_briefly(
            _encode_with_lexicon(docs, lexicon), "sequences"
        ) as encoded_df:
            sequences = _with_rare_words(encoded_df, rare_words).select(
                "sequence", "found"
            )
            blocks = Blocks.for_corpus(int(class_bigrams.sum()), lexicon.n_units)
            classes, class_bigrams = refine_word_classes(
                sequences, _resolve_token_ids, blocks, classes, class_bigrams
            )
    class_types = np.zeros(n_classes)
    np.add.at(class_types, classes[1 + bundles :], 1.0)
    return ClassModel(
        counts.select("token", "count"),
        lexicon,
        rare_words,
        classes,
        class_bigrams,
        class_types,
    )


def _assign_token_ids(counts: DataFrame, start_id: int) -> tuple[DataFrame, int]:
    """Assign consecutive IDs (`number`) in token order from `start_id`. Return the rows and the next unused ID."""
    sorted_df = materialize(
        counts.orderBy("token").withColumn("id", monotonically_increasing_id()),
        "rare-words",
    )
    partition_id = shiftright("id", _ROW_BITS).cast("int")
    partition_ids, row_counts = (
        column.to_numpy()
        for column in sorted_df.groupBy(partition_id).count().toArrow().columns
    )
    offsets = start_id + lengths_to_offsets(
        np.bincount(partition_ids, row_counts).astype(np.int64)
    )
    if offsets[-1] > np.iinfo(np.int32).max:
        raise ValueError(
            "The corpus has more distinct words than 32-bit numbers can tell apart"
        )
    token_id = lit(offsets)[partition_id] + col("id") % (1 << _ROW_BITS)
    return sorted_df.withColumn("number", token_id).drop("id"), int(offsets[-1])


def _initialize_classes(
    unit_classes: np.ndarray, lexicon: _Lexicon, rare_words: DataFrame, n_ids: int
) -> np.ndarray:
    """Map each token ID to its unit's class. Rare-word classes are collected in runs of consecutive IDs."""

    def encode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = batch["number"].to_numpy()
            starts = np.flatnonzero(
                flag_run_starts(token_ids - np.arange(len(token_ids)))
            )
            runs = to_binary_array(
                unit_classes[batch["bundle"].to_numpy()],
                np.append(starts, len(token_ids)),
            )
            yield pa.record_batch({"start": token_ids[starts], "classes": runs})

    classes = np.zeros(n_ids, unit_classes.dtype)
    classes[: lexicon.n_numbers] = unit_classes[
        np.append(np.arange(1 + lexicon.bundles), lexicon.units(lexicon.tokens))
    ]
    for start, run in (
        rare_words.select("number", "bundle")
        .mapInArrow(encode_runs, "start long, classes binary")
        .collect()
    ):
        classes[start : start + len(run) // classes.itemsize] = np.frombuffer(
            run, classes.dtype
        )
    return classes


def _encode_with_lexicon(docs: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Encode each text as a `sequence` of token IDs, broadcasting the lexicon to avoid a shuffle join.

    Tokens outside the lexicon are listed in `rare` and encoded as the bitwise complement of their suffix bucket ID.
    """
    lexicon_bc = broadcast(docs.sparkSession, lexicon)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.append(lexicon_bc.value.counts, 0) + 1)
        for batch in slice_batches(batches):
            tokens = _tokenize(batch["text"])
            indices = find_indices(lexicon_bc.value.tokens, tokens.vocabulary)
            token_ids = lexicon_bc.value.numbers(tokens.vocabulary, indices).astype(
                np.int32
            )
            sequence = np.where(indices < 0, ~token_ids, token_ids)[tokens.ids]
            rare_positions = np.flatnonzero(sequence < 0)
            rare_offsets = np.searchsorted(rare_positions, tokens.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.lengths,
                    "n_common": tokens.lengths - np.diff(rare_offsets),
                    "log_counts": reduce_lists(
                        np.add, log_counts[indices][tokens.ids], tokens.offsets
                    ),
                    "sequence": to_binary_array(sequence, tokens.offsets),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, tokens.vocabulary.take(tokens.ids[rare_positions])
                    ),
                }
            )

    schema = "doc_id long, n_tokens long, n_common long, log_counts double, sequence binary, rare array<string>"
    return (
        repartition_for_parallelism(select_id_and_text(docs))
        .mapInArrow(encode_batches, schema)
        .withColumn("row", monotonically_increasing_id())
    )


def _with_rare_words(encoded_df: DataFrame, rare_words: DataFrame) -> DataFrame:
    """Join rare-word counts and IDs onto the materialized output of `_encode_with_lexicon`.

    Each `found` entry packs a known rare token's index in `rare` (upper 32 bits) and its token ID (lower 32 bits).
    """
    rare_df = lookup_join(
        encoded_df.select("row", posexplode("rare").alias("at", "token")),
        rare_words,
        ["token"],
        "inner",
    )
    rare_df = rare_df.select(
        "row",
        "count",
        (shiftleft(col("at").cast("long"), 32) + col("number")).alias("found"),
    )
    rare_log_counts = F.sum(log10(col("count") + 1)).alias("more")
    rare_df = (
        rare_df.repartition("row")
        .groupBy("row")
        .agg(collect_list("found").alias("found"), rare_log_counts)
    )
    matches = coalesce("found", array().cast("array<long>"))
    return encoded_df.join(rare_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_common") + size(matches)).alias("n_known"),
        (col("log_counts") + zeroifnull("more")).alias("log_counts"),
        "sequence",
        matches.alias("found"),
    )


def _resolve_token_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Return all token IDs in a `_with_rare_words` batch. Out-of-vocabulary words get their suffix bucket ID."""
    data, offsets = get_bytes_and_offsets(batch["sequence"])
    token_ids = data.view(np.int32).copy()
    matches = batch["found"].flatten().to_numpy()
    rare_positions = np.flatnonzero(token_ids < 0)
    token_ids[rare_positions] = ~token_ids[rare_positions]
    offsets = offsets // token_ids.itemsize
    rare_offsets = np.repeat(
        np.searchsorted(rare_positions, offsets[:-1]),
        batch["found"].value_lengths().to_numpy(),
    )
    token_ids[rare_positions[rare_offsets + (matches >> 32)]] = matches.astype(np.int32)
    # In a corpus with few texts the end token can count as rare, but it must keep its reserved ID.
    token_ids[offsets[1:] - 1] = _END_UNIT
    return token_ids


def _count_tokens(texts: DataFrame, bundles: int) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = _tokenize(batch["text"])
            counts = np.bincount(tokens.ids, minlength=len(tokens.vocabulary))
            columns = {
                "token": tokens.vocabulary,
                "bundle": _assign_suffix_buckets(tokens.vocabulary, bundles),
                "count": counts,
            }
            yield pa.record_batch(columns).filter(counts > 0)

    partial_counts = texts.mapInArrow(
        count_per_batch, "token string, bundle long, count long"
    )
    return partial_counts.groupBy("token", "bundle").agg(F.sum("count").alias("count"))


def _count_unit_pairs(texts: DataFrame, lexicon: _Lexicon) -> np.ndarray:
    """Count unit bigrams by building one matrix per partition, then summing the matrix rows by unit."""
    lexicon_bc = broadcast(texts.sparkSession, lexicon)
    n_units = lexicon.n_units

    def to_record_batch(matrix: np.ndarray) -> pa.RecordBatch:
        units = np.flatnonzero(matrix.any(axis=1))
        successor_counts = to_binary_array(
            matrix[units].ravel(), n_units * np.arange(len(units) + 1)
        )
        return pa.record_batch({"unit": units, "followers": successor_counts})

    def sum_to_matrix(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        matrix = np.zeros((n_units, n_units), np.int64)
        for batch in batches:
            rows = (
                get_bytes_and_offsets(batch["followers"])[0]
                .view(np.int64)
                .reshape(-1, n_units)
            )
            for unit, successor_counts in zip(
                batch["unit"].to_numpy(), rows, strict=True
            ):
                matrix[unit] += successor_counts
        return matrix

    def count_per_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        flat_counts = np.zeros(n_units * n_units, np.int64)
        for batch in slice_batches(batches):
            tokens = _tokenize(batch["text"])
            sequence = lexicon_bc.value.units(tokens.vocabulary)[tokens.ids]
            np.add.at(
                flat_counts, _get_previous_tokens(sequence) * n_units + sequence, 1
            )
        yield to_record_batch(flat_counts.reshape(n_units, n_units))

    schema = "unit long, followers binary"
    partial_counts = texts.mapInArrow(count_per_partition, schema).repartition("unit")
    totals = partial_counts.mapInArrow(
        lambda batches: iter([to_record_batch(sum_to_matrix(batches))]), schema
    )
    return sum_to_matrix(totals.toArrow().to_batches()).astype(np.float64)


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts)).with_ends()


def _get_previous_tokens(sequence: np.ndarray) -> np.ndarray:
    """Return each token's predecessor. All texts end with the end token, so it also precedes each text's first token."""
    return np.roll(sequence, 1)


def _assign_suffix_buckets(tokens: pa.Array, bundles: int) -> np.ndarray:
    """Hash each token's suffix to a bucket ID. The end token gets its own reserved ID."""
    suffixes = pc.utf8_slice_codeunits(tokens, -_SUFFIX_LENGTH).dictionary_encode()
    buckets = 1 + (hash_strings(suffixes.dictionary) % np.uint64(bundles)).astype(
        np.int64
    )
    buckets[pc.equal(suffixes.dictionary, "").to_numpy(zero_copy_only=False)] = (
        _END_UNIT
    )
    return buckets[suffixes.indices.to_numpy()]
