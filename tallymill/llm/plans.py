"""Predefined pipelines that run the text operators on a data directory.

The directory contains `documents.parquet` (`doc_id`, `text`), `labels.parquet` (`doc_id`, `quality`, `toxic`) and
`benchmark.parquet` (`item_id`, `text`). Each plan returns results for every document, with checksums in place of
large values. Where SQL can express all or part of a result, a constant next to the plan holds the DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    octet_length,
    sha2,
    transform,
)

from tallymill.llm.contamination import find_contamination
from tallymill.llm.exact_duplicates import StreamingDeduplicator, sha256
from tallymill.llm.language_model import train_class_model
from tallymill.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tallymill.llm.packing import pack_documents
from tallymill.llm.personal_data import PATTERN_PII_KINDS, find_personal_data
from tallymill.llm.quality import train_quality_model
from tallymill.llm.sharding import shard_contiguously
from tallymill.llm.tasks import text_or_empty
from tallymill.llm.token_store import TokenStore
from tallymill.llm.tokens import Encoder, tokenizer_path
from tallymill.llm.toxicity import ToxicityModel, train_toxicity_model
from tallymill.plans.workspace import input_path
from tallymill.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 4096
SHARDS = 24
RECORD_HEADER_BYTES = 8

_TOXICITY_FOLD = (4, 2)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table_name))


def held_out(folds: int, fold: int) -> Column:
    """Flag rows in the holdout fold, based on a checksum of `doc_id`. Null IDs are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % folds == fold, lit(True)
    ).alias("held_out")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=3, fold=1)
    model = train_quality_model(
        docs, _read_labels(spark, data_dir, "quality").filter(~is_held_out)
    )
    return model.score(docs).select("doc_id", is_held_out, "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    scores = build_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    return scores.select("doc_id", held_out(*_TOXICITY_FOLD), "score", "predicted")


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the classifier used by `toxicity_scores`."""
    labels = _read_labels(spark, data_dir, "toxic").filter(~held_out(*_TOXICITY_FOLD))
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingle sets have a similarity of at least 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold=0.85)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination, reporting the matched item and its position."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4,096-token sequences and return the position of each document chunk."""
    return compute_packing_layout(read_table(spark, data_dir, "documents"))


def compute_packing_layout(docs: DataFrame) -> DataFrame:
    """Compute the `packed_pieces` layout for any DataFrame of documents."""
    packing = pack_documents(
        docs, Encoder(tokenizer_path("word_bpe_49k.json"), end_id=1), SEQUENCE_TOKENS
    )
    pieces = packing.pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pieces.join(packing.places, "piece_key").drop("piece_key")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's offset, length and checksum."""
    encoder = Encoder(tokenizer_path("byte_bpe_50k.json"), end_id=2)
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        encoder,
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the ID of the document to keep."""
    deduplicator = StreamingDeduplicator(
        spark, input_path(data_dir, "documents"), new_scratch_path(spark, "duplicates")
    )
    deduplicator.catch_up()
    digest = lower(F.hex("digest")).alias("text_sha256")
    return deduplicator.groups().select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts in the same shard.

    Changing the shard count recomputes all boundaries, so `grown_shard` is always null.
    """
    text = text_or_empty()
    size = octet_length(text).cast("long") + RECORD_HEADER_BYTES
    checksum = crc32(text).alias("text_crc32")
    sharded_df = shard_contiguously(
        read_table(spark, data_dir, "documents"), SHARDS, size, sha256(text), checksum
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(folds=7, fold=2)
    scores = train_class_model(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out, *scores.columns[1:])


UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, n
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with counts and a digest for the pattern-matched kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*PATTERN_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
