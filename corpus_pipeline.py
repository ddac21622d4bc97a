"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.contamination import remove_contaminated_documents
from tallymill.llm.exact_duplicates import remove_exact_duplicates
from tallymill.llm.near_duplicates import SimilarityConfig, remove_near_duplicates
from tallymill.llm.plans import compute_packing_layout, read_table, build_toxicity_model
from tallymill.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Null text is scored as empty."""
    return build_toxicity_model(spark, sf_dir).without_toxic(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null text is treated as empty."""
    return remove_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster. Texts with no words are never clustered."""
    return remove_near_duplicates(
        docs, SimilarityConfig(threshold=0.8, shingle_words=5)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`. Null and empty texts are kept."""
    return remove_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null or empty text yields only the end token."""
    return compute_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
