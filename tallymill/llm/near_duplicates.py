"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

The MinHash functions are split into m small collections, each of which produces one *half key* per text. Every pair
of collections defines a hash table keyed by its two half keys. This yields m(m-1)/2 tables from 3m MinHash values:
171 tables from 57 values at a threshold of 0.85, where independent bands would need 1,026.

A single bucket may hold a third of the corpus, so pairs within a bucket are never enumerated:

1. Texts with identical shingle sets are deduplicated into one node.
2. Each node is verified against one candidate, the most frequent centre of its buckets. This links most duplicates.
3. For nodes whose buckets still span multiple components, candidate pairs are generated from their rarest shingles,
   using filters with no false negatives, and then verified.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.llm.shingles import PARITY_WORDS, ShingleSets, compute_min_collections
from tallymill.llm.steps import Store, select_one_row_per_key, working_tables
from tallymill.llm.tasks import apply_text_udf, text_or_empty
from tallymill.operators.components import connected_components
from tallymill.operators.sizes import repartition_for_parallelism
from tallymill.operators.skew import find_hot_keys, lookup_join
from tallymill.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts match if their word shingle sets have a Jaccard similarity >= `threshold`.

    `miss_probability` is the LSH false negative rate for a pair exactly at the threshold. The rate drops sharply
    as similarity increases.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and self.shingle_words > 0
            and self.miss_probability > 0
        ):
            raise ValueError(f"Not a usable likeness: {self}")

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return ratio.denominator * overlap >= ratio.numerator * (
            size + other_size - overlap
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest `doc_id` in the connected component, and exactly one row with that ID is kept.
    Null IDs sort last. A text with no words has no shingles and never matches another text.
    """
    components = _cluster_documents(docs, config)
    return components.select(
        "key.doc_id", col("size").alias("n_shingles"), "component_id", "kept"
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each component. Duplicate rows are reduced to one."""
    return select_one_row_per_key(
        docs,
        _key(),
        _cluster_documents(docs, config).filter("kept").select("key").distinct(),
    )


def _key() -> Column:
    """Build a join key that identifies a row across scans, even if its ID is null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("hash"),
    ).alias("key")


def _cluster_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    with working_tables(docs.sparkSession, "near-duplicates") as store:
        sketches = store(_compute_sketches(docs, config))
        rank = struct(
            isnull("key.doc_id").alias("unnamed"), "key.doc_id", "node"
        ).alias("rank")
        first_row = F.min(struct(rank, "node", "key", "size", "halves")).alias("first")
        nodes = store(
            sketches.filter("size > 0")
            .groupBy("digest")
            .agg(first_row)
            .select("digest", "first.*")
        )

        labels = _label_components(docs, nodes, config, store)
        labelled_nodes = store(
            _with_components(nodes.select("digest", "node", "rank"), labels)
        )
        representatives = labelled_nodes.groupBy("component").agg(
            F.min("rank").alias("keeper")
        )
        representatives = lookup_join(
            labelled_nodes, representatives, ["component"], "inner"
        ).select("digest", "keeper")
        result = lookup_join(
            sketches.drop("halves"), representatives, ["digest"]
        ).select(
            "key",
            "size",
            coalesce("keeper.doc_id", "key.doc_id").alias("component_id"),
            (coalesce("keeper.node", "node") == col("node")).alias("kept"),
        )
        return materialize(result, "components")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the `size`, `digest` and half keys of each row's shingle set, and assign a unique `node` ID.

    Rows with identical sets are later represented by the `node` of the first such row.
    """
    n_collections = compute_min_collections(config.threshold, config.miss_probability)

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, config.shingle_words)
        digests = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        )
        columns = [
            shingle_sets.sizes,
            digests,
            _to_list_array(shingle_sets.half_keys(n_collections)),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "halves"])

    sketch_col = apply_text_udf(
        sketch_batch, "size long, digest binary, halves array<long>", "text"
    ).alias("sketch")
    sketches = repartition_for_parallelism(docs.select("doc_id", "text")).select(
        _key(), sketch_col
    )
    return sketches.select(
        "key", "sketch.*", monotonically_increasing_id().alias("node")
    )


def _label_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Compute the connected components of the graph of verified matches."""
    candidates = store(_with_shared_half_keys(nodes))
    candidate_keys = candidates.select("key", "node", "size").hint("shuffle_hash")
    texts = store(
        docs.select(_key(), "text")
        .join(candidate_keys, "key")
        .drop("key")
        .dropDuplicates(["node"])
    )

    edges = store(
        _verify_pairs(store(_pair_with_bucket_centres(candidates)), texts, config)
    )
    labels = connected_components(edges, min_passes=0)
    unresolved = _find_unresolved_nodes(
        store(_with_components(candidates.select("node", "halves"), labels))
    )
    pairs = store(
        _find_prefix_candidate_pairs(
            texts.join(unresolved.hint("shuffle_hash"), "node"), config, store
        )
    )
    new_edges = store(_verify_pairs(pairs, texts, config))
    return (
        labels
        if new_edges.isEmpty()
        else connected_components(edges.union(new_edges), min_passes=0)
    )


def _with_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Drop half keys that are unique to one node, and keep the nodes that have at least two left.

    A unique half key cannot produce a bucket collision, so most nodes need no bucket keys at all.
    """
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = lookup_join(
        half_keys,
        half_keys.groupBy("half").count().filter("count > 1"),
        ["half"],
        "inner",
    )
    tie_break = xxhash64("node") / 2.0**64
    per_node = shared_keys.groupBy("node").agg(
        sort_array(collect_list("half")).alias("halves"),
        (F.sum("count") + tie_break).alias("centrality"),
    )
    return per_node.filter(F.size("halves") > 1).join(
        nodes.select("node", "key", "size"), "node"
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    """Explode each node into one row per pair of half keys, hashed to a `bucket`."""
    exploded = candidates.select("*", posexplode("halves").alias("place", "first"))
    pairs = exploded.withColumn(
        "second", explode(F.slice("halves", col("place") + 2, F.size("halves")))
    )
    return pairs.withColumn("bucket", xxhash64("first", "second")).drop(
        "halves", "place", "first", "second"
    )


def _pair_with_bucket_centres(candidates: DataFrame) -> DataFrame:
    """Pair each node `a` with its most frequent bucket centre `b` other than itself, if there is one.

    A bucket's centre is the member whose half keys are most widely shared.
    """
    members = _explode_buckets(candidates.select("node", "centrality", "halves"))
    centres = members.groupBy("bucket").agg(
        max_by("node", "centrality").alias("centre")
    )
    node_centres = lookup_join(
        members.drop("centrality"), centres, ["bucket"], "inner"
    ).filter("node != centre")
    return (
        node_centres.groupBy("node", "centre")
        .count()
        .groupBy("node")
        .agg(max_by("centre", "count"))
        .toDF("a", "b")
    )


def _with_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_nodes = nodes.join(labels.toDF("node", "component"), "node", "left")
    return labelled_nodes.withColumn("component", coalesce("component", "node"))


def _find_unresolved_nodes(candidates: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket with a node from another component."""
    members = _explode_buckets(candidates)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return (
        lookup_join(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "component")
        .distinct()
    )


def _find_prefix_candidate_pairs(
    nodes: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Generate cross-component candidate pairs `(a, b)` using prefix and positional filtering.

    With shingles sorted rarest first, the overlap of two sets is bounded by the number of shingles either has from
    their first common shingle onward. A text with enough unique content therefore produces no candidates, however
    many others quote the same passage (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    """
    prefixes = store(_compute_prefixes(nodes, config, store))
    entry = struct("size", "node", "component", "remaining", "parity")
    size = col("size")
    remaining = col("remaining")
    in_main = col("in_main")
    # The `from_main` join key prevents members of a shingle's largest component from being joined to each other.
    smaller = prefixes.filter(config.is_met(remaining, size, size))
    smaller = smaller.select("shingle", in_main.alias("from_main"), entry.alias("b"))
    probe_keys = when(in_main, lit([False])).otherwise(lit([False, True]))
    larger = prefixes.select(
        "shingle", explode(probe_keys).alias("from_main"), entry.alias("a")
    )

    a, b = col("a"), col("b")
    hamming_distance = sum(
        bit_count(a["parity"][i].bitwiseXOR(b["parity"][i]))
        for i in range(PARITY_WORDS)
    )
    max_overlap = least(
        a["remaining"],
        b["remaining"],
        shiftright(a["size"] + b["size"] - hamming_distance, 1),
    )
    pairs = lookup_join(larger, smaller, ["shingle", "from_main"], "inner").filter(
        (a["component"] != b["component"])
        & ((a["size"] > b["size"]) | (a["size"] == b["size"]) & (a["node"] > b["node"]))
        & config.is_met(max_overlap, a["size"], b["size"])
    )
    return pairs.select(a["node"].alias("a"), b["node"].alias("b")).distinct()


def _compute_prefixes(
    nodes: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest one it shares with a matching node.

    Only shingles that occur in multiple components are considered; `remaining` counts them from the current one onward.
    """

    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, config.shingle_words)
        shingles = pa.ListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [shingles, _to_list_array(shingle_sets.parities())], ["shingles", "parity"]
        )

    set_col = apply_text_udf(
        shingle_batch, "shingles array<long>, parity array<long>", "text"
    )
    sets_df = store(
        nodes.withColumn("set", set_col).select("node", "component", "size", "set.*")
    )
    with_component_size = lookup_join(
        sets_df,
        sets_df.groupBy("component").agg(count("*").alias("members")),
        ["component"],
        "inner",
    )
    cross_component_shingles = (
        with_component_size.select(
            "component", "members", explode("shingles").alias("shingle")
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            max_by("component", "members").alias("main"),
            (F.min("component") != F.max("component")).alias("bridges"),
        )
        .filter("bridges")
    )
    node_shingles = sets_df.select("node", explode("shingles").alias("shingle"))
    node_shingles = lookup_join(
        node_shingles, store(cross_component_shingles), ["shingle"], "inner"
    )
    rarest_first = sort_array(collect_list(struct("holders", "shingle", "main"))).alias(
        "ordered"
    )
    ordered = (
        node_shingles.groupBy("node")
        .agg(rarest_first, count("*").alias("count"))
        .join(sets_df.drop("shingles"), "node")
    )
    entries = ordered.select(
        "*", posexplode("ordered").alias("place", "entry")
    ).withColumns(
        {
            "remaining": col("count") - col("place"),
            "in_main": col("entry.main") == col("component"),
        }
    )
    entries = entries.filter(
        config.is_met(col("remaining"), col("size"), col("remaining"))
    )
    return entries.select(
        "entry.shingle", "in_main", "size", "node", "component", "remaining", "parity"
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold. The input may be heavily skewed on `b`."""

    def count_shared_shingles(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        shingle_sets = list(
            ShingleSets.of(pa.concat_arrays([texts_a, texts_b]), config.shingle_words)
        )
        set_pairs = zip(
            shingle_sets[: len(texts_a)], shingle_sets[len(texts_a) :], strict=True
        )
        return pa.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs],
            pa.int64(),
        )

    def select_side(side: str) -> DataFrame:
        return texts.select("node", "size", "text").toDF(
            side, f"size_{side}", f"text_{side}"
        )

    with_text_a = pairs.hint("shuffle_hash").join(select_side("a"), "a")
    with_texts = lookup_join(
        with_text_a, select_side("b"), ["b"], "inner", find_hot_keys(pairs, ["b"])
    )
    with_overlap = with_texts.withColumn(
        "shared", apply_text_udf(count_shared_shingles, "long", "text_a", "text_b")
    )
    return with_overlap.filter(
        config.is_met(col("shared"), col("size_a"), col("size_b"))
    ).select("a", "b")


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        matrix.shape[1] * np.arange(len(matrix) + 1), matrix.ravel()
    )
