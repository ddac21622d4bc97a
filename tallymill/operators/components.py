"""Grouping members that are connected through shared values, over any number of steps."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallymill.operators.skew import lookup_join
from tallymill.sources.scratch import materialize

# Once contraction has left no more edges than this, one task finishes faster than further shuffles would.
MAX_UNION_FIND_EDGES = 200_000


def assign_components(
    rows: DataFrame,
    member: str,
    links: DataFrame,
    remainder_edges: int = MAX_UNION_FIND_EDGES,
) -> DataFrame:
    """Add a `component` to `rows` that is equal exactly for members joined by a chain of links.

    `links` holds `(member, link)`; two members are linked if they share a non-null link. A link's members
    are tied to its smallest member rather than to each other, so edges grow linearly with the input.
    """
    memberships = links.select(col(member).alias("a"), "link").dropna()
    shared = (
        memberships.groupBy("link")
        .agg(F.min("a").alias("b"), F.max("a").alias("greatest"))
        .filter(col("b") != col("greatest"))
        .drop("greatest")
    )
    # Most links have a single member. Once stored, the shared ones are known to be few and can be broadcast.
    edges = lookup_join(
        memberships, materialize(shared, "links"), ["link"], "inner"
    ).select("a", "b")
    labels = connected_components(edges, remainder_edges).toDF(member, "component")
    return lookup_join(rows, labels, [member]).withColumn(
        "component", coalesce("component", member)
    )


def connected_components(
    edges: DataFrame, remainder_edges: int = MAX_UNION_FIND_EDGES, min_passes: int = 1
) -> DataFrame:
    """`(vertex, label)` for the vertices that undirected edges `(a, b)` join to another vertex.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each pass merges every vertex into its neighbour with the least hash. The graph shrinks by a
    constant factor per pass, so even a long chain takes a logarithmic number of passes. After `min_passes`,
    contraction stops as soon as at most `remainder_edges` are left.
    """
    edges = materialize(_simplify_edges(edges), "edges")
    merges = []
    while len(merges) < min_passes or (remaining := edges.count()) > remainder_edges:
        merges.append(
            materialize(_min_neighbour_labels(edges, seed=len(merges)), "merges")
        )
        edges = materialize(_contract_edges(edges, merges[-1]), "edges")

    labels = edges.toDF("vertex", "label")
    if remaining:
        labels = edges.coalesce(1).mapInArrow(_label_with_union_find, labels.schema)
    elif merges:
        labels = merges.pop()
    for earlier in reversed(merges):
        followed = lookup_join(earlier, labels.toDF("label", "final"), ["label"])
        labels = materialize(
            followed.select("vertex", coalesce("final", "label").alias("label")),
            "labels",
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Each edge once, without loops."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    a, b = (
        struct(xxhash64(lit(seed), end).alias("rank"), col(end).alias("label"))
        for end in "ab"
    )
    offers = edges.select(
        explode(array("a", "b")).alias("vertex"), least(a, b).alias("offer")
    )
    return offers.groupBy("vertex").agg(F.min("offer")["label"].alias("label"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    for end in "ab":
        labelled = lookup_join(edges, merges.toDF(end, "label"), [end], "inner")
        edges = labelled.withColumn(end, col("label")).drop("label")
    return _simplify_edges(edges)


def _label_with_union_find(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Union-find over the few edges that contraction has left."""
    parent: dict = {}

    def root(vertex):
        while parent.setdefault(vertex, vertex) != vertex:
            parent[vertex] = parent[parent[vertex]]
            vertex = parent[vertex]
        return vertex

    edges = pa.Table.from_batches(batches)
    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist(), strict=True):
        parent[root(a)] = root(b)
    vertices = list(parent)
    columns = [
        pa.array(values, edges["a"].type)
        for values in (vertices, [root(v) for v in vertices])
    ]
    yield pa.record_batch(columns, names=["vertex", "label"])
