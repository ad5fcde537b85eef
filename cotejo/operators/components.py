"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass maps every node to a representative: the minimum of itself and its neighbours under some ordering.
Passes repeat until no edges remain. A new random ordering is expected to eliminate a constant fraction of the
nodes regardless of graph topology, so long chains take only O(log n) passes. Each ordering is reused for a few
passes, because the first leaves stars around its lowest nodes and the next collapses those stars entirely.
Every pass is materialized, which also truncates the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cotejo.operators.joins import lookup
from cotejo.sources.scratch import materialize

PASSES_PER_ORDER = 3


def build_star_edges(memberships: DataFrame) -> DataFrame:
    """Connect each `node` to the lowest node sharing its `link`, which avoids generating all pairs.

    `memberships` must be materialized.
    """
    hubs = memberships.groupBy("link").agg(
        F.min("node").alias("peer"), F.max("node").alias("highest")
    )
    shared_links = hubs.filter(col("peer") != col("highest")).drop("highest")
    return _normalize_edges(lookup(memberships, shared_links, ["link"], "inner"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` (its lowest node) and component `size` for each node in the (`node`, `peer`) edges."""
    labels = component_labels(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup(labels, components, ["label"]).drop("label")


def component_labels(edges: DataFrame) -> DataFrame:
    """Return a materialized mapping from each `node` to its `label`, a representative node of its component."""
    edges = materialize(edges)
    mappings = [_contraction_targets(edges, 0)]
    while not (edges := _contract_edges(edges, mappings[-1])).isEmpty():
        mappings.append(_contraction_targets(edges, len(mappings) // PASSES_PER_ORDER))

    labels = mappings.pop().withColumnRenamed("target", "label")
    for mapping in reversed(mappings):
        propagated = lookup(
            mapping, labels.withColumnRenamed("node", "target"), ["target"]
        )
        labels = materialize(
            propagated.select("node", coalesce("label", "target").alias("label"))
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("node", "peer").alias("node"),
        greatest("node", "peer").alias("peer"),
    ]
    return edges.filter(col("node") != col("peer")).select(endpoints).distinct()


def _contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its contraction `target`.

    Seed 0 uses the natural node order, because input edges often form stars around the lowest node.
    """
    endpoints = edges.select(array("node", "peer").alias("ends"))
    neighbours = endpoints.withColumn("node", explode("ends")).withColumn(
        "target", explode("ends")
    )
    min_target = (
        F.min(struct(xxhash64(lit(seed), "target"), "target"))["target"]
        if seed
        else F.min("target")
    )
    return materialize(neighbours.groupBy("node").agg(min_target.alias("target")))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    node_mapped = lookup(edges, mapping, ["node"]).select(
        col("peer").alias("node"), col("target").alias("peer")
    )
    both_mapped = lookup(
        node_mapped, mapping, ["node"], like=edges.select(col("peer").alias("node"))
    )
    return materialize(
        _normalize_edges(both_mapped.select(col("target").alias("node"), "peer"))
    )
