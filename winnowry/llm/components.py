"""Distributed connected components for graphs that do not fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators.joins import lookup
from winnowry.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, component`` rows for an edge list of two long columns.

    A component's ID is its smallest node. That node is omitted from the output, as are isolated
    nodes. Large-star and small-star steps alternate (Kiveris et al., 2014) until the graph is a
    star forest, which takes a logarithmic number of iterations. To handle skew, the edges of a
    high-degree node are aggregated or joined with a salt, never collected into one list.
    """
    edges = materialize(_contract_edges(input_edges))
    while not _is_star_forest(edges):
        edges = materialize(_contract_edges(_small_star(_large_star(edges))))
    return edges


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` by joining on ``node``; an unmatched node defaults to its own ID."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def local_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``num_nodes - 1``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (next_root := root[root])).any():
            root = next_root
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace the edges in each Arrow batch with a star forest that has the same connectivity."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.stack([column.to_numpy() for column in batch.columns])
            nodes, local_ids = np.unique(endpoints, return_inverse=True)
            centers = nodes[local_components(len(nodes), *local_ids.reshape(2, -1))]
            is_leaf = nodes != centers
            yield pa.record_batch(
                {"node": nodes[is_leaf], "component": centers[is_leaf]}
            )

    return edges.mapInArrow(contract_batches, "node long, component long")


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbors = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "lowest")
    )
    joined = lookup(edges, min_neighbors, ["component"], "left")
    return joined.select(
        "node", F.coalesce("lowest", "component").alias("component")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbors = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    other_edges = edges.join(min_neighbors, "node").filter(
        F.col("component") != F.col("lowest")
    )
    return min_neighbors.union(other_edges.select("component", "lowest")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    leaves = edges.select("node", F.lit(1).alias("is_leaf"))
    roles_by_node = leaves.union(edges.select("component", F.lit(0))).groupBy("node")
    is_invalid_leaf = (F.max("is_leaf") == 1) & (F.count("*") > 1)
    return (
        roles_by_node.agg(is_invalid_leaf.alias("tangled")).filter("tangled").isEmpty()
    )
