"""Near-duplicate embedding detection using one HNSW index per shard.

Exact duplicates are merged first. Each label's distinct vectors are hash-partitioned into shards of
bounded size, and each shard is indexed once. Every index is then queried with its own vectors and
with those of every later shard of the same label, one task per shard pair. A task returns match
counts and one edge per vector instead of all matching pairs, and the edges are merged into
connected components.

The number of tasks is quadratic in the number of shards per label. For billions of vectors, use a
coarse cluster ID as the label, as is usual in semantic deduplication.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import ceil_div, div
from winnowry.llm.components import connected_components, with_component
from winnowry.llm.hnsw import Graph
from winnowry.llm.shard_search import SearchPolicy, link_shards
from winnowry.operators.joins import lookup
from winnowry.operators.partitioning import repartition_by_keys
from winnowry.workspace import materialize

# Limit on vector elements per shard, so higher-dimensional vectors get fewer rows per shard.
_ELEMENTS_PER_SHARD = 1 << 23

_SPACE_KEYS = ["label", "dimensions"]
_SHARDS_SCHEMA = (
    "space long, shard long, shards long,"
    " nodes binary, weights binary, vectors binary, graph binary"
)
_MATCHES_SCHEMA = "node long, partners long, root long"


def embedding_components(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    shard_size: int = 16_384,
    policy: SearchPolicy = SearchPolicy(),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Reads ``vec_id, embedding, label`` and returns ``vec_id, n_links, component_id, kept``.

    Two vectors with the same label and dimension match if their double-precision cosine similarity
    is at least ``threshold``. There are no false positives, and ``policy`` bounds the false
    negative rate. ``component_id`` is the smallest ID in the component, and that row is ``kept``.

    Rows with a null label, or a vector that is null, empty, zero or has a null or non-finite
    element, match nothing. Duplicate rows match each other and are all returned. A row with a null
    ID can match, but never determines a component's ID and is kept only if all IDs in its component
    are null. Other columns are ignored. Empty input produces empty output.
    """
    if not -1 <= threshold <= 1 or shard_size < 1:
        raise ValueError("need a threshold from -1 to 1 and a positive shard size")
    vector = F.col("embedding").cast("array<double>")
    df = embeddings.select(F.col("vec_id").cast("long"), "label", vector)
    df = df.toDF("vec_id", "label", "vector")
    is_valid = F.coalesce(
        F.col("label").isNotNull() & _is_finite_nonzero("vector"), F.lit(False)
    )
    distinct_df = materialize(
        df.filter(is_valid)
        .groupBy("label", "vector")
        .agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    matches = materialize(
        _search_shard_pairs(
            materialize(_build_sharded_index(distinct_df, shard_size)),
            threshold,
            policy,
        )
    )
    components = connected_components(matches.select("node", "root"))
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    nodes = with_component(distinct_df.select("node", "weight", "first_id"), components)
    component_ids = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count("*").alias("members")
    )
    n_links = F.coalesce("partners", F.lit(0)) + F.col("weight") - 1
    node_results = (
        lookup(
            nodes.join(match_counts, "node", "left"),
            component_ids,
            ["component"],
            weight=F.col("members"),
        )
        .select("node", n_links.alias("n_links"), "component_id")
        .join(distinct_df, "node")
    )
    valid_df = lookup(
        df.filter(is_valid), node_results, ["label", "vector"], weight=F.col("weight")
    )
    invalid_df = df.filter(~is_valid).select("vec_id", F.lit(0).cast("long"), "vec_id")
    result = valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = F.forall(vector_col, lambda x: F.abs(x) <= sys.float_info.max)
    return is_finite & F.exists(vector_col, lambda x: x != 0)


def _build_sharded_index(distinct_df: DataFrame, shard_size: int) -> DataFrame:
    """Shard and index the vectors, returning one row per shard.

    Vectors are compared within a space (same label and dimension), identified by its smallest node.
    """
    vectors = distinct_df.withColumn("dimensions", F.size("vector"))
    max_vectors = div(F.lit(_ELEMENTS_PER_SHARD), F.col("dimensions")) + 1
    spaces = vectors.groupBy(*_SPACE_KEYS).agg(
        F.min("node").alias("space"),
        F.count("*").alias("members"),
        ceil_div(F.count("*"), F.least(F.lit(shard_size), max_vectors)).alias("shards"),
    )
    sharded_df = lookup(vectors, spaces, _SPACE_KEYS, weight=F.col("members")).select(
        *("space", "shards", "node", "weight", "vector"),
        F.xxhash64("vector").alias("order"),
        F.pmod(F.xxhash64("vector"), "shards").alias("shard"),
    )
    return (
        repartition_by_keys(sharded_df, "space", "shard")
        .groupBy("space", "shard")
        .applyInArrow(_build_shard_index, _SHARDS_SCHEMA)
    )


def _build_shard_index(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("order")
    vectors = (
        shard["vector"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow in the L2 norm.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return pa.table(
        {
            **{name: shard[name][:1] for name in ("space", "shard", "shards")},
            "nodes": [shard["node"].to_numpy().tobytes()],
            "weights": [shard["weight"].to_numpy().tobytes()],
            "vectors": [vectors.tobytes()],
            "graph": [Graph.build(vectors).dump()],
        }
    )


def _search_shard_pairs(
    shards: DataFrame, threshold: float, policy: SearchPolicy
) -> DataFrame:
    """Search every pair of shards within a space for matches, including self-pairs."""
    other_shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    replicated_df = shards.withColumn("partner", other_shard).withColumns(
        {
            "indexed": F.least("shard", "partner"),
            "asking": F.greatest("shard", "partner"),
            "graph": F.when(F.col("shard") <= F.col("partner"), F.col("graph")),
        }
    )
    keys = ("space", "indexed", "asking")
    shard_pairs = repartition_by_keys(replicated_df, *keys).groupBy(*keys)
    return shard_pairs.applyInArrow(
        lambda pair: _link_shard_pair(pair, threshold, policy), _MATCHES_SCHEMA
    )


def _link_shard_pair(
    shard_pair: pa.Table, threshold: float, policy: SearchPolicy
) -> pa.Table:
    shard_pair = shard_pair.sort_by("shard")
    nodes, weights, vectors = (
        np.frombuffer(b"".join(shard_pair[name].to_pylist()), dtype)
        for name, dtype in (
            ("nodes", np.int64),
            ("weights", np.int64),
            ("vectors", np.float64),
        )
    )
    vectors = vectors.reshape(len(nodes), -1)
    num_indexed = len(shard_pair["nodes"][0].as_buffer()) // nodes.itemsize
    graph = Graph.load(vectors[:num_indexed], shard_pair["graph"][0].as_py())
    links = link_shards(graph, vectors, weights, threshold, policy)
    matches = pa.table(
        {"node": nodes, "partners": links.partners, "root": nodes[links.root]}
    )
    return matches.filter(links.partners > 0)
