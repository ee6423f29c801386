"""Approximate similarity search between two shards of vectors, with recall checked on a sample."""

from dataclasses import dataclass

import numpy as np

from winnowry.llm.components import local_components
from winnowry.llm.hnsw import Graph

# HNSW graphs use float32, so relax the threshold to retain pairs that may still match in float64.
_SIMILARITY_TOLERANCE = 1e-4
_COMPARISON_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchPolicy:
    """Search settings. The beam width starts at ``first_beam`` and doubles until ``audit_size``
    sample queries reach the target ``recall`` against brute-force ground truth.
    """

    recall: float = 0.99
    first_beam: int = 16
    audit_size: int = 256


@dataclass(frozen=True)
class Links:
    """Each vector's total neighbor weight and the lowest index in its connected component."""

    partners: np.ndarray
    root: np.ndarray
    beam: int
    audited_recall: float


def link_shards(
    graph: Graph,
    vectors: np.ndarray,
    weights: np.ndarray,
    threshold: float,
    policy: SearchPolicy,
) -> Links:
    """Find similar pairs between the indexed vectors, which come first in ``vectors``, and the rest.

    If there are no other vectors, this is a self-join. Search results and the graph's own
    high-similarity edges form candidate groups. All pairs in a group are then verified in double
    precision, so a cluster larger than the beam width is still counted in full.
    """
    n_indexed = len(graph.vectors)
    query_offset = n_indexed if len(vectors) > n_indexed else 0
    indexed_vectors = vectors[:n_indexed]
    queries = vectors[query_offset:]
    rng = np.random.default_rng(0)
    source_ids, probes = _make_probe_queries(
        indexed_vectors, threshold, policy.audit_size, rng
    )
    sample_ids = query_offset + rng.permutation(len(queries))[: policy.audit_size]
    ground_truth = vectors[sample_ids] @ indexed_vectors.T >= threshold
    ground_truth &= sample_ids[:, None] != np.arange(n_indexed)
    edges = graph.close_edges(threshold - _SIMILARITY_TOLERANCE)
    cluster_ids = local_components(n_indexed, *edges)

    beam_width = policy.first_beam
    while beam_width < n_indexed:
        probe_ids, node_ids = graph.search(
            probes, beam_width, threshold - _SIMILARITY_TOLERANCE
        )
        recall = len(
            np.unique(
                probe_ids[cluster_ids[node_ids] == cluster_ids[source_ids[probe_ids]]]
            )
        ) / len(probes)
        if recall >= policy.recall:
            query_ids, node_ids = graph.search(
                queries, beam_width, threshold - _SIMILARITY_TOLERANCE
            )
            candidate_edges = np.hstack([edges, (query_offset + query_ids, node_ids)])
            group_ids = local_components(len(vectors), *candidate_edges)
            n_missed = np.count_nonzero(
                ground_truth & (group_ids[sample_ids, None] != group_ids[:n_indexed])
            )
            recall = min(recall, 1 - n_missed / max(np.count_nonzero(ground_truth), 1))
            if recall >= policy.recall:
                return Links(
                    *_verify_candidates(
                        vectors, weights, group_ids, n_indexed, threshold
                    ),
                    beam_width,
                    recall
                )
        beam_width *= 2
    # Fall back to brute force: a beam as wide as the shard would visit every vector anyway.
    single_group = np.zeros(len(vectors), np.int64)
    return Links(
        *_verify_candidates(vectors, weights, single_group, n_indexed, threshold),
        n_indexed,
        1.0
    )


def _make_probe_queries(
    indexed_vectors: np.ndarray,
    threshold: float,
    n_probes: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Generate worst-case queries whose similarity to a random indexed vector equals ``threshold``.

    They keep the recall estimate meaningful when real matches are too rare to appear in a sample.
    """
    source_ids = rng.integers(len(indexed_vectors), size=n_probes)
    source_vectors = indexed_vectors[source_ids]
    orthogonal = rng.normal(size=source_vectors.shape)
    orthogonal -= (
        source_vectors * np.einsum("nd,nd->n", orthogonal, source_vectors)[:, None]
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return (
        source_ids,
        threshold * source_vectors + np.sqrt(1 - threshold**2) * orthogonal,
    )


def _verify_candidates(
    vectors: np.ndarray,
    weights: np.ndarray,
    group_ids: np.ndarray,
    n_indexed: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare queries with the indexed vectors in their candidate group, in batches."""
    candidate_ids = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
    candidate_ids = candidate_ids[np.argsort(group_ids[candidate_ids], kind="stable")]
    node_ids = candidate_ids[candidate_ids < n_indexed]
    query_ids = (
        candidate_ids[candidate_ids >= n_indexed]
        if len(vectors) > n_indexed
        else node_ids
    )
    node_groups = group_ids[node_ids]
    node_vectors = vectors[node_ids]
    neighbor_weights = np.zeros(len(vectors), np.int64)
    roots = np.arange(len(vectors))
    for batch_start in range(0, len(query_ids), _COMPARISON_BATCH_SIZE):
        batch = query_ids[batch_start : batch_start + _COMPARISON_BATCH_SIZE]
        node_slice = slice(
            *np.searchsorted(
                node_groups, (group_ids[batch[0]], group_ids[batch[-1]] + 1)
            )
        )
        batch_nodes = node_ids[node_slice]
        is_match = vectors[batch] @ node_vectors[node_slice].T >= threshold
        is_match &= (group_ids[batch, None] == node_groups[node_slice]) & (
            batch[:, None] > batch_nodes
        )
        neighbor_weights[batch] += is_match @ weights[batch_nodes]
        neighbor_weights[batch_nodes] += weights[batch] @ is_match
        query_idx, node_idx = np.nonzero(
            is_match & (roots[batch, None] != roots[batch_nodes])
        )
        roots = local_components(
            len(vectors), roots[batch[query_idx]], roots[batch_nodes[node_idx]]
        )[roots]
    return neighbor_weights, roots
