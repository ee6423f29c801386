import math

import numpy as np
import pytest

from tests.comparison import assert_same_table, sorted_rows
from tests.llm.corpora import (
    run_corpus_sql,
    reference_connected_components,
    with_conflicting_columns,
)
from winnowry.llm import queries, queries_sql
from winnowry.llm.embedding_dedup import embedding_components
from winnowry.llm.hnsw import Graph
from winnowry.llm.shard_search import SearchPolicy, link_shards

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_test_vectors(count):
    """Generate random vectors with near-threshold pairs, a chain, duplicates and two clusters."""
    rng = np.random.default_rng(0)
    base = l2_normalize(rng.normal(size=(count, 48)))
    chain = [base[0]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    centers = np.stack([base[1], make_vectors_at_cosine(rng, base[1], 0.94)]).repeat(
        120, axis=0
    )
    parts = [
        base,
        chain[1:],
        base[2:5].repeat(3, axis=0),
        make_vectors_at_cosine(rng, centers, 0.995),
    ]
    parts += [
        make_vectors_at_cosine(rng, base[10:210], 0.9301),
        make_vectors_at_cosine(rng, base[210:310], 0.9299),
    ]
    return rng.permutation(np.vstack(parts))


def reference_adjacency_matrix(vectors):
    return (vectors @ vectors.T >= 0.93) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("shard_size", [500, 16_384])
def test_links_match_brute_force_within_recall_tolerance(
    spark, no_broadcasts, shard_size
):
    vectors = make_test_vectors(1200)
    rows = [(i, (vector * (1 + i % 2)).tolist(), 7) for i, vector in enumerate(vectors)]
    result = embedding_components(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), shard_size=shard_size
    )
    ids, n_links, component_ids, is_kept = map(np.array, zip(*sorted_rows(result)))
    adjacency = reference_adjacency_matrix(vectors)
    expected = np.array(
        reference_connected_components(len(vectors), np.argwhere(adjacency).tolist())
    )
    assert (n_links <= adjacency.sum(axis=1)).all() and (
        expected[component_ids] == expected
    ).all()
    has_links = adjacency.any(axis=1)
    assert (n_links == adjacency.sum(axis=1))[has_links].mean() >= 0.98
    assert (component_ids == expected)[has_links].mean() >= 0.98
    assert (is_kept == (ids == component_ids)).all()


def test_beam_width_increases_for_low_quality_graph():
    vectors = make_test_vectors(3000)
    weights = np.ones(len(vectors), np.int64)
    policy = SearchPolicy(first_beam=1)
    high_quality, low_quality = (
        link_shards(
            Graph.build(vectors, degree, beam_width), vectors, weights, 0.93, policy
        )
        for degree, beam_width in ((16, 48), (4, 6))
    )
    assert 1 < high_quality.beam < low_quality.beam and high_quality.beam <= 128
    for links in (high_quality, low_quality):
        assert links.audited_recall >= 0.99
        assert (
            links.partners == reference_adjacency_matrix(vectors).sum(axis=1)
        ).mean() >= 0.99


def test_hnsw_layer_structure_and_serialization_round_trip():
    vectors = make_test_vectors(400)
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [969, 60, 3]
    for layer, loaded in zip(
        graph.layers, Graph.load(vectors, graph.dump()).layers, strict=True
    ):
        assert (layer == loaded).all() and layer.max() < len(layer)
        for node, neighbors in enumerate(layer):
            valid_ids = neighbors[neighbors >= 0].tolist()
            assert (
                valid_ids
                and node not in valid_ids
                and len(set(valid_ids)) == len(valid_ids)
            )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
        (24, [1e300, 1e299], 1),
        (25, [1e-300, 0.0], 1),
        (25, [1e-300, 0.0], 1),
        (None, [2.0, 0.1], 1),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "node", "vector", "kept"
    )
    singletons = [(i, 0, i, True) for i in (*range(12), 20, 21, 22, 23)]
    cluster = [(24, 3, 24, True), (25, 3, 24, False), (25, 3, 24, False)]
    assert sorted_rows(embedding_components(df)) == [
        (None, 3, 24, False),
        *singletons,
        *cluster,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_components(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).count() == 0
    )


def test_query_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(queries_sql.EMBEDDING_DUPLICATES, small_dir)
    assert_same_table(
        queries.embedding_duplicates(spark, small_dir).toArrow(), expected
    )
