from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from winnowry.llm import jaccard_join, queries, queries_sql
from winnowry.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)


def reference_shingles(text, width=5):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_jaccard_components(texts, width=5, threshold_pct=75):
    shingle_sets = [reference_shingles(text, width) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    roots = corpora.reference_connected_components(len(texts), edges)
    return [
        (i, len(shingles), root)
        for i, (shingles, root) in enumerate(zip(shingle_sets, roots))
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.integers(len(words), size=num_edits):
        words[i] = f"edit{rng.integers(10**6)}"
    return " ".join(words)


def test_duplicates_chains_and_shared_passages_match_brute_force(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    base = prose(rng, 120)
    passage = prose(rng, 60)
    chain = [prose(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *(text and text.upper() for text in EDGE_CASE_TEXTS),
        *chain,
    ]
    texts += [
        apply_random_edits(rng, base, num_edits)
        for num_edits in rng.integers(1, 6, 120)
    ]
    texts += [f"{passage} {prose(rng, length)}" for length in rng.integers(1, 30, 80)]
    texts = [texts[i] for i in rng.permutation(len(texts))]
    result = jaccard_components(documents(spark, texts), block_bytes=20_000)
    assert sorted_rows(result) == reference_jaccard_components(texts)


@pytest.mark.parametrize(("width", "percent"), [(1, 75), (2, 40)])
def test_densely_overlapping_random_texts_match_brute_force(spark, width, percent):
    rng = np.random.default_rng(width)
    alphabet = list("abcdefghijklmnopqr"[: 18 // width])
    texts = [" ".join(rng.choice(alphabet, rng.integers(3, 14))) for _ in range(400)]
    result = jaccard_components(
        documents(spark, texts), width=width, threshold=percent / 100
    )
    expected = reference_jaccard_components(texts, width, percent)
    assert sorted_rows(result) == expected
    assert 50 < len({root for _, _, root in expected}) < 390


def test_returns_all_links_between_distinct_texts(spark):
    rng = np.random.default_rng(0)
    base = prose(rng, 100)
    texts = [base, base.upper(), None, None] + [
        apply_random_edits(rng, base, 1 + n % 3) for n in range(40)
    ]
    shingle_sets = {i: reference_shingles(texts[i]) for i in (0, *range(4, 44))}
    pairs = [
        (i, j, len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
    ]
    links, membership = jaccard_links(documents(spark, texts))
    assert sorted_rows(links) == [pair for pair in pairs if pair[2] >= 0.75]
    assert sorted_rows(membership) == [(i, 0 if i == 1 else i) for i in range(44)]


def test_similarity_threshold_is_inclusive(spark):
    text_specs = zip("aabb", (100, 75, 100, 74))
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size + 4)) for prefix, size in text_specs
    ]
    result = jaccard_components(documents(spark, texts))
    assert sorted_rows(result, "component_id") == [(0,), (0,), (2,), (3,)]


def test_large_component_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original = jaccard_join._passing_all_orders

    def record_pair_count(pairs, sets):
        pair_counts.append(pairs.count())
        return original(pairs, sets)

    monkeypatch.setattr(jaccard_join, "_passing_all_orders", record_pair_count)
    rng = np.random.default_rng(0)
    base, filler = prose(rng, 150), prose(rng, 200)
    # The last text contains the full base text, so it looks like a hub, but matches no variant.
    texts = (
        [apply_random_edits(rng, base, 1) for _ in range(1000)]
        + [filler] * 1500
        + [f"{base} {filler}"]
    )
    result = jaccard_components(documents(spark, texts))
    assert set(sorted_rows(result, "component_id")) == {(0,), (1000,), (2500,)}
    assert sum(pair_counts) < 5000


def test_skewed_token_is_spread_across_partitions(spark, no_broadcasts, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    members = spark.range(4000).selectExpr(
        "bigint(id >= 3990) as token",
        "id as node",
        "99L as size",
        "99L as room",
        "id as component",
    )
    unresolved = jaccard_join._find_unresolved_buckets(members, 0)
    partition_sizes = [
        n for _, n in unresolved.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2400


def test_keeps_one_row_per_group_and_preserves_columns(spark, no_broadcasts):
    text, other = "a b c d e f g h i j k l", "m n o p"
    rows = [
        (5, text),
        (5, text),
        (7, text + " m"),
        (None, text),
        (None, other),
        (None, other),
    ]
    rows += [(1, None), (1, None), (2, ""), (3, ""), (7, "same id, other text")]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "node", "text_key", "goes", "component_id"
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated, "doc_id", "text") == [
        rows[i] for i in (4, 6, 8, 9, 0, 10)
    ]
    result = sorted_rows(jaccard_components(docs))
    assert result[:3] == [(None, 1, None), (None, 1, None), (None, 8, 5)] and len(
        result
    ) == len(rows)


def test_empty_input_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = corpora.run_corpus_sql(queries_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_table(
        queries.near_duplicate_groups(spark, medium_dir).toArrow(), expected
    )
