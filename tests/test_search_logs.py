"""Tests for running search logs against an index sharded by sentence."""

import random
from itertools import combinations
from math import log

import pytest

from tests.comparison import sorted_rows, sum_shuffle_metric
from winnowry.operators import search, shards
from winnowry.operators.index import InvertedIndex, build_index
from winnowry.sources.index_files import save_index
from winnowry.streaming.text import SearchRequestJob

# A synthetic corpus in which every search has hundreds of hits.
WORDS = "abcdefghijkl"
SENTENCES = [
    (n, n * n // 200_000, random.Random(n).choices(WORDS, k=9)) for n in range(3000)
]
SEARCHES = [*map(list, combinations(WORDS, 2)), ["a"], ["a", "b", "c", "d"]]
N_POSTINGS = sum(len(set(tokens)) for _, _, tokens in SENTENCES)


@pytest.fixture
def index(spark, set_conf, no_broadcasts) -> InvertedIndex:
    set_conf("spark.sql.adaptive.enabled", "false")
    schema = "sent_id long, doc_id long, tokens array<string>"
    return build_index(spark.createDataFrame(SENTENCES, schema))


@pytest.fixture
def shuffled_rows(monkeypatch) -> list[int]:
    """Record the number of rows shuffled to answer the distinct searches in each log."""
    counts, original = [], search._hand_out

    def record_shuffled_rows(requests, searches, answers, how):
        counts.append(sum_shuffle_metric(answers))
        return original(requests, searches, answers, how)

    monkeypatch.setattr(search, "_hand_out", record_shuffled_rows)
    return counts


def make_search_log_df(spark, searches: list[list[str]]):
    return spark.createDataFrame(
        list(enumerate(searches)), "request_id long, terms array<string>"
    )


def test_streaming_search_does_not_shuffle_hits(spark, index, shuffled_rows, tmp_path):
    save_index(index, str(tmp_path / "index"))
    job = SearchRequestJob(spark, str(tmp_path / "job"), str(tmp_path / "index"))
    answers = job.changes(make_search_log_df(spark, SEARCHES), 0)
    expected = []
    for request_id, terms in enumerate(SEARCHES):
        sent_ids, doc_ids, _ = zip(
            *(row for row in SENTENCES if set(terms) <= set(row[2]))
        )
        expected.append(
            (request_id, len(sent_ids), len(set(doc_ids)), sent_ids[0], sent_ids[-1])
        )
    assert sorted_rows(answers) == expected
    assert shuffled_rows[0] < 2 * N_POSTINGS


def test_ranking_does_not_shuffle_hits(spark, index, shuffled_rows):
    ranked = search.rank_requests(index, make_search_log_df(spark, SEARCHES), k=3)
    idf = {
        w: log(len(SENTENCES) / (1 + sum(w in row[2] for row in SENTENCES)))
        for w in WORDS
    }
    expected = []
    for request_id, terms in enumerate(SEARCHES):
        hits = sorted(
            (
                -round(sum(tokens.count(t) / len(tokens) * idf[t] for t in terms), 9),
                sent_id,
            )
            for sent_id, _, tokens in SENTENCES
            if set(terms) <= set(tokens)
        )
        expected += [(request_id, rank, hit[1]) for rank, hit in enumerate(hits[:3], 1)]
    assert sorted_rows(ranked, "request_id", "place", "sent_id") == expected
    assert shuffled_rows[0] < 2 * N_POSTINGS


def test_score_ties_at_nine_decimals_are_broken_by_position_within_shard(spark):
    postings = spark.range(400).selectExpr(
        "'a' term", "id sent_id", "0L doc_id", "id / 1e14 tf"
    )
    ranked = search.rank_requests(
        InvertedIndex(postings, 1000), make_search_log_df(spark, [["a"]]), k=2
    )
    assert sorted_rows(ranked, "place", "sent_id") == [(1, 0), (2, 1)]


def test_shuffle_size_grows_slowly_with_log_size(
    spark, index, shuffled_rows, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    for n_terms in 1, 3:
        search.answer_requests(
            index, make_search_log_df(spark, [*map(list, combinations(WORDS, n_terms))])
        )
    short_log_shuffled, long_log_shuffled = shuffled_rows
    assert long_log_shuffled < 1.5 * short_log_shuffled


@pytest.mark.parametrize("answer", [search.answer_requests, search.rank_requests])
def test_searches_are_not_shuffled_once_per_shard(
    spark, index, shuffled_rows, monkeypatch, answer
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    two_shard_result = sorted_rows(answer(index, make_search_log_df(spark, SEARCHES)))
    monkeypatch.setattr(shards, "_POSTINGS_PER_SHARD", N_POSTINGS // 20 + 1)
    assert (
        sorted_rows(answer(index, make_search_log_df(spark, SEARCHES)))
        == two_shard_result
    )
    assert shuffled_rows[1] - shuffled_rows[0] < len(SEARCHES)


def test_search_blocks_count_documents_across_shards_and_id_gaps(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(shards, "_POSTINGS_PER_SHARD", 700)
    monkeypatch.setattr(shards, "_TERMS_PER_BLOCK", 50)
    sentences = SENTENCES[:100] + SENTENCES[400:]
    schema = "sent_id long, doc_id long, tokens array<string>"
    searches = [*SEARCHES, list("abcdefg")]
    expected = []
    for request_id, terms in enumerate(searches):
        sent_ids, doc_ids, _ = zip(
            *(row for row in sentences if set(terms) <= set(row[2]))
        )
        expected.append(
            (request_id, len(sent_ids), len(set(doc_ids)), sent_ids[0], sent_ids[-1])
        )
    index = build_index(spark.createDataFrame(sentences, schema))
    assert (
        sorted_rows(search.answer_requests(index, make_search_log_df(spark, searches)))
        == expected
    )
