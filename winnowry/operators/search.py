"""Searches for the sentences that hold all given terms.

Terms are compared exactly as given, so a capitalized, unknown or stop word finds nothing. Their
order and repeats do not matter, and a search without terms has no hits.
"""

from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import div
from winnowry.functions.text import idf, matching_searches
from winnowry.operators.index import InvertedIndex
from winnowry.operators.joins import lookup, apply_bloom_filter, collect_values_if_small
from winnowry.operators.ordering import with_running_total, top_k_per_group
from winnowry.operators.sentences import Analyzer, find_sentences_with_terms
from winnowry.operators.shards import Summarizer, summarize_hits
from winnowry.workspace import checkpoint

_SENTENCES_PER_STRETCH = 1_000_000
_SCORE_DECIMALS = 9

# Up to this many terms are pushed into the scan as a filter; more are joined.
PUSHED_TERMS = 200


def search_many(
    index: InvertedIndex, searches: Mapping[str, Collection[str]]
) -> DataFrame:
    """Answer a few named searches in one filtered scan: ``search_text, sent_id, doc_id``."""
    wanted = sorted({term for terms in searches.values() for term in terms})
    found = (
        index.postings.filter(F.col("term").isin(wanted))
        .groupBy("sent_id", "doc_id")
        .agg(F.collect_set("term").alias("terms"))
    )
    names = F.explode(matching_searches(F.col("terms"), searches))
    return found.select(names.alias("search_text"), "sent_id", "doc_id")


def search_all_terms(index: InvertedIndex, terms: Collection[str]) -> DataFrame:
    """The sentences that hold all terms, in ascending order: ``sent_id, doc_id``."""
    return search_many(index, {"": terms}).drop("search_text").orderBy("sent_id")


def with_hit_numbers(hits: DataFrame) -> DataFrame:
    """Add ``hit_no``, which counts the hits of each of `search_many` from 1 in corpus order."""
    stretch = div(F.col("sent_id"), _SENTENCES_PER_STRETCH)
    counted = with_running_total(hits, ["search_text"], "sent_id", F.lit(1), stretch)
    return counted.select(*hits.columns, (F.col("before") + 1).alias("hit_no"))


def search_with_scores(
    documents: DataFrame, analyzer: Analyzer, terms: Collection[str]
) -> DataFrame:
    """Search a corpus that has no index: ``sent_id, term, doc_id, tf, idf, tfidf`` of all hits."""
    wanted = sorted(set(terms))
    sentences, n_sentences = find_sentences_with_terms(documents, analyzer, wanted)
    mentioned = sentences.select(F.explode(F.array_distinct("found")).alias("term"))
    spread = dict(mentioned.groupBy("term").count().collect())
    dfs = [spread.get(term, 0) for term in wanted]

    df_of = F.map_from_arrays(
        F.lit(wanted).cast("array<string>"), F.lit(dfs).cast("array<long>")
    )
    occurrences = F.size("found") - F.size(F.array_remove("found", F.col("term")))
    return (
        sentences.filter(F.size(F.array_distinct("found")) == len(wanted))
        .withColumn("term", F.explode(F.array_distinct("found")))
        .select(
            "sent_id",
            "term",
            "doc_id",
            (occurrences / F.col("n_tokens")).alias("tf"),
            idf(n_sentences, df_of[F.col("term")]).alias("idf"),
        )
        .withColumn("tfidf", F.col("tf") * F.col("idf"))
    )


def answer_requests(index: InvertedIndex, requests: DataFrame) -> DataFrame:
    """Answer a log of searches ``request_id, terms``, one row for every request.

    The columns are ``n_hits``, ``n_documents``, ``first_sent_id`` and ``last_sent_id``.
    """
    requests = _normalize_requests(requests)
    searches = _deduplicate_searches(requests)
    id_type = dict(index.postings.dtypes)["doc_id"]
    schema = f"n_hits bigint, low bigint, high bigint, n_inner bigint, outer array<{id_type}>"
    counts = _summarize_shards(
        index, searches, "doc_id", _count_hits, _merge_counts, schema
    )
    n_outer = F.size(F.array_distinct(F.flatten(F.collect_list("outer"))))
    totals = counts.groupBy("search_id").agg(
        F.sum("n_hits").alias("n_hits"),
        (F.sum("n_inner") + n_outer).alias("n_documents"),
        F.min("low").alias("first_sent_id"),
        F.max("high").alias("last_sent_id"),
    )
    return _hand_out(requests, searches, totals, "left").fillna(
        0, ["n_hits", "n_documents"]
    )


def rank_requests(index: InvertedIndex, requests: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best hits of every logged search: ``request_id, place, sent_id, score``.

    A score is the summed TF-IDF of the search terms. Scores equal to nine decimals go by position.
    """
    requests = _normalize_requests(requests)
    searches = _deduplicate_searches(requests)
    schema = "sent_id bigint, score double"
    keep_leading = partial(_top_k_candidates, k=k)
    leading = _summarize_shards(
        index, searches, "tf", keep_leading, keep_leading, schema
    )
    order = [F.round("score", _SCORE_DECIMALS).desc(), "sent_id"]
    best = (
        top_k_per_group(leading, ["search_id"], order, k)
        .groupBy("search_id")
        .agg(F.collect_list(F.struct("place", "sent_id", "score")).alias("hits"))
    )
    return _hand_out(requests, searches, best, "inner").select(
        "request_id", F.inline("hits")
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    terms = F.sort_array(F.array_distinct("terms")).alias("terms")
    return requests.select("request_id", terms).distinct()


def _deduplicate_searches(requests: DataFrame) -> DataFrame:
    """Each answerable set of terms once, however often it was asked for."""
    answerable = (F.size("terms") > 0) & F.forall("terms", F.isnotnull)
    return checkpoint(
        requests.filter(answerable)
        .groupBy("terms")
        .agg(F.min("request_id").alias("search_id"), F.count("*").alias("n_requests"))
    )


def _hand_out(
    requests: DataFrame, searches: DataFrame, answers: DataFrame, how: str
) -> DataFrame:
    by_terms = searches.join(answers, "search_id")
    answered = lookup(requests, by_terms, ["terms"], how, weight=F.col("n_requests"))
    return answered.drop("terms", "search_id", "n_requests")


def _prefilter_postings(index: InvertedIndex, terms: DataFrame) -> DataFrame:
    """The postings of the terms, and perhaps a few others."""
    few = collect_values_if_small(terms, PUSHED_TERMS)
    if few is None:
        return apply_bloom_filter(index.postings, terms, "term")
    return index.postings.filter(F.col("term").isin(few))


def _summarize_shards(
    index: InvertedIndex,
    searches: DataFrame,
    needed: str,
    summarize: Summarizer,
    merge: Summarizer,
    schema: str,
) -> DataFrame:
    """`summarize_hits` on the postings of the searches' terms, with one ``needed`` column."""
    wanted = searches.select("search_id", F.explode("terms").alias("term"))
    postings = _prefilter_postings(index, wanted.select("term").distinct())
    relevant = replace(index, postings=postings.select("term", "sent_id", needed))
    key = searches.select("search_id").schema.toDDL()
    return summarize_hits(relevant, wanted, summarize, merge, f"{key}, {schema}")


def _is_run_start(column: pa.Array) -> np.ndarray:
    """Whether each value differs from the one before it."""
    codes = column.dictionary_encode(null_encoding="encode").indices
    return np.diff(codes, prepend=-1) != 0


def _run_bounds(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last place of each run of equal values."""
    first = np.flatnonzero(_is_run_start(column))
    return first, np.append(first[1:], len(column)) - 1


def _split_interior_and_boundary_docs(
    doc_ids: pa.Array, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """How many documents lie between those at ``first`` and at ``last``, and these two."""
    documents = np.cumsum(_is_run_start(doc_ids))
    outer = doc_ids.take(np.column_stack([first, last]).ravel())
    n_inner = (documents[last] - documents[first] - 1).clip(0)
    return n_inner, pa.ListArray.from_arrays(np.arange(0, len(outer) + 1, 2), outer)


def _count_hits(hits: pa.RecordBatch) -> pa.RecordBatch:
    """Each search's hits and documents in one shard.

    A document's sentences are consecutive, so only the first and the last document can also have
    hits in another shard. These ``outer`` ones are listed, and those between them counted.
    """
    first, last = _run_bounds(hits["search_id"])
    n_inner, outer = _split_interior_and_boundary_docs(hits["doc_id"], first, last)
    return pa.record_batch(
        {
            "search_id": hits["search_id"].take(first),
            "n_hits": last - first + 1,
            "low": hits["sent_id"].take(first),
            "high": hits["sent_id"].take(last),
            "n_inner": n_inner,
            "outer": outer,
        }
    )


def _merge_counts(counts: pa.RecordBatch) -> pa.RecordBatch:
    """One row of `_count_hits` per search, from those of adjacent shards."""
    first, last = _run_bounds(counts["search_id"])
    n_inner, outer = _split_interior_and_boundary_docs(
        counts["outer"].flatten(), 2 * first, 2 * last + 1
    )
    return pa.record_batch(
        {
            "search_id": counts["search_id"].take(first),
            "n_hits": np.add.reduceat(counts["n_hits"].to_numpy(), first),
            "low": counts["low"].take(first),
            "high": counts["high"].take(last),
            "n_inner": n_inner + np.add.reduceat(counts["n_inner"].to_numpy(), first),
            "outer": outer,
        }
    )


def _top_k_candidates(hits: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The hits of one shard that can be among a search's best ``k``, however scores are rounded."""
    new_search = _is_run_start(hits["search_id"])
    first = np.flatnonzero(new_search)
    search = np.cumsum(new_search) - 1
    order = np.lexsort([-hits["score"].to_numpy(), search])
    scores = hits["score"].to_numpy()[order]
    places = np.arange(len(hits))
    kth = np.minimum(first + max(k, 1), np.append(first[1:], len(hits))) - 1
    close = scores >= scores[kth][search] - 2 * 10.0**-_SCORE_DECIMALS
    new_score = new_search | (np.diff(scores, prepend=np.inf) != 0)
    n_equal_before = places - np.maximum.accumulate(places * new_score)
    return hits.take(order[close & (n_equal_before < k)])
