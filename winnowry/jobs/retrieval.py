"""Index, score and search a corpus of books.

``books`` is a Parquet table or a directory of UTF-8 files. ``stop_list`` is a text file with one
stop word per line, or a table of such lines.
"""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators.components import latent_topics
from winnowry.operators.index import build_index, vocabulary_size
from winnowry.operators.search import with_hit_numbers, search_many, search_with_scores
from winnowry.operators.sentences import Analyzer, corpus_sentences, document_terms
from winnowry.operators.tfidf import document_tfidf, tfidf
from winnowry.sources.corpus import load_analyzer, load_documents
from winnowry.sources.index_files import (
    load_index,
    load_scores,
    save_index,
    save_scores,
)
from winnowry.sources.versions import VersionedDirectory

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IndexReport:
    """Size statistics for an index, computed after reloading it from storage."""

    n_sentences: int
    n_terms: int


def parse_searches(searches: Iterable[str]) -> dict[str, list[str]]:
    """Map each search string to its whitespace-separated terms."""
    return {search: search.split() for search in searches}


def index_books(
    spark: SparkSession,
    books: str,
    index_folder: str,
    stop_list: str | None = None,
    rules: Analyzer = Analyzer(),
) -> IndexReport:
    """Build and save an inverted index of the books' sentences, replacing any existing index."""
    analyzer = load_analyzer(spark, stop_list, rules)
    save_index(
        build_index(corpus_sentences(load_documents(spark, books), analyzer)),
        index_folder,
    )
    index = load_index(spark, index_folder)
    report = IndexReport(index.n_sentences, vocabulary_size(index))
    _log.info("indexed %d sentences with %d terms", report.n_sentences, report.n_terms)
    return report


def search_index(
    spark: SparkSession, index_folder: str, searches: Iterable[str]
) -> DataFrame:
    """Query a saved index for the sentences that contain all terms of each search."""
    hits = search_many(load_index(spark, index_folder), parse_searches(searches))
    return with_hit_numbers(hits).orderBy("search_text", "hit_no")


def search_books(
    spark: SparkSession,
    books: str,
    terms: Collection[str],
    stop_list: str | None = None,
    rules: Analyzer = Analyzer(),
) -> DataFrame:
    """Find sentences containing all terms, with the terms' TF-IDF scores, without an index."""
    analyzer = load_analyzer(spark, stop_list, rules)
    return search_with_scores(load_documents(spark, books), analyzer, terms)


def score_books(
    spark: SparkSession,
    books: str,
    stop_list: str | None = None,
    scores_folder: str | None = None,
    smooth: bool = True,
    rules: Analyzer = Analyzer(),
) -> DataFrame:
    """Compute TF-IDF per term and sentence, and save the scores if a directory is given."""
    analyzer = load_analyzer(spark, stop_list, rules)
    scores = tfidf(corpus_sentences(load_documents(spark, books), analyzer), smooth)
    if scores_folder is None:
        return scores
    save_scores(scores, scores_folder)
    return load_scores(spark, scores_folder)


def model_topics(
    spark: SparkSession,
    books: str,
    output: str,
    stop_list: str | None = None,
    n_topics: int = 10,
    rules: Analyzer = Analyzer(),
) -> DataFrame:
    """Project books into a latent topic space and save the ``coordinates`` and ``term_weights``."""
    terms = document_terms(
        load_documents(spark, books), load_analyzer(spark, stop_list, rules)
    )
    coordinates, term_weights = latent_topics(document_tfidf(terms), n_topics)
    return VersionedDirectory(spark, output).publish_tables(
        coordinates=coordinates, term_weights=term_weights
    )["coordinates"]
