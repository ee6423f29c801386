"""Queries on books: sentences, indexes, searches, TF-IDF and topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.dates import utc_date
from winnowry.functions.text import join_tokens, sentence_end_pattern
from winnowry.jobs import retrieval
from winnowry.jobs.deliveries import DeliveryIndex
from winnowry.operators import index, search, sentences, tfidf, vocabulary
from winnowry.operators.sentences import Analyzer
from winnowry.plans.books import (
    BOOK_SEARCHES,
    load_book_analyzer,
    rename_to_book_columns,
    build_and_save_index,
)
from winnowry.sources import text_files
from winnowry.sources.corpus import as_documents
from winnowry.sources.index_files import load_index, load_scores
from winnowry.sources.tables import read_table, table_path
from winnowry.streaming.feeds import replay
from winnowry.workspace import create_scratch_dir

# Stop words and search terms for the multilingual documents table.
DOCUMENT_STOP_WORDS = ("the", "of", "and", "to", "in", "a", "de", "la", "der", "en")
DOCUMENT_SEARCH = ("re", "on")


def _load_books(spark: SparkSession, data_dir: str, *carried: str) -> DataFrame:
    return as_documents(read_table(spark, data_dir, "books"), *carried)


def _load_sentences_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentences.document_sentences(
        _load_books(spark, data_dir), load_book_analyzer(spark, data_dir)
    )


def _load_corpus_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentences.corpus_sentences(
        _load_books(spark, data_dir), load_book_analyzer(spark, data_dir)
    )


def _terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentences.document_terms(
        _load_books(spark, data_dir), load_book_analyzer(spark, data_dir)
    )


def read_text_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the books as text files and read them back with normalized line endings."""
    corpus_dir = create_scratch_dir(spark, "books")
    text_files.write_text_corpus(_load_books(spark, data_dir), corpus_dir)
    return text_files.read_text_corpus(spark, corpus_dir).select(
        F.col("doc_id").alias("book_id"),
        F.col("text").alias("body"),
        F.length("text").cast("long").alias("n_chars"),
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stop words as text and read them back trimmed and deduplicated."""
    path = f"{create_scratch_dir(spark, 'stop-list')}/lines"
    read_table(spark, data_dir, "stop_words").select("raw_line").write.text(path)
    return text_files.read_stopwords(spark, path)


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the books on every period, question mark and exclamation mark."""
    return rename_to_book_columns(
        sentences.split_sentences(_load_books(spark, data_dir))
    )


def segment_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the books into sentences, preserving punctuation, initials and abbreviations."""
    return rename_to_book_columns(
        sentences.segment_sentences(_load_books(spark, data_dir))
    )


def clean_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentences with tokens left after stop word removal, numbered globally and per book."""
    numbered_df = rename_to_book_columns(
        sentences.with_sentence_numbers(_load_corpus_sentences(spark, data_dir))
    )
    clean_text = join_tokens(F.col("tokens")).alias("clean_text")
    return numbered_df.select("sent_id", "book_id", "sent_no", "tokens", clean_text)


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books, sentences before and after cleaning, tokens and distinct terms."""
    analyzer = load_book_analyzer(spark, data_dir)
    return rename_to_book_columns(
        vocabulary.corpus_summary(_load_books(spark, data_dir), analyzer)
    )


def longest_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest cleaned sentence in each book and flag the longest overall."""
    return rename_to_book_columns(
        sentences.longest_sentences(_load_sentences_by_book(spark, data_dir))
    )


def book_posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a posting list of ascending sentence numbers for each book and term."""
    return rename_to_book_columns(
        index.build_posting_lists(_load_sentences_by_book(spark, data_dir))
    )


def book_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the inverted index of all books and return the reloaded postings."""
    postings_df = load_index(spark, build_and_save_index(spark, data_dir)).postings
    return rename_to_book_columns(postings_df.select("term", "sent_id", "doc_id"))


def book_index_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the index, then run `BOOK_SEARCHES` using only the saved files."""
    return rename_to_book_columns(
        retrieval.search_index(
            spark, build_and_save_index(spark, data_dir), BOOK_SEARCHES
        )
    )


def book_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert deliveries into a stored index in batches, keeping each file's latest version."""
    deliveries_df = as_documents(
        replay(spark, data_dir, "books"), "file_name", "received_at"
    )
    delivery_index = DeliveryIndex(spark, create_scratch_dir(spark, "index"))
    delivery_index.follow(
        deliveries_df, load_book_analyzer(spark, data_dir)
    ).awaitTermination()
    delivery_index.compact()
    return rename_to_book_columns(delivery_index.postings())


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's relative frequency in its sentence, by book and sentence number."""
    return rename_to_book_columns(
        tfidf.term_frequency(_load_sentences_by_book(spark, data_dir))
    )


def inverse_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each term's smoothed and unsmoothed IDF across all sentences."""
    return tfidf.inverse_doc_frequency(_load_sentences_by_book(spark, data_dir))


def lowest_idf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's five lowest-IDF terms as candidates for additional stop words."""
    return rename_to_book_columns(
        tfidf.lowest_idf_terms(_load_sentences_by_book(spark, data_dir))
    )


def book_tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for every term in every sentence of the books."""
    books_path = table_path(data_dir, "books")
    stop_words_path = table_path(data_dir, "stop_words")
    return retrieval.score_books(spark, books_path, stop_words_path)


def segmented_tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentence TF-IDF without splitting at initials, abbreviations or decimal points."""
    books_path = table_path(data_dir, "books")
    stop_words_path = table_path(data_dir, "stop_words")
    analyzer = Analyzer(sentence_end=sentence_end_pattern())
    return retrieval.score_books(spark, books_path, stop_words_path, rules=analyzer)


def tfidf_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all scores, then look up the first sentence and the terms of the first book search."""
    scores_dir = create_scratch_dir(spark, "scores")
    books_path = table_path(data_dir, "books")
    stop_words_path = table_path(data_dir, "stop_words")
    retrieval.score_books(spark, books_path, stop_words_path, scores_dir)
    sentence_scores_df = load_scores(spark, scores_dir, sent_ids=[0])
    term_scores_df = load_scores(spark, scores_dir, terms=BOOK_SEARCHES[0].split())
    return (
        sentence_scores_df.withColumn("lookup", F.lit("sentence"))
        .unionByName(term_scores_df.withColumn("lookup", F.lit("term")))
        .select("lookup", "sent_id", "term", "tfidf")
    )


def document_search_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document sentences containing every `DOCUMENT_SEARCH` term, with TF-IDF scores."""
    documents_path = table_path(data_dir, "documents")
    analyzer = Analyzer(DOCUMENT_STOP_WORDS)
    return retrieval.search_books(
        spark, documents_path, DOCUMENT_SEARCH, rules=analyzer
    )


def batch_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and the first and last hit for each request in the search log."""
    book_index = index.build_index(_load_corpus_sentences(spark, data_dir))
    requests_df = read_table(spark, data_dir, "search_requests")
    return search.answer_requests(book_index, requests_df).drop("n_documents")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sentences by TF-IDF for each request in the search log."""
    book_index = index.build_index(_load_corpus_sentences(spark, data_dir))
    return search.rank_requests(
        book_index, read_table(spark, data_dir, "search_requests")
    )


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top five terms by TF-IDF, treating whole books as documents."""
    return rename_to_book_columns(
        tfidf.extract_keywords(tfidf.document_tfidf(_terms(spark, data_dir)))
    )


def book_latent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each book into a ten-dimensional topic space using latent semantic analysis."""
    books_path = table_path(data_dir, "books")
    stop_words_path = table_path(data_dir, "stop_words")
    topics_dir = create_scratch_dir(spark, "topics")
    return rename_to_book_columns(
        retrieval.model_topics(spark, books_path, topics_dir, stop_words_path)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative vocabulary size by the date books were received."""
    dated_books_df = _load_books(spark, data_dir, "received_at").select(
        "doc_id", utc_date(F.col("received_at")).alias("received_date"), "text"
    )
    analyzer = load_book_analyzer(spark, data_dir)
    return rename_to_book_columns(
        vocabulary.vocabulary_growth(dated_books_df, analyzer, "received_date")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that account for at least 0.1% of all tokens, with approximate counts."""
    return vocabulary.frequent_terms(_terms(spark, data_dir))
