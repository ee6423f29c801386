"""Inverted index mapping terms to the sentences that contain them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators.tfidf import term_frequency


@dataclass(frozen=True)
class InvertedIndex:
    """Postings (``term, sent_id, doc_id, tf``) and the number of indexed sentences.

    Postings are stored as rows rather than array elements, so a frequent term is distributed across
    many tasks and files. Sentence IDs are consecutive within a document.
    """

    postings: DataFrame
    n_sentences: int


def build_index(sentences: DataFrame) -> InvertedIndex:
    """Build an index of `corpus_sentences` with one posting per sentence and distinct term."""
    postings = term_frequency(sentences).select("term", "sent_id", "doc_id", "tf")
    return InvertedIndex(postings, sentences.count())


def vocabulary_size(index: InvertedIndex) -> int:
    """Return the number of distinct terms in the index."""
    return index.postings.select("term").distinct().count()


def build_posting_lists(sentences: DataFrame) -> DataFrame:
    """Build per-document posting lists (``doc_id, term, sent_nos, df``) from `document_sentences`.

    Each list has at most one integer per sentence, so its size is bounded by the source row.
    """
    return (
        sentences.select(
            "doc_id", "sent_no", F.explode(F.array_distinct("tokens")).alias("term")
        )
        .groupBy("doc_id", "term")
        .agg(F.sort_array(F.collect_list("sent_no")).alias("sent_nos"))
        .withColumn("df", F.size("sent_nos"))
    )
