"""Streaming jobs that process incoming documents and search requests."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.dates import utc_date
from winnowry.functions.text import join_tokens, matching_searches
from winnowry.operators.search import answer_requests
from winnowry.operators.sentences import Analyzer, document_sentences
from winnowry.operators.tfidf import terms_with_null_sentinel, with_idf
from winnowry.sources.batch_table import (
    BatchTable,
    merge_latest_by_key,
    merge_sum_by_key,
)
from winnowry.sources.index_files import load_index
from winnowry.streaming.repeats import deduplicate_stream
from winnowry.streaming.runner import StreamingJob
from winnowry.workspace import materialize


class IncrementalIndexJob(StreamingJob):
    """Appends postings for incoming documents to a stored index and updates its term counts.

    Counts are summed across micro-batches, so the streaming query itself is stateless.
    """

    def __init__(self, spark: SparkSession, output_dir: str, analyzer: Analyzer):
        super().__init__(spark, output_dir, merge_sum_by_key(["term"]))
        self._analyzer = analyzer
        self._postings = BatchTable(spark, f"{output_dir}/postings")

    def transform(self, documents: DataFrame) -> DataFrame:
        return documents.select("doc_id", "text")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        sentences = document_sentences(batch_df, self._analyzer)
        terms_df = materialize(
            sentences.select(terms_with_null_sentinel(), "doc_id", "sent_no")
        )
        postings = terms_df.filter(F.col("term").isNotNull())
        self._postings.apply(postings.sortWithinPartitions("term"), batch_id)
        return terms_df.groupBy("term").agg(
            F.count("*").alias("df"), F.count_distinct("doc_id").alias("n_documents")
        )

    def result(self) -> DataFrame:
        """Return every indexed ``term`` with its ``df``, ``n_documents`` and ``idf``."""
        return with_idf(super().result()).drop("idf_plain")

    def postings(self) -> DataFrame:
        """Return the current postings as ``term, doc_id, sent_no``."""
        return self._postings.read()


class SavedSearchJob(StreamingJob):
    """Stores each sentence from incoming documents that contains all terms of a saved search."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        analyzer: Analyzer,
        searches: Mapping[str, Collection[str]],
    ):
        super().__init__(spark, output_dir)
        self._analyzer = analyzer
        self._searches = searches

    def transform(self, documents: DataFrame) -> DataFrame:
        return documents.select("doc_id", "text")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        tokens = F.col("tokens")
        return document_sentences(batch_df, self._analyzer).select(
            F.explode(matching_searches(tokens, self._searches)).alias("search_text"),
            "doc_id",
            "sent_no",
            join_tokens(tokens).alias("clean_text"),
        )


class SearchRequestJob(StreamingJob):
    """Deduplicates and answers search requests, reloading the saved index for each micro-batch."""

    def __init__(self, spark: SparkSession, output_dir: str, index_folder: str):
        super().__init__(spark, output_dir)
        self._index_folder = index_folder

    def transform(self, requests: DataFrame) -> DataFrame:
        return deduplicate_stream(requests.select("request_id", "terms"), "request_id")

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        index = load_index(batch_df.sparkSession, self._index_folder)
        return answer_requests(index, materialize(batch_df))


class DailySearchTermsJob(StreamingJob):
    """Counts the requests containing each term per UTC day, without normalizing the terms."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(
            spark, output_dir, merge_latest_by_key(["request_date", "term"])
        )

    def transform(self, requests: DataFrame) -> DataFrame:
        return (
            deduplicate_stream(requests, "request_id")
            .withColumn("term", F.explode(F.array_distinct(F.array_compact("terms"))))
            .groupBy(utc_date(F.col("requested_at")).alias("request_date"), "term")
            .agg(F.count("*").alias("n_requests"))
        )
