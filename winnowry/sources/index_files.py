"""Storage for inverted indexes and TF-IDF scores.

Both are stored as range-partitioned, sorted Parquet tables, so lookups can skip row groups that
cannot contain their keys. Each save atomically replaces the previous version.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.operators.index import InvertedIndex
from winnowry.operators.tfidf import tfidf_lookup
from winnowry.sources.versions import VersionedDirectory

_POSTINGS_SCHEMA = "term string, sent_id bigint, doc_id bigint, tf double"


def _write_sorted(df: DataFrame, path: str, *sort_cols: str) -> None:
    df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).write.parquet(
        path
    )


def save_index(index: InvertedIndex, directory: str) -> None:
    """Save an index, range-partitioned by term and sentence to split common terms across files."""
    spark = index.postings.sparkSession
    n_sentences = F.lit(index.n_sentences).cast("long").alias("n_sentences")
    with VersionedDirectory(spark, directory).publish() as path:
        _write_sorted(index.postings, f"{path}/postings", "term", "sent_id")
        spark.range(1, numPartitions=1).select(n_sentences).write.parquet(
            f"{path}/summary"
        )


def load_index(spark: SparkSession, directory: str) -> InvertedIndex:
    """Load the latest committed index from a directory."""
    path = VersionedDirectory(spark, directory).latest()
    postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(f"{path}/postings")
    summary = spark.read.schema("n_sentences bigint").parquet(f"{path}/summary").first()
    return InvertedIndex(postings, summary.n_sentences)


def save_scores(scores: DataFrame, directory: str) -> None:
    """Save two copies of the TF-IDF scores, one sorted by sentence and one by term."""
    spark = scores.sparkSession
    with VersionedDirectory(spark, directory).publish() as path:
        _write_sorted(scores, f"{path}/by_sentence", "sent_id", "term")
        saved_scores = spark.read.schema(scores.schema).parquet(f"{path}/by_sentence")
        _write_sorted(saved_scores, f"{path}/by_term", "term", "sent_id")


def load_scores(
    spark: SparkSession,
    directory: str,
    sent_ids: Collection[int] | None = None,
    terms: Collection[str] | None = None,
) -> DataFrame:
    """Load scores for the given sentences and terms from the copy best sorted for data skipping."""
    scores = VersionedDirectory(spark, directory).read(
        "by_term" if sent_ids is None else "by_sentence"
    )
    return tfidf_lookup(scores, sent_ids, terms)
