"""Loaders for books and stop words stored as Parquet tables or text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.text import strip
from winnowry.operators.sentences import Analyzer
from winnowry.sources.tables import is_parquet_table, read_parquet_with_schema
from winnowry.sources.text_files import read_stopwords, read_text_corpus


def as_documents(books: DataFrame, *carried: str) -> DataFrame:
    """Normalize books or documents to ``doc_id, text``, passing through the ``carried`` columns."""
    renamed_df = books.withColumnsRenamed({"book_id": "doc_id", "body": "text"})
    return renamed_df.select("doc_id", *carried, "text")


def load_documents(spark: SparkSession, path: str) -> DataFrame:
    """Load ``doc_id, text`` from a table of books or documents, or from UTF-8 files."""
    if is_parquet_table(spark, path):
        return as_documents(spark.read.parquet(path))
    return as_documents(read_text_corpus(spark, path))


def load_analyzer(
    spark: SparkSession, stop_words_path: str | None, analyzer: Analyzer = Analyzer()
) -> Analyzer:
    """Extend ``analyzer`` with stop words from a text file or Parquet table, if a path is given."""
    if stop_words_path is None:
        return analyzer
    if is_parquet_table(spark, stop_words_path):
        lines_df = read_parquet_with_schema(spark, stop_words_path, "stop_words")
        return analyzer.with_stop_list(
            lines_df.select(strip(F.col("raw_line")).alias("word"))
        )
    return analyzer.with_stop_list(read_stopwords(spark, stop_words_path))
