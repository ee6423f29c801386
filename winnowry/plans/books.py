"""Book corpus helpers shared by the batch and streaming queries."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.jobs.retrieval import index_books
from winnowry.operators.sentences import Analyzer
from winnowry.sources.corpus import load_analyzer
from winnowry.sources.tables import table_path
from winnowry.workspace import create_scratch_dir

# Search queries to run against the books.
BOOK_SEARCHES = ("война мир", "университет", "школа")


def load_book_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Load the default analyzer with the stop words in ``data_dir``."""
    return load_analyzer(spark, table_path(data_dir, "stop_words"))


def build_and_save_index(spark: SparkSession, data_dir: str) -> str:
    """Index the books into a scratch directory and return its path."""
    index_dir = create_scratch_dir(spark, "index")
    index_books(
        spark,
        table_path(data_dir, "books"),
        index_dir,
        table_path(data_dir, "stop_words"),
    )
    return index_dir


def rename_to_book_columns(df: DataFrame) -> DataFrame:
    """Rename ``doc_id`` to ``book_id`` and ``n_documents`` to ``n_books``."""
    return df.withColumnsRenamed({"doc_id": "book_id", "n_documents": "n_books"})
