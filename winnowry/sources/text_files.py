"""UTF-8 text file I/O for books and stopword lists."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.text import normalize_line_endings, strip
from winnowry.operators.arrays import Record
from winnowry.operators.partitioning import repartition_if_few_files
from winnowry.sources.files import (
    id_from_path,
    list_files,
    validate_unique_file_ids,
    write_files,
)


def read_text_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one ``doc_id, file_name, text`` row, normalizing line endings to LF.

    Raises ``ValueError`` if two filenames map to the same ID.
    """
    validate_unique_file_ids(list_files(spark, path))
    return spark.read.text(path, wholetext=True).select(
        id_from_path(F.col("_metadata.file_path")).alias("doc_id"),
        F.col("_metadata.file_name").alias("file_name"),
        normalize_line_endings(F.col("value")).alias("text"),
    )


def write_text_corpus(documents: DataFrame, directory: str) -> int:
    """Write each non-empty ``text`` unchanged to ``<doc_id>.txt``; return the file count."""

    def encode(document: Record) -> Iterator[tuple[str, bytes]]:
        yield f"{document.doc_id}.txt", document.text.encode()

    non_empty_docs = documents.select("doc_id", "text").filter(F.col("text") != "")
    return write_files(
        repartition_if_few_files(non_empty_docs, "doc_id"), directory, encode
    )


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read one stopword per line; return each distinct trimmed ``word`` and its ``n_lines``."""
    # Read whole files: the line reader would strip a byte-order mark, but only from the first line.
    content = F.regexp_replace(normalize_line_endings(F.col("value")), r"\n\z", "")
    files = spark.read.text(path, wholetext=True).filter(F.col("value") != "")
    lines = files.select(F.explode(F.split(content, "\n")).alias("line"))
    return lines.groupBy(strip(F.col("line")).alias("word")).agg(
        F.count("*").alias("n_lines")
    )
