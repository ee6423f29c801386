"""Split long texts into passages for parallel processing.

A document table has a unique, non-null ``doc_id`` and a ``text``; other columns are passed through.
Short texts are processed in their input partitions. Long texts are split after matches of a
``boundary`` pattern and distributed across tasks, so one huge document does not cause a straggler.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnowry.functions.text import split_after
from winnowry.operators.partitioning import (
    repartition_by_keys,
    repartition_if_few_files,
    get_parallelism,
)
from winnowry.workspace import materialize

# Partitioners balance rows, not bytes, so passages are sized to match a typical document.
PASSAGE_CHARS = 2048

# A text is split when its size in bytes exceeds this multiple of the passage length in characters.
_LONG_TEXT_FACTOR = 32


def split_passages(
    documents: DataFrame, boundary: str, passage_chars: int
) -> DataFrame:
    """Split ``text`` into evenly distributed passages, in no guaranteed order."""
    short_docs, long_doc_passages = _split_by_length(documents, boundary, passage_chars)
    return short_docs.unionByName(long_doc_passages.drop("_passage"))


def split_passages_single_scan(
    documents: DataFrame, boundary: str, passage_chars: int
) -> DataFrame:
    """Split like `split_passages`, but skip the shuffle if there is at least one file per core."""
    return repartition_if_few_files(
        _explode_passages(documents, boundary, passage_chars), "doc_id", "_passage"
    )


def summarize_passages(
    documents: DataFrame,
    summarize: Callable[[Column], Column],
    boundary: str,
    passage_chars: int,
) -> DataFrame:
    """Materialize a small ``summary`` per passage, with ``doc_id`` and an increasing ``_passage``.

    The input is scanned once. Short texts are summarized during the scan, and only long texts are
    shuffled.
    """
    text, is_short = F.col("text"), F.col("_is_short")
    flagged_docs = documents.withColumn("_is_short", _is_short(passage_chars))
    passages = _explode_passages(flagged_docs, boundary, passage_chars)
    short_doc_summary = F.when(is_short, summarize(text)).alias("summary")
    deferred_text = F.when(~is_short, text).alias("text")
    materialized = materialize(
        passages.select("doc_id", "_passage", short_doc_summary, deferred_text)
    )
    long_doc_passages = repartition_by_keys(
        materialized.filter(text.isNotNull()), "doc_id", "_passage"
    )
    long_doc_summaries = materialize(
        long_doc_passages.withColumn("summary", summarize(text)).drop("text")
    )
    return materialized.filter(text.isNull()).drop("text").union(long_doc_summaries)


def split_sorted_passages(
    documents: DataFrame, boundary: str, passage_chars: int
) -> DataFrame:
    """Split ``text`` into evenly distributed passages, sorted by ``doc_id`` and then position."""
    return (
        _explode_passages(documents, boundary, passage_chars)
        .repartitionByRange(
            get_parallelism(documents.sparkSession), "doc_id", "_passage"
        )
        .sortWithinPartitions("doc_id", "_passage")
        .drop("_passage")
    )


def explode_in_order(
    documents: DataFrame,
    extract_items: Callable[[Column], Column],
    boundary: str,
    passage_chars: int,
    position_col: str,
    item_col: str,
) -> DataFrame:
    """Compute ``posexplode(extract_items(text))`` by passage. Items must not span a boundary."""
    short_docs, long_doc_passages = _split_by_length(documents, boundary, passage_chars)
    items = extract_items(F.col("text"))
    return (
        short_docs.withColumn("_offset", F.lit(0))
        .unionByName(_with_offsets(long_doc_passages, F.size(items)))
        .select("*", F.posexplode(items).alias(position_col, item_col))
        .withColumn(position_col, (F.col("_offset") + F.col(position_col)).cast("int"))
        .drop("text", "_offset")
    )


def _with_offsets(passages: DataFrame, n_items: Column) -> DataFrame:
    """Replace ``_passage`` with ``_offset``, the item count of the document's earlier passages."""
    # Filter explicitly: the join would infer this for only one side, preventing shuffle reuse.
    passages = passages.filter(F.col("doc_id").isNotNull())
    is_last = F.col("_passage") == 0
    cumulative_window = Window.partitionBy("doc_id").orderBy("_passage")
    offsets = (
        passages.groupBy("doc_id", "_passage")
        .agg(F.sum(F.when(is_last, 0).otherwise(n_items)).alias("_size"))
        .withColumn("_offset", F.sum("_size").over(cumulative_window) - F.col("_size"))
        .drop("_size")
    )
    # This is a left join on unique keys, so the optimizer removes it when the offset is unused.
    return passages.join(
        offsets.hint("shuffle_hash"), ["doc_id", "_passage"], "left"
    ).drop("_passage")


def _is_short(passage_chars: int) -> Column:
    return F.octet_length("text") <= _LONG_TEXT_FACTOR * passage_chars


def _explode_passages(
    documents: DataFrame, boundary: str, passage_chars: int
) -> DataFrame:
    """Return one row per passage. ``_passage`` increases within each document and ends at 0."""
    text = F.col("text")
    reversed_passages = F.when(_is_short(passage_chars), F.array(text)).otherwise(
        F.reverse(split_after(text, boundary, passage_chars))
    )
    passthrough_cols = documents.drop("text").columns
    numbered = documents.select(
        *passthrough_cols, F.posexplode(reversed_passages).alias("_passage", "text")
    )
    return numbered.withColumn("_passage", -F.col("_passage"))


def _split_by_length(
    documents: DataFrame, boundary: str, passage_chars: int
) -> tuple[DataFrame, DataFrame]:
    is_short = _is_short(passage_chars)
    short_docs = repartition_if_few_files(documents.filter(is_short), "doc_id")
    long_doc_passages = _explode_passages(
        documents.filter(~is_short), boundary, passage_chars
    )
    return short_docs, repartition_by_keys(long_doc_passages, "doc_id", "_passage")
