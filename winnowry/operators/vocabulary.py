"""Exact and sketch-based corpus statistics: size and frequent terms."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winnowry.functions.counting import distinct_sketch
from winnowry.operators.sentences import Analyzer, document_terms, tokenize_segments

_SKETCH_MERGE_TASKS = 128


def corpus_summary(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return one row of exact counts: ``n_documents, n_pieces, n_sentences, n_tokens, n_terms``.

    ``n_pieces`` counts the non-blank sentence segments before cleaning.
    """
    tokens = tokenize_segments(documents, analyzer).select(F.posexplode_outer("tokens"))
    return tokens.agg(
        F.lit(documents.count()).cast("long").alias("n_documents"),
        F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_pieces"),
        F.count_if(F.col("pos") == 0).alias("n_sentences"),
        F.count("col").alias("n_tokens"),
        F.count_distinct("col").alias("n_terms"),
    )


def vocabulary_growth(
    documents: DataFrame, analyzer: Analyzer, date_column: str
) -> DataFrame:
    """Return ``n_documents`` and approximate ``n_terms, n_terms_so_far`` for each date.

    Only one sketch per task and date is shuffled, and the cumulative union reads one row per date.
    """
    sketches = (
        document_terms(documents, analyzer)
        .groupBy(date_column)
        .agg(distinct_sketch(F.col("term")).alias("sketch"))
    )
    document_counts = documents.groupBy(date_column).agg(
        F.count("*").alias("n_documents")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy(date_column))
    return (
        document_counts.join(sketches, date_column, "left")
        .select(
            date_column,
            "n_documents",
            F.hll_sketch_estimate("sketch").alias("n_terms"),
            F.hll_sketch_estimate(cumulative_sketch).alias("n_terms_so_far"),
        )
        .fillna(0, ["n_terms", "n_terms_so_far"])
    )


def frequent_terms(terms: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return the heavy hitters in `document_terms` output as ``term, n_estimate, n_tokens``.

    Includes every term with a relative frequency of at least ``min_support`` and none below half
    of it. Tasks emit fixed-size frequent-items sketches, which are merged in two stages.
    """
    # With m counters the error is at most 3.5 / m of all tokens; this caps it at min_support / 4.
    n_counters = math.ceil(14 / min_support)
    sketches = terms.groupBy(F.spark_partition_id() % _SKETCH_MERGE_TASKS).agg(
        F.expr(f"approx_top_k_accumulate(term, {n_counters})").alias("sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that an empty corpus yields no rows instead of an untyped sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {n_counters})").alias("sketch"),
        F.sum("n").alias("n_tokens"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})")
    candidates = merged.select(F.inline(top_k).alias("term", "n_estimate"), "n_tokens")
    return candidates.filter(
        F.col("n_estimate") >= 0.75 * min_support * F.col("n_tokens")
    )
