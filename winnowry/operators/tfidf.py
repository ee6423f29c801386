"""Term frequencies and TF-IDF scores at the sentence and document level."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnowry.functions.text import idf
from winnowry.operators.joins import lookup
from winnowry.operators.ordering import top_k_per_group
from winnowry.workspace import checkpoint, materialize


def term_frequency(sentences: DataFrame) -> DataFrame:
    """Explode ``tokens`` into one row per distinct ``term``, with its relative frequency ``tf``.

    Terms are counted by run-length encoding the sorted tokens, which avoids a shuffle.
    """
    tokens, run_ends = F.col("tokens"), F.col("_ends")

    def is_run_end(end: Column) -> Column:
        return ~F.get(tokens, end).eqNullSafe(F.get(tokens, end - 1))

    def encode_run(end: Column, run_idx: Column) -> Column:
        run_length = end - F.coalesce(F.get(run_ends, run_idx - 1), F.lit(0))
        return F.struct(
            tokens[end - 1].alias("term"), (run_length / F.size(tokens)).alias("tf")
        )

    return (
        sentences.withColumn("tokens", F.sort_array(tokens))
        .withColumn("_ends", F.filter(F.sequence(F.lit(1), F.size(tokens)), is_run_end))
        .select("*", F.inline(F.transform(run_ends, encode_run)))
        .drop("tokens", "_ends")
    )


def terms_with_null_sentinel() -> Column:
    """Explode the distinct tokens plus a null sentinel, whose count is the number of sentences."""
    return F.explode(F.array_append(F.array_distinct("tokens"), F.lit(None))).alias(
        "term"
    )


def inverse_doc_frequency(sentences: DataFrame) -> DataFrame:
    """Return each ``term`` with its sentence count ``df``, ``idf`` and unsmoothed ``idf_plain``."""
    counts = (
        sentences.select(terms_with_null_sentinel())
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )
    return with_idf(materialize(counts))


def with_idf(counts: DataFrame) -> DataFrame:
    """Add ``idf`` and ``idf_plain``, and drop the sentinel row.

    ``counts`` should hold the materialized ``df`` counts of `terms_with_null_sentinel`.
    """
    sentinel = counts.filter(F.col("term").isNull()).first()
    n_sentences = sentinel.df if sentinel else 0
    doc_freq = F.col("df")
    weights = {
        "idf": idf(n_sentences, doc_freq),
        "idf_plain": idf(n_sentences, doc_freq, smooth=False),
    }
    return counts.filter(F.col("term").isNotNull()).withColumns(weights)


def tfidf(sentences: DataFrame, smooth: bool = True) -> DataFrame:
    """Score every term of every sentence: ``sent_id, term, tf, idf, tfidf``.

    ``sentences`` is read twice, so it should be materialized, like the `corpus_sentences` output.
    """
    weights = inverse_doc_frequency(sentences).select(
        "term", "df", F.col("idf" if smooth else "idf_plain").alias("idf")
    )
    scored = lookup(
        term_frequency(sentences), weights, ["term"], weight=F.col("df"), stored=True
    )
    score = F.col("tf") * F.col("idf")
    return scored.select("sent_id", "term", "tf", "idf", score.alias("tfidf"))


def tfidf_lookup(
    scores: DataFrame,
    sent_ids: Collection[int] | None = None,
    terms: Collection[str] | None = None,
) -> DataFrame:
    """Filter scores by sentence and term. None disables a filter; missing pairs return no row."""
    for column, values in (("sent_id", sent_ids), ("term", terms)):
        if values is not None:
            scores = scores.filter(F.col(column).isin(list(values)))
    return scores


def lowest_idf_terms(
    sentences: DataFrame, k: int = 5, group_key: str = "doc_id"
) -> DataFrame:
    """Return the ``k`` terms found in the most sentences per group as ``place, term, df, idf``."""
    counts = (
        sentences.select(group_key, terms_with_null_sentinel())
        .groupBy(group_key, "term")
        .agg(F.count("*").alias("df"))
    )
    # The sentinel row sorts first and provides the sentence count, which avoids a join.
    top_terms = top_k_per_group(
        counts, [group_key], [F.desc("df"), F.asc_nulls_first("term")], k + 1
    )
    n_sentences = F.max("df").over(Window.partitionBy(group_key))
    return top_terms.select(
        group_key,
        (F.col("place") - 1).alias("place"),
        "term",
        "df",
        idf(n_sentences, F.col("df")).alias("idf"),
    ).filter(F.col("place") > 0)


def document_tfidf(terms: DataFrame) -> DataFrame:
    """Compute document-level TF-IDF from `document_terms` output as ``doc_id, term, score``."""
    counts = materialize(terms.groupBy("doc_id", "term").agg(F.count("*").alias("n")))
    doc_lengths = checkpoint(counts.groupBy("doc_id").agg(F.sum("n").alias("n_tokens")))
    doc_freqs = counts.groupBy("term").agg(F.count("*").alias("df"))
    scored = lookup(
        counts, doc_lengths, ["doc_id"], weight=F.col("n_tokens"), stored=True
    )
    scored = lookup(scored, doc_freqs, ["term"], weight=F.col("df"))
    score = F.col("n") / F.col("n_tokens") * idf(doc_lengths.count(), F.col("df"))
    return scored.select("doc_id", "term", score.alias("score"))


def extract_keywords(scores: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` terms per document by `document_tfidf` score.

    Scores are compared to 12 decimal places, and ties are broken by term.
    """
    order = [F.round("score", 12).desc(), "term"]
    return top_k_per_group(scores, ["doc_id"], order, k).select(
        "doc_id", "place", "term", "score"
    )
