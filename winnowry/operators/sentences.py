"""Sentence segmentation and tokenization.

A document table has a unique, non-null ``doc_id`` and a ``text``; other columns are passed through.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import div
from winnowry.functions.text import (
    ABBREVIATIONS,
    LETTERS,
    SENTENCE_MARK,
    split_after,
    join_tokens,
    sentence_end_pattern,
    remove_stopwords,
    tokenize,
    strip_and_drop_empty,
    candidate_term_pattern,
)
from winnowry.operators.joins import lookup, collect_values_if_small
from winnowry.operators.ordering import (
    with_global_row_number,
    with_running_total,
    top_k_per_group,
)
from winnowry.operators.passages import (
    PASSAGE_CHARS,
    explode_in_order,
    split_passages,
    split_passages_single_scan,
    split_sorted_passages,
    summarize_passages,
)
from winnowry.workspace import materialize

_SENTENCES_PER_BUCKET = 65_536


@dataclass(frozen=True)
class Analyzer:
    """Configuration for sentence splitting, tokenization and stop word removal.

    ``letters`` is the body of a regex character class; ``r"\\p{L}"`` works for any language.
    ``sentence_end`` is a regex, for example from `sentence_end_pattern`. Stop words are compared
    as given against lowercased tokens.
    """

    stop_words: Collection[str] = ()
    letters: str = LETTERS
    sentence_end: str = SENTENCE_MARK
    passage_chars: int = PASSAGE_CHARS
    stop_table: DataFrame | None = None

    def with_stop_list(self, words: DataFrame, inline_limit: int = 2_000) -> "Analyzer":
        """Return a copy that uses a stop word table, inlined if small and joined otherwise."""
        inline_words = collect_values_if_small(
            words.select("word").dropna(), inline_limit
        )
        if inline_words is None:
            return replace(self, stop_table=words)
        return replace(self, stop_words={*self.stop_words, *inline_words})


def _tokenize(text: Column, analyzer: Analyzer) -> Column:
    """Tokenize text and remove inline stop words. The caller must apply any ``stop_table``."""
    return remove_stopwords(tokenize(text, analyzer.letters), analyzer.stop_words)


def _tokenize_sentences(text: Column, analyzer: Analyzer) -> Column:
    """Split text into sentences and apply `_tokenize`, dropping sentences with no tokens."""
    segments = F.split(text, analyzer.sentence_end)
    tokenized = F.transform(segments, lambda segment: _tokenize(segment, analyzer))
    return F.filter(tokenized, lambda tokens: F.size(tokens) > 0)


def split_sentences(
    documents: DataFrame, passage_chars: int = PASSAGE_CHARS
) -> DataFrame:
    """Split on every ``.``, ``?`` and ``!`` into trimmed, non-empty segments: ``pos, sentence``."""

    def split_text(text: Column) -> Column:
        return strip_and_drop_empty(F.split(text, SENTENCE_MARK))

    return explode_in_order(
        documents, split_text, SENTENCE_MARK, passage_chars, "pos", "sentence"
    )


def segment_sentences(
    documents: DataFrame,
    abbreviations: Collection[str] = ABBREVIATIONS,
    passage_chars: int = PASSAGE_CHARS,
) -> DataFrame:
    """Split documents into sentences, preserving punctuation: ``pos, sentence``.

    Initials, abbreviations and decimal points do not end a sentence. This uses a heuristic (see
    `sentence_end_pattern`), not a trained model.
    """
    end_pattern = sentence_end_pattern(abbreviations)

    def split_text(text: Column) -> Column:
        return strip_and_drop_empty(split_after(text, end_pattern))

    return explode_in_order(
        documents, split_text, end_pattern, passage_chars, "pos", "sentence"
    )


def document_sentences(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return tokenized sentences, numbered from 0 within each document: ``sent_no, tokens``."""
    sentences = explode_in_order(
        documents,
        lambda text: _tokenize_sentences(text, analyzer),
        analyzer.sentence_end,
        analyzer.passage_chars,
        "sent_no",
        "tokens",
    )
    if analyzer.stop_table is None:
        return sentences

    group_cols = sentences.drop("tokens").columns
    tokens = sentences.select(
        *group_cols, F.posexplode("tokens").alias("_place", "term")
    )
    ordered_tokens = F.sort_array(F.collect_list(F.struct("_place", "term")))["term"]
    filtered = (
        _remove_stop_words(tokens, analyzer.stop_table)
        .groupBy(*group_cols)
        .agg(ordered_tokens.alias("tokens"))
    )
    bucket = div(F.col("sent_no"), _SENTENCES_PER_BUCKET)
    renumbered = with_running_total(
        materialize(filtered), ["doc_id"], "sent_no", F.lit(1), bucket
    )
    return renumbered.withColumn("sent_no", F.col("before").cast("int")).drop(
        "before", "total"
    )


def sorted_sentences(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the ``tokens`` of each sentence, sorted by ``doc_id`` and then by position."""
    if analyzer.stop_table is not None:
        return (
            document_sentences(documents, analyzer)
            .orderBy("doc_id", "sent_no")
            .drop("sent_no")
        )
    # Sorting passages rather than sentences lets the range partitioner sample without tokenizing.
    passages = split_sorted_passages(
        documents, analyzer.sentence_end, analyzer.passage_chars
    )
    return passages.withColumn(
        "tokens", F.explode(_tokenize_sentences(F.col("text"), analyzer))
    ).drop("text")


def corpus_sentences(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Materialize tokenized sentences, numbered from 0 across the corpus: ``tokens, sent_id``."""
    return with_global_row_number(sorted_sentences(documents, analyzer), "sent_id")


def find_sentences_with_terms(
    documents: DataFrame, analyzer: Analyzer, terms: Collection[str]
) -> tuple[DataFrame, int]:
    """Return the sentences that contain any of ``terms``, and the total sentence count.

    The columns are ``sent_id``, ``doc_id``, ``found`` (the matching tokens) and ``n_tokens`` (null
    unless the sentence contains all terms). The text is scanned once and not shuffled: only each
    passage's sentence count and matches are sorted.
    """
    texts = documents.select("doc_id", "text")
    if analyzer.stop_table is None:
        match_passage = partial(_match_sentences, analyzer=analyzer, terms=terms)
        summaries = summarize_passages(
            texts, match_passage, analyzer.sentence_end, analyzer.passage_chars
        )
    else:
        match_array = F.array(
            _match_sentence(F.col("tokens"), F.col("tokens"), F.lit(0), terms)
        )
        summaries = document_sentences(texts, analyzer).select(
            "doc_id", "sent_no", match_array
        )
    summaries = summaries.toDF("doc_id", "part", "sentences").select(
        "doc_id",
        "part",
        F.size("sentences").alias("n_sentences"),
        F.array_compact("sentences").alias("mentions"),
    )
    numbered = with_global_row_number(
        summaries.orderBy("doc_id", "part"), "first_id", span="n_sentences"
    )
    matches = numbered.select("first_id", "doc_id", F.inline("mentions"))
    sent_id = (F.col("first_id") + F.col("place")).alias("sent_id")
    n_sentences = numbered.agg(F.sum("n_sentences")).first()[0] or 0
    return matches.select(sent_id, "doc_id", "n_tokens", "found"), n_sentences


def _match_sentence(
    candidates: Column, tokens: Column, position: Column, terms: Collection[str]
) -> Column:
    """Return a struct describing a sentence's matches for ``terms``, or null if there are none.

    ``tokens`` is only needed when the sentence contains all terms.
    """

    def build_match(matched: Column) -> Column:
        n_tokens = F.when(
            F.size(F.array_distinct(matched)) == len(set(terms)), F.size(tokens)
        )
        match_info = F.struct(
            position.alias("place"), n_tokens.alias("n_tokens"), matched.alias("found")
        )
        return F.when(F.size(matched) > 0, match_info)

    # Transform a single-element array so the matched tokens are computed once and reused.
    return F.transform(
        F.array(F.filter(candidates, lambda t: t.isin(list(terms)))), build_match
    )[0]


def _match_sentences(
    text: Column, analyzer: Analyzer, terms: Collection[str]
) -> Column:
    """Apply `_match_sentence` to each sentence of a text."""
    # Fast path: most segments contain a word longer than any stop word and can skip tokenization.
    long_word_pattern = (
        f"[{analyzer.letters}]{{{max(map(len, analyzer.stop_words), default=0) + 1}}}"
    )

    def is_sentence(segment: Column) -> Column:
        return segment.rlike(long_word_pattern) | (
            F.size(_tokenize(segment, analyzer)) > 0
        )

    def match_segment(segment: Column, position: Column) -> Column:
        pattern = candidate_term_pattern(terms, analyzer.letters)
        candidates = _tokenize(
            join_tokens(F.regexp_extract_all(segment, F.lit(pattern), 0)), analyzer
        )
        match_info = _match_sentence(
            candidates, _tokenize(segment, analyzer), position, terms
        )
        return F.when(segment.rlike(pattern), match_info)

    return F.transform(
        F.filter(F.split(text, analyzer.sentence_end), is_sentence), match_segment
    )


def tokenize_segments(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return the ``tokens`` of every non-blank segment, including segments that yield no tokens."""
    passages = split_passages_single_scan(
        documents, analyzer.sentence_end, analyzer.passage_chars
    )
    segments = passages.select(
        F.explode(strip_and_drop_empty(F.split("text", analyzer.sentence_end)))
    )
    tokenized = segments.select(_tokenize(F.col("col"), analyzer).alias("tokens"))
    if analyzer.stop_table is None:
        return tokenized
    materialized = materialize(
        tokenized.withColumn("piece", F.monotonically_increasing_id())
    )
    tokens = materialized.select("piece", F.explode("tokens").alias("term"))
    terms = _remove_stop_words(tokens, analyzer.stop_table)
    padded_terms = terms.unionByName(
        materialized.select("piece"), allowMissingColumns=True
    )
    return (
        padded_terms.groupBy("piece")
        .agg(F.collect_list("term").alias("tokens"))
        .drop("piece")
    )


def with_sentence_numbers(sentences: DataFrame) -> DataFrame:
    """Add ``sent_no``, the 0-based position within the document, to `corpus_sentences` output."""
    doc_offsets = sentences.groupBy("doc_id").agg(
        F.min("sent_id").alias("_first"), F.count("*").alias("_size")
    )
    sent_no = (F.col("sent_id") - F.col("_first")).cast("int")
    joined = lookup(sentences, doc_offsets, ["doc_id"], weight=F.col("_size"))
    return joined.withColumn("sent_no", sent_no).drop("_first", "_size")


def document_terms(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Explode documents into one row per token, as ``term``.

    Passages can end at any word boundary, so even very long sentences are distributed across tasks.
    """
    passages = split_passages(
        documents, f"[^{analyzer.letters}]", analyzer.passage_chars
    )
    terms = passages.withColumn(
        "term", F.explode(_tokenize(F.col("text"), analyzer))
    ).drop("text")
    return (
        terms
        if analyzer.stop_table is None
        else _remove_stop_words(terms, analyzer.stop_table)
    )


def longest_sentences(sentences: DataFrame) -> DataFrame:
    """Return each document's longest sentence by token count, with a ``longest_overall`` flag.

    Expects `document_sentences` output. Ties go to the earlier sentence and the lower ``doc_id``.
    """
    with_counts = sentences.withColumn("n_tokens", F.size("tokens"))
    top_per_doc = top_k_per_group(
        with_counts, ["doc_id"], [F.desc("n_tokens"), "sent_no"], 1
    )
    clean_text = join_tokens(F.col("tokens")).alias("clean_text")
    longest = materialize(
        top_per_doc.select("doc_id", "sent_no", "n_tokens", clean_text)
    )
    top_overall = longest.orderBy(F.desc("n_tokens"), "doc_id").select("doc_id").take(1)
    return longest.withColumn(
        "longest_overall", F.col("doc_id").isin([row[0] for row in top_overall])
    )


def _remove_stop_words(terms: DataFrame, stop_table: DataFrame) -> DataFrame:
    stop_words = stop_table.select(
        F.col("word").alias("term"), F.lit(True).alias("_listed")
    )
    flagged = lookup(terms, stop_words.distinct(), ["term"], "left")
    return flagged.filter(F.col("_listed").isNull()).drop("_listed")
