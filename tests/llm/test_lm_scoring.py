import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_table, sorted_rows, to_pandas
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
    split_words,
)
from winnowry.llm import lm_scoring, queries, queries_sql
from winnowry.llm.lm_scoring import score_documents


def reference_scores(texts, train_mask, order, weights):
    padded = [
        [" start"] * order + split_words(text, lower=True) + [" end"] for text in texts
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for tokens in (tokens for tokens, is_train in zip(padded, train_mask) if is_train):
        for i in range(order, len(tokens)):
            ngram_counts.update(tuple(tokens[i - n : i + 1]) for n in range(order))
            context_counts.update(tuple(tokens[i - n : i]) for n in range(order))
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / (
                context_counts[()] + 0.5 * (vocab_size + 1)
            )
        context_count = context_counts[ngram[:-1]]
        weight = weights[len(ngram) - 2, context_count.bit_length()]
        return weight * ngram_counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    def score(tokens):
        ends = range(order + 1, len(tokens) + 1)
        return sum(
            math.log10(probability(tuple(tokens[end - order : end]))) for end in ends
        )

    return [score(tokens) for tokens in padded]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_interpolation_formula(spark, monkeypatch, order):
    weights = np.random.default_rng(0).uniform(0.1, 0.9, (order - 1, 64)) * (
        np.arange(64) > 0
    )
    monkeypatch.setattr(lm_scoring, "_fit_weights", lambda *_: weights)
    rng = np.random.default_rng(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, n) for n in (*range(124, 132), 255, 256, 900)),
    ] * 2
    docs = documents(spark, texts)
    scores = score_documents(
        docs, F.col("doc_id") % 3 == 0, order=order, block_bytes=3000
    )
    expected = reference_scores(
        texts, [i % 3 == 0 for i in range(len(texts))], order, weights
    )
    np.testing.assert_allclose(to_pandas(scores, "doc_id").score, expected, rtol=1e-9)


def test_text_probabilities_sum_to_one(spark):
    # "a" is the only known word, so "b" represents all out-of-vocabulary words.
    # Longer texts are omitted because their probability mass is negligible.
    train_texts = ["", "a", "", "a a", "a", ""] * 5
    all_texts = [""]
    for text in all_texts:
        all_texts += [f"{text} a", f"{text} b"] if len(text) < 20 else []
    docs = documents(spark, train_texts + all_texts)
    scores = score_documents(docs, F.col("doc_id") < len(train_texts)).where(
        "not trained"
    )
    assert sum(10**row.score for row in scores.collect()) == pytest.approx(1, abs=1e-4)


def test_fluent_text_scores_higher_than_shuffled_text(spark):
    rng = np.random.default_rng(0)
    phrases = [prose(rng, 4) for _ in range(30)]
    texts = [" ".join(rng.choice(phrases, 20)) for _ in range(60)]
    texts.append(" ".join(rng.permutation(texts[-1].split())))
    scores = to_pandas(
        score_documents(documents(spark, texts), F.col("doc_id") < 59), "doc_id"
    )
    fluent = scores.iloc[59]
    shuffled = scores.iloc[60]
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score / 2 > shuffled.score


def test_scores_null_and_duplicate_rows(spark):
    docs = documents(spark, ["A b", "A b", None, "a c"], [1, 1, 2, None])
    scores = score_documents(
        with_conflicting_columns(docs, "trained", "score", "block"), F.col("doc_id") > 0
    )
    counts = sorted_rows(
        scores, "doc_id", "trained", "n_tokens", "n_known", "train_tokens"
    )
    assert counts == [
        (None, False, 3, 2, 7),
        *[(1, True, 3, 3, 7)] * 2,
        (2, True, 1, 1, 7),
    ]
    assert scores.where("doc_id = 2").first().base_score == pytest.approx(
        math.log10(3.5 / 9)
    )
    assert set(
        sorted_rows(score_documents(docs, F.lit(False)), "n_known", "score")
    ) == {(0, 0.0)}


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(True)).count() == 0


def test_query_baseline_matches_sql_and_model_beats_it_on_held_out_data(
    spark, medium_dir
):
    scores = queries.language_model_scores(spark, medium_dir).toArrow()
    expected = run_corpus_sql(queries_sql.UNIGRAM_BASE_SCORES, medium_dir)
    assert_same_table(scores.select(expected.column_names), expected)
    held_out = scores.to_pandas().query("held_out")
    assert held_out.score.sum() > held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.5
