import math
from collections import Counter

import numpy as np
import pytest

from tests.comparison import sorted_rows, read_table_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from winnowry.llm import queries, risk
from winnowry.llm.quality_rules import (
    filter_by_rules,
    evaluate_documents,
    select_cutoffs,
)

LABELS_SCHEMA = "doc_id long, quality int"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    word_chars = sum(map(len, words))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def make_text_with_symbols(rng, symbol_rate):
    """Generate text where each word has a symbol appended with probability `symbol_rate`."""
    return " ".join(
        word + "#" * (rng.random() < symbol_rate) for word in prose(rng, 80).split()
    )


def test_binomial_tails_and_bounds_are_exact():
    expected = sum(math.comb(50, k) * 0.1**k * 0.9 ** (50 - k) for k in range(4))
    assert risk.binomial_tail(3, 50, 0.1) == pytest.approx(expected)
    assert risk.binomial_tail(0, 0, 0.1) == 1
    assert risk.clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert risk.certified_count(np.array([0, 0, 9, 0]), 100, 0.05, 0.05) == 2


def test_false_certification_rate_is_within_significance_level():
    rng = np.random.default_rng(0)
    error_rates = np.linspace(0.002, 0.2, 100)
    false_certifications = 0
    for _ in range(500):
        errors = (rng.random(300)[:, None] < error_rates).sum(axis=0)
        false_certifications += (
            error_rates[: risk.certified_count(errors, 300, 0.05, 0.1)] > 0.05
        ).any()
    assert 0 < false_certifications <= 50


def test_edge_case_signals_match_reference(spark, no_broadcasts):
    texts = EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[-3:]
    ids = [*range(len(EDGE_CASE_TEXTS)), None, 10, 11]
    docs = documents(spark, texts, ids, [None, "en", "de"] * 5)
    docs = with_conflicting_columns(
        docs, "signals", "kept", "stratum", "cutoffs", "quality"
    )
    labels = spark.createDataFrame(
        [(11, 1), (11, 1), (3, None), (None, 0), (4, 0), (4, 1)], LABELS_SCHEMA
    )
    verdicts = evaluate_documents(docs, labels).collect()
    actual = [
        (r.doc_id, *(r.signals[name] for name in SIGNALS), r.base_failed)
        for r in verdicts
    ]
    assert Counter(actual) == Counter(
        (i, *reference_signals(text)) for i, text in zip(ids, texts)
    )
    assert all(row.kept != row.base_failed for row in verdicts)
    assert filter_by_rules(docs, select_cutoffs(docs, labels)).columns == docs.columns


def test_per_stratum_cutoffs_retain_good_documents(spark):
    rng, rows = np.random.default_rng(0), []
    # Good "markup" documents have the same symbol rate as bad documents with a null language.
    strata = (None, 0.02, 0.4, 900), ("markup", 0.4, 1, 900), ("rare", 0, 1, 60)
    for lang, good_rate, bad_rate, n_docs in strata:
        for doc_index in range(n_docs):
            is_good = doc_index % 5 > 0
            rows.append(
                (
                    make_text_with_symbols(rng, good_rate if is_good else bad_rate),
                    lang,
                    is_good,
                )
            )
    texts, langs, true_labels = zip(*rows)
    docs = documents(spark, texts, langs=langs)
    labels = spark.createDataFrame(
        [(i, int(q)) for i, q in enumerate(true_labels) if i % 2], LABELS_SCHEMA
    )

    cutoffs = select_cutoffs(docs, labels)
    by_stratum = {row.stratum: row for row in cutoffs.collect()}
    assert (
        by_stratum[None].cutoffs["symbols"]
        < 0.4
        < by_stratum["markup"].cutoffs["symbols"]
    )
    assert by_stratum["rare"].cutoffs is None
    for row in (by_stratum[None], by_stratum["markup"]):
        corrected_bound = risk.clopper_pearson_upper_bound(
            row.rejected_good, row.holdout_good, 0.05 / 3
        )
        assert (
            row.false_rejection_bound == pytest.approx(corrected_bound)
            and corrected_bound <= 0.05
        )

    retained_ids = {row.doc_id for row in filter_by_rules(docs, cutoffs).collect()}
    assert retained_ids == {
        row.doc_id for row in evaluate_documents(docs, labels).filter("kept").collect()
    }
    outcomes = Counter(
        (langs[i], true_labels[i], i in retained_ids) for i in range(0, len(rows), 2)
    )
    for lang in (None, "markup"):
        assert (
            outcomes[lang, True, False] <= 0.02 * 360
            and outcomes[lang, False, False] >= 85
        )
    assert outcomes["rare", False, False] == 0


def test_empty_input_returns_no_verdicts(spark):
    assert (
        evaluate_documents(
            documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_query_matches_reference_and_rejects_low_quality_documents(spark, medium_dir):
    result = queries.rule_verdicts(spark, medium_dir)
    docs = read_table_rows(medium_dir, "documents")
    expected = sorted((row["doc_id"], *reference_signals(row["text"])) for row in docs)
    assert sorted_rows(result, "doc_id", *SIGNALS, "base_failed") == expected
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    rejected = result.filter("not kept and not base_failed").collect()
    rejected_by_label = Counter(labels.get(row.doc_id) for row in rejected)
    assert rejected_by_label[0] >= 10 and rejected_by_label[1] <= 2
