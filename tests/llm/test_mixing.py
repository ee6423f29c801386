from collections import Counter

import numpy as np
import pytest

from tests.comparison import get_physical_plan, sorted_rows, read_table_rows, to_pandas
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)
from winnowry.llm import queries
from winnowry.llm.mixing import Mixture, cyclic_weights

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)
    }, {}
    while True:
        remaining = sum(source_sizes.values()) - sum(targets.values())
        shares = {
            s: remaining * weight / sum(weights.values())
            for s, weight in weights.items()
        }
        capped = {
            s: 3 * source_sizes[s] for s in shares if shares[s] > 3 * source_sizes[s]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {s: weight for s, weight in weights.items() if s not in capped}


def assert_meets_targets(rates):
    source_sizes = Counter()
    for source, size in zip(rates.source, rates["size"]):
        source_sizes[source] += size
    for source, target in reference_targets(source_sizes).items():
        source_rates = rates[[name == source for name in rates.source]]
        assert source_rates.target.tolist() == pytest.approx(
            [target] * len(source_rates)
        )
        assert (source_rates.source_size == source_sizes[source]).all()
        assert (source_rates.rate * source_rates["size"]).sum() == pytest.approx(
            target, rel=2e-6
        )
        assert (
            abs(source_rates.taken.sum() - target)
            <= source_rates["size"].max() / 2 + 0.1
        )
    assert (rates.copies <= 3).all() and ((rates.copies - rates.rate).abs() < 1).all()
    assert (rates.taken == rates.copies * rates["size"]).all()


def test_rates_are_exponentially_tilted_and_meet_capped_targets(spark, no_broadcasts):
    rng = np.random.default_rng(0)
    counts = {
        "B": 6,
        "a": 300,
        "b": 12,
        "c": 75,
        "é": 30,
        "\uffff": 40,
        "🙂": 1,
        None: 25,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    texts = ["w " * int(size) for size in rng.lognormal(3, 1, len(sources))]
    docs = documents(spark, texts, sources=sources)
    result = Mixture(docs, cyclic_weights(docs, (5, 2, 1))).rates()
    rates = to_pandas(result, "doc_id")
    assert_meets_targets(rates)
    assert (rates.query("source == 'B'").copies == 3).all()
    for _, source_rates in rates.query("size > 0 and rate < 3").groupby("source"):
        tilts = np.log(source_rates.rate) / source_rates["size"]
        assert tilts.tolist() == pytest.approx([tilts.iloc[0]] * len(source_rates))
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)

    repartitioned_result = Mixture(
        docs.repartition(5), cyclic_weights(docs, (5, 2, 1))
    ).rates()
    assert to_pandas(repartitioned_result, "doc_id").copies.equals(rates.copies)


def test_resamples_edge_case_rows_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "twice over", "twice over", "no id", "", "unwanted"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 51, 52]
    sources = [*["a", None] * 6, "b", "b", "b", "wordless", "unlisted"]
    docs = with_conflicting_columns(
        documents(spark, texts, ids, sources=sources), "size", "rate", "copies"
    )
    weight_rows = [("a", 1.0), (None, 1.0), ("b", 1.0), ("wordless", 9.0)]
    weights = spark.createDataFrame(weight_rows, WEIGHTS_SCHEMA)
    mixture = Mixture(docs, weights)
    copy_counts = Counter()
    for doc_id, count in sorted_rows(mixture.rates(), "doc_id", "copies"):
        copy_counts[doc_id] += count
    assert [copy_counts[i] for i in (0, 1, 2, 50, None, 51, 52)] == [
        1,
        1,
        1,
        6,
        3,
        1,
        0,
    ]
    mixed = mixture.documents()
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed.collect()) == +copy_counts


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_is_unchanged(spark, texts):
    docs = documents(spark, texts)
    assert sorted_rows(
        Mixture(docs, cyclic_weights(docs, (1,))).documents()
    ) == sorted_rows(docs)


def test_query_meets_all_source_targets(spark, medium_dir):
    docs = sorted(
        read_table_rows(medium_dir, "documents"), key=lambda row: row["doc_id"]
    )
    rates = to_pandas(queries.source_mixture(spark, medium_dir), "doc_id")
    assert rates["size"].tolist() == [len(split_words(row["text"])) for row in docs]
    assert_meets_targets(rates.assign(source=[row["source"] for row in docs]))
