import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import read_table_rows, to_pandas
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from winnowry.llm import queries
from winnowry.llm.network import fit_network, fit_temperature
from winnowry.llm.quality_classifier import train_classifier
from winnowry.llm.random_indexing import document_vectors, learn_word_vectors

LABELS_SCHEMA = "doc_id long, quality int"


def test_network_learns_nonlinear_boundary():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = points[:, 0] * points[:, 1] > 0
    network = fit_network(points[:2000], labels[:2000])
    assert ((network.probability(points[2000:]) >= 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_words_with_same_context_get_similar_vectors(spark):
    docs = documents(
        spark, ["a cat sleeps", "a dog sleeps", "to buy now", "to sell now"] * 5
    )
    word_vectors = learn_word_vectors(docs)
    assert (word_vectors == learn_word_vectors(docs.repartition(5))).all()
    cat, dog, buy = document_vectors(word_vectors, pa.array(["cat", "dog", "buy"]))[
        :, :64
    ]
    assert cat @ dog > cat @ buy + 0.3


def test_edge_case_scores_depend_only_on_text(spark):
    rng = np.random.default_rng(0)
    # The low-quality texts are deliberately corrupted for this test.
    sample_texts = [
        prose(rng, 50).replace(" ", " " if i % 3 else "$$ ") for i in range(90)
    ]
    texts = sample_texts + EDGE_CASE_TEXTS * 2
    ids = [*range(90), *[None] * 12, *[5] * 12]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "score", "good", "vector"
    )
    labels = [(i, int(i % 3 > 0)) for i in range(60)] * 2 + [
        (61, None),
        (None, 1),
        (999, 0),
    ]
    classifier = train_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=50
    )
    scores = np.array([row.score for row in classifier.score(docs).collect()])
    assert ((scores[60:90] >= 0.5) == (np.arange(60, 90) % 3 > 0)).all()
    assert ((scores >= 0) & (scores <= 1)).all()
    np.testing.assert_allclose(scores[90:102], scores[102:])
    np.testing.assert_allclose(scores[90:93], scores[91])
    filtered_df = classifier.filter(docs)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == (scores >= 0.5).sum()
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, ["one", "two words", None])
    scored_df = train_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).score(docs)
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 3)


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        train_classifier(docs, spark.createDataFrame([], LABELS_SCHEMA))
        .score(docs)
        .collect()
        == []
    )


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, medium_dir):
    result = to_pandas(queries.quality_scores(spark, medium_dir), "doc_id").set_index(
        "doc_id"
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in result.index
    ]
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    held_out = result.assign(quality=labels).dropna().query("held_out")
    assert (held_out.predicted == held_out.quality).mean() >= 0.97
    assert ((held_out.score - held_out.quality) ** 2).mean() <= 0.02
