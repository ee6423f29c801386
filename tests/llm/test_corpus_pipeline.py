from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import count_gapless_sequences
from winnowry.workspace import materialize


def write_labels(data_dir, labels):
    columns = {"doc_id": pa.array(labels, pa.int64()), "quality": list(labels.values())}
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = np.random.default_rng(0)
    clean = [prose(rng, length) for length in rng.integers(60, 200, 400)]
    # The malformed and spam texts are synthetic.
    malformed = [prose(rng, 80).replace(" ", "### ") for _ in range(40)] + [
        "too short",
        None,
    ]
    spam = [prose(rng, 80).replace(" ", " casino ") for _ in range(60)]
    duplicates = [f"{text} again" for text in clean[:30]] + clean[:10]
    texts = clean + malformed + spam + duplicates
    data_dir = write_labels(tmp_path, {i: int(i < 400) for i in range(0, 502, 2)})
    docs = documents(spark, texts, sources=[f"s{i % 3}" for i in range(len(texts))])

    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        docs = materialize(stage(spark, docs, data_dir))
        id_counts[name] = Counter(row.doc_id for row in docs.collect())
    assert set(id_counts["quality_rules"]) == set(range(542)) - set(range(400, 442))
    assert set(id_counts["quality_classifier"]) == set(range(542)) - set(
        range(400, 502)
    )
    assert id_counts["near_duplicates"] == Counter(range(400))
    word_counts = Counter()
    for doc_id, count in id_counts["source_mixing"].items():
        word_counts[doc_id % 3] += count * len(texts[doc_id].split())
    assert [
        8 * word_counts[n] / word_counts.total() for n in range(3)
    ] == pytest.approx([5, 2, 1], abs=0.03)
    assert id_counts["packing"] == id_counts["source_mixing"]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, name, stage):
    texts = [*EDGE_CASE_TEXTS, prose(np.random.default_rng(0), 50)] * 2
    group_keys = ["en", None] * 13
    docs = documents(spark, texts, [None, *range(12)] * 2, group_keys, group_keys)
    docs = with_conflicting_columns(
        docs, "kept", "score", "size", "node", "copies", "length", "quality"
    )
    data_dir = write_labels(tmp_path, {11: 1})
    result = stage(spark, docs, data_dir)
    empty = stage(spark, docs.limit(0), data_dir)
    assert result.filter("doc_id = 11").count() > 0 and empty.count() == 0
    assert result.columns == empty.columns and (
        name == "packing" or result.columns == docs.columns
    )


def test_pipeline_packs_corpus_end_to_end(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    assert 1024 * count_gapless_sequences(rows, 1024) < 1.1 * sum(
        row.length for row in rows
    )
