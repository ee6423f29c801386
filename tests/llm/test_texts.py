from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    split_words,
)
from winnowry.llm import texts
from winnowry.llm.components import connected_components, local_components
from winnowry.llm.tallies import TextBlocks


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6))
def test_fingerprints_match_iff_words_are_equal(batch):
    spans = texts.split_words(pa.array(["skipped", *batch], pa.string())[1:])
    expected = [word for text in batch for word in split_words(text)]
    assert spans.counts.tolist() == [len(split_words(text)) for text in batch]
    assert spans.strings(np.arange(len(expected))) == expected
    hashes = spans.fingerprints().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_long_word_fingerprints_depend_on_chunk_order():
    first, second = "a" * 8, "b" * 8
    spans = texts.split_words(
        pa.array([f"{first}{second}{first} {first}{first}{second}"])
    )
    assert len(set(spans.fingerprints().tolist())) == 2


def test_slices_cover_batch_in_order():
    batch = pa.array(EDGE_CASE_TEXTS * 2)
    slices = list(texts.iter_batch_slices(batch, 500))
    assert [
        text for row_slice in slices for text in batch[row_slice].to_pylist()
    ] == EDGE_CASE_TEXTS * 2
    assert len(slices) > 4


def test_each_block_receives_global_word_counts(spark):
    def count_words(block):
        return np.unique(
            texts.split_words(block["text"]).fingerprints(), return_counts=True
        )

    def build_counts_table(block, totals):
        spans = texts.split_words(block["text"])
        first_indices = np.unique(spans.fingerprints(), return_index=True)[1]
        return pa.table(
            {
                "word": pa.array(spans.strings(first_indices), pa.string()),
                "n": totals[0],
            }
        )

    blocks = TextBlocks(documents(spark, EDGE_CASE_TEXTS * 3), block_bytes=200)
    word_counts = blocks.tally(count_words)
    expected = Counter(
        word for text in EDGE_CASE_TEXTS * 3 for word in split_words(text)
    )
    assert set(
        sorted_rows(
            blocks.map(build_counts_table, [word_counts], "word string, n long")
        )
    ) == set(expected.items())
    assert word_counts.summary() == (len(expected), expected.total())


@pytest.mark.parametrize("shape", ["chain", "sparse", "hub"])
def test_connected_components_match_reference(spark, set_conf, shape):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = np.random.default_rng(1)
    nodes = rng.permutation(300).tolist()
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "sparse": rng.integers(300, size=(170, 2)).tolist(),
        "hub": [(299, node) for node in range(100, 300)] * 2,
    }[shape]
    expected = reference_connected_components(300, edges)
    assert local_components(300, *np.array(edges).T).tolist() == expected
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted_rows(actual) == [
        (node, root) for node, root in enumerate(expected) if node != root
    ]
