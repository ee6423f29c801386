import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import read_table_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.llm.test_tokens import library
from winnowry.llm import queries
from winnowry.llm.bins import best_fit_decreasing, lower_bound
from winnowry.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from winnowry.llm.tokenizing import get_tokenizer_path


def optimal_bin_count(sizes, capacity, loads=()):
    if not sizes:
        return len(loads)
    candidates = {
        tuple(sorted((*loads[:i], load + sizes[0], *loads[i + 1 :])))
        for i, load in enumerate((*loads, 0))
        if load + sizes[0] <= capacity
    }
    return min(
        optimal_bin_count(sizes[1:], capacity, candidate) for candidate in candidates
    )


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def reference_pieces(doc_id, text, capacity):
    token_ids = np.array([*library(queries.PACKING_TOKENIZER)(text or ""), 2], "<u4")
    ends = list(
        range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
    )
    for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 24), min_size=1, max_size=8))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(sizes):
    bin_ids, _ = best_fit_decreasing(np.array(sizes), 24)
    assert (
        lower_bound(np.array(sizes), 24)
        <= optimal_bin_count(sizes, 24)
        <= len(set(bin_ids))
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert lower_bound(np.full(30, 35), 100) == 15
    assert lower_bound(np.array([70] * 10 + [31] * 9), 100) == 13


def test_best_fit_assigns_item_to_fullest_feasible_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([1, 7, 4, 5]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([3, 1, 3, 3], [9, 0, 5, 0])


def test_repacking_across_partitions_reduces_sequence_count(spark, no_broadcasts):
    lengths = np.random.default_rng(0).integers(15, 50, 3000).tolist()
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    packing = pack_pieces(
        with_conflicting_columns(pieces, "item", "offset"), 100, partition_size=60
    )
    rows = packing.pieces.collect()
    certificates = packing.certificates.toPandas()
    assert (
        sorted(row.id for row in rows) == list(range(3000)) and rows[0].item == "extra"
    )
    initial = certificates.query("exchange == 0")
    repacked = certificates.query("exchange > 0")
    sequences_saved = (repacked.sequences_before - repacked.sequences).sum()
    assert (
        sequences_saved > 0
        and (certificates.lower_bound <= certificates.sequences).all()
    )
    assert (
        count_gapless_sequences(rows, 100) == initial.sequences.sum() - sequences_saved
    )


def test_packing_round_trip_preserves_edge_case_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (62, 63, 64, 127)),
        "one",
        "one",
    ]
    ids = [*range(len(texts) - 2), 3, None]
    docs = with_conflicting_columns(
        documents(spark, texts, ids), "length", "piece", "sequence_id"
    )
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(queries.PACKING_TOKENIZER), 64, 2
    )
    packed = pack_pieces(pieces, 64).pieces
    rows = packed.collect()
    expected = [
        piece for i, text in zip(ids, texts) for piece in reference_pieces(i, text, 64)
    ]
    assert Counter(tuple(row)[:5] for row in rows) == Counter(expected)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == count_gapless_sequences(rows, 64)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.token_ids[4 * row.offset :].startswith(row.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.parametrize("length", [0, 11, None])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="from 1 to 10"):
        pack_pieces(spark.createDataFrame([(length,)], "length long"), 10)


def test_empty_input_returns_no_sequences(spark):
    assert queries.packing_manifest(documents(spark, [])).count() == 0


def test_query_matches_reference_tokenizer_and_single_node_sequence_count(
    spark, medium_dir
):
    rows = queries.packed_sequences(spark, medium_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for row in read_table_rows(medium_dir, "documents")
        for piece in reference_pieces(row["doc_id"], row["text"], 1024)
    ]
    assert sorted(tuple(row)[:5] for row in rows) == sorted(expected)
    free_space = []
    for length in sorted((row.length for row in rows), reverse=True):
        if not any(free >= length for free in free_space):
            free_space.append(1024)
        free_space[
            free_space.index(min(free for free in free_space if free >= length))
        ] -= length
    assert count_gapless_sequences(rows, 1024) == len(free_space)
