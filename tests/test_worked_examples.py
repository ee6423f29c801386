"""Test queries against hand-computed results and invariants that hold for any input.

All rows are synthetic.
"""

import json
from math import log

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.comparison import sorted_rows, to_pandas
from tests.odd_tables import SOLVED, write_tables
from winnowry.plans.catalog import get_named_queries

QUERIES = get_named_queries()

# The first row of the solved board is 123456789 and the second 456789123.
CONFLICTING_CLUES = "110000000" + "400000000" + "0" * 63
SWAPPED_BOARD = "21" + SOLVED[2:]

# Three-sample frames: loud, loud, silent, half as loud, then an incomplete trailing frame.
AMPLITUDES = [0.8, -0.8, 0.8, 0.6, 0.6, -0.6, 0, 0, 0, 0.4, 0.4, 0.4, 1.0]

LIVE_CELLS = {(1, 2), (2, 2), (2, 3)}

TABLES = {
    "books": [
        (1, "a", None, "Cat and dog. And! Dog, dog, owl? 42."),
        (2, "b", None, "Owl. Elk elk elk"),
        (3, "c", None, "Owl"),
        (4, "d", None, None),
    ],
    "stop_words": [(0, "and")],
    "search_requests": [
        (1, None, ["dog"]),
        (2, None, ["owl", "dog", "owl"]),
        (3, None, ["Dog"]),
    ],
    "series_points": [(n, 1, n, 2 * n + 1 + 45 * (n == 4)) for n in range(9)],
    "audio_samples": [(1, 100, idx, amp) for idx, amp in enumerate(AMPLITUDES)],
    "grid_cells": [
        (1, r, c, int((r, c) in LIVE_CELLS)) for r in range(4) for c in range(5)
    ],
    "survey_choices": [
        (1, n, "1", "x", code) for n, code in enumerate(["Other?", "-1", "-1"])
    ],
    "survey_freeform": [(1, 0), (1, 1, "robot"), (1, 5, "late"), (2, 0)],
    "puzzle_payloads": [
        (
            1,
            None,
            None,
            200,
            json.dumps({"puzzle": CONFLICTING_CLUES, "solution": SWAPPED_BOARD}),
        )
    ],
    "images": [
        (1, 1, 2, None, bytes([0, 64, 128, 251, 251, 251])),
        (2, 2, 2, None, b"\xfa" * 12),
    ],
    "boxes": [
        (7, 1, None, -1, 0, 2, 5),
        (8, 1, None, 0, 0, 0, 1),
        (9, 1, 7, 0, 0, 1, 1),
    ],
}


@pytest.fixture
def run(spark, tmp_path):
    data_dir = write_tables(tmp_path, TABLES)
    return lambda name: QUERIES[name](spark, data_dir)


@pytest.fixture
def on_odd_rows(spark, odd_dir):
    return lambda name, *sort_keys: to_pandas(QUERIES[name](spark, odd_dir), *sort_keys)


def test_corpus_summary(run, on_odd_rows):
    assert sorted_rows(run("corpus_summary")) == [(4, 7, 5, 10, 4)]
    counts = on_odd_rows("corpus_summary", "n_books").iloc[0]
    assert counts.n_sentences <= min(counts.n_pieces, counts.n_tokens)


def test_longest_sentences(run, on_odd_rows):
    expected = [(1, 1, 3, "dog dog owl", True), (2, 1, 3, "elk elk elk", False)]
    assert sorted_rows(run("longest_sentence")) == [*expected, (3, 0, 1, "owl", False)]
    longest = on_odd_rows("longest_sentence", "book_id")
    assert list(longest.n_tokens[longest.longest_overall]) == [longest.n_tokens.max()]


def test_posting_lists(run, on_odd_rows):
    posting_lists = sorted_rows(
        run("book_posting_lists").where("book_id = 1"), "term", "sent_nos", "df"
    )
    assert posting_lists == [("cat", [0], 1), ("dog", [0, 1], 2), ("owl", [1], 1)]
    for _, book_postings in on_odd_rows(
        "book_posting_lists", "book_id", "term"
    ).groupby("book_id"):
        sent_nos = np.unique(np.concatenate(list(book_postings.sent_nos)))
        assert list(sent_nos) == list(range(len(sent_nos)))


def test_lowest_idf_terms(run, on_odd_rows):
    terms = sorted_rows(
        run("lowest_idf_terms").where("book_id = 1"), "place", "term", "df", "idf"
    )
    assert terms == [
        (1, "dog", 2, pytest.approx(log(2 / 3))),
        (2, "cat", 1, 0),
        (3, "owl", 1, 0),
    ]
    ranked = on_odd_rows("lowest_idf_terms", "book_id", "place")
    assert ranked.groupby("book_id").idf.is_monotonic_increasing.all()


def test_keywords(run, on_odd_rows):
    keywords = to_pandas(run("book_keywords").where("book_id = 1"), "place")
    assert list(keywords.term) == ["dog", "cat", "owl"]
    assert_allclose(
        keywords.score, [0.6 * log(3 / 2), 0.2 * log(3 / 2), 0.2 * log(3 / 4)]
    )
    keywords_by_book = on_odd_rows("book_keywords", "book_id", "place").set_index(
        "book_id"
    )
    assert np.array_equal(keywords_by_book.loc[5], keywords_by_book.loc[7])


def test_ranked_search(run, on_odd_rows):
    dog_idf, owl_idf = log(5 / 3), log(5 / 4)
    expected = [
        (1, 1, 1, dog_idf * 2 / 3),
        (1, 2, 0, dog_idf / 2),
        (2, 1, 1, (2 * dog_idf + owl_idf) / 3),
    ]
    assert_allclose(sorted_rows(run("ranked_search")), expected)
    ranked = on_odd_rows("ranked_search", "request_id", "place").round(9)
    assert ranked.groupby("request_id").score.is_monotonic_decreasing.all()


def test_fitted_line(spark, run, tmp_path_factory):
    # The outlier is at the mean of x, so it adds 45 / 9 to the intercept without changing the slope.
    line = to_pandas(run("regression_fitted_line"), "step_no")
    assert_allclose(line[["n_points", "w0", "w1"]], [[9, 6, 2]] * 100)
    assert_allclose(line.y_pred, np.linspace(6, 22, 100))
    shifted_points = [
        (point_id, series_id, x + 3e6, y)
        for point_id, series_id, x, y in TABLES["series_points"]
    ]
    shifted_dir = write_tables(
        tmp_path_factory.mktemp("far"), {"series_points": shifted_points}
    )
    shifted_line = to_pandas(
        QUERIES["regression_fitted_line"](spark, shifted_dir), "step_no"
    )
    assert_allclose(shifted_line.y_pred, line.y_pred, atol=1e-6)


def test_cross_validation(run, on_odd_rows):
    # Fold 4 holds out only the outlier, so the outlier cannot affect that fold's fit.
    assert_allclose(
        sorted_rows(run("regression_cross_validation"))[4], (1, 4, 8, 1, 1, 2, 45)
    )
    folds = on_odd_rows("regression_cross_validation", "series_id", "fold")
    assert (folds.n_train + folds.n_test).equals(
        folds.groupby("series_id").n_test.transform("sum")
    )


def test_refit_without_outliers(run, on_odd_rows):
    assert_allclose(
        sorted_rows(run("regression_refit_without_outliers")), [(1, 8, 1, 1, 2)]
    )
    fits = on_odd_rows("regression_refit_without_outliers", "series_id")
    assert (fits.n_kept >= fits.n_dropped).all()


def test_speech_segments(run, on_odd_rows):
    expected = [(1, 0, 0, 2, 0, 0.06, 0.7), (1, 1, 3, 1, 0.09, 0.12, 0.4)]
    assert_allclose(sorted_rows(run("speech_segments")), expected)
    segments = on_odd_rows("speech_segments", "clip_id", "segment_no")
    assert not (segments.groupby("clip_id").end_s.shift() >= segments.start_s).any()


def test_speech_share(run, on_odd_rows):
    assert_allclose(
        sorted_rows(run("speech_share_by_threshold"))[0], (1, 1, 4, 3, 0.09, 0.75)
    )
    shares = on_odd_rows("speech_share_by_threshold", "clip_id", "threshold_pct")
    assert shares.groupby("clip_id").n_speech.is_monotonic_decreasing.all()


def test_remove_silence(run, on_odd_rows):
    speech_indices = [0, 1, 2, 3, 4, 5, 9, 10, 11]
    expected = [
        (new_idx, idx, AMPLITUDES[idx]) for new_idx, idx in enumerate(speech_indices)
    ]
    assert sorted_rows(run("remove_silence"), "new_idx", "idx", "amp") == expected
    speech_samples = on_odd_rows("remove_silence", "clip_id", "idx")
    assert speech_samples.new_idx.equals(speech_samples.groupby("clip_id").cumcount())


def test_time_axis(run, on_odd_rows):
    assert_allclose(
        to_pandas(run("sample_time_axis"), "idx").time_s, np.linspace(0, 0.13, 13)
    )
    samples = on_odd_rows("sample_time_axis", "clip_id", "idx")
    assert samples.groupby("clip_id").time_s.is_monotonic_increasing.all()


def test_cyclic_shift(run, on_odd_rows):
    assert sorted_rows(run("grid_cyclic_shift").where("v = 1"), "r", "c") == [
        (2, 1),
        (3, 1),
        (3, 2),
    ]
    after = on_odd_rows("grid_cyclic_shift", "grid_id", "r", "c").query("v == 1")
    before = on_odd_rows("grid_neighbor_rule", "grid_id", "r", "c").query(
        "v_before == 1"
    )
    assert list(after.grid_id) == list(before.grid_id)


def test_neighbor_sums(run):
    sums = to_pandas(run("grid_neighbor_sums"), "r", "c")
    expected = [[0, 1, 1, 1, 0], [0, 2, 2, 3, 1], [0, 2, 2, 2, 1], [0, 1, 2, 2, 1]]
    assert sums.n_neighbors.to_numpy().reshape(4, 5).tolist() == expected
    assert (sums.n_neighbors.sum(), sums.n_masked.sum()) == (8 * 3, 3 * 3)


def test_neighbor_rule(run, on_odd_rows):
    live_cells = sorted_rows(run("grid_neighbor_rule").where("v_after = 1"), "r", "c")
    assert live_cells == [(1, 2), (1, 3), (2, 2), (2, 3)]
    cells, sums = (
        on_odd_rows(f"grid_neighbor_{suffix}", "grid_id", "r", "c")
        for suffix in ("rule", "sums")
    )
    assert sums.n_neighbors[cells.v_after == 1].isin([2, 3]).all()


def test_survey_shapes(run, on_odd_rows):
    expected = [("choices", 1, 3, 2, 12, 3, 1), ("freeform", 1, 3, 2, 4, 3, 1)]
    assert sorted_rows(run("survey_shapes")) == [
        *expected,
        ("freeform", 2, 1, 0, 4, 3, 1),
    ]
    shapes = on_odd_rows("survey_shapes", "source_table", "survey_id")
    assert (shapes.n_rows - shapes.n_unmatched).groupby(
        shapes.source_table
    ).sum().nunique() == 1


def test_shared_column_profile(run, on_odd_rows):
    expected = [(1, "q1_other_text", 2, 3, 3), (1, "q4_other_text", 1, 1, 1)]
    assert sorted_rows(run("survey_common_columns"))[:2] == expected
    counts = on_odd_rows("survey_common_columns", "survey_id", "column_name")
    assert (counts.n_merged <= counts.n_choices + counts.n_freeform).all()


def test_decoded_cells(run, on_odd_rows):
    cells = to_pandas(run("decode_puzzle_cells"), "r", "c").astype(str)
    assert ("".join(cells.puzzle_digit), "".join(cells.solution_digit)) == (
        CONFLICTING_CLUES,
        SWAPPED_BOARD,
    )
    decoded = on_odd_rows("decode_puzzle_cells", "payload_id", "r", "c")
    assert set(decoded.groupby("payload_id").size()) == {81}


def test_solution_digit_uniqueness(run, on_odd_rows):
    groups = sorted_rows(
        run("puzzle_group_uniqueness"), "rule_name", "n_bad_groups", "first_bad_group"
    )
    assert groups == [("block", 0, None), ("column", 2, 0), ("row", 0, None)]
    rules = on_odd_rows("puzzle_group_uniqueness", "payload_id", "rule_name")
    assert rules.board_valid.equals(
        rules.groupby("payload_id").n_bad_groups.transform("sum") == 0
    )


def test_conflicting_cells(run, on_odd_rows):
    assert sorted_rows(run("puzzle_cell_conflicts").drop("payload_id")) == [
        ("puzzle", 0, 0, 1, True, False, True),
        ("puzzle", 0, 1, 1, True, False, True),
        ("solution", 0, 0, 2, False, True, False),
        ("solution", 0, 1, 1, False, True, False),
        ("solution", 3, 0, 2, False, True, False),
        ("solution", 8, 1, 1, False, True, False),
    ]
    cells = on_odd_rows("puzzle_cell_conflicts", "payload_id", "board", "r", "c")
    assert cells.groupby(["payload_id", "board", "digit"]).size().min() >= 2


def test_clue_reconciliation(run, on_odd_rows):
    assert sorted_rows(run("puzzle_clue_reconciliation")) == [
        (1, 2, 1, 0, 78, 0, False)
    ]
    counts = on_odd_rows("puzzle_clue_reconciliation", "payload_id")
    assert set(counts.filter(regex="^n_").sum(axis=1)) == {81}


def test_resize_images(run):
    pixels = to_pandas(run("resize_images"), "image_id", "y", "x").set_index(
        ["image_id", "y", "x"]
    )
    # Target column 16 lies 17/32 of the way from the first source pixel to the second.
    assert pixels.loc[1, 9].loc[[7, 16, 24]].to_numpy().tolist() == [
        [128, 64, 0],
        [193, 163, 133],
        [251, 251, 251],
    ]
    assert (pixels.loc[2] == 250).all(axis=None) and len(pixels) == 2 * 32 * 32


def test_crop_regions(run, on_odd_rows):
    assert sorted_rows(run("crop_regions")) == [(7, 0, 1, 1, 128, 64, 0)]
    crops = on_odd_rows("crop_regions", "box_id", "crop_y", "crop_x").groupby("box_id")
    assert crops.size().equals(crops.crop_y.nunique() * crops.crop_x.nunique())


def test_gray_and_alpha(run, on_odd_rows):
    levels = sorted_rows(run("image_gray_and_alpha"), "image_id", "gray", "alpha")
    assert levels == [(1, 76, 255), (1, 251, 0), *[(2, 250, 255)] * 4]
    assert (
        on_odd_rows("image_gray_and_alpha", "image_id", "y", "x")
        .gray.between(0, 255)
        .all()
    )
