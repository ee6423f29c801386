"""Test sketch error bounds and the distributions of randomly generated data."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import sorted_rows, run_sql, read_table_rows, to_pandas
from winnowry.operators import generators
from winnowry.operators.vocabulary import frequent_terms
from winnowry.plans import grids, matrices, series, surveys, text
from winnowry.plans.text_sql import ANALYZED_BOOKS_CTE


def load_tokens(data_dir: str) -> pd.DataFrame:
    return run_sql(
        f"{ANALYZED_BOOKS_CTE} SELECT book_id, term FROM kept", data_dir
    ).to_pandas()


def approx_count(count: int):
    return pytest.approx(count, rel=0.04, abs=1 if count else 0)


def test_vocabulary_growth(spark, data_dir):
    date_by_book = {
        row["book_id"]: row["received_at"].date()
        for row in read_table_rows(data_dir, "books")
    }
    tokens = load_tokens(data_dir)
    token_dates = tokens.book_id.map(date_by_book)
    assert sorted_rows(text.approx_vocabulary_size(spark, data_dir)) == [
        (
            date,
            list(date_by_book.values()).count(date),
            approx_count(tokens.term[token_dates == date].nunique()),
            approx_count(tokens.term[token_dates <= date].nunique()),
        )
        for date in sorted(set(date_by_book.values()))
    ]


def assert_heavy_hitters(result, counts: pd.Series) -> None:
    actual = to_pandas(result, "term")
    total = counts.sum()
    assert set(counts.index[counts >= 0.001 * total]) <= set(actual.term)
    true_counts = counts[actual.term].to_numpy()
    assert (true_counts >= 0.0005 * total).all()
    assert (abs(actual.n_estimate - true_counts) <= 0.0005 * total).all()
    assert (actual.n_tokens == total).all()


def test_frequent_terms(spark, data_dir):
    counts = load_tokens(data_dir).term.value_counts()
    assert_heavy_hitters(text.approx_frequent_terms(spark, data_dir), counts)


def test_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    terms = pd.DataFrame(
        {"term": np.random.default_rng(0).zipf(1.08, 400_000).astype(str)}
    )
    assert terms.term.nunique() > 100_000
    assert_heavy_hitters(
        frequent_terms(spark.createDataFrame(terms)), terms.term.value_counts()
    )


def test_distinct_answers(spark, data_dir):
    answers = pd.DataFrame(read_table_rows(data_dir, "survey_freeform"))
    assert sorted_rows(surveys.approx_distinct_answers(spark, data_dir)) == [
        (
            survey_id,
            column,
            rows[column].count(),
            approx_count(rows[column].nunique(dropna=False)),
        )
        for survey_id, rows in answers.groupby("survey_id")
        for column in answers.columns[2:]
    ]


def test_series_quartiles(spark, data_dir):
    points = run_sql(
        "SELECT DISTINCT * FROM series_points WHERE isfinite(y)", data_dir
    ).to_pandas()
    result = to_pandas(series.approx_series_quartiles(spark, data_dir), "series_id")
    assert (
        dict(zip(result.series_id, result.n))
        == points.series_id.value_counts().to_dict()
    )
    for row in result.itertuples():
        values = points.y[points.series_id == row.series_id]
        for quantile, estimate in (0.25, row.p25), (0.5, row.p50), (0.75, row.p75):
            assert (values < estimate).sum() <= (quantile + 0.002) * row.n + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * row.n - 1
        fence_offset = 1.5 * (row.p75 - row.p25)
        assert (row.lower_fence, row.upper_fence) == (
            row.p25 - fence_offset,
            row.p75 + fence_offset,
        )


def test_linear_dataset_has_standard_normal_noise(spark, medium_dir):
    points = to_pandas(series.linear_dataset(spark, medium_dir), "series_id", "step_no")
    n_series = len(
        {row["series_id"] for row in read_table_rows(medium_dir, "series_points")}
    )
    np.testing.assert_allclose(points.x, np.tile(np.linspace(0, 10, 100), n_series))
    noise = points.y - 2 * points.x - 1
    std_error = len(points) ** -0.5
    assert abs(noise.mean()) < 4 * std_error and abs(noise.var() - 1) < 6 * std_error
    assert abs((noise.abs() < 1).mean() - 0.6827) < 2 * std_error
    assert (
        abs(noise.autocorr(1)) < 4 * std_error
        and abs(noise.autocorr(100)) < 4 * std_error
    )


def test_random_matrix_is_uniform(spark, medium_dir):
    cells = to_pandas(matrices.random_matrix(spark, medium_dir), "i", "j")
    n = int(len(read_table_rows(medium_dir, "matrix_cells")) ** 0.5)
    assert np.array_equal(cells[["i", "j"]].T, np.indices((n, n)).reshape(2, -1))
    assert cells.v.between(0, 1, inclusive="left").all() and cells.v.is_unique
    np.testing.assert_allclose(
        np.histogram(cells.v, 10, (0, 1))[0] / n**2, 0.1, atol=1.2 / n
    )
    assert abs(cells.v.autocorr(1)) < 4 / n and abs(cells.v.autocorr(n)) < 4 / n


def test_random_grids_have_expected_density(spark, medium_dir):
    cells = to_pandas(grids.random_binary_grid(spark, medium_dir), "grid_id", "r", "c")
    assert set(cells.grid_id) == {
        row["grid_id"] for row in read_table_rows(medium_dir, "grid_cells")
    }
    assert set(cells.r) == set(cells.c) == set(range(50)) and set(cells.v) == {0, 1}
    values_by_grid = cells.v.to_numpy().reshape(-1, 2500)
    assert abs(values_by_grid.mean() - 0.2) < 1.6 * len(cells) ** -0.5
    assert len(np.unique(values_by_grid, axis=0)) == len(values_by_grid)


def test_random_values_depend_on_seed_but_not_partition_count(spark, set_conf):
    baseline = sorted_rows(generators.random_matrix(spark, 20))
    set_conf("spark.sql.shuffle.partitions", 37)
    assert sorted_rows(generators.random_matrix(spark, 20)) == baseline
    assert sorted_rows(generators.random_matrix(spark, 20, seed=7)) != baseline
