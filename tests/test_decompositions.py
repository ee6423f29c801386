"""Test matrix products and decompositions against NumPy."""

from collections import defaultdict

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.comparison import (
    get_physical_plan,
    run_sql,
    sum_shuffle_metric,
    read_table_rows,
    to_pandas,
)
from tests.odd_tables import array_to_cell_rows, to_arrow
from winnowry.operators import jacobi, matrices, svd
from winnowry.operators.basis import approximate_basis
from winnowry.operators.blocks import aggregate_blocks, thin_svd
from winnowry.operators.components import latent_topics
from winnowry.operators.subspace import leading_right_vectors
from winnowry.operators.tiles import TiledMatrices, explode_vectors
from winnowry.plans import matrices as queries
from winnowry.plans.text import book_latent_topics
from winnowry.plans.text_sql import SCORED_BOOKS_CTE
from winnowry.workspace import checkpoint


def load_dense_matrices(data_dir: str) -> dict[int, tuple[np.ndarray, list[int]]]:
    """Map each matrix ID to its dense array and the indices of rows with stored cells."""
    cells_by_matrix = defaultdict(list)
    for cell in read_table_rows(data_dir, "matrix_cells"):
        cells_by_matrix[cell["matrix_id"]].append((cell["i"], cell["j"], cell["v"]))
    dense_matrices = {}
    for matrix_id, cells in cells_by_matrix.items():
        i, j, v = zip(*cells)
        matrix = np.zeros((max(i) + 1, max(j) + 1))
        matrix[i, j] = np.nan_to_num(np.array(v, float), posinf=0, neginf=0)
        dense_matrices[matrix_id] = matrix, sorted(set(i))
    return dense_matrices


def make_cells_df(spark, *arrays: np.ndarray):
    rows = [
        cell
        for matrix_id, array in enumerate(arrays)
        for cell in array_to_cell_rows(matrix_id, array)
    ]
    return spark.createDataFrame(to_arrow("matrix_cells", rows))


def singular_values(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.svd(matrix, compute_uv=False)


def assert_factors(factors, matrix: np.ndarray, stored_rows: list[int], k: int) -> None:
    sigmas = singular_values(matrix)[:k]
    sigmas = sigmas[sigmas > 1e-4 * sigmas[0]]
    assert_allclose(factors.groupby("component").sigma.first(), sigmas, rtol=1e-7)
    if not len(sigmas):
        return
    u, v = (
        factors[factors.side == side].pivot(
            index="pos", columns="component", values="weight"
        )
        for side in "uv"
    )
    assert list(u.index) == stored_rows and list(v.index) == list(
        range(matrix.shape[1])
    )
    u = u.to_numpy()
    v = v.to_numpy()
    submatrix = matrix[stored_rows]
    for vectors in u, v:
        assert_allclose(vectors.T @ vectors, np.eye(len(sigmas)), atol=1e-7)
    assert_allclose(submatrix @ v, u * sigmas, atol=1e-7 * sigmas[0])
    assert_allclose(submatrix.T @ u, v * sigmas, atol=1e-7 * sigmas[0])
    assert np.array_equal(v.max(axis=0), np.abs(v).max(axis=0))


def test_singular_values(spark, data_dir):
    result = to_pandas(
        queries.matrix_singular_values(spark, data_dir), "matrix_id", "component"
    )
    for matrix_id, (matrix, _) in load_dense_matrices(data_dir).items():
        actual = result[result.matrix_id == matrix_id]
        sigmas = singular_values(matrix)
        assert list(actual.component) == list(range(1, min(matrix.shape) + 1))
        assert_allclose(actual.sigma, sigmas, atol=1e-12 * sigmas[0])
        if matrix.any():
            assert_allclose(
                actual.energy_share, np.cumsum(sigmas**2) / np.sum(matrix**2)
            )
        else:
            assert actual.energy_share.isna().all()


def test_svd_factors(spark, data_dir):
    result = queries.matrix_svd_factors(spark, data_dir)
    factors = to_pandas(result, "matrix_id", "component", "side", "pos")
    for matrix_id, (matrix, stored_rows) in load_dense_matrices(data_dir).items():
        assert_factors(factors[factors.matrix_id == matrix_id], matrix, stored_rows, 10)


def test_low_rank_approximation(spark, data_dir):
    result = to_pandas(queries.matrix_low_rank(spark, data_dir), "matrix_id", "i", "j")
    for matrix_id, (matrix, stored_rows) in load_dense_matrices(data_dir).items():
        actual = result[result.matrix_id == matrix_id].pivot(
            index="i", columns="j", values="v"
        )
        assert list(actual.index) == stored_rows
        assert np.linalg.matrix_rank(actual, tol=1e-8) <= 10
        error = np.linalg.norm(actual.to_numpy() - matrix[stored_rows])
        assert error == pytest.approx(
            np.linalg.norm(singular_values(matrix)[10:]), abs=1e-7
        )


def test_low_rank_approximation_supports_multiple_ranks(spark):
    cells = make_cells_df(spark, np.array([[3.0, 0, 0], [0, 0, 4]]))
    result = to_pandas(svd.low_rank_approximation(cells, [1, 5]), "k", "i", "j")
    assert_allclose(result.v, [0, 0, 0, 0, 0, 4] + [3, 0, 0, 0, 0, 4], atol=1e-12)


def assert_near_optimal_basis(basis, matrix: np.ndarray) -> None:
    k = min(10, *matrix.shape)
    norm = np.linalg.norm(matrix)
    assert list(basis.component) == list(range(1, k + 1))
    directions = np.stack(basis.direction)
    assert_allclose(directions @ directions.T, np.eye(k), atol=1e-9)
    residual = np.linalg.norm(matrix - matrix @ directions.T @ directions)
    assert_allclose(basis.residual, residual, atol=1e-9 * norm)
    assert residual <= 1.05 * np.linalg.norm(singular_values(matrix)[k:]) + 1e-9 * norm


def test_approximate_basis(spark, data_dir):
    result = to_pandas(
        queries.approx_matrix_basis(spark, data_dir), "matrix_id", "component"
    )
    for matrix_id, (matrix, _) in load_dense_matrices(data_dir).items():
        assert_near_optimal_basis(result[result.matrix_id == matrix_id], matrix)


def test_approximate_basis_of_matrix_wider_than_sketch(spark):
    matrix = np.random.default_rng(0).normal(size=(700, 300)) / np.arange(1, 301) ** 0.4
    basis = to_pandas(approximate_basis(make_cells_df(spark, matrix)), "component")
    assert_near_optimal_basis(basis, matrix)


def test_iterative_svd_factors_large_matrices(spark):
    rng = np.random.default_rng(1)
    arrays = [
        rng.normal(size=(60, 40)) * 0.6 ** np.arange(40),
        rng.normal(size=(9, 2)) @ rng.normal(size=(2, 50)),
        np.zeros((7, 7)),
        rng.normal(size=(30, 4)),
    ]
    result = svd.svd(make_cells_df(spark, *arrays), k=3, direct_width=5)
    factors = to_pandas(result, "matrix_id", "component", "side", "pos")
    for matrix_id, matrix in enumerate(arrays):
        assert_factors(
            factors[factors.matrix_id == matrix_id], matrix, list(range(len(matrix))), 3
        )


def test_iterative_svd_handles_multiple_panels_and_raises_on_non_convergence(spark):
    matrix = np.random.default_rng(2).normal(size=(50, 45)) * 0.7 ** np.arange(45)
    tiled = TiledMatrices(make_cells_df(spark, matrix), panel_rows=7)
    spectra, vectors = leading_right_vectors(tiled, 2, 1e-4)
    assert_allclose(spectra.first().sigmas, singular_values(matrix)[:2], rtol=1e-6)
    actual = np.stack(to_pandas(explode_vectors(vectors, "j"), "j").weights)
    assert_allclose(np.abs(np.linalg.svd(matrix).Vh[:2] @ actual), np.eye(2), atol=1e-3)
    with pytest.raises(RuntimeError, match="did not converge"):
        leading_right_vectors(tiled, 2, 1e-9, max_steps=1)


def test_iterative_svd_finds_leading_values_in_nearly_flat_spectrum(spark):
    diagonal_expr = "if(id < 2, 1.06 - id / 50, 1 + sin(id) / 1000) AS v"
    cells = spark.range(2000).selectExpr(
        "0L AS matrix_id", "id i", "id j", diagonal_expr
    )
    spectra, _ = leading_right_vectors(TiledMatrices(cells), 2, tolerance=0.03)
    assert_allclose(spectra.first().sigmas, [1.06, 1.04], rtol=0.002)


def test_svd_resolves_clustered_spectrum_batched_with_small_matrix(spark):
    clustered = 2 * np.eye(150) - np.eye(150, k=1) - np.eye(150, k=-1)
    small = np.random.default_rng(5).normal(size=(12, 11))
    cells = make_cells_df(spark, clustered, small)
    factors = to_pandas(
        svd.svd(cells, direct_width=20), "matrix_id", "component", "side", "pos"
    )
    approximations = to_pandas(
        svd.low_rank_approximation(cells, [10], direct_width=20), "matrix_id", "i", "j"
    )
    for matrix_id, matrix in enumerate([clustered, small]):
        matrix_factors = factors[factors.matrix_id == matrix_id]
        assert_factors(matrix_factors, matrix, list(range(len(matrix))), 10)
        u, sigmas, vt = np.linalg.svd(matrix)
        expected = u[:, :10] * sigmas[:10] @ vt[:10]
        assert_allclose(
            approximations.query(f"matrix_id == {matrix_id}").v,
            expected.flat,
            atol=1e-6,
        )


def test_plan_size_estimate_stays_bounded_across_iterations(spark):
    tiled = TiledMatrices(
        make_cells_df(spark, np.random.default_rng(8).normal(size=(60, 60)))
    )
    spectra, _ = leading_right_vectors(tiled, 1, 0.1)
    assert spectra._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**200


def test_multiply_shuffles_vectors_but_not_cells(spark, no_broadcasts):
    tiled = TiledMatrices(make_cells_df(spark, np.ones((9, 9))), panel_rows=4)
    product = tiled.multiply(tiled.random_vectors(2), "j")
    # Three shuffles: join vectors to routes, join vector rows to tiles, and aggregate partial sums.
    assert get_physical_plan(product).count("Exchange") == 3


def test_full_spectrum_is_computed_from_bounded_tiles(spark, monkeypatch):
    rng = np.random.default_rng(6)
    original_rotation = jacobi._rotation

    def rotate_with_size_check(pair, block):
        if block.shape[0] > 24 or block.shape[1] > 8:
            raise ValueError(f"a task holds {block.shape} numbers")
        return original_rotation(pair, block)

    monkeypatch.setattr(jacobi, "_rotation", rotate_with_size_check)
    arrays = [
        rng.normal(size=(30, 18)) * 0.3 ** np.arange(18),
        rng.normal(size=(17, 2)) @ rng.normal(size=(2, 19)),
        np.zeros((17, 17)),
        rng.normal(size=(5, 3)),
    ]
    spectra = svd.singular_values(make_cells_df(spark, *arrays), direct_width=16)
    result = to_pandas(spectra, "matrix_id", "component")
    for matrix_id, matrix in enumerate(arrays):
        actual = result[result.matrix_id == matrix_id]
        sigmas = singular_values(matrix)
        assert_allclose(actual.sigma, sigmas, atol=1e-10 * sigmas[0])
        if matrix.any():
            assert_allclose(
                actual.energy_share, np.cumsum(sigmas**2) / np.sum(matrix**2)
            )


def test_wide_matrix_basis_is_computed_from_tiles(spark):
    rng = np.random.default_rng(7)
    single_nonzero = np.zeros((12, 90))
    single_nonzero[11, 89] = 3
    arrays = [
        rng.normal(size=(25, 1500)),
        single_nonzero,
        rng.normal(size=(3, 70)),
        np.ones((20, 5)),
    ]
    cells = make_cells_df(spark, *arrays).where("v <> 0")
    result = approximate_basis(cells.union(cells), sketch_width=50)
    basis = to_pandas(result, "matrix_id", "component")
    for matrix_id, matrix in enumerate(arrays):
        assert_near_optimal_basis(basis[basis.matrix_id == matrix_id], matrix)


def test_matmul_and_covariance_across_multiple_blocks(spark):
    rng = np.random.default_rng(3)
    left = rng.normal(size=(19, 27))
    right = rng.normal(size=(27, 11))
    left[8:16], right[:, 8:] = 0, 0
    left_df = make_cells_df(spark, left, np.ones((2, 3)))
    right_df = make_cells_df(spark, right, np.ones((2, 3)))
    product = to_pandas(
        matrices.matmul(left_df, right_df, tile=1), "matrix_id", "i", "j"
    )
    assert_allclose(product.v, (left @ right).ravel(), atol=1e-12)

    covariance = to_pandas(
        matrices.column_covariance(make_cells_df(spark, left), tile=1), "j1", "j2"
    )
    expected = np.cov(left, rowvar=False, bias=True)
    assert_allclose(covariance.covariance, expected[np.triu_indices(27)], atol=1e-12)


@pytest.mark.parametrize("may_repeat", [True, False])
def test_matrix_checks_count_interior_zero_column(spark, may_repeat):
    checks = matrices.matrix_checks(
        make_cells_df(spark, np.array([[3.0, 0, 0], [0, 0, 9]])), may_repeat
    )
    assert checks.collect() == [(0, 2, 3, 2.0, 3.0, 1, True)]


def test_large_row_index_does_not_densify_matrix(spark):
    cells = spark.createDataFrame(
        to_arrow("matrix_cells", [(1, 0, 0, 3.0), (1, 10**15, 1, -4.0)])
    )
    assert list(to_pandas(svd.singular_values(cells), "component").sigma) == [4, 3]
    assert_allclose(
        to_pandas(svd.low_rank_approximation(cells, [1]), "i", "j").v, [0, 0, 0, -4]
    )


def test_thin_svd_recovers_from_convergence_failures(monkeypatch):
    matrix = np.random.default_rng(4).normal(size=(5, 8))
    expected = singular_values(matrix)
    original_svd = np.linalg.svd
    failures = iter([True, True, False])

    def flaky_svd(*args, **kwargs):
        if next(failures):
            raise np.linalg.LinAlgError("made-up failure")
        return original_svd(*args, **kwargs)

    monkeypatch.setattr(np.linalg, "svd", flaky_svd)
    u, sigmas, vt = thin_svd(matrix)
    assert_allclose(sigmas, expected)
    assert_allclose(u * sigmas @ vt, matrix, atol=1e-12)
    assert_allclose(vt @ vt.T, np.eye(5), atol=1e-12)


def test_multiply_does_not_replicate_vectors_to_every_tile(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(240, 240)) * (rng.random((240, 240)) < 0.1)
    tiled = TiledMatrices(make_cells_df(spark, matrix).where("v <> 0"), panel_rows=10)
    vectors = checkpoint(tiled.random_vectors(40))
    dense_vectors = np.stack(to_pandas(explode_vectors(vectors, "j"), "j").weights)

    product = tiled.multiply(vectors, "j")
    assert sum_shuffle_metric(product, "dataSize") < 7 * dense_vectors.nbytes
    gram_product = to_pandas(explode_vectors(tiled.multiply(product, "i"), "j"), "j")
    assert_allclose(
        np.stack(gram_product.weights), matrix.T @ matrix @ dense_vectors, atol=1e-9
    )


def test_tree_aggregation_merges_blocks(spark):
    df = spark.range(200, numPartitions=8).selectExpr("id % 3 AS key", "id")
    totals = aggregate_blocks(
        df,
        ["key"],
        lambda key, records: (np.array([record.id]) for record in records),
        sum,
        lambda key, total: [{"total": total}],
        "key long, total long",
        fan_in=2,
    )
    assert dict(totals.collect()) == {key: sum(range(key, 200, 3)) for key in range(3)}


def test_principal_components(spark, data_dir):
    valid_vectors = {
        row["vec_id"]: vector
        for row in read_table_rows(data_dir, "embeddings")
        if np.isfinite(vector := np.array(row["embedding"], float)).all()
        and vector.size == 64
    }
    vectors = np.stack([valid_vectors[vec_id] for vec_id in sorted(valid_vectors)])
    centered = vectors - vectors.mean(axis=0)
    _, sigmas, axes = np.linalg.svd(centered)
    axes = np.stack([axis * np.sign(max(axis, key=abs)) for axis in axes[:10]])

    components = queries.embedding_principal_components(spark, data_dir)
    result = to_pandas(components, "vec_id", "component")
    assert list(result.vec_id.unique()) == sorted(valid_vectors)
    assert_allclose(result.score, (centered @ axes.T).ravel(), atol=1e-8)
    assert_allclose(
        result.explained_variance,
        np.tile(sigmas[:10] ** 2, len(valid_vectors)) / len(valid_vectors),
    )


def test_latent_topics(spark, data_dir):
    scores = run_sql(
        f"{SCORED_BOOKS_CTE} SELECT * FROM book_scores", data_dir
    ).to_pandas()
    doc_terms = scores.pivot(index="book_id", columns="term", values="score").fillna(0)
    matrix = doc_terms.to_numpy() / np.linalg.norm(
        doc_terms, axis=1, keepdims=True
    ).clip(1e-300)
    u, sigmas, _ = np.linalg.svd(matrix, full_matrices=False)

    result = to_pandas(book_latent_topics(spark, data_dir), "book_id", "component")
    coordinates = result.pivot(
        index="book_id", columns="component", values="coordinate"
    )
    assert list(coordinates.index) == list(doc_terms.index)
    assert_allclose(
        result.groupby("component").sigma.first(), sigmas[:10], rtol=0.005, atol=1e-5
    )
    norms = np.linalg.norm(coordinates, axis=0)
    assert_allclose(norms, sigmas[:10], rtol=0.005, atol=1e-5)
    axes = coordinates.to_numpy()[:, norms > 1e-5] / norms[norms > 1e-5]
    assert_allclose(axes.T @ axes, np.eye(axes.shape[1]), atol=0.01)
    assert abs(axes[:, 0] @ u[:, 0]) > 0.99


def test_topic_coordinates_equal_document_matrix_times_term_weights(spark):
    rows = list(zip([1, 1, 2, 2, 3, 4], "ababca", [3.0, 4.0, 3.0, 4.0, -2.0, 0.0]))
    scores = spark.createDataFrame(rows, "doc_id long, term string, score double")
    documents, terms = latent_topics(scores)
    weights = to_pandas(terms, "term", "component").weight.to_numpy().reshape(3, 3)
    documents = to_pandas(documents, "doc_id", "component")
    matrix = np.array([[0.6, 0.8, 0], [0.6, 0.8, 0], [0, 0, -1], [0, 0, 0]])
    assert_allclose(documents.coordinate, (matrix @ weights).ravel(), atol=1e-9)
    assert_allclose(documents.sigma[:3], [2**0.5, 1, 0], atol=1e-9)
