"""Queries on matrices and vectors: checks, products and decompositions."""

import math

from pyspark.sql import DataFrame, SparkSession

from winnowry.jobs.numerics import check_matrices
from winnowry.operators import generators, matrices, svd
from winnowry.operators.basis import approximate_basis
from winnowry.operators.components import principal_components
from winnowry.sources.tables import read_table, table_path

RANK = 10

EMBEDDING_DIMENSIONS = 64


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matrix_cells")


def matrix_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix's shape, mean and trace, and whether it has an all-zero column."""
    return check_matrices(spark, table_path(data_dir, "matrix_cells"))


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each square matrix by itself."""
    cells = _read_cells(spark, data_dir)
    return matrices.matmul(cells, cells)


def matrix_column_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise column covariances of each matrix."""
    return matrices.column_covariance(_read_cells(spark, data_dir))


def matrix_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all singular values of each matrix, with their cumulative energy fraction."""
    return svd.singular_values(_read_cells(spark, data_dir))


def matrix_svd_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix's top 10 singular values, with their left and right singular vectors."""
    return svd.svd(_read_cells(spark, data_dir), RANK)


def matrix_low_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the best rank-10 approximation of each matrix."""
    return svd.low_rank_approximation(_read_cells(spark, data_dir), [RANK]).drop("k")


def approx_matrix_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a near-optimal 10-dimensional row basis for each matrix from a sketch."""
    return approximate_basis(_read_cells(spark, data_dir), RANK)


def embedding_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the embeddings onto their top 10 principal components."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return principal_components(embeddings, EMBEDDING_DIMENSIONS, RANK)


def random_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible square matrix with about as many cells as the table has records."""
    return generators.random_matrix(
        spark, math.isqrt(_read_cells(spark, data_dir).count())
    )
