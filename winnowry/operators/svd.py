"""Singular value decomposition (SVD) of every matrix in a cell table.

Wide matrices are transposed to be tall, and each matrix is split into strips of whole rows. The
strips are reduced to a small matrix that one task can decompose, so the long dimension is never
collected. A matrix whose shorter dimension exceeds ``direct_width`` is tiled and decomposed
iteratively.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import chunk_array
from winnowry.operators.arrays import Chunk, Record, map_records
from winnowry.operators.blocks import (
    aggregate_blocks,
    fold_exactly,
    thin_svd,
    pad_or_truncate_columns,
)
from winnowry.operators.jacobi import orthogonal_column_lengths
from winnowry.operators.joins import lookup
from winnowry.operators.matrices import zero_fill_non_finite, matrix_shapes
from winnowry.operators.ordering import with_running_total
from winnowry.operators.partitioning import explode_range, repartition_by_keys
from winnowry.operators.strips import dense_blocks, to_dense_rows, to_strips, with_basis
from winnowry.operators.subspace import leading_right_vectors
from winnowry.operators.tiles import TiledMatrices, explode_vectors
from winnowry.workspace import checkpoint, materialize

# At this width, the reduced matrix takes up to 64 MB.
MAX_DIRECT_WIDTH = 2048

# Singular values at or below this fraction of the largest are dropped from a factorization.
RANK_CUTOFF = 1e-4

# Factors only need small residuals. A low-rank approximation needs an accurate subspace, whose
# error is the residual divided by the gap to the next singular value.
_FACTOR_TOLERANCE = 1e-6
_SUBSPACE_TOLERANCE = 1e-9


class _Factors(NamedTuple):
    """SVD of tall matrices: ``sigmas``, unit ``weights`` per ``j`` and scaled weights per ``i``."""

    spectra: DataFrame
    short_side: DataFrame
    long_side: DataFrame


def singular_values(
    cells: DataFrame, direct_width: int = MAX_DIRECT_WIDTH
) -> DataFrame:
    """Return all singular values in descending order.

    Each row has ``component, sigma`` and the cumulative ``energy_share``.
    """
    layouts = _compute_layouts(cells)
    tall_cells = _transpose_to_tall(cells, layouts)
    is_large = F.col("width") > direct_width
    spectra = aggregate_blocks(
        to_strips(tall_cells.filter(~is_large)),
        ["matrix_id", "width"],
        dense_blocks,
        fold_exactly,
        _spectrum,
        "matrix_id bigint, component int, sigma double, energy_share double",
    )
    if layouts.filter(is_large).isEmpty():
        return spectra
    norms = orthogonal_column_lengths(
        tall_cells.filter(is_large), max(direct_width // 4, 1)
    )
    return spectra.unionByName(_ranked_spectra(norms, layouts.filter(is_large)))


def _ranked_spectra(norms: DataFrame, layouts: DataFrame) -> DataFrame:
    widths = layouts.select("matrix_id", "width")
    columns = explode_range(widths, "matrix_id", "width", "j").drop("width")
    sigma = F.col("sigma")
    sort_key = F.struct(-F.col("sigma"), "j")
    values = (
        columns.join(norms, ["matrix_id", "j"], "full")
        .fillna(0.0)
        .withColumn("rank", sort_key)
    )
    numbered = with_running_total(materialize(values), ["matrix_id"], "rank", F.lit(1))
    component = (F.col("before") + 1).cast("int").alias("component")
    ranked = numbered.select("matrix_id", component, sigma)
    cumulative = with_running_total(
        materialize(ranked), ["matrix_id"], "component", sigma * sigma
    )
    energy_share = F.try_divide(F.col("before") + sigma * sigma, "total").alias(
        "energy_share"
    )
    with_width = lookup(
        cumulative, widths, ["matrix_id"], weight=F.col("width"), stored=True
    )
    return with_width.filter("component <= width").select(*ranked.columns, energy_share)


def _spectrum(matrix: Record, folded: np.ndarray) -> Iterator[Chunk]:
    sigmas = pad_or_truncate_columns(
        np.linalg.svd(folded, compute_uv=False)[None], matrix.width
    )[0]
    energy = np.cumsum((sigmas / (sigmas[0] or 1)) ** 2)
    yield {
        "component": np.arange(matrix.width) + 1,
        "sigma": np.abs(sigmas),
        "energy_share": energy / energy[-1] if sigmas[0] else None,
    }


def svd(
    cells: DataFrame, k: int = 10, direct_width: int = MAX_DIRECT_WIDTH
) -> DataFrame:
    """Return up to ``k`` leading singular triplets as ``component, side, pos, sigma, weight``.

    Side ``u`` has an entry for each non-empty row, and side ``v`` for every column. Signs are
    chosen so that the largest-magnitude entry in each ``v`` is positive.
    """
    spectra, vectors = _decompose(cells, k, direct_width, _FACTOR_TOLERANCE)
    entries = vectors.select("*", F.posexplode("weights").alias("place", "weight"))
    sign = F.when(F.max("weight") + F.min("weight") < 0, -1).otherwise(1)
    signs = (
        entries.filter(F.col("side") == "v")
        .groupBy("matrix_id", "place")
        .agg(sign.alias("sign"), F.max("length").alias("n_entries"))
    )
    components = (
        spectra.select("*", F.posexplode("sigmas").alias("place", "sigma"))
        .filter(F.col("sigma") > RANK_CUTOFF * F.col("sigmas")[0])
        .drop("sigmas")
        .join(signs, ["matrix_id", "place"])
    )
    norm = F.when(F.col("is_long"), F.col("sigma")).otherwise(1.0)
    return lookup(
        entries, components, ["matrix_id", "place"], weight=F.col("n_entries")
    ).select(
        "matrix_id",
        (F.col("place") + 1).alias("component"),
        "side",
        "pos",
        "sigma",
        (F.col("weight") * F.col("sign") / norm).alias("weight"),
    )


def low_rank_approximation(
    cells: DataFrame, ranks: Sequence[int], direct_width: int = MAX_DIRECT_WIDTH
) -> DataFrame:
    """Return the best approximation for each rank as ``k, i, j, v``, using a single decomposition.

    The output is dense for every non-empty input row. Values are neither rounded nor clipped.
    """
    _, vectors = _decompose(cells, max(ranks), direct_width, _SUBSPACE_TOLERANCE)
    long_side = repartition_by_keys(vectors.filter("is_long"), "matrix_id", "pos")
    short_side = vectors.filter(~F.col("is_long")).select(
        "matrix_id",
        F.col("pos").alias("short_pos"),
        F.col("weights").alias("short_weights"),
        F.col("length").alias("n_cells"),
    )
    factor_pairs = lookup(
        long_side, short_side, ["matrix_id"], weight=F.col("n_cells"), stored=True
    )

    def reconstruct_cell(k: int) -> Column:
        terms = [
            F.col("weights")[idx] * F.col("short_weights")[idx] for idx in range(k)
        ]
        return F.struct(F.lit(k).alias("k"), _balanced_sum(terms).alias("v"))

    is_tall = F.col("side") == "u"
    return factor_pairs.select(
        "*", F.inline(F.array(*map(reconstruct_cell, ranks)))
    ).select(
        "matrix_id",
        "k",
        F.when(is_tall, F.col("pos")).otherwise(F.col("short_pos")).alias("i"),
        F.when(is_tall, F.col("short_pos"))
        .otherwise(F.col("pos"))
        .cast("int")
        .alias("j"),
        "v",
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum ``terms`` pairwise to keep the expression tree shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _compute_layouts(cells: DataFrame) -> DataFrame:
    """Extend `matrix_shapes` with each matrix's orientation, ``width`` and ``length``.

    ``width`` is the shorter dimension, and ``length`` bounds the entry count along the longer one.
    """
    length = F.least(F.greatest("n_rows", "n_cols"), F.greatest("n_records", "n_cols"))
    return checkpoint(
        matrix_shapes(cells)
        .withColumn("is_turned", F.col("n_cols") > F.col("n_rows"))
        .withColumns({"width": F.least("n_rows", "n_cols"), "length": length})
    )


def _transpose_to_tall(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Transpose wide matrices so that ``i`` indexes the longer dimension and ``j`` the shorter."""
    is_transposed = F.col("is_turned")
    i = F.col("i")
    j = F.col("j")
    n_records = F.col("n_records")
    return lookup(
        zero_fill_non_finite(cells),
        layouts,
        ["matrix_id"],
        weight=n_records,
        stored=True,
    ).select(
        "matrix_id",
        "width",
        "n_records",
        F.when(is_transposed, j).otherwise(i).cast("long").alias("i"),
        F.when(is_transposed, i).otherwise(j).cast("long").alias("j"),
        "v",
    )


def _decompose(
    cells: DataFrame, k: int, direct_width: int, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Compute each matrix's ``sigmas``, and ``k`` ``weights`` for every ``side`` and ``pos``.

    Vectors on the long side (``is_long``) are scaled by their singular values.
    """
    layouts = _compute_layouts(cells)
    tall_cells = _transpose_to_tall(cells, layouts)
    is_large = F.col("width") > direct_width
    factors = _factor_directly(tall_cells.filter(~is_large), k)
    if not layouts.filter(is_large).isEmpty():
        iterative_factors = _factor_by_iteration(
            tall_cells.filter(is_large), k, tolerance
        )
        factors = _Factors(*map(DataFrame.unionByName, factors, iterative_factors))

    factor_weights = (
        factors.short_side.select("matrix_id", F.lit(False), "j", "weights")
        .union(factors.long_side.select("matrix_id", F.lit(True), "i", "weights"))
        .toDF("matrix_id", "is_long", "pos", "weights")
    )
    vectors = (
        _positions(cells, layouts)
        .join(factor_weights.hint("merge"), ["matrix_id", "is_long", "pos"], "left")
        .withColumn("weights", F.coalesce("weights", F.array_repeat(F.lit(0.0), k)))
    )
    return factors.spectra, materialize(vectors)


def _positions(cells: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the position of every non-empty row and of every column."""
    non_empty_rows = cells.select(
        "matrix_id", F.col("i").cast("long").alias("pos")
    ).distinct()
    rows = lookup(
        non_empty_rows, layouts, ["matrix_id"], weight=F.col("length"), stored=True
    )
    columns = explode_range(layouts, "matrix_id", "n_cols", "pos")
    is_long = F.col("is_turned") == (F.col("side") == "v")
    return (
        rows.withColumn("side", F.lit("u"))
        .unionByName(columns.withColumn("side", F.lit("v")))
        .select("matrix_id", "length", "width", "side", is_long.alias("is_long"), "pos")
    )


def _factor_directly(tall_cells: DataFrame, k: int) -> _Factors:
    def compute_right_vectors(matrix: Record, folded: np.ndarray) -> Iterator[Chunk]:
        _, sigmas, vt = thin_svd(folded)
        basis = pad_or_truncate_columns(vt.T, k).reshape(1, -1)
        yield {"sigmas": pad_or_truncate_columns(sigmas[None], k), "basis": basis}

    def project_strip(strip: Record) -> Iterator[Chunk]:
        row_ids, rows = to_dense_rows(strip)
        weights = rows @ strip.basis.reshape(-1, k)
        yield {"matrix_id": strip.matrix_id, "i": row_ids, "weights": weights}

    strips = checkpoint(to_strips(tall_cells))
    bases = checkpoint(
        aggregate_blocks(
            strips,
            ["matrix_id", "n_records"],
            dense_blocks,
            fold_exactly,
            compute_right_vectors,
            "matrix_id bigint, n_records bigint, sigmas array<double>, basis array<double>",
        )
    )
    basis_rows = F.posexplode(chunk_array(F.col("basis"), F.lit(k))).alias(
        "j", "weights"
    )
    projected_schema = "matrix_id bigint, i bigint, weights array<double>"
    return _Factors(
        spectra=bases.select("matrix_id", "sigmas"),
        short_side=bases.select("matrix_id", basis_rows),
        long_side=map_records(
            with_basis(strips, bases), project_strip, projected_schema
        ),
    )


def _factor_by_iteration(tall_cells: DataFrame, k: int, tolerance: float) -> _Factors:
    matrices = TiledMatrices(tall_cells.filter(F.col("v") != 0))
    spectra, vectors = leading_right_vectors(matrices, k, tolerance)
    scaled = matrices.multiply(vectors, "j")
    return _Factors(
        spectra, explode_vectors(vectors, "j"), explode_vectors(scaled, "i")
    )
