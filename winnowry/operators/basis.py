"""Near-optimal low-rank row bases, computed from sketches instead of full decompositions."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import chunk_array, index_range
from winnowry.operators.arrays import Chunk, Record, map_records
from winnowry.operators.blocks import (
    aggregate_blocks,
    fold_to_sketch,
    thin_svd,
    pad_or_truncate_columns,
)
from winnowry.operators.joins import lookup
from winnowry.operators.matrices import zero_fill_non_finite, matrix_shapes
from winnowry.operators.strips import dense_blocks, to_dense_rows, to_strips, with_basis
from winnowry.operators.subspace import leading_right_vectors
from winnowry.operators.tiles import TiledMatrices, explode_vectors
from winnowry.workspace import checkpoint

# At this width, a sketch takes about 30 MB.
SKETCH_WIDTH = 16_384

# Relative tolerance below which the difference of two sums of squares is treated as rounding error.
_ROUNDING_TOLERANCE = 5e-14

_SCHEMA = "matrix_id bigint, component int, direction array<double>, residual double"


def approximate_basis(
    cells: DataFrame,
    k: int = 10,
    epsilon: float = 0.05,
    sketch_width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Return up to ``k`` orthonormal vectors per matrix as ``component, direction, residual``.

    The residual (the Frobenius norm of the reconstruction error) is at most ``1 + epsilon`` times
    the optimum. Rows are sketched in one pass. Matrices wider than ``sketch_width`` do not fit in a
    sketch, so they are tiled and solved iteratively.
    """
    shapes = matrix_shapes(cells).select(
        "matrix_id",
        "n_records",
        F.col("n_cols").alias("width"),
        F.least(F.lit(k), "n_rows", "n_cols").alias("rank"),
    )
    shapes = checkpoint(shapes)
    is_wide = F.col("width") > sketch_width
    n_records = F.col("n_records")
    cells_with_shape = lookup(
        zero_fill_non_finite(cells),
        shapes,
        ["matrix_id"],
        weight=n_records,
        stored=True,
    )
    sketch_bases = _basis_from_sketches(cells_with_shape.filter(~is_wide), k, epsilon)
    if shapes.filter(is_wide).isEmpty():
        return sketch_bases
    return sketch_bases.union(
        _basis_from_tiles(
            cells_with_shape.filter(is_wide), shapes.filter(is_wide), k, epsilon
        )
    )


def _basis_from_tiles(
    cells: DataFrame, shapes: DataFrame, k: int, epsilon: float
) -> DataFrame:
    # Pad with a row of zeros so very sparse matrices have enough columns for a full basis.
    padding = shapes.select(
        "matrix_id", F.lit(-1), F.explode(index_range(F.col("rank"))), F.lit(0.0)
    )
    cells = cells.select("matrix_id", *"ijv").distinct().union(padding)
    matrices = TiledMatrices(cells)
    _, vectors = leading_right_vectors(matrices, k, epsilon**2)

    captured_energy = F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x * x)
    projected = explode_vectors(matrices.multiply(vectors, "j"), "i").select(
        "matrix_id", -captured_energy
    )
    energies = cells.select(
        "matrix_id", (F.col("v") * F.col("v")).alias("energy")
    ).union(projected)
    exceeds_tolerance = F.sum("energy") > _ROUNDING_TOLERANCE * F.sum(F.abs("energy"))
    residual = (
        F.when(exceeds_tolerance, F.sqrt(F.sum("energy")))
        .otherwise(0.0)
        .alias("residual")
    )
    weights = F.posexplode("weights").alias("place", "weight")
    entries = explode_vectors(vectors, "j").select("*", weights)
    directions = (
        entries.groupBy("matrix_id", (F.col("place") + 1).alias("component"))
        .agg(F.collect_list(F.struct("j", "weight")).alias("entries"))
        .join(
            shapes.join(energies.groupBy("matrix_id").agg(residual), "matrix_id"),
            "matrix_id",
        )
        .filter("component <= rank")
        .select(
            "matrix_id", "component", "width", "residual", "entries.j", "entries.weight"
        )
    )
    return map_records(directions, _densify_direction, _SCHEMA)


def _densify_direction(sparse: Record) -> Iterator[Chunk]:
    yield vars(sparse) | {
        "direction": np.bincount(sparse.j, sparse.weight, sparse.width)[None]
    }


def _basis_from_sketches(
    cells_with_shape: DataFrame, k: int, epsilon: float
) -> DataFrame:
    strips = checkpoint(to_strips(cells_with_shape))
    bases = checkpoint(
        aggregate_blocks(
            strips,
            ["matrix_id", "n_records", "width", "rank"],
            dense_blocks,
            partial(fold_to_sketch, height=k + math.ceil(k / ((1 + epsilon) ** 2 - 1))),
            _leading_directions,
            "matrix_id bigint, width bigint, n_records bigint, basis array<double>",
        )
    )
    residuals = (
        map_records(
            with_basis(strips, bases), _squared_error, "matrix_id bigint, error double"
        )
        .groupBy("matrix_id")
        .agg(F.sqrt(F.sum("error")).alias("residual"))
    )
    directions = F.posexplode(chunk_array(F.col("basis"), F.col("width")))
    return (
        bases.join(residuals, "matrix_id")
        .select("matrix_id", directions.alias("place", "direction"), "residual")
        .select(
            "matrix_id",
            (F.col("place") + 1).alias("component"),
            "direction",
            "residual",
        )
    )


def _leading_directions(matrix: Record, sketch: np.ndarray) -> Iterator[Chunk]:
    # Pad with rows of zeros so the SVD returns a full basis even if few rows are stored.
    padded = pad_or_truncate_columns(sketch.T, max(len(sketch), matrix.rank)).T
    _, _, right_vectors = thin_svd(padded)
    yield {"basis": right_vectors[: matrix.rank].reshape(1, -1)}


def _squared_error(strip: Record) -> Iterator[Chunk]:
    rows = to_dense_rows(strip)[1]
    basis = strip.basis.reshape(-1, strip.width)
    yield {
        "matrix_id": strip.matrix_id,
        "error": np.sum((rows - rows @ basis.T @ basis) ** 2),
    }
