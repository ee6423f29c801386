"""Batched matrix checks, multiplication and covariance.

Matrices are stored in coordinate format as ``matrix_id, i, j, v``. A matrix's shape is inferred from
its largest stored row and column indices. Missing, null and non-finite cells are treated as 0, and
duplicate records are counted once.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import ceil_div, div, index_range, is_finite
from winnowry.operators.arrays import Chunk, Record
from winnowry.operators.blocks import aggregate_blocks, comoments, fold_comoments
from winnowry.operators.joins import lookup, apply_bloom_filter
from winnowry.operators.partitioning import repartition_by_keys
from winnowry.workspace import checkpoint

# Cells are shuffled in square tiles with this side length. A task multiplies blocks of 8 by 8 tiles.
TILE_SIZE = 64
_TILES_PER_BLOCK = 8

_RESULT_BLOCK_KEYS = ["matrix_id", "n_rows", "n_inner", "n_cols", "block_i", "block_j"]
_LEFT, _RIGHT = 0, 1


def zero_fill_non_finite(cells: DataFrame) -> DataFrame:
    """Replace null and non-finite cell values with 0."""
    value = F.when(is_finite(F.col("v")), F.col("v")).otherwise(0.0)
    return cells.select("matrix_id", "i", "j", value.alias("v"))


def matrix_shapes(cells: DataFrame) -> DataFrame:
    """Return each matrix's shape (``n_rows, n_cols``) and stored record count (``n_records``)."""
    return cells.groupBy("matrix_id").agg(
        (F.max("i").cast("long") + 1).alias("n_rows"),
        (F.max("j").cast("long") + 1).alias("n_cols"),
        F.count("*").alias("n_records"),
    )


def matrix_checks(cells: DataFrame, deduplicate: bool = True) -> DataFrame:
    """Compute each matrix's shape, mean, main-diagonal sum and number of all-zero columns.

    Disable ``deduplicate`` if the input has no duplicates. Only per-column aggregates are then
    shuffled, rather than individual cells.
    """
    v = F.col("v")
    column_stats = (
        zero_fill_non_finite(cells.distinct() if deduplicate else cells)
        .groupBy("matrix_id", "j")
        .agg(
            F.max("i").alias("last_row"),
            F.sum(v).alias("total"),
            F.sum(F.when(F.col("i") == F.col("j"), v).otherwise(0.0)).alias(
                "on_diagonal"
            ),
            F.bool_or(v != 0).alias("in_use"),
        )
    )
    n_rows = F.max("last_row").cast("long") + 1
    n_cols = F.max("j").cast("long") + 1
    n_zero_columns = n_cols - F.count_if("in_use")
    return column_stats.groupBy("matrix_id").agg(
        n_rows.alias("n_rows"),
        n_cols.alias("n_cols"),
        (F.sum("total") / n_rows / n_cols).alias("mean_value"),
        F.sum("on_diagonal").alias("diagonal_sum"),
        n_zero_columns.alias("n_zero_columns"),
        (n_zero_columns > 0).alias("has_zero_column"),
    )


def matmul(left: DataFrame, right: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Multiply matrices that share a ``matrix_id`` and have compatible shapes.

    The output is dense, with one row per cell. Each pair of blocks is multiplied in its own task,
    so the work is distributed regardless of matrix shape.
    """
    block_size = tile * _TILES_PER_BLOCK
    compatible_shapes = checkpoint(
        matrix_shapes(left)
        .select("matrix_id", "n_rows", F.col("n_cols").alias("n_inner"))
        .join(
            matrix_shapes(right).withColumnRenamed("n_rows", "n_inner"),
            ["matrix_id", "n_inner"],
        )
    )

    def iter_partial_products(
        block: Record, tiles: Iterator[Record]
    ) -> Iterator[np.ndarray]:
        return (a.T @ b for a, b in _iter_operands(block, tiles, block_size))

    def emit_product_cells(block: Record, product: np.ndarray) -> Iterator[Chunk]:
        i, j = _coordinates(block, product, block_size)
        yield {"i": i, "j": j, "v": product.ravel()}

    left, right = (
        apply_bloom_filter(cells, compatible_shapes, "matrix_id")
        for cells in (left, right)
    )
    replicated_tiles = _replicate_tiles_to_blocks(
        _tiles(left, "i", "j", tile),
        _tiles(right, "j", "i", tile),
        compatible_shapes,
        block_size,
    )
    schema = "matrix_id bigint, i bigint, j int, v double"
    return aggregate_blocks(
        replicated_tiles,
        _RESULT_BLOCK_KEYS,
        iter_partial_products,
        sum,
        emit_product_cells,
        schema,
        ["block_k"],
    )


def column_covariance(cells: DataFrame, tile: int = TILE_SIZE) -> DataFrame:
    """Compute the population ``covariance`` of each column pair ``j1 <= j2`` in each matrix."""
    block_size = tile * _TILES_PER_BLOCK
    covariance_dims = {"n_rows": F.col("n_cols"), "n_inner": F.col("n_rows")}
    shapes = checkpoint(matrix_shapes(cells).withColumns(covariance_dims))

    def iter_partial_comoments(
        block: Record, tiles: Iterator[Record]
    ) -> Iterator[np.ndarray]:
        return (comoments(a, b) for a, b in _iter_operands(block, tiles, block_size))

    def emit_covariance_cells(block: Record, moments: np.ndarray) -> Iterator[Chunk]:
        zero_row_moments = np.zeros_like(moments)
        zero_row_moments[-1, -1] = block.n_inner - moments[-1, -1]
        covariance = (
            fold_comoments([moments, zero_row_moments])[:-1, :-1] / block.n_inner
        )
        j1, j2 = _coordinates(block, covariance, block_size)
        upper_mask = j1 <= j2
        yield {
            "j1": j1[upper_mask],
            "j2": j2[upper_mask],
            "covariance": covariance.ravel()[upper_mask],
        }

    column_tiles = _tiles(cells, "j", "i", tile)
    replicated_tiles = _replicate_tiles_to_blocks(
        column_tiles, column_tiles, shapes, block_size
    ).filter(F.col("block_i") <= F.col("block_j"))
    schema = "matrix_id bigint, j1 int, j2 int, covariance double"
    return aggregate_blocks(
        replicated_tiles,
        _RESULT_BLOCK_KEYS,
        iter_partial_comoments,
        fold_comoments,
        emit_covariance_cells,
        schema,
        ["block_k"],
    )


def _tiles(cells: DataFrame, outer_axis: str, inner_axis: str, tile: int) -> DataFrame:
    """Group non-zero cells into tiles. ``inner_axis`` is the index that is summed over."""
    return (
        zero_fill_non_finite(cells)
        .filter(F.col("v") != 0)
        .groupBy(
            "matrix_id",
            *(div(F.col(axis), tile).alias(f"tile_{axis}") for axis in "ij"),
        )
        .agg(F.collect_set(F.struct("i", "j", "v")).alias("cells"))
        .select(
            "matrix_id",
            div(F.col(f"tile_{outer_axis}"), _TILES_PER_BLOCK).alias("own_block"),
            div(F.col(f"tile_{inner_axis}"), _TILES_PER_BLOCK).alias("block_k"),
            F.col("cells")[outer_axis].cast("array<bigint>").alias("outer"),
            F.col("cells")[inner_axis].cast("array<bigint>").alias("inner"),
            "cells.v",
        )
    )


def _replicate_tiles_to_blocks(
    left: DataFrame, right: DataFrame, shapes: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each tile to every output block it contributes to.

    Each block also gets a placeholder row with no tile, so all-zero blocks are still emitted.
    """
    tiles = left.withColumn("operand", F.lit(_LEFT)).unionByName(
        right.withColumn("operand", F.lit(_RIGHT))
    )
    tiles_with_shapes = lookup(
        tiles, shapes, ["matrix_id"], weight=F.col("n_records"), stored=True
    )

    def explode_target_blocks(operand: int, dimension_col: str) -> Column:
        source_block = F.when(F.col("operand") == operand, F.array("own_block"))
        return F.explode(
            source_block.otherwise(
                index_range(ceil_div(F.col(dimension_col), block_size))
            )
        )

    replicated_tiles = (
        tiles_with_shapes.unionByName(shapes, allowMissingColumns=True)
        .withColumn("block_i", explode_target_blocks(_LEFT, "n_rows"))
        .withColumn("block_j", explode_target_blocks(_RIGHT, "n_cols"))
    )
    return repartition_by_keys(
        replicated_tiles, "matrix_id", "block_i", "block_j", "block_k"
    )


def _iter_operands(
    block: Record, tiles: Iterator[Record], block_size: int
) -> Iterator[list[np.ndarray]]:
    """Yield both dense operands for each inner block, with one row per populated inner index."""
    offsets = block.block_i * block_size, block.block_j * block_size
    widths = min(block_size, block.n_rows - offsets[_LEFT]), min(
        block_size, block.n_cols - offsets[_RIGHT]
    )
    for _, group in groupby(tiles, lambda tile: tile.block_k):
        data_tiles = [tile for tile in group if tile.operand is not None]
        inner_indices = np.unique(
            np.concatenate([tile.inner for tile in data_tiles] or [[]])
        )
        operands = [np.zeros((len(inner_indices), width)) for width in widths]
        for tile in data_tiles:
            rows = np.searchsorted(inner_indices, tile.inner)
            columns = tile.outer - offsets[tile.operand]
            operands[tile.operand][rows, columns] = tile.v
        yield operands


def _coordinates(
    block: Record, values: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    rows, columns = np.indices(values.shape).reshape(2, -1)
    return block.block_i * block_size + rows, block.block_j * block_size + columns
