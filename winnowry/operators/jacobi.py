"""Compute all singular values of matrices that are large in both dimensions.

Uses the one-sided block Jacobi method. Columns are split into blocks, which are paired on a
round-robin schedule. Each pair is rotated to orthogonalize its columns; once all columns are
orthogonal, their norms are the singular values. Blocks are also split by row, so each task holds
only a few tiles.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import ceil_div, div
from winnowry.operators.arrays import (
    Chunk,
    Record,
    map_records,
    map_groups_within_partitions,
    serialize_array,
    deserialize_array,
)
from winnowry.operators.blocks import (
    aggregate_blocks,
    fold_exactly,
    thin_svd,
    pad_or_truncate_columns,
)
from winnowry.operators.joins import lookup
from winnowry.operators.partitioning import repartition_by_keys
from winnowry.workspace import checkpoint, materialize

# Two columns count as orthogonal if the projection of the shorter onto the longer is at most this
# fraction of the matrix norm.
_TOLERANCE = 1e-13

_TILES_PER_TASK = 16

_PAIR = ["matrix_id", "pair"]
_STRIP = ["matrix_id", "blocks", "norm", "strip"]
_STRIP_KEYS = "matrix_id bigint, blocks bigint, norm double, strip bigint"
_TILE_SCHEMA = f"{_STRIP_KEYS}, block bigint, cells binary"


def orthogonal_column_lengths(cells: DataFrame, side: int) -> DataFrame:
    """Return the unsorted singular values as ``matrix_id, j, sigma``.

    ``cells`` has columns ``matrix_id, width, i, j, v``. Tiles are at most ``side`` by ``side``.
    The result may omit zeros or include extra zeros beyond the matrix width.
    """

    def to_dense_tile(tile: Record) -> Iterator[Chunk]:
        values = np.zeros((tile.i.max() % side + 1, side))
        values[tile.i % side, tile.j % side] = tile.v
        yield vars(tile) | {"cells": serialize_array(values)}

    matrix_stats = cells.groupBy("matrix_id").agg(
        ceil_div(F.max("width"), side).bitwiseOR(1).alias("blocks"),
        F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm"),
        F.count("*").alias("n_cells"),
    )
    matrix_stats = checkpoint(matrix_stats)
    sparse_tiles = (
        cells.groupBy("matrix_id", div(F.col("i"), side), div(F.col("j"), side))
        .agg(F.collect_list(F.struct(*"ijv")))
        .toDF("matrix_id", "strip", "block", "cells")
        .select("matrix_id", "strip", "block", "cells.i", "cells.j", "cells.v")
    )
    tiles_with_stats = lookup(
        sparse_tiles, matrix_stats, ["matrix_id"], weight=F.col("n_cells"), stored=True
    )
    tiles = map_records(tiles_with_stats, to_dense_tile, _TILE_SCHEMA)
    converged_tiles = []

    # A matrix has converged after a full sweep of block pairs with no rotations.
    convergence = matrix_stats.select("matrix_id", F.col("blocks").alias("steps_left"))
    for step_no in count():
        tiles, rotation_flags = _rotate_pairs(tiles, step_no)
        steps_left = F.when(F.col("rotated"), F.col("blocks")).otherwise(
            F.col("steps_left") - 1
        )
        convergence = convergence.join(rotation_flags, "matrix_id").select(
            "matrix_id", steps_left.alias("steps_left")
        )
        convergence = checkpoint(convergence)
        is_converged = F.col("steps_left") == 0
        n_converged, n_active = convergence.agg(
            F.count_if(is_converged), F.count_if(~is_converged)
        ).first()
        if not n_active:
            return _column_lengths(
                reduce(DataFrame.unionByName, converged_tiles, tiles), side
            )
        if n_converged:
            converged_tiles.append(
                tiles.join(convergence.filter(is_converged), "matrix_id", "semi")
            )
            tiles = tiles.join(convergence.filter(~is_converged), "matrix_id", "semi")


def _pair_key_for_step(step_no: int) -> Column:
    """Return the lower block index of a tile's pair.

    The block count is odd, so one block is unpaired at each step.
    """
    return F.least("block", F.pmod(step_no - F.col("block"), "blocks"))


def _rotate_pairs(tiles: DataFrame, step_no: int) -> tuple[DataFrame, DataFrame]:
    """Run one Jacobi step and return the updated tiles and a per-matrix ``rotated`` flag."""
    keys = [*_STRIP, "pair"]
    paired_tiles = repartition_by_keys(
        tiles.withColumn("pair", _pair_key_for_step(step_no)), *keys
    )

    def concat_pair_tiles(key: Record, pair_tiles: Iterator[Record]) -> Iterator[Chunk]:
        tiles_by_block = {
            tile.block: deserialize_array(tile.cells) for tile in pair_tiles
        }
        tallest = max(tiles_by_block.values(), key=len)
        block_ids = sorted({key.pair, (step_no - key.pair) % key.blocks})
        padded_tiles = [
            pad_or_truncate_columns(
                tiles_by_block.get(b, tallest[:0]).T, len(tallest)
            ).T
            for b in block_ids
        ]
        yield {
            "members": np.array([block_ids]),
            "cells": serialize_array(np.hstack(padded_tiles)),
        }

    schema = f"{_STRIP_KEYS}, pair bigint, members array<bigint>, cells binary"
    strips = materialize(
        map_groups_within_partitions(paired_tiles, keys, concat_pair_tiles, schema)
    )
    rotations = checkpoint(
        aggregate_blocks(
            strips,
            [*_PAIR, "blocks", "norm"],
            lambda _, records: (deserialize_array(record.cells) for record in records),
            fold_exactly,
            _rotation,
            "matrix_id bigint, pair bigint, blocks bigint, rotation binary",
        )
    )
    pair_rotations = rotations.drop("blocks")
    strips_with_rotations = lookup(
        strips, pair_rotations, _PAIR, rows_per_salt=_TILES_PER_TASK, stored=True
    )
    any_rotation = (F.count("rotation") > 0).alias("rotated")
    rotation_flags = rotations.groupBy("matrix_id", "blocks").agg(any_rotation)
    return (
        map_records(strips_with_rotations, _apply_rotation, _TILE_SCHEMA),
        rotation_flags,
    )


def _rotation(pair: Record, folded: np.ndarray) -> Iterator[Chunk]:
    gram_matrix = folded.T @ folded
    column_norms = np.sqrt(gram_matrix.diagonal())
    thresholds = _TOLERANCE * pair.norm * np.maximum.outer(column_norms, column_norms)
    if (np.abs(np.triu(gram_matrix, 1)) <= thresholds).all():
        yield {"rotation": None}
    else:
        yield {
            "rotation": serialize_array(
                pad_or_truncate_columns(thin_svd(folded)[2].T, len(column_norms))
            )
        }


def _apply_rotation(strip: Record) -> Iterator[Chunk]:
    cells = deserialize_array(strip.cells)
    cells = (
        cells if strip.rotation is None else cells @ deserialize_array(strip.rotation)
    )
    for block, block_cells in zip(
        strip.members.tolist(), np.hsplit(cells, len(strip.members))
    ):
        yield vars(strip) | {"block": block, "cells": serialize_array(block_cells)}


def _column_lengths(tiles: DataFrame, side: int) -> DataFrame:
    def sum_column_squares(tile: Record) -> Iterator[Chunk]:
        j = tile.block * side + np.arange(side)
        yield vars(tile) | {
            "j": j,
            "energy": np.sum(deserialize_array(tile.cells) ** 2, axis=0),
        }

    partial_sums = map_records(
        tiles, sum_column_squares, "matrix_id bigint, j bigint, energy double"
    )
    return partial_sums.groupBy("matrix_id", "j").agg(
        F.sqrt(F.sum("energy")).alias("sigma")
    )
