"""Row-block partitioning: split a tall matrix into strips of whole rows to spread it across tasks."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import div
from winnowry.operators.arrays import Record
from winnowry.operators.joins import lookup

_STRIP_CELLS = 8192


def to_strips(cells: DataFrame) -> DataFrame:
    """Group cells into strips with array columns ``i, j, v``.

    ``cells`` must include each matrix's ``width`` and ``n_records``.
    """
    strip_id = div(
        F.col("i"), F.greatest(div(F.lit(_STRIP_CELLS), F.col("width")), F.lit(1))
    )
    matrix_columns = cells.drop("i", "j", "v").columns
    return (
        cells.groupBy(*matrix_columns, strip_id)
        .agg(F.collect_set(F.struct("i", "j", "v")).alias("cells"))
        .select(*matrix_columns, "cells.i", "cells.j", "cells.v")
    )


def with_basis(strips: DataFrame, bases: DataFrame) -> DataFrame:
    """Join each strip to the ``basis`` of its matrix.

    ``bases`` must be materialized and include ``n_records``.
    """
    basis_lookup = bases.select("matrix_id", F.col("n_records").alias("load"), "basis")
    return lookup(
        strips, basis_lookup, ["matrix_id"], weight=F.col("load"), stored=True
    )


def to_dense_rows(strip: Record) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a strip's non-empty rows, and those rows as a dense array."""
    row_ids, row_positions = np.unique(strip.i, return_inverse=True)
    rows = np.zeros((len(row_ids), strip.width))
    rows[row_positions, strip.j] = strip.v
    return row_ids, rows


def dense_blocks(matrix: Record, strips: Iterator[Record]) -> Iterator[np.ndarray]:
    """Convert each strip to a dense block for `aggregate_blocks`."""
    return (to_dense_rows(strip)[1] for strip in strips)
