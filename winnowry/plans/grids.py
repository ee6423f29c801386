"""Queries on binary grids with periodic (wraparound) boundaries."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators import generators, grids
from winnowry.sources.tables import read_table

# An asymmetric kernel used as a mask: its weights select neighbors but do not scale them.
SPARSE_KERNEL = ((0, 2, 0), (0, 0, -1), (1, 0, 0))


def grid_cyclic_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each grid one row down and one column left, wrapping around its edges."""
    return grids.cyclic_shift(
        read_table(spark, data_dir, "grid_cells"), down=1, right=-1
    )


def grid_neighbor_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cell's live neighbors, both among all eight and masked by `SPARSE_KERNEL`."""
    kernels = {"n_neighbors": grids.EIGHT_NEIGHBORS, "n_masked": SPARSE_KERNEL}
    return grids.neighbor_sum(read_table(spark, data_dir, "grid_cells"), kernels).drop(
        "v"
    )


def grid_neighbor_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one Game of Life step: birth with three live neighbors, survival with two or three."""
    return grids.apply_neighbor_rule(read_table(spark, data_dir, "grid_cells"))


def random_binary_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible 50x50 grid with about 20% live cells for each input grid."""
    return generators.random_binary_grid(read_table(spark, data_dir, "grid_cells"))
