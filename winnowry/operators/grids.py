"""Neighborhood operations on binary grids with periodic (wraparound) boundaries.

A cell table has columns ``grid_id, r, c, v``. A grid's shape is inferred from its maximum stored
row and column. A cell is set if ``v`` is 1; null and missing cells are unset, and duplicate records
count once.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.operators.joins import lookup

Kernel = Sequence[Sequence[float]]

EIGHT_NEIGHBORS = ((1, 1, 1), (1, 0, 1), (1, 1, 1))

_STORED_BIT, _SET_BIT, _FIRST_OFFSET_BIT = 0, 1, 2


def _with_shape(cells: DataFrame) -> DataFrame:
    shapes = cells.groupBy("grid_id").agg(
        (F.max("r") + 1).alias("height"),
        (F.max("c").cast("long") + 1).alias("width"),
        F.count("*").alias("n_records"),
    )
    return lookup(cells, shapes, ["grid_id"], weight=F.col("n_records"))


def _shift_coordinates(down: Column | int, right: Column | int) -> list[Column]:
    return [
        F.pmod(F.col("r") + down, "height").alias("r"),
        F.pmod(F.col("c").cast("long") + right, "width").cast("int").alias("c"),
    ]


def cyclic_shift(cells: DataFrame, down: int, right: int) -> DataFrame:
    """Shift every stored cell by an offset, wrapping around the grid edges."""
    return (
        _with_shape(cells)
        .select("grid_id", *_shift_coordinates(down, right), "v")
        .distinct()
    )


def _kernel_offsets(kernel: Kernel) -> set[tuple[int, int]]:
    size = len(kernel)
    if size not in (1, 3, 5, 7) or any(len(row) != size for row in kernel):
        raise ValueError("a kernel must be square with a side of 1, 3, 5 or 7")
    return {
        (a - size // 2, b - size // 2)
        for a, row in enumerate(kernel)
        for b, weight in enumerate(row)
        if weight
    }


def neighbor_sum(cells: DataFrame, kernels: Mapping[str, Kernel]) -> DataFrame:
    """Return each stored cell with ``v`` as 0 or 1 and a count of set neighbors per named kernel.

    Each kernel is a mask, applied as in a convolution: a non-zero entry at offset (a, b) from its
    center counts the cell at (r - a, c - b). A cell reached by several offsets counts each time.

    Only set cells emit messages to neighbors, with one bit per offset. Aggregating with bitwise OR
    also deduplicates records, so all kernels share a single shuffle, keyed by cell.
    """
    masks = {name: _kernel_offsets(kernel) for name, kernel in kernels.items()}
    offsets = sorted(set().union(*masks.values()))
    flags = {
        offset: 1 << index for index, offset in enumerate(offsets, _FIRST_OFFSET_BIT)
    }

    def build_message(down: int, right: int, bits: int) -> Column:
        return F.struct(
            F.lit(down).alias("down"),
            F.lit(right).alias("right"),
            F.lit(bits).cast("long").alias("bits"),
        )

    unset_messages = [build_message(0, 0, 1 << _STORED_BIT)]
    set_messages = [build_message(0, 0, 1 << _STORED_BIT | 1 << _SET_BIT)]
    set_messages += [build_message(*offset, bit) for offset, bit in flags.items()]
    messages = F.when(F.col("v") == 1, F.array(*set_messages)).otherwise(
        F.array(*unset_messages)
    )

    aggregated = (
        _with_shape(cells)
        .select("*", F.inline(messages))
        .groupBy("grid_id", *_shift_coordinates(F.col("down"), F.col("right")))
        .agg(F.bit_or("bits").alias("bits"))
        .filter(F.getbit("bits", F.lit(_STORED_BIT)) == 1)
    )
    counts = [
        F.bit_count(
            F.col("bits").bitwiseAND(sum(flags[offset] for offset in mask))
        ).alias(name)
        for name, mask in masks.items()
    ]
    is_set = F.getbit("bits", F.lit(_SET_BIT)).cast("int")
    return aggregated.select("grid_id", "r", "c", is_set.alias("v"), *counts)


def apply_neighbor_rule(
    cells: DataFrame,
    birth: Collection[int] = (3,),
    survival: Collection[int] = (2, 3),
    kernel: Kernel = EIGHT_NEIGHBORS,
) -> DataFrame:
    """Apply one cellular automaton step to all stored cells, returning ``v_before, v_after``."""
    count = F.col("count")
    is_set = F.when(F.col("v") == 1, count.isin(list(survival))).otherwise(
        count.isin(list(birth))
    )
    return neighbor_sum(cells, {"count": kernel}).select(
        "grid_id",
        "r",
        "c",
        F.col("v").alias("v_before"),
        is_set.cast("int").alias("v_after"),
    )
