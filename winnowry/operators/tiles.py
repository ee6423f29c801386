"""Large sparse matrices, packed once into tiles for repeated multiplication by a few vectors.

Matrix rows and columns are hash-partitioned into panels, and a tile holds the cells of one row
panel and one column panel. Vectors are DataFrames with `PANEL_SCHEMA`: a panel's sorted ``keys``
(its ``i`` or ``j`` indices) and one row of ``values`` per key.

A sparse tile has barely more cells than rows and columns, so shuffling vectors to each tile would
move far more data than the matrix holds. Tiles are therefore co-located in a few rectangular
regions. Each region receives the vector rows it needs once per multiplication and emits one
partial sum per output row.
"""

from collections.abc import Iterator
from functools import reduce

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
from winnowry.operators.joins import lookup
from winnowry.operators.partitioning import (
    repartition_by_keys,
    fixed_partitioning,
    get_parallelism,
)
from winnowry.workspace import checkpoint

PANEL_ROWS = 1024

PANEL_KEYS = ["matrix_id", "panel"]
PANEL_SCHEMA = "matrix_id bigint, panel bigint, keys array<bigint>, values binary"

_REGION_KEY_COLUMNS = ["task", "matrix_id", "region"]
_REGION_KEY_SCHEMA = "task int, matrix_id bigint, region bigint"
_TILE_KEY_COLUMNS = ["matrix_id", "panel_i", "panel_j"]
_TILE_KEY_SCHEMA = f"{_REGION_KEY_SCHEMA}, panel_i bigint, panel_j bigint"

# Maximum region height and width in panels. A task holds one region's vectors in memory.
_REGION_PANELS = 64

# Tiles at or above this density are multiplied as dense blocks.
_DENSITY_THRESHOLD = 0.03

_KeyedRows = tuple[np.ndarray, np.ndarray]


class TiledMatrices:
    """Tiled matrices built from ``matrix_id, i, j, v`` rows. Indices may be arbitrary longs.

    ``layouts`` holds each matrix's row and column panel counts, ``n_i`` and ``n_j``.
    """

    def __init__(self, cells: DataFrame, panel_rows: int = PANEL_ROWS):
        panel_counts = [
            ceil_div(F.approx_count_distinct(axis), panel_rows).alias(f"n_{axis}")
            for axis in "ij"
        ]
        layouts = cells.groupBy("matrix_id").agg(
            F.count("*").alias("n_cells"), *panel_counts
        )
        panel_ids = [
            F.pmod(F.xxhash64(axis), f"n_{axis}").alias(f"panel_{axis}")
            for axis in "ij"
        ]
        schema = f"{_TILE_KEY_SCHEMA}, keys_i array<long>, keys_j array<long>, places binary, v binary"
        self._n_tasks = get_parallelism(cells.sparkSession)
        region_id = _region_id(cells.sparkSession.sparkContext.defaultParallelism)
        task_id = F.pmod(F.hash("matrix_id") + region_id, F.lit(self._n_tasks)).cast(
            "int"
        )
        with fixed_partitioning(cells.sparkSession):
            self.layouts = checkpoint(layouts)
            cell_count = F.col("n_cells")
            cells_with_layout = lookup(
                cells, self.layouts, ["matrix_id"], weight=cell_count, stored=True
            )
            cells_by_tile = (
                repartition_by_keys(
                    cells_with_layout.select(
                        "matrix_id", "n_i", "n_j", *panel_ids, *"ijv"
                    ),
                    *_TILE_KEY_COLUMNS,
                )
                .groupBy(*_TILE_KEY_COLUMNS, "n_i", "n_j")
                .agg(F.collect_list(F.struct(*"ijv")).alias("cells"))
                .withColumns({"task": task_id, "region": region_id})
                .select(
                    "task",
                    "region",
                    *_TILE_KEY_COLUMNS,
                    "cells.i",
                    "cells.j",
                    "cells.v",
                )
            )
            tiles = self._to_regions(map_records(cells_by_tile, _pack_tile, schema))
            self._tiles = checkpoint(
                tiles.sortWithinPartitions(*_REGION_KEY_COLUMNS, "panel_i", "panel_j")
            )
            self._routes = {axis: checkpoint(self._routes_along(axis)) for axis in "ij"}

    def random_vectors(self, n_vectors: int) -> DataFrame:
        """Generate ``n_vectors`` standard normal vectors over the non-empty matrix columns."""

        def generate_panel_vectors(
            panel: Record, routes: Iterator[Record]
        ) -> Iterator[Chunk]:
            keys = np.empty(0, np.int64)
            for route in routes:
                keys = np.union1d(keys, route.wanted)
            values = np.random.default_rng(panel.panel).standard_normal(
                (len(keys), n_vectors)
            )
            yield {"keys": keys[None], "values": serialize_array(values)}

        return map_groups_within_partitions(
            self._routes["j"], PANEL_KEYS, generate_panel_vectors, PANEL_SCHEMA
        )

    def multiply(self, vectors: DataFrame, input_axis: str) -> DataFrame:
        """Compute ``A @ V`` (one row per ``i``) if ``input_axis`` is ``j``, or ``A.T @ U`` if ``i``."""
        output_axis = "i" if input_axis == "j" else "j"

        def select_required_rows(route: Record) -> Iterator[Chunk]:
            rows = deserialize_array(route.values)[
                np.searchsorted(route.keys, route.wanted)
            ]
            yield vars(route) | {
                "wanted": route.wanted[None],
                "values": serialize_array(rows),
            }

        def multiply_region(region: Record, tiles: Iterator[Record]) -> Iterator[Chunk]:
            vectors_by_panel, sums = {}, {}
            for tile in tiles:
                source, target = (
                    getattr(tile, f"panel_{axis}") for axis in (input_axis, output_axis)
                )
                if tile.values is not None:
                    vectors_by_panel[source] = tile.wanted.copy(), deserialize_array(
                        tile.values
                    )
                if source in vectors_by_panel:
                    product = _tile_product(
                        tile, input_axis, output_axis, *vectors_by_panel[source]
                    )
                    sums[target] = (
                        _add_keyed_rows(sums[target], product)
                        if target in sums
                        else product
                    )
            for panel, (keys, values) in sums.items():
                yield {
                    "panel": panel,
                    "keys": keys[None],
                    "values": serialize_array(values),
                }

        vector_panels = repartition_by_keys(
            vectors.select(*PANEL_KEYS, "keys", "values"), *PANEL_KEYS
        ).hint("merge")
        routed_vectors = self._routes[input_axis].join(vector_panels, PANEL_KEYS)
        region_vectors = map_records(
            routed_vectors,
            select_required_rows,
            f"{_TILE_KEY_SCHEMA}, wanted array<bigint>, values binary",
        )
        tiles_with_vectors = self._with_tiles(region_vectors)
        partial_products = map_groups_within_partitions(
            tiles_with_vectors,
            _REGION_KEY_COLUMNS,
            multiply_region,
            PANEL_SCHEMA,
            ["panel_i", "panel_j"],
        )
        return map_groups_within_partitions(
            repartition_by_keys(partial_products, *PANEL_KEYS),
            PANEL_KEYS,
            _sum_partial_products,
            PANEL_SCHEMA,
        )

    def _to_regions(self, df: DataFrame) -> DataFrame:
        """Assign regions to partitions round-robin, as there are too few to hash without skew."""
        return df.repartitionById(self._n_tasks, "task")

    def _routes_along(self, axis: str) -> DataFrame:
        """Return the keys each region needs from each panel, and its first tile to use that panel."""

        def union_required_keys(
            route: Record, tiles: Iterator[Record]
        ) -> Iterator[Chunk]:
            first_tile = next(tiles)
            required_keys = reduce(
                np.union1d, (tile.wanted for tile in tiles), first_tile.wanted
            )
            yield vars(first_tile) | {"wanted": required_keys[None]}

        axis_columns = F.col(f"panel_{axis}").alias("panel"), F.col(
            f"keys_{axis}"
        ).alias("wanted")
        keys_by_tile = self._tiles.select(
            "task", "region", *_TILE_KEY_COLUMNS, *axis_columns
        )
        schema = f"{_TILE_KEY_SCHEMA}, panel bigint, wanted array<bigint>"
        routes = map_groups_within_partitions(
            keys_by_tile,
            [*_REGION_KEY_COLUMNS, "panel"],
            union_required_keys,
            schema,
            ["panel_i", "panel_j"],
        )
        return repartition_by_keys(routes, *PANEL_KEYS)

    def _with_tiles(self, vectors: DataFrame) -> DataFrame:
        """Left-join all tiles with the ``wanted, values`` of the vectors routed to them."""
        tiles, vectors = self._tiles, self._to_regions(vectors).hint("merge")
        same_region = [tiles[key] == vectors[key] for key in _REGION_KEY_COLUMNS]
        # Equality predicates would become join keys and force a shuffle of the tiles.
        same_tile = [
            tiles[key].between(vectors[key], vectors[key])
            for key in ("panel_i", "panel_j")
        ]
        joined = tiles.join(vectors, same_region + same_tile, "left")
        return joined.select(
            *(tiles[name] for name in tiles.columns), "wanted", "values"
        )


def explode_vectors(vectors: DataFrame, key_column: str) -> DataFrame:
    """Explode vectors to one row per key, with ``matrix_id``, the key column and ``weights``."""

    def explode_panel(panel: Record) -> Iterator[Chunk]:
        yield {
            "matrix_id": panel.matrix_id,
            key_column: panel.keys,
            "weights": deserialize_array(panel.values),
        }

    return map_records(
        vectors,
        explode_panel,
        f"matrix_id bigint, {key_column} bigint, weights array<double>",
    )


def _region_id(n_cores: int) -> Column:
    """Compute a tile's region ID. Each matrix has about one region per core, as square as possible."""
    n_i, n_j = F.col("n_i"), F.col("n_j")
    ideal_grid_rows = F.round(F.sqrt(n_cores * n_i / n_j)).cast("long")
    grid_rows = F.greatest(
        F.least(ideal_grid_rows, n_i, F.lit(n_cores)), ceil_div(n_i, _REGION_PANELS)
    )
    grid_cols = F.greatest(
        F.least(div(F.lit(n_cores), grid_rows), n_j), ceil_div(n_j, _REGION_PANELS)
    )
    return F.col("panel_i") % grid_rows * grid_cols + F.col("panel_j") % grid_cols


def _pack_tile(tile: Record) -> Iterator[Chunk]:
    (keys_i, i), (keys_j, j) = (
        np.unique(indices, return_inverse=True) for indices in (tile.i, tile.j)
    )
    unique_indices = np.unique(i * len(keys_j) + j, return_index=True)[1]
    cells = {
        "places": serialize_array(np.stack([i, j]).astype(np.int32)[:, unique_indices]),
        "v": serialize_array(tile.v[unique_indices]),
    }
    yield vars(tile) | cells | {"keys_i": keys_i[None], "keys_j": keys_j[None]}


def _tile_product(
    tile: Record,
    input_axis: str,
    output_axis: str,
    keys: np.ndarray,
    values: np.ndarray,
) -> _KeyedRows:
    coords = dict(zip("ij", deserialize_array(tile.places)))
    vector_rows = values[np.searchsorted(keys, getattr(tile, f"keys_{input_axis}"))]
    product = _multiply_coo(
        coords[output_axis], coords[input_axis], deserialize_array(tile.v), vector_rows
    )
    # A view of the keys would keep the tile's whole Arrow batch in memory.
    return getattr(tile, f"keys_{output_axis}").copy(), product


def _multiply_coo(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    shape = int(rows.max()) + 1, len(vectors)
    if len(values) < _DENSITY_THRESHOLD * shape[0] * shape[1]:
        return np.stack(
            [np.bincount(rows, values * x[columns]) for x in vectors.T.copy()], axis=1
        )
    dense = np.zeros(shape)
    dense[rows, columns] = values
    return dense @ vectors


def _add_keyed_rows(total: _KeyedRows, part: _KeyedRows) -> _KeyedRows:
    (keys, values), (part_keys, part_values) = total, part
    merged_keys = np.union1d(keys, part_keys)
    if len(merged_keys) > len(keys):
        previous_values = values
        values = np.zeros((len(merged_keys), values.shape[1]))
        values[np.searchsorted(merged_keys, keys)] = previous_values
    values[np.searchsorted(merged_keys, part_keys)] += part_values
    return merged_keys, values


def _sum_partial_products(panel: Record, parts: Iterator[Record]) -> Iterator[Chunk]:
    keys, values = reduce(
        _add_keyed_rows, ((part.keys, deserialize_array(part.values)) for part in parts)
    )
    yield {"keys": keys[None], "values": serialize_array(values)}
