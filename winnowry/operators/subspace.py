"""Iterative solver for the leading singular vectors of matrices that are large in both dimensions.

Runs the locally optimal block conjugate gradient method (Knyazev, 2001) on G = A^T A for all
matrices in a table at once, without forming G. The search basis S and its image GS are stored
together in panels with a bounded number of rows. Only a per-matrix summary, whose size depends
solely on the block size, is ever collected into one task.

The convergence rate depends on the gap between the requested values and the first one outside the
block, so the block grows during the iteration until it extends past any cluster of values.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import ceil_div, div, index_range
from winnowry.operators.arrays import (
    Chunk,
    Record,
    map_records,
    serialize_array,
    deserialize_array,
)
from winnowry.operators.blocks import (
    aggregate_blocks,
    fold_exactly,
    thin_svd,
    pad_or_truncate_columns,
)
from winnowry.operators.partitioning import repartition_by_keys, fixed_partitioning
from winnowry.operators.tiles import PANEL_KEYS, PANEL_SCHEMA, TiledMatrices
from winnowry.workspace import checkpoint, materialize

_DIRECTIONS_PER_VECTOR = 4
_STEPS_PER_WIDENING = 5
_MAX_BLOCK_SIZE = 256
_PANELS_PER_PLAN = 16

# In a nearly flat spectrum even random vectors have small residuals. For this many initial steps,
# only an exact result counts as converged, which gives the largest values time to dominate.
_TRIAL_STEPS = 4

# Floating-point error that each step may add to the residuals, relative to the largest eigenvalue.
_NOISE_FLOOR = 1e-12

_STEP_SCHEMA = (
    "matrix_id bigint, sigmas array<double>, converged boolean, update binary"
)


def leading_right_vectors(
    matrices: TiledMatrices, k: int, tolerance: float, max_steps: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``k`` singular values as ``matrix_id, sigmas``, and their vectors as panels.

    A matrix has converged once |Gv - sigma^2 v| is within ``tolerance`` times sigma^2 for all its
    requested vectors. The number of steps is unbounded unless ``max_steps`` is set.
    """
    block_size = _block_size(k, 0)
    panels = matrices.random_vectors(block_size).withColumn(
        "kept", F.lit(None).cast("binary")
    )
    spectra = []
    vectors = []
    converged = F.col("converged")
    for step_no in islice(count(), max_steps):
        prev_size = block_size
        block_size = _block_size(k, step_no + 1)
        plan_step = partial(
            _rayleigh_ritz_step,
            k=k,
            blocks=(prev_size, block_size),
            tolerance=tolerance if step_no >= _TRIAL_STEPS else 0.0,
            noise=_NOISE_FLOOR * (step_no + 1),
        )
        with fixed_partitioning(panels.sparkSession):
            bases = checkpoint(_extend_subspace(matrices, materialize(panels)))
            steps = aggregate_blocks(
                bases,
                ["matrix_id"],
                _iter_panel_bases,
                fold_exactly,
                plan_step,
                _STEP_SCHEMA,
            )
            steps = checkpoint(steps)
            n_converged, n_active = steps.agg(
                F.count_if(converged), F.count_if(~converged)
            ).first()
        planned = _join_step_plans(bases, steps, matrices)
        if n_converged or not n_active:
            spectra.append(steps.filter(converged).select("matrix_id", "sigmas"))
            vectors.append(
                map_records(planned.filter(converged), _final_vectors, PANEL_SCHEMA)
            )
        if not n_active:
            with fixed_partitioning(panels.sparkSession):
                return reduce(DataFrame.union, spectra), checkpoint(
                    reduce(DataFrame.union, vectors)
                )
        restart = partial(_restart, blocks=(prev_size, block_size), step_no=step_no)
        panels = map_records(
            planned.filter(~converged), restart, f"{PANEL_SCHEMA}, kept binary"
        )
    raise RuntimeError(f"the singular vectors did not converge in {max_steps} steps")


def _block_size(k: int, step_no: int) -> int:
    initial_size = _DIRECTIONS_PER_VECTOR * k
    return min(
        initial_size << step_no // _STEPS_PER_WIDENING,
        max(initial_size, _MAX_BLOCK_SIZE),
    )


def _extend_subspace(matrices: TiledMatrices, panels: DataFrame) -> DataFrame:
    """Add ``images``, the product of G and the new search directions, to each panel."""
    images = matrices.multiply(matrices.multiply(panels, "j"), "i")
    images = images.select(*PANEL_KEYS, F.col("values").alias("images"))
    return panels.join(images.hint("merge"), PANEL_KEYS)


def _join_step_plans(
    bases: DataFrame, steps: DataFrame, matrices: TiledMatrices
) -> DataFrame:
    """Join each panel to the step plan for its matrix.

    The plan is replicated in parallel across tasks, and the panels are not shuffled.
    """
    replica_ids = F.explode(
        index_range(ceil_div(F.col("n_j"), _PANELS_PER_PLAN))
    ).alias("copy")
    replicas = matrices.layouts.select("matrix_id", "n_j", replica_ids)
    plans = repartition_by_keys(
        steps.join(replicas.hint("merge"), "matrix_id"), "matrix_id", "copy"
    )
    start = F.col("copy") * _PANELS_PER_PLAN
    panel_ids = F.explode(
        F.sequence(start, F.least(start + _PANELS_PER_PLAN, F.col("n_j")) - 1)
    )
    return bases.join(
        repartition_by_keys(plans.withColumn("panel", panel_ids), *PANEL_KEYS).hint(
            "merge"
        ),
        PANEL_KEYS,
    )


def _panel_basis(panel: Record) -> np.ndarray:
    """Return the panel's rows of [S | GS]."""
    directions = deserialize_array(panel.values)
    retained, retained_images = np.hsplit(
        directions[:, :0] if panel.kept is None else deserialize_array(panel.kept), 2
    )
    return np.hstack(
        [retained, directions, retained_images, deserialize_array(panel.images)]
    )


def _iter_panel_bases(matrix: Record, panels: Iterator[Record]) -> Iterator[np.ndarray]:
    return map(_panel_basis, panels)


def _orthonormalizer(columns: np.ndarray, cutoff: float) -> np.ndarray:
    """Return coefficients that orthonormalize ``columns``.

    Directions whose singular value is at most ``cutoff`` are dropped.
    """
    _, sigmas, vt = thin_svd(np.linalg.qr(columns, mode="r"))
    return vt[sigmas > cutoff].T / sigmas[sigmas > cutoff]


def _rayleigh_ritz_step(
    matrix: Record,
    summary: np.ndarray,
    k: int,
    blocks: tuple[int, int],
    tolerance: float,
    noise: float,
) -> Iterator[Chunk]:
    """Run a Rayleigh-Ritz step on a summary that has the same inner products as [S | GS].

    On convergence, ``update`` maps [S | GS] to the requested vectors. Otherwise it maps it to the
    current Ritz vectors and their latest step directions, their images, and the residuals.
    """
    prev_size, block_size = blocks
    basis, images = np.hsplit(summary, 2)
    ortho_coeffs = _orthonormalizer(basis, 1e-4)
    eigvals, eigvecs = np.linalg.eigh(
        (basis @ ortho_coeffs).T @ (images @ ortho_coeffs)
    )
    eigvals = eigvals[::-1].clip(0)
    ritz = ortho_coeffs @ eigvecs[:, ::-1]

    residuals = np.vstack(
        [-ritz[:, :prev_size] * eigvals[:prev_size], ritz[:, :prev_size]]
    )
    residual_norms = np.linalg.norm(summary @ residuals[:, :k], axis=0)
    noise *= eigvals[0]
    converged = bool(np.all(residual_norms <= tolerance * eigvals[:k] + noise))
    if converged:
        update = pad_or_truncate_columns(np.vstack([ritz, np.zeros_like(ritz)]), k)
    else:
        trailing = ritz[:, block_size:]
        step_directions = (
            trailing @ np.linalg.qr(trailing.T @ (basis.T @ basis[:, :prev_size])).Q
        )
        retained = np.hstack([ritz[:, :block_size], step_directions])
        new_directions = residuals @ _orthonormalizer(summary @ residuals, noise / 10)
        update = np.hstack(
            [
                np.kron(np.eye(2), retained),
                pad_or_truncate_columns(new_directions, prev_size),
            ]
        )
    sigmas = pad_or_truncate_columns(np.sqrt(eigvals * (eigvals > noise))[None], k)
    yield {"sigmas": sigmas, "converged": converged, "update": serialize_array(update)}


def _restart(panel: Record, blocks: tuple[int, int], step_no: int) -> Iterator[Chunk]:
    """Use the residuals as the next search directions, adding random ones if the block grows."""
    prev_size, block_size = blocks
    updated = _panel_basis(panel) @ deserialize_array(panel.update)
    rng = np.random.default_rng([panel.panel, step_no + 1])
    random_directions = rng.standard_normal(
        (len(updated), block_size - prev_size)
    ) / np.sqrt(len(updated))
    directions = np.hstack([updated[:, -prev_size:], random_directions])
    retained = updated[:, :-prev_size]
    yield vars(panel) | {
        "keys": panel.keys[None],
        "values": serialize_array(directions),
        "kept": serialize_array(retained),
    }


def _final_vectors(panel: Record) -> Iterator[Chunk]:
    vectors = _panel_basis(panel) @ deserialize_array(panel.update)
    yield vars(panel) | {"keys": panel.keys[None], "values": serialize_array(vectors)}
