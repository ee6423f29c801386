"""Small, mergeable dense summaries of rows, and per-key tree aggregation to combine them."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.operators.arrays import (
    Chunk,
    Record,
    map_groups_within_partitions,
    serialize_array,
    deserialize_array,
)
from winnowry.operators.partitioning import repartition_by_keys, get_parallelism

Fold = Callable[[Iterable[np.ndarray]], np.ndarray]


def aggregate_blocks(
    df: DataFrame,
    keys: Sequence[str],
    summarize: Callable[[Record, Iterator[Record]], Iterable[np.ndarray]],
    fold: Fold,
    finalize: Callable[[Record, np.ndarray], Iterable[Chunk]],
    schema: str,
    order_by: Sequence[str] = (),
    fan_in: int = 128,
) -> DataFrame:
    """Tree-aggregate each key's rows into one array and convert it to output rows.

    Each partition pre-aggregates its rows with ``summarize`` and then ``fold``, so it shuffles one
    array per key. These partial aggregates are merged in a tree where each task handles at most
    about ``fan_in`` per key. The final array is passed to ``finalize``.
    """
    partial_schema = f"{df.select(*keys).schema.toDDL()}, block binary"

    def pre_aggregate(key: Record, records: Iterator[Record]) -> Iterator[Chunk]:
        yield {"block": serialize_array(fold(summarize(key, records)))}

    def merge_partials(key: Record, partials: Iterator[Record]) -> Iterator[Chunk]:
        yield {
            "block": serialize_array(
                fold(deserialize_array(partial.block) for partial in partials)
            )
        }

    def merge_and_finalize(key: Record, partials: Iterator[Record]) -> Iterable[Chunk]:
        return finalize(
            key, fold(deserialize_array(partial.block) for partial in partials)
        )

    partials = map_groups_within_partitions(
        df, keys, pre_aggregate, partial_schema, order_by
    )
    partials_per_key = get_parallelism(df.sparkSession)
    while partials_per_key > fan_in:
        partials_per_key = math.ceil(partials_per_key / fan_in)
        salted = partials.withColumn(
            "_receiver", F.spark_partition_id() % partials_per_key
        )
        partials = map_groups_within_partitions(
            repartition_by_keys(salted, *keys, "_receiver"),
            keys,
            merge_partials,
            partial_schema,
        )
    return map_groups_within_partitions(
        repartition_by_keys(partials, *keys), keys, merge_and_finalize, schema
    )


def _stack_and_shrink(
    blocks: Iterable[np.ndarray],
    shrink: Callable[[np.ndarray], np.ndarray],
    height: int | None,
) -> np.ndarray:
    """Stack blocks vertically, applying ``shrink`` whenever the stack exceeds ``2 * height`` rows.

    ``height`` defaults to the number of columns.
    """
    pending, n_rows = [], 0
    for block in blocks:
        pending.append(block)
        n_rows += len(block)
        if n_rows > 2 * (height or block.shape[1]):
            pending = [shrink(np.vstack(pending))]
            n_rows = len(pending[0])
    return np.vstack(pending)


def fold_exactly(blocks: Iterable[np.ndarray]) -> np.ndarray:
    """Reduce stacked blocks to a short matrix with the same singular values and right vectors.

    This is the tall-and-skinny QR of Demmel et al. (2012). Unlike a Gram matrix, it does not square
    the condition number.
    """
    return _stack_and_shrink(blocks, lambda stack: np.linalg.qr(stack, mode="r"), None)


def fold_to_sketch(blocks: Iterable[np.ndarray], height: int) -> np.ndarray:
    """Compute a Frequent Directions sketch of the stacked blocks (Ghashami et al., 2016).

    Projecting onto its top k right singular vectors gives at most ``height / (height - k)`` times
    the optimal squared error. The bound still holds after merging sketches.
    """

    def shrink(stack: np.ndarray) -> np.ndarray:
        _, sigmas, right_vectors = thin_svd(stack)
        cutoff = sigmas[height] if len(sigmas) > height else 0.0
        return (
            np.sqrt(sigmas[:height] ** 2 - cutoff**2)[:, None] * right_vectors[:height]
        )

    return _stack_and_shrink(blocks, shrink, height)


def comoments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Summarize paired observations as ``[[centered products, left means], [right means, n]]``."""
    summary = np.zeros((left.shape[1] + 1, right.shape[1] + 1))
    if len(left):
        left_means = left.mean(axis=0)
        right_means = right.mean(axis=0)
        summary[:-1, :-1] = (left - left_means).T @ (right - right_means)
        summary[:-1, -1], summary[-1, :-1], summary[-1, -1] = (
            left_means,
            right_means,
            len(left),
        )
    return summary


def fold_comoments(summaries: Iterable[np.ndarray]) -> np.ndarray:
    """Merge the `comoments` summaries of several sets of observations (Chan et al., 1979)."""

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        b_weight = b[-1, -1] / max(a[-1, -1] + b[-1, -1], 1)
        left_delta = b[:-1, -1] - a[:-1, -1]
        right_delta = b[-1, :-1] - a[-1, :-1]
        merged = a + b
        merged[:-1, :-1] += np.outer(left_delta, right_delta) * a[-1, -1] * b_weight
        merged[:-1, -1] = a[:-1, -1] + left_delta * b_weight
        merged[-1, :-1] = a[-1, :-1] + right_delta * b_weight
        return merged

    return reduce(merge, summaries)


def thin_svd(
    matrix: np.ndarray, retries: int = 5
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the thin SVD: left vectors as columns, singular values, and right vectors as rows.

    LAPACK occasionally fails to converge when many singular values are nearly equal. In that case,
    retry on a Householder reflection of the matrix, which has the same singular values but
    different rounding errors.
    """
    try:
        return np.linalg.svd(matrix, full_matrices=False)
    except np.linalg.LinAlgError:
        if not retries:
            raise
    normal = np.random.default_rng(retries).standard_normal(matrix.shape[1])
    normal *= math.sqrt(2) / np.linalg.norm(normal)
    left_vectors, sigmas, right_vectors = thin_svd(
        matrix - np.outer(matrix @ normal, normal), retries - 1
    )
    return (
        left_vectors,
        sigmas,
        right_vectors - np.outer(right_vectors @ normal, normal),
    )


def pad_or_truncate_columns(matrix: np.ndarray, n_cols: int) -> np.ndarray:
    """Return the first ``n_cols`` columns of a matrix, zero-padding if it has fewer."""
    return np.pad(matrix[:, :n_cols], ((0, 0), (0, max(n_cols - matrix.shape[1], 0))))
