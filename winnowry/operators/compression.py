"""Grayscale image compression using truncated SVD.

Each image is a single row, so it is decomposed in the task that reads it, once for all ranks.
Approximations are neither rounded nor clipped, except by `reconstruct_images`.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.colors import gray_levels
from winnowry.operators.arrays import Chunk, Record, map_records
from winnowry.operators.blocks import thin_svd
from winnowry.operators.images import as_array, iter_pixel_chunks, get_valid_images

# Default ranks for image compression.
RANKS = (100, 50, 25, 20, 10)

_COMPRESSED_SCHEMA = (
    "image_id bigint, k int, k_used int, rmse double, energy_kept double,"
    " height int, width int, left_factor binary, right_factor binary"
)

_FACTOR_TYPE = "<f4"


def _to_grayscale(image: Record) -> np.ndarray:
    return gray_levels(as_array(image))


def compress(images: DataFrame, ranks: Sequence[int] = RANKS) -> DataFrame:
    """Compress each valid image at each rank ``k``, reporting ``rmse`` and ``energy_kept``.

    The approximation is ``left_factor`` (height by ``k_used``) times ``right_factor`` (``k_used``
    by width), both stored in row-major order as little-endian 32-bit floats.
    """

    def factorize(image: Record) -> Iterator[Chunk]:
        left, sigmas, right = thin_svd(_to_grayscale(image))
        energy = sigmas**2
        for k in ranks:
            yield vars(image) | {
                "k": k,
                "k_used": min(k, len(sigmas)),
                "rmse": np.sqrt(energy[k:].sum() / (image.height * image.width)),
                "energy_kept": energy[:k].sum() / energy.sum() if sigmas[0] else None,
                "left_factor": (left[:, :k] * sigmas[:k])
                .astype(_FACTOR_TYPE)
                .tobytes(),
                "right_factor": right[:k].astype(_FACTOR_TYPE).tobytes(),
            }

    return map_records(get_valid_images(images), factorize, _COMPRESSED_SCHEMA)


def _multiply_factors(row: Record, k: int) -> np.ndarray:
    left = row.left_factor.view(_FACTOR_TYPE).reshape(row.height, -1)
    right = row.right_factor.view(_FACTOR_TYPE).reshape(-1, row.width)
    return left[:, :k] @ right[:k].astype(float)


def reconstruct_images(
    compressed: DataFrame, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Reconstruct image bytes from the output of `compress` at each rank.

    Returns ``image_id, k, height, width, levels``, with levels rounded and clipped to [0, 255].
    All ranks are truncated from the smallest stored rank that covers them. Raises ValueError if a
    requested rank exceeds the highest stored rank.
    """
    stored = {k for (k,) in compressed.select("k").distinct().collect()}
    source_rank = min((k for k in stored if k >= max(ranks)), default=None)
    if stored and source_rank is None:
        raise ValueError(f"the pictures were stored at rank {max(stored)} at most")

    def reconstruct(row: Record) -> Iterator[Chunk]:
        for k in sorted(set(ranks)):
            levels = np.rint(_multiply_factors(row, k)).clip(0, 255).astype(np.uint8)
            yield vars(row) | {"k": k, "levels": levels.tobytes()}

    schema = "image_id bigint, k int, height int, width int, levels binary"
    return map_records(
        compressed.filter(F.col("k") == source_rank), reconstruct, schema
    )


def decompress(compressed: DataFrame) -> DataFrame:
    """Expand the output of `compress` to one row per pixel: ``image_id, k, y, x, restored``."""

    def reconstruct_pixels(row: Record) -> Iterator[Chunk]:
        return iter_pixel_chunks(
            {"restored": _multiply_factors(row, row.k)}, image_id=row.image_id, k=row.k
        )

    schema = "image_id bigint, k int, y int, x int, restored double"
    return map_records(compressed, reconstruct_pixels, schema)


def low_rank_pixels(images: DataFrame, k: int = 10) -> DataFrame:
    """Return each pixel's ``gray`` level and its rank-``k`` approximation as ``restored``."""

    def approximate_pixels(image: Record) -> Iterator[Chunk]:
        gray = _to_grayscale(image)
        left, sigmas, right = thin_svd(gray)
        planes = {"gray": gray, "restored": left[:, :k] * sigmas[:k] @ right[:k]}
        return iter_pixel_chunks(planes, image_id=image.image_id)

    schema = "image_id bigint, y int, x int, gray int, restored double"
    return map_records(get_valid_images(images), approximate_pixels, schema)


def select_rank(images: DataFrame, energy_fraction: float = 0.999) -> DataFrame:
    """Find each image's minimum rank ``k`` retaining ``energy_fraction``, with ``size_ratio``."""

    def find_min_rank(image: Record) -> Iterator[Chunk]:
        cum_energy = np.cumsum(
            np.append(0, np.linalg.svd(_to_grayscale(image), compute_uv=False) ** 2)
        )
        k = int(np.searchsorted(cum_energy, energy_fraction * cum_energy[-1]))
        yield vars(image) | {
            "k": k,
            "energy_kept": cum_energy[k] / cum_energy[-1] if k else None,
        }

    schema = "image_id bigint, height bigint, width bigint, k int, energy_kept double"
    height, width = F.col("height"), F.col("width")
    size_ratio = F.col("k") * (height + width + 1) / (height * width)
    min_ranks = map_records(get_valid_images(images), find_min_rank, schema)
    return min_ranks.select(
        "image_id", "k", "energy_kept", size_ratio.alias("size_ratio")
    )
