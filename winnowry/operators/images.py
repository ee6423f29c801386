"""Unpack, crop and resize images.

An image table has columns ``image_id, height, width, bgr``, with one image per row stored as
row-major BGR bytes. Images stay packed through joins and shuffles, and are exploded to one row per
pixel only at the end.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.colors import background_alpha, to_grayscale
from winnowry.functions.numbers import ceil_div, index_range
from winnowry.operators.arrays import Chunk, Record, map_records
from winnowry.operators.joins import lookup, apply_bloom_filter
from winnowry.operators.partitioning import (
    repartition_by_keys,
    repartition_if_few_files,
)
from winnowry.workspace import checkpoint

IMAGE_COLUMNS = ["image_id", "height", "width", "bgr"]

PIXEL_SCHEMA = "image_id bigint, y int, x int, red int, green int, blue int"

_CHANNELS = ("blue", "green", "red", "alpha")

_PIXELS_PER_CHUNK = 1 << 17


def is_valid_image() -> Column:
    """Check that an image has positive dimensions and a matching byte length; never null."""
    height, width = F.col("height"), F.col("width")
    length_matches = F.octet_length("bgr") / 3 == height.cast("long") * width
    return ((height > 0) & (width > 0) & length_matches).eqNullSafe(True)


def get_valid_images(images: DataFrame) -> DataFrame:
    """Return the valid images, repartitioned if needed to use all cores."""
    return repartition_if_few_files(
        images.filter(is_valid_image()).select(*IMAGE_COLUMNS), "image_id"
    )


def get_invalid_images(images: DataFrame) -> DataFrame:
    """Return the invalid images with a rejection ``reason``."""
    reason = (
        F.when(
            ~((F.col("height") > 0) & (F.col("width") > 0)).eqNullSafe(True), "bad_size"
        )
        .when(F.col("bgr").isNull(), "no_bytes")
        .otherwise("wrong_length")
    )
    return images.filter(~is_valid_image()).withColumn("reason", reason)


def as_array(image: Record) -> np.ndarray:
    """Return an image's bytes as a read-only array of shape (height, width, channels)."""
    return image.bgr.reshape(image.height, image.width, -1)


def split_channels(bgr: np.ndarray) -> dict[str, np.ndarray]:
    """Split an image into planes keyed by channel name."""
    return dict(zip(_CHANNELS, np.moveaxis(bgr, -1, 0)))


def iter_pixel_chunks(
    planes: dict[str, np.ndarray], top: int = 0, left: int = 0, **constants: object
) -> Iterator[Chunk]:
    """Yield bounded-size chunks with one ``y, x`` row per pixel of equally sized planes."""
    height, width = next(iter(planes.values())).shape
    chunk_rows = max(_PIXELS_PER_CHUNK // max(width, 1), 1)
    for start in range(0, height, chunk_rows):
        y, x = np.indices((min(chunk_rows, height - start), width), np.int32).reshape(
            2, -1
        )
        values = {
            name: plane[start : start + chunk_rows].ravel()
            for name, plane in planes.items()
        }
        yield constants | values | {"y": y + (top + start), "x": x + left}


def pixels(images: DataFrame) -> DataFrame:
    """Explode valid images to one row per pixel: ``image_id, y, x, red, green, blue``."""

    def unpack_image(image: Record) -> Iterator[Chunk]:
        return iter_pixel_chunks(
            split_channels(as_array(image)), image_id=image.image_id
        )

    return map_records(get_valid_images(images), unpack_image, PIXEL_SCHEMA)


def to_gray_alpha(pixel_rows: DataFrame) -> DataFrame:
    """Convert the colors from `pixels` to ``gray`` and an ``alpha`` masking a white background."""
    gray = pixel_rows.select("image_id", "y", "x", to_grayscale().alias("gray"))
    return gray.withColumn("alpha", background_alpha(F.col("gray")))


def with_boxes(
    images: DataFrame, boxes: DataFrame, boxes_per_row: int = 64
) -> DataFrame:
    """Join each valid image to its boxes, collecting the box columns into parallel arrays.

    An image is shuffled once, or not at all if it has no boxes. To limit skew, images with many
    boxes are salted and replicated across tasks, with about ``boxes_per_row`` boxes per copy.
    """
    n_rows = ceil_div(F.count("*"), boxes_per_row).alias("_rows")
    salt_counts = checkpoint(boxes.groupBy("image_id").agg(n_rows))
    skewed_keys = salt_counts.filter(F.col("_rows") > 1)

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        weight = F.col("_rows") * boxes_per_row
        joined = lookup(
            df, skewed_keys, ["image_id"], "left", weight=weight, stored=True
        )
        return repartition_by_keys(
            joined.withColumn("_share", salt).drop("_rows"), "image_id", "_share"
        )

    n_salts = F.coalesce("_rows", F.lit(1))
    fields = boxes.drop("image_id").columns
    box_groups = (
        salt_and_repartition(boxes, F.pmod(F.xxhash64("box_id"), n_salts))
        .groupBy("image_id", "_share")
        .agg(F.collect_list(F.struct(*fields)).alias("_boxes"))
        .select(
            "image_id",
            "_share",
            *(F.col("_boxes")[name].alias(name) for name in fields),
        )
    )
    filtered_images = apply_bloom_filter(
        images.filter(is_valid_image()), salt_counts, "image_id"
    )
    replicated = salt_and_repartition(filtered_images, F.explode(index_range(n_salts)))
    return replicated.join(
        box_groups.hint("shuffle_hash"), ["image_id", "_share"]
    ).drop("_share")


def intersect_span(start: int, length: int, bounds: range) -> range:
    """Clip the span ``[start, start + length)`` to ``bounds``."""
    clipped_start = min(max(int(start), bounds.start), bounds.stop)
    return range(
        clipped_start, max(min(int(start) + int(length), bounds.stop), clipped_start)
    )


def crop_regions(images: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return the pixels in each box, with ``crop_y, crop_x`` relative to its top-left corner."""

    def crop_image(row: Record) -> Iterator[Chunk]:
        for box_id, x, y, w, h in zip(row.box_id, row.x, row.y, row.w, row.h):
            ys = intersect_span(y, h, range(row.height))
            xs = intersect_span(x, w, range(row.width))
            planes = split_channels(
                as_array(row)[ys.start : ys.stop, xs.start : xs.stop]
            )
            offset = ys.start - y, xs.start - x
            yield from iter_pixel_chunks(
                planes, *offset, box_id=box_id, image_id=row.image_id
            )

    regions = boxes.select("image_id", "box_id", "x", "y", "w", "h")
    joined = with_boxes(images.select(*IMAGE_COLUMNS), regions)
    cropped = map_records(joined, crop_image, f"box_id bigint, {PIXEL_SCHEMA}")
    return cropped.withColumnsRenamed({"y": "crop_y", "x": "crop_x"}).select(
        "box_id", "crop_y", "crop_x", "image_id", "red", "green", "blue"
    )


def resize_bilinear(
    source: np.ndarray, height: int, width: int, ys: range, xs: range
) -> np.ndarray:
    """Return rows ``ys`` and columns ``xs`` of the bilinearly resized image, without rounding.

    Pixel centers are aligned and edges are clamped. Weights stay integer-valued until the final
    division, so half-integer results are exact.
    """

    def compute_taps(
        indices: range, src: int, dst: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        position = ((2 * np.array(indices, int) + 1) * src - dst).clip(
            0, 2 * dst * (src - 1)
        )
        lower, remainder = np.divmod(position, 2 * dst)
        return [
            (lower, 2 * dst - remainder),
            (np.minimum(lower + 1, src - 1), remainder),
        ]

    return sum(
        source[np.ix_(rows, columns)]
        * np.outer(row_weights, 1.0 * column_weights)[..., None]
        for rows, row_weights in compute_taps(ys, source.shape[0], height)
        for columns, column_weights in compute_taps(xs, source.shape[1], width)
    ) / (4 * height * width)


def resize_images(images: DataFrame, height: int, width: int) -> DataFrame:
    """Resize valid images with bilinear interpolation, returning rows in the `pixels` schema."""

    def resize_image(image: Record) -> Iterator[Chunk]:
        interpolated = resize_bilinear(
            as_array(image), height, width, range(height), range(width)
        )
        levels = np.floor(interpolated + 0.5).astype(np.uint8)
        return iter_pixel_chunks(split_channels(levels), image_id=image.image_id)

    return map_records(get_valid_images(images), resize_image, PIXEL_SCHEMA)
