"""Alpha-blend overlays, such as glasses on a white background, onto detected faces."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.colors import BACKGROUND_LEVEL, gray_levels
from winnowry.operators.arrays import Chunk, Record, map_records
from winnowry.operators.boxes import count_overlay_uses, join_overlays
from winnowry.operators.images import (
    as_array,
    resize_bilinear,
    split_channels,
    is_valid_image,
    intersect_span,
    iter_pixel_chunks,
    with_boxes,
)
from winnowry.operators.joins import apply_bloom_filter

_IMAGES_PER_TASK = 256

_COMPOSITE_SCHEMA = (
    "face_id bigint, frame_no int, image_id bigint, height int, width int, bgr binary,"
    " top int, bottom int, left int, right int"
)


def composite_overlays(
    images: DataFrame, placements: DataFrame, usage_counts: DataFrame | None = None
) -> DataFrame:
    """Render one composite per row of `compute_overlay_placements` or `generate_descent_frames`.

    Each overlay is blended onto the original image, with its white background made transparent.
    ``top, bottom, left, right`` bound the covered region, clipped to the face and the image.
    Pass ``usage_counts`` to reuse an existing result of `count_overlay_uses`.
    """
    if "frame_no" not in placements.columns:
        placements = placements.withColumn("frame_no", F.lit(0))
    usage_counts = count_overlay_uses(images) if usage_counts is None else usage_counts
    images_with_boxes = with_boxes(
        images, placements.filter(F.col("overlay_h").isNotNull())
    )
    images_with_overlays = join_overlays(
        images_with_boxes,
        usage_counts,
        _prefilter_overlays(images, usage_counts),
        _IMAGES_PER_TASK,
    )
    return map_records(images_with_overlays, _composite_image, _COMPOSITE_SCHEMA)


def _prefilter_overlays(images: DataFrame, usage_counts: DataFrame) -> DataFrame:
    """Prefilter to the few images used as overlays, to avoid shuffling unneeded pixel data."""
    candidate_overlays = images.filter(is_valid_image()).select(
        F.col("image_id").alias("overlay_id"),
        F.col("width").alias("source_width"),
        F.col("bgr").alias("source_bgr"),
    )
    return apply_bloom_filter(candidate_overlays, usage_counts, "overlay_id")


def _composite_image(row: Record) -> Iterator[Chunk]:
    overlay_bgr = row.source_bgr.reshape(-1, row.source_width, 3)
    overlay = np.dstack([overlay_bgr, gray_levels(overlay_bgr) <= BACKGROUND_LEVEL])
    for i, face_id in enumerate(row.box_id):
        height = int(row.overlay_h[i])
        width = int(row.overlay_w[i])
        top = int(row.y[i]) + int(row.gy[i])
        left = int(row.x[i]) + int(row.gx[i])
        ys = intersect_span(
            top, height, intersect_span(row.y[i], row.h[i], range(row.height))
        )
        xs = intersect_span(
            left, width, intersect_span(row.x[i], row.w[i], range(row.width))
        )
        image = as_array(row).copy()
        if ys and xs:
            visible_ranges = range(ys.start - top, ys.stop - top), range(
                xs.start - left, xs.stop - left
            )
            resized, alpha = np.split(
                resize_bilinear(overlay, height, width, *visible_ranges), [3], axis=-1
            )
            region = image[ys.start : ys.stop, xs.start : xs.stop]
            region[:] = np.rint(region + alpha * (resized - region))
        bounds = {
            "top": ys.start,
            "bottom": ys.stop,
            "left": xs.start,
            "right": xs.stop,
        }
        key_fields = {"face_id": face_id, "frame_no": row.frame_no[i]}
        yield vars(row) | bounds | key_fields | {"bgr": image.tobytes()}


def get_covered_pixels(composites: DataFrame) -> DataFrame:
    """Return the pixels in each composite's overlay region, in image coordinates."""

    def extract_covered_pixels(row: Record) -> Iterator[Chunk]:
        region = split_channels(
            as_array(row)[row.top : row.bottom, row.left : row.right]
        )
        return iter_pixel_chunks(
            region, row.top, row.left, face_id=row.face_id, image_id=row.image_id
        )

    schema = (
        "face_id bigint, y int, x int, image_id bigint, red int, green int, blue int"
    )
    return map_records(composites, extract_covered_pixels, schema)
