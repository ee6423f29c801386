"""Draw bounding boxes around detected faces and eyes for manual review."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.operators.arrays import Chunk, Record, map_records
from winnowry.operators.boxes import eyes, faces
from winnowry.operators.images import (
    IMAGE_COLUMNS,
    as_array,
    split_channels,
    is_valid_image,
)
from winnowry.operators.joins import lookup, apply_bloom_filter
from winnowry.operators.partitioning import repartition_by_keys

# Outline colors in BGR order.
FACE_COLOR = (0, 0, 255)
EYE_COLOR = (0, 255, 0)


def outline_pixels(images: DataFrame, boxes: DataFrame) -> DataFrame:
    """Return each outline pixel with its topmost box as ``image_id, y, x, box_id, is_eye``.

    Outlines are two pixels wide: the box edge and the pixels just outside it. Faces are drawn in
    ascending ID order, each followed by its eyes. Empty boxes and eyes of empty faces are skipped.
    """
    valid_boxes = boxes.filter("w > 0 AND h > 0").withColumns(
        {c: F.col(c).cast("long") for c in "xywh"}
    )
    face_origins = faces(valid_boxes).selectExpr(
        "image_id", "box_id parent_id", "x left", "y top"
    )
    absolute_eyes = lookup(
        eyes(valid_boxes), face_origins, ["image_id", "parent_id"]
    ).withColumns({"x": F.col("left") + F.col("x"), "y": F.col("top") + F.col("y")})
    absolute_boxes = faces(valid_boxes).unionByName(
        absolute_eyes.select(valid_boxes.columns), allowMissingColumns=True
    )
    boxes_with_image_size = lookup(
        absolute_boxes,
        images.filter(is_valid_image()).select(*IMAGE_COLUMNS[:3]),
        ["image_id"],
    )

    def get_clipped_range(start: Column, length: Column, limit: Column) -> Column:
        first = F.greatest(start - 1, F.lit(0))
        last = F.least(start + length + 1, limit - 1)
        return F.when(first <= last, F.sequence(first, last))

    x, y, w, h, row = map(F.col, (*"xywh", "row"))
    edge_columns = F.array(x - 1, x, x + w, x + w + 1)
    columns = F.when((y < row) & (row < y + h), edge_columns).otherwise(
        get_clipped_range(x, w, F.col("width"))
    )
    is_eye = F.col("parent_id").isNotNull().alias("is_eye")
    return (
        repartition_by_keys(boxes_with_image_size, "box_id")
        .withColumn("row", F.explode(get_clipped_range(y, h, F.col("height"))))
        .withColumn("column", F.explode(columns))
        .filter(F.col("column").between(0, F.col("width") - 1))
        .groupBy(
            "image_id",
            row.cast("int").alias("y"),
            F.col("column").cast("int").alias("x"),
        )
        .agg(
            F.max(F.struct(F.coalesce("parent_id", "box_id"), is_eye, "box_id")).alias(
                "last"
            )
        )
        .select("image_id", "y", "x", "last.box_id", "last.is_eye")
    )


def draw_outlines(images: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the images that have `outline_pixels`, with faces in red and eyes in green."""

    def annotate_image(row: Record) -> Iterator[Chunk]:
        canvas = as_array(row).copy()
        canvas[row.y, row.x] = np.where(row.is_eye[:, None], EYE_COLOR, FACE_COLOR)
        yield vars(row) | {"bgr": canvas.tobytes()}

    schema = "image_id bigint, height int, width int, bgr binary"
    return map_records(_with_outlines(images, outlines), annotate_image, schema)


def outline_colors(images: DataFrame, outlines: DataFrame) -> DataFrame:
    """Return the colors at `outline_pixels` as ``image_id, y, x, box_id, red, green, blue``."""

    def extract_colors(row: Record) -> Iterator[Chunk]:
        yield vars(row) | split_channels(as_array(row)[row.y, row.x])

    schema = (
        "image_id bigint, y int, x int, box_id bigint, red int, green int, blue int"
    )
    return map_records(_with_outlines(images, outlines), extract_colors, schema)


def _with_outlines(images: DataFrame, outlines: DataFrame) -> DataFrame:
    """Join each image to its outline pixels, collected into arrays.

    The arrays hold at most one entry per pixel, regardless of the number of boxes.
    """
    fields = ("y", "x", "box_id", "is_eye")
    pixels_by_image = outlines.groupBy("image_id").agg(
        F.collect_list(F.struct(*fields)).alias("pixels")
    )
    candidate_images = apply_bloom_filter(
        images.filter(is_valid_image()).select(*IMAGE_COLUMNS), outlines, "image_id"
    )
    joined = repartition_by_keys(candidate_images, "image_id").join(
        pixels_by_image.hint("merge"), "image_id"
    )
    return joined.select(*IMAGE_COLUMNS, *(f"pixels.{name}" for name in fields))
