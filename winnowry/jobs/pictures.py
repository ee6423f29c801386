"""Export and compress images, detect faces, and draw annotations and overlays.

``images`` is a Parquet image table or a directory of image files. Each job also writes the invalid
images it skipped to ``unusable``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.operators.boxes import (
    MIN_FACE_SIDE,
    generate_descent_frames,
    compute_overlay_placements,
    count_overlay_uses,
)
from winnowry.operators.compression import RANKS, compress, reconstruct_images
from winnowry.operators.detection import detect_faces_and_eyes
from winnowry.operators.images import get_invalid_images
from winnowry.operators.outlines import outline_colors, outline_pixels, draw_outlines
from winnowry.operators.overlays import composite_overlays
from winnowry.sources.picture_files import (
    load_images,
    read_images,
    write_images,
    write_restored_images,
)
from winnowry.sources.tables import read_parquet_with_schema
from winnowry.sources.versions import VersionedDirectory
from winnowry.workspace import materialize


def export_images(spark: SparkSession, images: str, output: str) -> str:
    """Write each valid image as a PNG file and return the output directory."""
    images_df = load_images(spark, images)
    with VersionedDirectory(spark, output).publish() as path:
        write_images(images_df, f"{path}/pictures")
        get_invalid_images(images_df).write.parquet(f"{path}/unusable")
    return f"{path}/pictures"


def compress_images(
    spark: SparkSession, images: str, output: str, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Save each image in grayscale, ``compressed`` at each rank; report reconstruction error."""
    images_df = load_images(spark, images)
    published = VersionedDirectory(spark, output).publish_tables(
        compressed=compress(images_df, ranks), unusable=get_invalid_images(images_df)
    )
    return published["compressed"].select(
        "image_id", "k", "k_used", "rmse", "energy_kept"
    )


def restore_images(
    spark: SparkSession, compressed: str, output: str, ranks: Sequence[int] = RANKS
) -> str:
    """Reconstruct grayscale PNG files from compress-images output and return their directory."""
    restored = reconstruct_images(
        VersionedDirectory(spark, compressed).read("compressed"), ranks
    )
    with VersionedDirectory(spark, output).publish() as path:
        write_restored_images(restored, f"{path}/pictures")
    return f"{path}/pictures"


def annotate_images(
    spark: SparkSession, images: str, boxes: str, output: str
) -> DataFrame:
    """Outline faces in red and eyes in green, and write the annotated PNG files to ``pictures``.

    Returns each outline pixel with its saved color and the topmost bounding box at that position.
    """
    images_df = load_images(spark, images)
    outlines = materialize(
        outline_pixels(images_df, read_parquet_with_schema(spark, boxes, "boxes"))
    )
    with VersionedDirectory(spark, output).publish() as path:
        write_images(draw_outlines(images_df, outlines), f"{path}/pictures")
        get_invalid_images(images_df).write.parquet(f"{path}/unusable")
    return outline_colors(read_images(spark, f"{path}/pictures"), outlines)


def find_faces(
    spark: SparkSession, images: str, output: str, min_side: int = MIN_FACE_SIDE
) -> DataFrame:
    """Detect faces and their eyes in each image, and write the bounding boxes to ``boxes``."""
    images_df = load_images(spark, images)
    return VersionedDirectory(spark, output).publish_tables(
        boxes=detect_faces_and_eyes(images_df, min_side),
        unusable=get_invalid_images(images_df),
    )["boxes"]


def overlay_faces(
    spark: SparkSession,
    images: str,
    output: str,
    boxes: str | None = None,
    overlay_id: int | None = None,
    min_side: int = MIN_FACE_SIDE,
    n_frames: int = 1,
    png_files: bool = False,
) -> DataFrame:
    """Composite an overlay onto each face's eyes and write one image per face to ``finished``.

    Faces are read from the ``boxes`` table if given, and detected otherwise. ``overlay_id`` selects
    the overlay image and defaults to each image's own ``overlay_id`` column. If ``n_frames`` is
    greater than 1, the overlay is animated down into place and every frame is saved. If
    ``png_files`` is set, the final frames are also written to ``pictures/<face_id>.png``.
    """
    images_df = load_images(spark, images)
    if overlay_id is not None:
        images_df = images_df.withColumn("overlay_id", F.lit(overlay_id).cast("long"))
    boxes_df = (
        read_parquet_with_schema(spark, boxes, "boxes")
        if boxes
        else detect_faces_and_eyes(images_df, min_side)
    )
    overlay_counts = count_overlay_uses(images_df)
    placements = compute_overlay_placements(boxes_df, images_df, uses=overlay_counts)
    eligible_placements = materialize(placements.filter(F.least("w", "h") >= min_side))
    frames = generate_descent_frames(eligible_placements, n_frames)
    with VersionedDirectory(spark, output).publish() as path:
        composite_overlays(images_df, frames, overlay_counts).write.parquet(
            f"{path}/finished"
        )
        get_invalid_images(images_df).write.parquet(f"{path}/unusable")
        composites = spark.read.parquet(f"{path}/finished")
        if png_files:
            final_frames = composites.filter(F.col("frame_no") == n_frames - 1)
            write_images(
                final_frames.withColumn("image_id", F.col("face_id")),
                f"{path}/pictures",
            )
    return composites
