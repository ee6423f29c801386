"""Image processing and face detection queries."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.jobs import pictures
from winnowry.operators import boxes, compression, images
from winnowry.operators.overlays import get_covered_pixels
from winnowry.sources import picture_files
from winnowry.sources.tables import read_table, table_path
from winnowry.workspace import create_scratch_dir

THUMBNAIL_SIDE = 32


def _load_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "images")


def _boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "boxes")


def read_image_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the images as PNG files and read them back as pixels."""
    output_dir = create_scratch_dir(spark, "pictures")
    png_dir = pictures.export_images(spark, table_path(data_dir, "images"), output_dir)
    return picture_files.read_image_pixels(spark, png_dir)


def image_gray_and_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert pixels to grayscale, with an alpha that makes a white background transparent."""
    return images.to_gray_alpha(images.pixels(_load_images(spark, data_dir)))


def resize_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resize all images to 32x32 pixels."""
    return images.resize_images(
        _load_images(spark, data_dir), THUMBNAIL_SIDE, THUMBNAIL_SIDE
    )


def image_svd_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each grayscale image at ranks 100, 50, 25, 20 and 10, and report the compression loss."""
    output_dir = create_scratch_dir(spark, "compressed")
    return pictures.compress_images(spark, table_path(data_dir, "images"), output_dir)


def restore_compressed_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save compressed images, reconstruct them as PNG files at five ranks and read those back."""
    compressed_dir = create_scratch_dir(spark, "compressed")
    output_dir = create_scratch_dir(spark, "restored")
    pictures.compress_images(
        spark, table_path(data_dir, "images"), compressed_dir, [max(compression.RANKS)]
    )
    return picture_files.read_restored_rows(
        spark, pictures.restore_images(spark, compressed_dir, output_dir)
    )


def image_low_rank_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the pixels of each grayscale image from its top 10 singular values."""
    return compression.low_rank_pixels(_load_images(spark, data_dir))


def image_rank_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest rank that retains 99.9% of each image's energy, and its storage cost."""
    return compression.select_rank(_load_images(spark, data_dir))


def face_and_eye_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect faces of at least 150x150 pixels and their eyes, using the ``boxes`` table schema."""
    output_dir = create_scratch_dir(spark, "faces")
    return pictures.find_faces(spark, table_path(data_dir, "images"), output_dir)


def annotate_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the images with face and eye bounding boxes drawn, and return the saved outline pixels."""
    images_path = table_path(data_dir, "images")
    boxes_path = table_path(data_dir, "boxes")
    output_dir = create_scratch_dir(spark, "marked")
    outline_pixels = pictures.annotate_images(
        spark, images_path, boxes_path, output_dir
    )
    return outline_pixels.withColumnsRenamed({"y": "py", "x": "px"})


def absolute_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert eye bounding boxes from face-relative to absolute image coordinates."""
    return boxes.to_absolute_boxes(_boxes(spark, data_dir))


def crop_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each detected face from its image."""
    return images.crop_regions(
        _load_images(spark, data_dir), boxes.faces(_boxes(spark, data_dir))
    )


def overlay_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and position of each face's overlay from its two leftmost eyes."""
    placements = boxes.compute_overlay_placements(
        _boxes(spark, data_dir), _load_images(spark, data_dir)
    )
    return placements.drop("x", "y", "w", "h").withColumnRenamed("box_id", "face_id")


def overlay_descent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overlay's positions in a 30-frame animation that lowers it onto the eyes."""
    frames = boxes.generate_descent_frames(overlay_placement(spark, data_dir).dropna())
    return frames.select("face_id", "frame_no", "gx", "gy", "overlay_w", "overlay_h")


def face_overlay_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each large face composited with its overlay, and return the covered pixels."""
    images_path = table_path(data_dir, "images")
    boxes_path = table_path(data_dir, "boxes")
    output_dir = create_scratch_dir(spark, "faces")
    return get_covered_pixels(
        pictures.overlay_faces(spark, images_path, output_dir, boxes_path)
    )


def detected_face_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect faces, save each composited with its overlay, and return the overlay bounds."""
    output_dir = create_scratch_dir(spark, "faces")
    composites = pictures.overlay_faces(
        spark, table_path(data_dir, "images"), output_dir
    )
    return composites.select("face_id", "image_id", "top", "bottom", "left", "right")
