"""Image file readers and writers. Spark decodes PNG, JPEG, BMP and GIF; this module writes PNG."""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.colors import OPAQUE
from winnowry.operators.arrays import Chunk, Record, map_records
from winnowry.operators.images import (
    PIXEL_SCHEMA,
    as_array,
    split_channels,
    iter_pixel_chunks,
    get_valid_images,
)
from winnowry.operators.partitioning import coalesce_small_files
from winnowry.sources.files import (
    id_from_path,
    list_files,
    validate_unique_file_ids,
    write_files,
)
from winnowry.sources.tables import SCHEMAS, is_parquet_table, read_parquet_with_schema

# PNG file signature and color type codes.
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_GRAY, _TRUE_COLOR = 0, 2


def write_images(images: DataFrame, directory: str) -> int:
    """Write each valid image to ``<image_id>.png``; return the file count."""

    def encode(image: Record) -> Iterator[tuple[str, bytes]]:
        yield f"{image.image_id}.png", _encode_png(
            as_array(image)[..., ::-1], _TRUE_COLOR
        )

    return write_files(get_valid_images(images), directory, encode)


def write_restored_images(restored_images: DataFrame, directory: str) -> int:
    """Write each grayscale image to ``rank-<k>/<image_id>.png``; return the file count."""

    def encode(image: Record) -> Iterator[tuple[str, bytes]]:
        pixels = image.levels.reshape(image.height, image.width)
        yield f"rank-{image.k}/{image.image_id}.png", _encode_png(pixels, _GRAY)

    return write_files(restored_images, directory, encode)


def _encode_png(pixels: np.ndarray, color_type: int) -> bytes:
    height, width = pixels.shape[:2]
    unfiltered_scanlines = np.pad(pixels.reshape(height, -1), ((0, 0), (1, 0)))
    png_chunks = {
        b"IHDR": struct.pack(">IIBBBBB", width, height, 8, color_type, 0, 0, 0),
        b"IDAT": zlib.compress(unfiltered_scanlines.tobytes(), level=1),
        b"IEND": b"",
    }
    content = b"".join(
        len(data).to_bytes(4)
        + chunk_type
        + data
        + zlib.crc32(chunk_type + data).to_bytes(4)
        for chunk_type, data in png_chunks.items()
    )
    return _PNG_SIGNATURE + content


def _decode_images(
    spark: SparkSession, path: str, **listing_options: object
) -> DataFrame:
    """Decode images with 1, 3 or 4 channels. Undecodable files have negative dimensions."""
    files = spark.read.format("image").options(**listing_options).load(path)
    images = coalesce_small_files(files).select("image.*")
    image_id = id_from_path(F.col("origin")).alias("image_id")
    return images.select(
        image_id, "origin", "height", "width", F.col("data").alias("bgr")
    )


def _read_decoded_images(spark: SparkSession, path: str) -> DataFrame:
    validate_unique_file_ids(list_files(spark, path))
    return _decode_images(spark, path).drop("origin")


def read_restored_rows(spark: SparkSession, directory: str) -> DataFrame:
    """Read the output of `write_restored_images` as ``image_id, k, y, height, width, levels``."""

    def split_into_rows(image: Record) -> Iterator[Chunk]:
        yield vars(image) | {
            "y": np.arange(image.height),
            "levels": as_array(image)[..., 0],
        }

    k = F.regexp_extract("origin", r"/rank-(\d+)/[^/]*$", 1).cast("int")
    images = _decode_images(spark, directory, recursiveFileLookup=True).withColumn(
        "k", k
    )
    schema = "image_id bigint, k int, y int, height int, width int, levels array<int>"
    return map_records(images, split_into_rows, schema)


def _expand_grayscale(image: Record) -> np.ndarray:
    channels = as_array(image)
    return channels.repeat(3, axis=-1) if channels.shape[-1] == 1 else channels


def read_image_pixels(spark: SparkSession, path: str) -> DataFrame:
    """Read image files as ``image_id, y, x, red, green, blue, alpha``. Alpha defaults to opaque."""

    def unpack_pixels(image: Record) -> Iterator[Chunk]:
        channels = split_channels(_expand_grayscale(image))
        return iter_pixel_chunks(channels, image_id=image.image_id, alpha=OPAQUE)

    images = _read_decoded_images(spark, path).filter(F.col("height") > 0)
    return map_records(images, unpack_pixels, f"{PIXEL_SCHEMA}, alpha int")


def read_images(spark: SparkSession, path: str) -> DataFrame:
    """Read image files as an image table. Undecodable files become rows with a null ``bgr``."""

    def pack_bgr(image: Record) -> Iterator[Chunk]:
        bgr = _expand_grayscale(image)[..., :3].tobytes() if image.height > 0 else None
        yield vars(image) | {"overlay_id": None, "bgr": bgr}

    return map_records(_read_decoded_images(spark, path), pack_bgr, SCHEMAS["images"])


def load_images(spark: SparkSession, path: str) -> DataFrame:
    """Load an image table from Parquet or from image files."""
    return (
        read_parquet_with_schema(spark, path, "images")
        if is_parquet_table(spark, path)
        else read_images(spark, path)
    )
