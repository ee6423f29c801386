"""Bounding box geometry for detected faces and eyes.

A box table has columns ``box_id, image_id, parent_id, x, y, w, h``. A face has no parent and uses
image coordinates. An eye references a face in the same image and uses face-relative coordinates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import div, floor_div, index_range
from winnowry.operators.joins import ROWS_PER_SALT, lookup
from winnowry.operators.ordering import top_k_per_group
from winnowry.workspace import checkpoint

# Minimum face width and height, in pixels, for detection and overlays.
MIN_FACE_SIDE = 150

# Pixel offset (right, down) added to the overlay position computed from the eyes.
OVERLAY_SHIFT = (20, 60)


def faces(boxes: DataFrame) -> DataFrame:
    """Return the face boxes, which have a null ``parent_id``."""
    return boxes.filter(F.col("parent_id").isNull()).drop("parent_id")


def eyes(boxes: DataFrame) -> DataFrame:
    """Return the eye boxes, which have a non-null ``parent_id``."""
    return boxes.filter(F.col("parent_id").isNotNull())


def to_absolute_boxes(boxes: DataFrame) -> DataFrame:
    """Convert eye boxes to corners ``x0, y0, x1, y1`` in image coordinates."""
    origin_renames = {"box_id": "parent_id", "x": "left", "y": "top"}
    origins = faces(boxes).drop("w", "h").withColumnsRenamed(origin_renames)
    x0 = F.col("left") + F.col("x")
    y0 = F.col("top") + F.col("y")
    return lookup(eyes(boxes), origins, ["image_id", "parent_id"]).select(
        "box_id",
        "image_id",
        "parent_id",
        x0.alias("x0"),
        y0.alias("y0"),
        (x0 + F.col("w")).alias("x1"),
        (y0 + F.col("h")).alias("y1"),
    )


def select_leftmost_eye_pair(boxes: DataFrame) -> DataFrame:
    """Return faces with at least two eyes, adding the first two by ``x, box_id`` as ``eyes``."""
    face_keys = ["image_id", "parent_id"]
    pairs = (
        top_k_per_group(eyes(boxes), face_keys, ["x", "box_id"], 2)
        .groupBy(*face_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("x", "box_id", "y", "w"))).alias(
                "eyes"
            )
        )
        .filter(F.size("eyes") == 2)
    )
    return faces(boxes).join(
        pairs.withColumnRenamed("parent_id", "box_id"), ["image_id", "box_id"]
    )


def count_overlay_uses(images: DataFrame) -> DataFrame:
    """Count the images that reference each overlay and checkpoint ``overlay_id, n_uses``."""
    with_overlay = images.filter(F.col("overlay_id").isNotNull())
    return checkpoint(
        with_overlay.groupBy("overlay_id").agg(F.count("*").alias("n_uses"))
    )


def compute_overlay_placements(
    boxes: DataFrame,
    images: DataFrame,
    shift: tuple[int, int] = OVERLAY_SHIFT,
    uses: DataFrame | None = None,
) -> DataFrame:
    """Compute the overlay size and position for each face from `select_leftmost_eye_pair`.

    Adds ``first_eye_id, second_eye_id, overlay_w, overlay_h`` and the face-relative corner
    ``gx, gy``. The overlay is scaled to twice the distance between the eyes, preserving its aspect
    ratio. If the ratio is unknown, ``overlay_h`` and ``gy`` are null. Pass the result of
    `count_overlay_uses` as ``uses`` to avoid recomputing it.
    """
    sizes = images.filter((F.col("height") > 0) & (F.col("width") > 0)).select(
        F.col("image_id").alias("overlay_id"), "height", "width"
    )
    uses = count_overlay_uses(images) if uses is None else uses
    overlay_sizes = join_overlays(images.select("image_id", "overlay_id"), uses, sizes)
    paired = lookup(
        select_leftmost_eye_pair(boxes), overlay_sizes, ["image_id"], "left"
    )

    eye_pair = [F.col("eyes")[index] for index in (0, 1)]
    centers = [eye["x"] + floor_div(eye["w"], 2) for eye in eye_pair]
    width = 2 * F.abs(centers[1] - centers[0])
    height = floor_div(width * F.col("height"), F.col("width"))
    geometry = {
        "overlay_w": width,
        "overlay_h": height,
        "gx": F.least(*centers) - floor_div(width, 4) + shift[0],
        "gy": F.least(*(eye["y"] for eye in eye_pair))
        - floor_div(height, 2)
        + shift[1],
    }
    return paired.select(
        *faces(boxes).columns,
        eye_pair[0]["box_id"].alias("first_eye_id"),
        eye_pair[1]["box_id"].alias("second_eye_id"),
        *(value.try_cast("int").alias(name) for name, value in geometry.items()),
    )


def generate_descent_frames(placements: DataFrame, n_frames: int = 30) -> DataFrame:
    """Explode each row from `compute_overlay_placements` into animation frames (``frame_no``).

    ``gy`` is interpolated linearly from just above the face to its target value in the last frame.
    """
    n_steps = max(n_frames - 1, 1)
    remaining_steps = n_frames - 1 - F.col("frame_no")
    target = F.col("gy").cast("long")
    gy = div(
        target * n_steps - (target + F.col("overlay_h")) * remaining_steps, n_steps
    )
    frames = placements.withColumn("frame_no", F.explode(index_range(F.lit(n_frames))))
    return frames.withColumn("gy", gy.cast("int"))


def join_overlays(
    df: DataFrame,
    uses: DataFrame,
    overlays: DataFrame,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``overlays`` on the skewed ``overlay_id`` key, weighted by `count_overlay_uses`."""
    used = overlays.join(uses, "overlay_id")
    joined = lookup(
        df, used, ["overlay_id"], weight=F.col("n_uses"), rows_per_salt=rows_per_salt
    )
    return joined.drop("n_uses")
