"""Detect upright, frontal faces and their eyes, based on Viola and Jones (2001).

Tasks slide a square window over each image at increasing scales and emit the windows that pass a
cascade of contrast tests. Spark then groups neighboring windows into detections. The default
cascades are handcrafted from facial proportions, not trained. They suit clear, evenly lit
portraits, and both can be overridden.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.colors import gray_levels
from winnowry.operators.arrays import Chunk, Record, map_records
from winnowry.operators.boxes import MIN_FACE_SIDE
from winnowry.operators.images import (
    IMAGE_COLUMNS,
    as_array,
    get_valid_images,
    with_boxes,
)
from winnowry.workspace import checkpoint

# Scale factor between successive window sizes, and minimum number of windows per detection.
SCALE_STEP = 1.1
MIN_NEIGHBORS = 5

# Minimum and maximum eye size, as fractions of the face's side length.
EYE_SIZES = (0.15, 0.27)


class ContrastFeature(NamedTuple):
    """A test that a channel's mean in one rectangle exceeds its mean in another by ``margin``.

    For ``gray``, the margin is in standard deviations of the window, making it exposure-invariant.
    For ``edges`` and ``level_edges`` (mostly horizontal edges), it is a multiplier.
    Rectangles are ``(left, top, right, bottom)`` in window cells.
    """

    channel: str
    greater: tuple[int, int, int, int]
    lesser: tuple[int, int, int, int]
    margin: float


@dataclass(frozen=True)
class Cascade:
    """Tests that a ``cells`` by ``cells`` window must all pass, ordered most selective first."""

    cells: int
    tests: Sequence[ContrastFeature]


_FOREHEAD = (12, 6, 28, 11)
_LEFT_EYE = (8, 13, 17, 18)
_BRIDGE = (19, 13, 21, 18)
_RIGHT_EYE = (23, 13, 32, 18)
_CHEEKS = (9, 20, 31, 26)
_LEFT_LIPS = (17, 28, 20, 33)
_RIGHT_LIPS = (20, 28, 23, 33)

# The eyes and mouth have a higher edge density than the smooth skin around and between them.
FACE_CASCADE = Cascade(
    cells=40,
    tests=(
        ContrastFeature("edges", _LEFT_EYE, _CHEEKS, 3),
        ContrastFeature("edges", _RIGHT_EYE, _CHEEKS, 3),
        ContrastFeature("edges", _LEFT_EYE, _BRIDGE, 2),
        ContrastFeature("edges", _RIGHT_EYE, _BRIDGE, 2),
        ContrastFeature("edges", _LEFT_EYE, _FOREHEAD, 2),
        ContrastFeature("edges", _RIGHT_EYE, _FOREHEAD, 2),
        ContrastFeature("level_edges", _LEFT_LIPS, _CHEEKS, 3),
        ContrastFeature("level_edges", _RIGHT_LIPS, _CHEEKS, 3),
    ),
)

_PUPIL = (7, 7, 13, 13)

# The pupil is much darker than the whites of the eye, and darker than the eyelids.
EYE_CASCADE = Cascade(
    cells=20,
    tests=(
        ContrastFeature("gray", (2, 8, 5, 12), _PUPIL, 2.2),
        ContrastFeature("gray", (15, 8, 18, 12), _PUPIL, 2.2),
        ContrastFeature("gray", (7, 0, 13, 4), _PUPIL, 0.3),
        ContrastFeature("gray", (7, 16, 13, 20), _PUPIL, 0.3),
    ),
)

_WINDOW_SCHEMA = (
    "image_id bigint, parent_id bigint, x double, y double, side double, pitch double"
)


def detect_faces(
    images: DataFrame, min_side: int = MIN_FACE_SIDE, cascade: Cascade = FACE_CASCADE
) -> DataFrame:
    """Detect faces of at least ``min_side`` pixels, returning a box table with ``n_windows``."""

    def scan_image(image: Record) -> Iterator[Chunk]:
        for windows in _detect_multiscale(as_array(image), cascade, min_side, np.inf):
            yield windows | {"image_id": image.image_id, "parent_id": None}

    valid_images = get_valid_images(_filter_by_min_size(images, min_side))
    return _group_detections(map_records(valid_images, scan_image, _WINDOW_SCHEMA))


def detect_eyes(
    images: DataFrame, faces: DataFrame, cascade: Cascade = EYE_CASCADE
) -> DataFrame:
    """Detect eyes in the faces from `detect_faces`, returning face-relative boxes."""

    def scan_faces(row: Record) -> Iterator[Chunk]:
        for face_id, x, y, w, h in zip(row.box_id, row.x, row.y, row.w, row.h):
            face = as_array(row)[y : y + h, x : x + w]
            for windows in _detect_multiscale(
                face, cascade, *(ratio * w for ratio in EYE_SIZES)
            ):
                yield windows | {"image_id": row.image_id, "parent_id": face_id}

    joined = with_boxes(
        images.select(*IMAGE_COLUMNS), faces.select("image_id", "box_id", *"xywh")
    )
    return _group_detections(map_records(joined, scan_faces, _WINDOW_SCHEMA))


def detect_faces_and_eyes(
    images: DataFrame, min_side: int = MIN_FACE_SIDE
) -> DataFrame:
    """Run `detect_faces` and `detect_eyes` and union the results into one box table."""
    faces = checkpoint(detect_faces(images, min_side))
    return faces.unionByName(detect_eyes(_filter_by_min_size(images, min_side), faces))


def _filter_by_min_size(images: DataFrame, min_side: int) -> DataFrame:
    return images.filter((F.col("height") >= min_side) & (F.col("width") >= min_side))


def _integral_image(values: np.ndarray) -> np.ndarray:
    sums = values.cumsum(axis=0, dtype=float).cumsum(axis=1)
    return np.pad(sums, [(1, 0), (1, 0)] + [(0, 0)] * (values.ndim - 2))


def _detect_multiscale(
    image: np.ndarray, cascade: Cascade, min_side: float, max_side: float
) -> Iterator[Chunk]:
    """Return the centers and sizes of matching windows, and the grid ``pitch`` for grouping."""
    sums, matches = _integral_image(image), []
    side = max(min_side, cascade.cells)
    while side <= min(max_side, *image.shape[:2]):
        stride = side / cascade.cells
        ys, xs = (
            np.rint(np.arange(0, end + 0.4, stride)).astype(int)
            for end in image.shape[:2]
        )
        totals = np.diff(np.diff(sums[np.ix_(ys, xs)], axis=0), axis=1)
        top, left = _evaluate_cascade(
            totals / np.outer(np.diff(ys), np.diff(xs))[..., None], cascade
        )
        if len(top):
            matches.append(
                {
                    "x": left * stride + side / 2,
                    "y": top * stride + side / 2,
                    "side": side,
                }
            )
        side *= SCALE_STEP
    return (windows | {"pitch": matches[0]["side"] / 5} for windows in matches)


def _evaluate_cascade(
    scaled: np.ndarray, cascade: Cascade
) -> tuple[np.ndarray, np.ndarray]:
    """Return top-left corners of matching windows in an image scaled to one pixel per cell."""
    # Pad the image so that faces at the border match enough windows to be detected.
    padding = cascade.cells // 10
    scaled = np.pad(
        scaled, [(padding, padding), (padding, padding), (0, 0)], mode="edge"
    )
    grad_y, grad_x = (
        np.abs(grad).max(axis=2) for grad in np.gradient(scaled, axis=(0, 1))
    )
    gray = gray_levels(scaled).astype(float)
    channels = {
        "gray": _integral_image(gray),
        "squares": _integral_image(gray**2),
        "edges": _integral_image(grad_y + grad_x),
        "level_edges": _integral_image((grad_y - grad_x).clip(0)),
    }
    y, x = np.indices(np.subtract(grad_y.shape, cascade.cells - 1)).reshape(2, -1)

    def mean(
        sums: np.ndarray, left: int, top: int, right: int, bottom: int
    ) -> np.ndarray:
        rect_sum = sums[y + bottom, x + right] - sums[y + top, x + right]
        rect_sum -= sums[y + bottom, x + left] - sums[y + top, x + left]
        return rect_sum / ((right - left) * (bottom - top))

    for feature in cascade.tests:
        sums, window_rect = channels[feature.channel], (
            0,
            0,
            cascade.cells,
            cascade.cells,
        )
        greater = mean(sums, *feature.greater)
        lesser = mean(sums, *feature.lesser)
        # Add one intensity level so that noise in flat regions is not mistaken for contrast.
        if feature.channel == "gray":
            variance = (
                mean(channels["squares"], *window_rect) - mean(sums, *window_rect) ** 2
            )
            passed = greater - lesser > feature.margin * (np.sqrt(variance.clip(0)) + 1)
        else:
            passed = greater > feature.margin * (lesser + 1)
        y, x = y[passed], x[passed]
    return y - padding, x - padding


def _group_detections(windows: DataFrame) -> DataFrame:
    """Bin windows on a grid and average those around each bin whose count is a local maximum.

    Comparing bins instead of window pairs keeps the cost linear in the number of windows.
    """
    group_keys = ["image_id", "parent_id"]
    sums = [F.sum(name).alias(name) for name in ("x", "y", "side")]
    bins = windows.groupBy(
        *group_keys,
        *(F.floor(F.col(axis) / F.col("pitch")).alias(f"own_{axis}") for axis in "xy"),
    ).agg(F.count("*").alias("n"), *sums)
    for axis in "xy":
        bin_index = F.col(f"own_{axis}")
        bins = bins.withColumn(
            f"near_{axis}", F.explode(F.sequence(bin_index - 1, bin_index + 1))
        )

    n = F.col("n_windows")
    densest_bin = F.col("fullest")
    is_peak = (densest_bin["own_x"] == F.col("near_x")) & (
        densest_bin["own_y"] == F.col("near_y")
    )
    side = F.round(F.col("side") / n).cast("int")
    corner = {
        axis: F.greatest(F.round(F.col(axis) / n - side / 2), F.lit(0)) for axis in "xy"
    }
    return (
        bins.groupBy(*group_keys, "near_x", "near_y")
        .agg(
            F.sum("n").alias("n_windows"),
            F.max(F.struct("n", "own_x", "own_y")).alias("fullest"),
            *sums,
        )
        .filter(is_peak & (n >= MIN_NEIGHBORS))
        .select(
            F.shiftrightunsigned(F.xxhash64(*group_keys, "near_x", "near_y"), 1).alias(
                "box_id"
            ),
            *group_keys,
            *(position.cast("int").alias(axis) for axis, position in corner.items()),
            side.alias("w"),
            side.alias("h"),
            n,
        )
    )
