"""Test face and eye detection on synthetic portraits and labeled images."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_rows, read_table_rows
from tests.odd_tables import to_arrow, write_tables
from winnowry.jobs.pictures import export_images, overlay_faces
from winnowry.operators.boxes import to_absolute_boxes, eyes, faces
from winnowry.operators.detection import detect_faces_and_eyes
from winnowry.operators.images import get_valid_images
from winnowry.plans.pictures import detected_face_overlays, face_and_eye_detection
from winnowry.sources.picture_files import read_images
from winnowry.sources.tables import read_table, table_path
from winnowry.sources.versions import VersionedDirectory


def draw_face(canvas: np.ndarray, left: int, top: int, size: int, skin: tuple) -> None:
    y, x = np.indices(canvas.shape[:2])
    y, x = (y - top) / size, (x - left) / size
    ellipses = [(0.5, 0.5, 0.43, 0.5, skin), (0.5, 0.76, 0.16, 0.04, (60, 50, 170))]
    for eye_x in 0.31, 0.69:
        ellipses += [
            (eye_x, 0.38, 0.09, 0.045, (240, 240, 240)),
            (eye_x, 0.38, 0.04, 0.04, (30, 30, 30)),
        ]
    for center_x, center_y, half_width, half_height, color in ellipses:
        canvas[
            np.hypot((x - center_x) / half_width, (y - center_y) / half_height) <= 1
        ] = color


def intersection_over_union(a: tuple, b: tuple) -> float:
    """Return the intersection over union (IoU) of two ``(image_id, x, y, w, h)`` boxes."""
    width, height = (
        min(a[n] + a[n + 2], b[n] + b[n + 2]) - max(a[n], b[n]) for n in (1, 2)
    )
    intersection = max(width, 0) * max(height, 0) * (a[0] == b[0])
    return intersection / (a[3] * a[4] + b[3] * b[4] - intersection)


def match_rate(boxes: list[tuple], candidates: list[tuple], min_iou: float) -> float:
    return np.mean(
        [
            any(intersection_over_union(box, other) >= min_iou for other in candidates)
            for box in boxes
        ]
    )


def test_detects_synthetic_faces_without_duplicates_or_false_positives(spark):
    rng = np.random.default_rng(0)
    canvases = [np.full((420, 620, 3), (180, 140, 60)) for _ in range(4)]
    expected_faces = [
        (0, 0, 0, 150),
        (0, 140, 5, 160),
        (0, 400, 200, 220),
        (1, 100, 10, 400),
    ]
    for n, (image_id, *box) in enumerate([*expected_faces, (2, 200, 100, 70)]):
        draw_face(
            canvases[image_id], *box, skin=(130, 160, 220) if n % 2 else (60, 80, 110)
        )
    canvases[3] = (
        rng.integers(0, 256, (42, 62, 3)).repeat(10, axis=0).repeat(10, axis=1)
    )
    noisy_images = [
        (c + rng.normal(0, 4, c.shape)).clip(0, 255).astype(np.uint8) for c in canvases
    ]
    rows = [
        (n, 420, 620, None, canvas.tobytes()) for n, canvas in enumerate(noisy_images)
    ]

    detections = detect_faces_and_eyes(spark.createDataFrame(to_arrow("images", rows)))
    detected_faces = sorted_rows(faces(detections), "image_id", *"xywh")
    assert len(detected_faces) == len(expected_faces)
    assert (
        match_rate([(*face, face[-1]) for face in expected_faces], detected_faces, 0.65)
        == 1
    )

    center_cols = [(F.col(f"{axis}0") + F.col(f"{axis}1")) / 2 for axis in "xy"]
    pupils = [
        (n, x + eye_x * s, y + 0.38 * s)
        for n, x, y, s in expected_faces
        for eye_x in (0.31, 0.69)
    ]
    np.testing.assert_allclose(
        sorted_rows(to_absolute_boxes(detections), "image_id", *center_cols),
        pupils,
        atol=3,
    )


def test_recall_and_precision_on_labeled_images(spark, medium_dir):
    images_df = get_valid_images(read_table(spark, medium_dir, "images"))
    labeled = faces(read_table(spark, medium_dir, "boxes")).join(images_df, "image_id")
    visible = labeled.filter(
        "least(x, y, width - x - w, height - y - h, w - 150, h - 150) >= 0"
    )
    labeled, visible, detected = (
        sorted_rows(boxes, "image_id", *"xywh")
        for boxes in (
            labeled,
            visible,
            faces(face_and_eye_detection(spark, medium_dir)),
        )
    )
    assert match_rate(visible, detected, 0.6) >= 0.9
    assert match_rate(detected, labeled, 0.6) >= 0.8


@pytest.mark.parametrize("gain, offset", [(1, 0), (1, 60), (0.5, 64), (0.5, 0)])
def test_eye_detection_is_robust_to_exposure(spark, medium_dir, tmp_path, gain, offset):
    rows = []
    for row in read_table_rows(medium_dir, "images"):
        intensities = (
            np.frombuffer(row["bgr"] or b"", np.uint8).astype(float) * gain + offset
        )
        rows.append(
            (
                *list(row.values())[:4],
                intensities.clip(0, 255).astype(np.uint8).tobytes(),
            )
        )
    data_dir = write_tables(tmp_path, {"images": rows})
    detections = face_and_eye_detection(spark, data_dir)
    n_faces = faces(detections).count()
    eye_pairs = eyes(detections).groupBy("parent_id").count().filter("count = 2")
    assert n_faces >= 5 and eye_pairs.count() >= 0.9 * n_faces
    assert detected_face_overlays(spark, data_dir).count() >= 0.5 * n_faces


def test_overlays_detected_faces_from_table_and_file_inputs(spark, tmp_path):
    canvas = np.full((240, 240, 3), 200, np.uint8)
    draw_face(canvas, 20, 20, 200, skin=(130, 160, 220))
    rows = [
        (1, 240, 240, 2, canvas.tobytes()),
        (2, 1, 4, None, bytes(12)),
        (3, 200, 200, 2, None),
    ]
    data_dir = write_tables(tmp_path, {"images": rows})
    # The eyes are 76 px apart and about 40 px high, centered near (82, 96) and (158, 96).
    expected = [(1, 117, 155, 64, 216)]
    overlay_bounds = sorted_rows(
        detected_face_overlays(spark, data_dir).drop("face_id")
    )
    np.testing.assert_allclose(overlay_bounds, expected, atol=8)

    export_dir = export_images(
        spark, table_path(data_dir, "images"), str(tmp_path / "files")
    )
    output_dir = str(tmp_path / "faces")
    composite = overlay_faces(
        spark, export_dir, output_dir, overlay_id=2, png_files=True
    ).first()
    _, top, bottom, left, right = overlay_bounds[0]
    canvas[top:bottom, left:right] = 0
    assert composite.bgr == canvas.tobytes()
    saved_images = read_images(
        spark, f"{VersionedDirectory(spark, output_dir).latest()}/pictures"
    )
    assert sorted_rows(saved_images, "image_id", "bgr") == [
        (composite.face_id, composite.bgr)
    ]


def test_detects_no_faces_in_edge_case_images(spark, odd_dir):
    assert face_and_eye_detection(spark, odd_dir).isEmpty()
