"""Test image operators against per-pixel reference implementations."""

from math import floor

import numpy as np
import pytest
from numpy.testing import assert_allclose

from tests.comparison import (
    get_physical_plan,
    sorted_rows,
    run_sql,
    read_table_rows,
    to_pandas,
)
from tests.odd_tables import to_arrow
from winnowry.jobs import pictures as jobs
from winnowry.operators import boxes, compression, images
from winnowry.plans import pictures as queries
from winnowry.plans.pictures_sql import OVERLAY_PLACEMENT
from winnowry.sources import picture_files
from winnowry.sources.tables import read_table, table_path
from winnowry.sources.versions import VersionedDirectory


def load_valid_images(data_dir: str) -> dict[int, np.ndarray]:
    images_by_id = {}
    for row in read_table_rows(data_dir, "images"):
        height = row["height"] or 0
        width = row["width"] or 0
        if min(height, width) > 0 and len(row["bgr"] or b"") == 3 * height * width:
            pixels = np.frombuffer(row["bgr"], np.uint8).reshape(height, width, 3)
            images_by_id[row["image_id"]] = pixels.astype(int)
    return images_by_id


def reference_grayscale(bgr: np.ndarray) -> np.ndarray:
    return (299 * bgr[..., 2] + 587 * bgr[..., 1] + 114 * bgr[..., 0] + 500) // 1000


def low_rank_approximation(matrix: np.ndarray, k: int) -> np.ndarray:
    u = np.linalg.svd(matrix, full_matrices=False).U[:, :k]
    return u @ (u.T @ matrix)


def energy_kept(matrix: np.ndarray, k: int) -> float:
    return np.sum(low_rank_approximation(matrix, k) ** 2) / np.sum(matrix**2)


def test_restored_images_match_rounded_approximations(spark, data_dir):
    result = to_pandas(
        queries.restore_compressed_images(spark, data_dir), "image_id", "k", "y"
    )
    gray_images = {
        image_id: reference_grayscale(bgr)
        for image_id, bgr in load_valid_images(data_dir).items()
    }
    restored_images = result.groupby(["image_id", "k"])
    assert set(restored_images.groups) == {
        (image_id, k) for image_id in gray_images for k in compression.RANKS
    }
    for (image_id, k), rows in restored_images:
        expected = low_rank_approximation(gray_images[image_id], k).clip(0, 255)
        assert_allclose(np.stack(rows.levels), expected, atol=0.505)


def test_restore_rejects_rank_above_stored_maximum(spark, odd_dir, tmp_path):
    jobs.compress_images(
        spark, table_path(odd_dir, "images"), str(tmp_path / "store"), [5]
    )
    with pytest.raises(ValueError, match="rank 5 at most"):
        jobs.restore_images(
            spark, str(tmp_path / "store"), str(tmp_path / "files"), [6]
        )


def test_annotation_changes_only_outline_pixels(spark, odd_dir, tmp_path):
    table_paths = table_path(odd_dir, "images"), table_path(odd_dir, "boxes")
    outline_pixels = jobs.annotate_images(spark, *table_paths, str(tmp_path)).collect()
    expected = load_valid_images(odd_dir)
    for pixel in outline_pixels:
        expected[pixel.image_id][pixel.y, pixel.x] = pixel.blue, pixel.green, pixel.red
    saved_images = picture_files.read_images(
        spark, f"{VersionedDirectory(spark, str(tmp_path)).latest()}/pictures"
    )
    annotated_ids = sorted({pixel.image_id for pixel in outline_pixels})
    assert annotated_ids and sorted_rows(saved_images, "image_id", "bgr") == [
        (image_id, expected[image_id].astype(np.uint8).tobytes())
        for image_id in annotated_ids
    ]


def test_images_without_boxes_are_filtered_before_shuffle(
    spark, odd_dir, no_broadcasts
):
    images_df, boxes_df = (
        read_table(spark, odd_dir, name) for name in ("images", "boxes")
    )
    plan_above_scan = get_physical_plan(
        images.with_boxes(images_df, boxes_df)
    ).partition("FileScan")[0]
    assert plan_above_scan.rindex("Exchange") < plan_above_scan.rindex("getbit(_bits")


def test_compression_reports_reconstruction_error_per_rank(spark, data_dir):
    result = to_pandas(queries.image_svd_compression(spark, data_dir), "image_id", "k")
    gray_images = {
        image_id: reference_grayscale(bgr)
        for image_id, bgr in load_valid_images(data_dir).items()
    }
    assert list(result.k) == [10, 20, 25, 50, 100] * len(gray_images)
    for row in result.itertuples():
        gray = gray_images[row.image_id]
        approximation = low_rank_approximation(gray, row.k)
        assert row.k_used == min(row.k, *gray.shape)
        assert row.rmse == pytest.approx(
            np.sqrt(np.mean((gray - approximation) ** 2)), abs=1e-8
        )
        assert_allclose(
            row.energy_kept, energy_kept(gray, row.k) if gray.any() else np.nan
        )


def test_saved_factors_reconstruct_compressed_images(spark, odd_dir, tmp_path):
    jobs.compress_images(spark, table_path(odd_dir, "images"), str(tmp_path), ranks=[3])
    output_dir = VersionedDirectory(spark, str(tmp_path))
    restored = to_pandas(
        compression.decompress(output_dir.read("compressed")), "image_id", "y", "x"
    )
    for image_id, bgr in load_valid_images(odd_dir).items():
        actual = restored[restored.image_id == image_id].restored
        assert_allclose(
            actual,
            low_rank_approximation(reference_grayscale(bgr), 3).ravel(),
            atol=1e-3,
        )
    assert sorted_rows(output_dir.read("unusable"), "image_id", "reason") == [
        (6, "wrong_length"),
        (7, "bad_size"),
        (8, "bad_size"),
        (9, "no_bytes"),
        (10, "wrong_length"),
    ]


def test_low_rank_pixels(spark, data_dir):
    result = to_pandas(
        queries.image_low_rank_pixels(spark, data_dir), "image_id", "y", "x"
    )
    gray_images = [
        reference_grayscale(bgr)
        for _, bgr in sorted(load_valid_images(data_dir).items())
    ]
    assert np.array_equal(result.gray, np.concatenate(gray_images, axis=None))
    expected = np.concatenate(
        [low_rank_approximation(gray, 10) for gray in gray_images], axis=None
    )
    assert_allclose(result.restored, expected, atol=1e-6)


def test_rank_selection(spark, data_dir):
    result = to_pandas(queries.image_rank_selection(spark, data_dir), "image_id")
    images_by_id = load_valid_images(data_dir)
    assert list(result.image_id) == sorted(images_by_id)
    for row in result.itertuples():
        gray = reference_grayscale(images_by_id[row.image_id])
        assert row.size_ratio == pytest.approx(
            row.k * (sum(gray.shape) + 1) / gray.size
        )
        if gray.any():
            lower_rank_energy = energy_kept(gray, row.k - 1)
            energy = energy_kept(gray, row.k)
            assert lower_rank_energy < 0.999 <= energy == pytest.approx(row.energy_kept)
        else:
            assert row.k == 0 and np.isnan(row.energy_kept)


def interpolate_bilinear(
    source: np.ndarray, y: int, x: int, height: int, width: int
) -> np.ndarray:
    src_y = min(max((y + 0.5) * source.shape[0] / height - 0.5, 0), source.shape[0] - 1)
    src_x = min(max((x + 0.5) * source.shape[1] / width - 0.5, 0), source.shape[1] - 1)
    return sum(
        source[row, column] * (1 - abs(row - src_y)) * (1 - abs(column - src_x))
        for row in range(floor(src_y), min(floor(src_y) + 2, source.shape[0]))
        for column in range(floor(src_x), min(floor(src_x) + 2, source.shape[1]))
    )


def test_overlay_composite(spark, data_dir):
    images_by_id = load_valid_images(data_dir)
    overlay_id_by_image = {
        row["image_id"]: row["overlay_id"]
        for row in read_table_rows(data_dir, "images")
    }
    boxes_by_id = {row["box_id"]: row for row in read_table_rows(data_dir, "boxes")}
    expected = {}
    for placement in run_sql(OVERLAY_PLACEMENT, data_dir).to_pylist():
        face = boxes_by_id[placement["face_id"]]
        image = images_by_id.get(placement["image_id"])
        overlay = images_by_id.get(overlay_id_by_image.get(placement["image_id"]))
        if min(face["w"], face["h"]) < 150 or image is None or overlay is None:
            continue
        overlay_bgra = np.dstack([overlay, reference_grayscale(overlay) <= 250])
        size = placement["overlay_h"], placement["overlay_w"]
        for row, column in np.ndindex(size):
            offset_y = placement["gy"] + row
            offset_x = placement["gx"] + column
            y, x = face["y"] + offset_y, face["x"] + offset_x
            in_face = 0 <= offset_y < face["h"] and 0 <= offset_x < face["w"]
            if in_face and 0 <= y < image.shape[0] and 0 <= x < image.shape[1]:
                *color, alpha = interpolate_bilinear(overlay_bgra, row, column, *size)
                blended = (1 - alpha) * image[y, x] + alpha * np.array(color)
                expected[face["box_id"], y, x] = blended

    result = to_pandas(
        queries.face_overlay_composite(spark, data_dir), "face_id", "y", "x"
    )
    assert list(zip(result.face_id, result.y, result.x)) == sorted(expected) != []
    expected_colors = [expected[key] for key in sorted(expected)]
    assert_allclose(result[["blue", "green", "red"]], expected_colors, atol=0.5001)


def test_overlay_placement_uses_two_leftmost_eyes(spark):
    box_rows = [
        (1, 1, None, 0, 0, 200, 200),
        (2, 1, 1, 90, 42, 20, 20),
        (3, 1, 1, 30, 40, 20, 20),
    ]
    placements = boxes.compute_overlay_placements(
        spark.createDataFrame(
            to_arrow("boxes", [*box_rows, (4, 1, 1, 150, 0, 20, 20)])
        ),
        spark.createDataFrame(to_arrow("images", [(1, 300, 300, 2), (2, 80, 200)])),
    )
    columns = "first_eye_id", "second_eye_id", "overlay_w", "overlay_h", "gx", "gy"
    assert sorted_rows(placements, *columns) == [(3, 2, 120, 48, 30, 76)]


def test_animated_overlay_starts_hidden_and_ends_at_static_position(
    spark, odd_dir, tmp_path
):
    paths = table_path(odd_dir, "images"), str(tmp_path), table_path(odd_dir, "boxes")
    results = (
        jobs.overlay_faces(spark, *paths, n_frames=n_frames) for n_frames in (1, 4)
    )
    (static_frame,), frames = (
        sorted_rows(df.where("face_id = 0"), "frame_no", "bgr") for df in results
    )
    assert [frame_no for frame_no, _ in frames] == [0, 1, 2, 3]
    assert len({bgr for _, bgr in frames}) == 4
    assert frames[0][1] == load_valid_images(odd_dir)[1].astype(np.uint8).tobytes()
    assert frames[-1][1] == static_frame[1]


def test_with_boxes_splits_skewed_image_across_rows(spark):
    images_df = spark.createDataFrame(
        to_arrow("images", [(n, 1, 1, None, b"abc") for n in (0, 1)])
    )
    boxes_df = spark.createDataFrame(
        to_arrow("boxes", [(n, int(n > 2)) for n in range(300)])
    )
    batches = images.with_boxes(
        images_df, boxes_df.select("image_id", "box_id"), 10
    ).collect()
    assert sorted(box_id for row in batches for box_id in row.box_id) == list(
        range(300)
    )
    assert max(len(row.box_id) for row in batches) < 30
    assert sum(row.image_id == 0 for row in batches) == 1


def test_image_files_round_trip_and_corrupt_files_load_as_null(
    spark, odd_dir, tmp_path
):
    image_dir = tmp_path / "with space"
    assert (
        picture_files.write_images(read_table(spark, odd_dir, "images"), str(image_dir))
        == 5
    )
    (image_dir / "77.png").write_bytes(b"made up: not a picture")
    loaded_images = picture_files.load_images(spark, str(image_dir))
    expected = {
        image_id: bgr.astype(np.uint8).tobytes()
        for image_id, bgr in load_valid_images(odd_dir).items()
    }
    assert dict(sorted_rows(loaded_images, "image_id", "bgr")) == expected | {77: None}
    with pytest.raises(FileExistsError):
        picture_files.write_images(loaded_images, str(image_dir))
