"""Tests that Python worker memory usage does not grow with partition size."""

from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from winnowry.operators import arrays, compression, images
from winnowry.sources import picture_files

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def flat_pictures(spark):
    """Return about 32 MB of synthetic solid-color images in one partition."""
    bgr = "CAST(repeat(chr(65 + id % 26), 3 * 512 * 512) AS binary) bgr"
    ids = spark.range(40, numPartitions=1)
    return ids.selectExpr("id image_id", "512 height", "512 width", bgr)


@pytest.fixture
def small_batches_only(spark, set_conf, monkeypatch) -> None:
    """Run in one task with the batch byte limit unset; fail if a batch over 8 MiB reaches Python."""
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    set_conf("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch: pa.RecordBatch) -> pa.RecordBatch:
        if batch.nbytes > 8 << 20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)


def test_images_are_resized_in_small_batches(flat_pictures, small_batches_only):
    pixels = images.resize_images(flat_pictures, 2, 2)
    assert pixels.filter(F.col("red") == 65 + F.col("image_id") % 26).count() == 40 * 4


def test_map_records_flushes_small_results_incrementally(spark):
    processed_ids = []

    def make_file_name(record: arrays.Record) -> list[arrays.Chunk]:
        processed_ids.append(record.id)
        return [{"name": f"{record.id}.png"}]

    ids = pa.record_batch({"id": range(5000)})
    mock_df = Mock(
        sparkSession=spark, mapInArrow=lambda func, schema: func(iter([ids]))
    )
    batches = arrays.map_records(mock_df, make_file_name, "name string")
    first_batch = next(batches)
    assert len(processed_ids) < 2000
    assert pa.concat_batches([first_batch, *batches])["name"].to_pylist() == [
        f"{n}.png" for n in processed_ids
    ]
    assert processed_ids == list(range(5000))


def test_images_are_compressed_and_reconstructed_in_small_batches(
    spark, flat_pictures, small_batches_only, tmp_path
):
    restored_df = compression.reconstruct_images(
        compression.compress(flat_pictures, [2]), [1, 2]
    )
    assert picture_files.write_restored_images(restored_df, str(tmp_path)) == 40 * 2
    loaded_df = picture_files.read_restored_rows(spark, str(tmp_path))
    expected_levels = F.array_repeat((65 + F.col("image_id") % 26).cast("int"), 512)
    assert loaded_df.filter(F.col("levels") == expected_levels).count() == 40 * 2 * 512


def test_small_image_files_are_packed_into_few_partitions(
    spark, set_conf, monkeypatch, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", "16m")
    set_conf("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    levels = "CAST(chr(id % 100) AS binary) levels"
    single_pixel_df = spark.range(600).selectExpr(
        "id image_id", "1 k", "1 height", "1 width", levels
    )
    picture_files.write_restored_images(single_pixel_df, str(tmp_path))
    loaded_df = picture_files.read_restored_rows(spark, str(tmp_path))
    actual = loaded_df.select(
        "image_id", "levels", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == [(n, [n % 100]) for n in range(600)]
    assert len({row.task for row in actual}) == 2
