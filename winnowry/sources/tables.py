"""The standard input tables and their schemas."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from winnowry.filesystem import iter_data_files, read_first_bytes

_PARQUET_MAGIC = b"PAR1"
_MAX_FILES_TO_PROBE = 16

SCHEMAS = {
    "books": "book_id bigint, file_name string, received_at timestamp, body string",
    "documents": "doc_id bigint, text string",
    "stop_words": "line_no bigint, raw_line string",
    "search_requests": "request_id bigint, requested_at timestamp, terms array<string>",
    "survey_choices": (
        "survey_id bigint, row_no bigint, duration string, q1 string, q1_other_text string,"
        " q2 string, q3 string, q4 string, q4_other_text string, q5_tool_1 string,"
        " q5_tool_2 string, q5_tool_3 string, q5_other_text string, q6 string"
    ),
    "survey_freeform": (
        "survey_id bigint, row_no bigint, q1_other_text string, q4_other_text string,"
        " q5_other_text string, q7_text string"
    ),
    "series_points": "point_id bigint, series_id bigint, x double, y double",
    "matrix_cells": "matrix_id bigint, i bigint, j int, v double",
    "embeddings": "vec_id bigint, embedding array<float>",
    "grid_cells": "grid_id bigint, r bigint, c int, v int",
    "puzzle_payloads": (
        "payload_id bigint, fetched_at timestamp, difficulty string, status_code int,"
        " payload string"
    ),
    "audio_samples": "clip_id bigint, sr int, idx bigint, amp double",
    "images": "image_id bigint, height int, width int, overlay_id bigint, bgr binary",
    "boxes": "box_id bigint, image_id bigint, parent_id bigint, x int, y int, w int, h int",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a standard table's path under ``data_dir``, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains a Parquet table, partitioned or not.

    Paths ending in ``.parquet`` are assumed to be Parquet. Otherwise, the magic bytes of the first
    few files are checked. A mix of Parquet and other files raises ``ValueError``; use a glob such
    as ``books/*.txt`` to select the intended files.
    """
    if path.rstrip("/").endswith(".parquet"):
        return True
    sample_files = islice(iter_data_files(spark, path), _MAX_FILES_TO_PROBE)
    parquet_flags = {
        read_first_bytes(spark, file, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
        for file in sample_files
    }
    if len(parquet_flags) > 1:
        raise ValueError(
            f"{path} holds both Parquet and other files; choose some with a glob"
        )
    return parquet_flags == {True}


def read_parquet_with_schema(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read Parquet data from any path with the schema of the named standard table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a standard table from a data directory."""
    return read_parquet_with_schema(spark, table_path(data_dir, table_name), table_name)
