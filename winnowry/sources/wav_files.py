"""Readers and writers for PCM WAV audio files.

``clip_id=7.idx=4000.wav`` holds a contiguous segment of clip 7 starting at sample 4000. Any other
file is a complete clip, whose ID is its numeric filename or, failing that, a hash of its path.
"""

import io
import wave
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.filesystem import open_in_task
from winnowry.functions.numbers import ceil_div, div, index_range, is_finite
from winnowry.operators.arrays import (
    Chunk,
    Record,
    map_records,
    map_groups_within_partitions,
)
from winnowry.operators.audio import collect_valid_samples
from winnowry.operators.partitioning import repartition_by_keys, get_parallelism
from winnowry.sources.files import (
    id_from_path,
    list_files,
    validate_unique_file_ids,
    write_files,
)
from winnowry.sources.tables import is_parquet_table, read_parquet_with_schema

_FULL_SCALE = 32_768

_SEGMENT_FILENAME_PATTERN = r"/clip_id=(-?\d+)\.idx=(\d+)\.\w+$"

_SAMPLES_PER_BLOCK = 16_384
_SUBFOLDERS = 256


def write_audio(samples: DataFrame, directory: str, file_samples: int = 1 << 24) -> int:
    """Write a sample table as 16-bit mono WAV files, split at every gap; return the file count.

    By default each file holds up to 32 MB. Files are distributed across numbered subdirectories.
    """
    keys = ["clip_id", "sr", "file_no"]
    n_subdirs = min(_SUBFOLDERS, get_parallelism(samples.sparkSession))
    valid_samples = samples.filter(is_finite(F.col("amp")))
    blocks = (
        valid_samples.withColumn("file_no", div(F.col("idx"), file_samples))
        .groupBy(*keys, div(F.col("idx"), _SAMPLES_PER_BLOCK).alias("block_no"))
        .agg(F.sort_array(collect_valid_samples()).alias("samples"))
        .select(*keys, "block_no", "samples.idx", "samples.amp")
    )

    def encode(file_key: Record, file_blocks: Iterator[Record]) -> Iterator[Chunk]:
        for first_idx, frames in _iter_contiguous_segments(file_blocks):
            subdir = hash((file_key.clip_id, file_key.file_no)) % n_subdirs
            name = f"{subdir:03d}/clip_id={file_key.clip_id}.idx={first_idx}.wav"
            yield {"name": name, "content": _encode_wav(frames, file_key.sr)}

    schema = "name string, content binary"
    files = map_groups_within_partitions(
        repartition_by_keys(blocks, *keys), keys, encode, schema, ["block_no"]
    )
    return write_files(files, directory, lambda file: [(file.name, file.content)])


def _iter_contiguous_segments(
    blocks: Iterator[Record],
) -> Iterator[tuple[int, bytearray]]:
    """Yield the start index and 16-bit PCM frames of each contiguous run of samples."""
    first_idx, frames = 0, bytearray()
    for block in blocks:
        quantized = np.floor(block.amp * _FULL_SCALE + 0.5).clip(
            -_FULL_SCALE, _FULL_SCALE - 1
        )
        run_starts = np.flatnonzero(np.diff(block.idx, prepend=block.idx[0] - 2) > 1)
        runs = np.split(quantized.astype(np.int16), run_starts[1:])
        for idx, run in zip(block.idx[run_starts].tolist(), runs):
            if idx != first_idx + len(frames) // 2:
                if frames:
                    yield first_idx, frames
                first_idx, frames = idx, bytearray()
            frames += run.tobytes()
    yield first_idx, frames


def _encode_wav(frames: bytearray, sample_rate: int) -> bytes:
    buffer = io.BytesIO()
    with wave.open(buffer, "wb") as wav_file:
        wav_file.setnchannels(1)
        wav_file.setsampwidth(2)
        wav_file.setframerate(sample_rate)
        wav_file.writeframes(frames)
    return buffer.getvalue()


def read_audio(spark: SparkSession, path: str, slice_bytes: int = 4 << 20) -> DataFrame:
    """Recursively read 8- to 32-bit PCM WAV files as ``clip_id, idx, sr, amp``.

    Channels are averaged to mono. Large files are split into slices and read in parallel. If a file
    is not PCM WAV or has fewer samples than its header declares, the query fails with its path.
    """
    path_col = F.col("path")
    clip_id, first_idx = (
        F.regexp_extract(path_col, _SEGMENT_FILENAME_PATTERN, n).try_cast("long")
        for n in (1, 2)
    )
    files = list_files(
        spark, path, pathGlobFilter="*.[wW][aA][vV]", recursiveFileLookup=True
    )
    files = files.select(
        "path",
        F.coalesce(clip_id, id_from_path(path_col)).alias("clip_id"),
        F.coalesce(first_idx, F.lit(0)).alias("first_idx"),
        ceil_div(F.col("length"), slice_bytes).alias("n_slices"),
    )
    validate_unique_file_ids(files, "clip_id", "first_idx")
    slices = files.withColumn("slice_no", F.explode(index_range(F.col("n_slices"))))
    schema = "clip_id bigint, idx bigint, sr int, amp double"
    return map_records(
        repartition_by_keys(slices, "path", "slice_no"), _decode_slice, schema
    )


def _decode_slice(part: Record) -> Iterator[Chunk]:
    try:
        with open_in_task(part.path) as stream, wave.open(stream, "rb") as wav_file:
            header = wav_file.getparams()
            start, end = (
                header.nframes * (part.slice_no + n) // part.n_slices for n in (0, 1)
            )
            wav_file.setpos(start)
            raw = np.frombuffer(wav_file.readframes(end - start), np.uint8)
    except (wave.Error, EOFError) as error:
        raise ValueError(f"{part.path} is not a PCM WAV file: {error}") from error
    width = header.sampwidth
    if (
        width > 4
        or header.framerate <= 0
        or raw.size != (end - start) * header.nchannels * width
    ):
        raise ValueError(f"{part.path} does not hold what its header says: {header}")

    # Widen all bit depths to signed 32-bit. Only 8-bit samples are stored unsigned.
    signed = raw ^ 128 if width == 1 else raw
    widened = np.zeros((end - start, header.nchannels, 4), np.uint8)
    widened[..., 4 - width :] = signed.reshape(-1, header.nchannels, width)
    yield {
        "clip_id": part.clip_id,
        "idx": part.first_idx + np.arange(start, end),
        "sr": header.framerate,
        "amp": widened.view("<i4").mean(axis=(1, 2)) / 2**31,
    }


def load_recordings(spark: SparkSession, path: str) -> DataFrame:
    """Load audio samples from a Parquet table or from WAV files."""
    if is_parquet_table(spark, path):
        return read_parquet_with_schema(spark, path, "audio_samples")
    return read_audio(spark, path)
