"""Streaming jobs for audio samples."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from winnowry.functions.numbers import div, is_finite
from winnowry.operators.audio import FRAME_SECONDS, frame_size
from winnowry.streaming.runner import StreamingJob

_FRAMES_PER_KEY = 64

_STATE_KEY_COLUMNS = ["clip_id", "sr", "size", "stretch"]
_PACKED_SCHEMA = (
    "clip_id bigint, sr int, size bigint, stretch bigint,"
    " idx_list array<bigint>, amp_list array<double>"
)


class FrameEnergyJob(StreamingJob):
    """Writes each frame's mean absolute amplitude once all of its samples have arrived.

    State is keyed by a short clip segment. It holds a bitmap of seen samples for deduplication
    and a running sum per frame, and is replaced by a sentinel once the segment is complete.
    """

    def __init__(
        self, spark: SparkSession, job_dir: str, frame_seconds: float = FRAME_SECONDS
    ):
        super().__init__(spark, job_dir)
        self._frame_seconds = frame_seconds

    def transform(self, samples: DataFrame) -> DataFrame:
        frame_len = frame_size(self._frame_seconds)
        return (
            samples.where(is_finite(F.col("amp")))
            .withColumns(
                {
                    "size": frame_len,
                    "stretch": div(F.col("idx"), frame_len * _FRAMES_PER_KEY),
                }
            )
            .mapInArrow(_pack_samples_by_key, _PACKED_SCHEMA)
            .groupBy(*_STATE_KEY_COLUMNS)
            .applyInPandasWithState(
                _emit_completed_frames,
                outputStructType="clip_id bigint, frame_no bigint, start_s double, energy double",
                stateStructType="seen binary, sums array<double>",
                outputMode="append",
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
        )


def _pack_samples_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch and pack its samples into one row per key before the shuffle."""
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by([*_STATE_KEY_COLUMNS, "idx", "amp"], use_threads=False)
            .aggregate([])
        )
        by_key = distinct.group_by(_STATE_KEY_COLUMNS, use_threads=False)
        yield from by_key.aggregate([("idx", "list"), ("amp", "list")]).to_batches()


def _emit_completed_frames(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    clip_id, sr, frame_len, segment_no = map(int, key)
    seen = np.zeros((_FRAMES_PER_KEY, frame_len), bool)
    sums = np.zeros(_FRAMES_PER_KEY)
    if state.exists:
        bitmap, stored_sums = state.get
        if not bitmap:
            seen[:] = True
        else:
            seen.flat, sums[:] = (
                np.unpackbits(np.frombuffer(bitmap, np.uint8)),
                stored_sums,
            )
    already_emitted = seen.all(axis=1)

    for batch in arrivals:
        idx, amp = (
            np.concatenate(batch[name].to_list()) for name in ("idx_list", "amp_list")
        )
        offsets, first_indices = np.unique(idx % seen.size, return_index=True)
        magnitudes = np.abs(amp[first_indices]) * ~seen.flat[offsets]
        sums += np.bincount(offsets // frame_len, magnitudes, _FRAMES_PER_KEY)
        seen.flat[offsets] = True

    state.update(
        (b"", []) if seen.all() else (np.packbits(seen).tobytes(), sums.tolist())
    )
    newly_completed = np.flatnonzero(seen.all(axis=1) & ~already_emitted)
    frame_no = segment_no * _FRAMES_PER_KEY + newly_completed
    yield pd.DataFrame(
        {
            "clip_id": clip_id,
            "frame_no": frame_no,
            "start_s": frame_no * frame_len / sr,
            "energy": sums[newly_completed] / frame_len,
        }
    )
