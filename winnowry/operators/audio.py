"""Voice activity detection based on short-time frame energy.

Sample tables have the columns ``clip_id, sr, idx, amp``. Rows are deduplicated, and a sample is
missing if it is absent or its amplitude is not finite. Frames do not overlap and are valid only if
no sample is missing. Work is partitioned by frame, not clip, to avoid skew from long recordings.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import div, linspace_value, is_finite, minmax_normalize
from winnowry.operators.joins import lookup
from winnowry.operators.ordering import with_running_total
from winnowry.workspace import materialize

# The length of a frame in seconds, and the normalized energy above which a frame is speech.
FRAME_SECONDS = 0.03
SPEECH_THRESHOLD = 0.01

_FRAMES_PER_BUCKET = 1024


def frame_size(frame_seconds: float = FRAME_SECONDS) -> Column:
    """Return the whole samples per frame at each row's sample rate, using exact arithmetic."""
    duration = Fraction(str(frame_seconds))
    if duration <= 0:
        raise ValueError("a frame must have a positive length")
    size = div(F.col("sr").cast("long") * duration.numerator, duration.denominator)
    return F.greatest(size, F.lit(1))


def collect_valid_samples() -> Column:
    """Collect the distinct, non-missing ``idx, amp`` pairs. Intended for short ranges of a clip."""
    return F.collect_set(F.when(is_finite(F.col("amp")), F.struct("idx", "amp")))


def with_time_axis(samples: DataFrame) -> DataFrame:
    """Return each distinct sample with ``time_s``, evenly spaced from 0 to the clip duration."""
    clip_lengths = samples.groupBy("clip_id").agg((F.max("idx") + 1).alias("length"))
    length = F.col("length")
    time_s = linspace_value(F.col("idx"), length, 0.0, length / F.col("sr"))
    samples_with_length = lookup(
        samples.distinct(), clip_lengths, ["clip_id"], weight=length
    )
    return samples_with_length.select("clip_id", "idx", "amp", time_s.alias("time_s"))


def _aggregate_frames(samples: DataFrame, frame_seconds: float) -> DataFrame:
    """Group samples into frames. ``energy`` is null for incomplete frames."""
    size = frame_size(frame_seconds)
    frames = samples.groupBy(
        "clip_id", "sr", div(F.col("idx"), size).alias("frame_no")
    ).agg(collect_valid_samples().alias("samples"), F.max("idx").alias("last_idx"))
    # Sum in sorted order so frames with the same magnitudes get exactly the same energy.
    magnitudes = F.sort_array(F.transform("samples.amp", F.abs))
    energy = F.aggregate(magnitudes, F.lit(0.0), lambda acc, x: acc + x) / size
    return frames.withColumns(
        {"size": size, "energy": F.when(F.size("samples") == size, energy)}
    )


def _normalize_energy(frames: DataFrame) -> DataFrame:
    """Add ``norm_energy`` (min-max scaled per clip) and clip ``length`` to materialized frames."""
    clip_stats = frames.groupBy("clip_id").agg(
        F.min("energy").alias("quietest"),
        F.max("energy").alias("loudest"),
        (F.max("last_idx") + 1).alias("length"),
        F.count("*").alias("n_records"),
    )
    norm_energy = minmax_normalize(F.col("energy"), F.col("quietest"), F.col("loudest"))
    frames_with_stats = lookup(
        frames, clip_stats, ["clip_id"], weight=F.col("n_records")
    )
    return frames_with_stats.withColumn("norm_energy", norm_energy)


def _compute_normalized_energies(samples: DataFrame, frame_seconds: float) -> DataFrame:
    return _normalize_energy(
        materialize(_aggregate_frames(samples, frame_seconds).drop("samples"))
    )


def _is_speech(threshold: Column | float) -> Column:
    return F.coalesce(F.col("norm_energy") > threshold, F.lit(False))


def _with_running_count(df: DataFrame, frame_col: str) -> DataFrame:
    return with_running_total(
        df, ["clip_id"], frame_col, F.lit(1), div(F.col(frame_col), _FRAMES_PER_BUCKET)
    )


def frame_energy(samples: DataFrame, frame_seconds: float = FRAME_SECONDS) -> DataFrame:
    """Return the mean absolute amplitude per frame as ``clip_id, frame_no, start_s, energy``."""
    start_s = F.col("frame_no") * F.col("size") / F.col("sr")
    frames = _aggregate_frames(samples, frame_seconds).filter(
        F.size("samples") == F.col("size")
    )
    return frames.select("clip_id", "frame_no", start_s.alias("start_s"), "energy")


def detect_voice_activity(
    samples: DataFrame,
    frame_seconds: float = FRAME_SECONDS,
    threshold: float = SPEECH_THRESHOLD,
) -> DataFrame:
    """Label each frame 1 for speech or 0 for silence, on a time axis from 0 to the clip duration.

    A clip with constant frame energy has a null ``norm_energy`` and no speech.
    """
    frames = _compute_normalized_energies(samples, frame_seconds)
    length = F.col("length")
    time_s = linspace_value(
        F.col("frame_no"), div(length, F.col("size")), 0.0, length / F.col("sr")
    )
    return frames.filter(F.col("energy").isNotNull()).select(
        "clip_id",
        "frame_no",
        time_s.alias("time_s"),
        "energy",
        "norm_energy",
        _is_speech(threshold).cast("int").alias("label"),
    )


def speech_share(
    samples: DataFrame,
    thresholds: Sequence[float],
    frame_seconds: float = FRAME_SECONDS,
) -> DataFrame:
    """Compute ``n_frames, n_speech, speech_s, speech_share`` per clip and ``threshold``."""
    return (
        _compute_normalized_energies(samples, frame_seconds)
        .withColumn("threshold", F.explode(F.lit(sorted(set(thresholds)))))
        .groupBy("clip_id", "threshold", "size", "sr")
        .agg(
            F.count("energy").alias("n_frames"),
            F.count_if(_is_speech(F.col("threshold"))).alias("n_speech"),
        )
        .withColumn("speech_s", F.col("n_speech") * F.col("size") / F.col("sr"))
        .withColumn("speech_share", F.try_divide("n_speech", "n_frames"))
        .drop("size", "sr")
    )


def speech_segments(
    samples: DataFrame,
    frame_seconds: float = FRAME_SECONDS,
    threshold: float = SPEECH_THRESHOLD,
) -> DataFrame:
    """Merge consecutive speech frames into timed segments, numbered from 0 within each clip."""
    frames = _compute_normalized_energies(samples, frame_seconds)
    speech_frames = _with_running_count(
        frames.filter(_is_speech(threshold)), "frame_no"
    )
    # Gaps and islands: frames in a segment follow the same number of silent or missing frames.
    segment_key = F.col("frame_no") - F.col("before")
    segments = speech_frames.groupBy(
        "clip_id", "sr", "size", segment_key.alias("run")
    ).agg(
        F.min("frame_no").alias("first_frame"),
        F.count("*").alias("n_frames"),
        F.avg("energy").alias("mean_energy"),
    )

    def frame_to_seconds(frame_no: Column) -> Column:
        return frame_no * F.col("size") / F.col("sr")

    return _with_running_count(materialize(segments), "first_frame").select(
        "clip_id",
        F.col("before").alias("segment_no"),
        "first_frame",
        "n_frames",
        frame_to_seconds(F.col("first_frame")).alias("start_s"),
        frame_to_seconds(F.col("first_frame") + F.col("n_frames")).alias("end_s"),
        "mean_energy",
    )


def remove_silence(
    samples: DataFrame,
    frame_seconds: float = FRAME_SECONDS,
    threshold: float = SPEECH_THRESHOLD,
) -> DataFrame:
    """Keep only samples in speech frames and add ``new_idx``, their index in the trimmed clip."""
    frames = materialize(_aggregate_frames(samples, frame_seconds))
    speech_frames = _normalize_energy(frames.drop("samples")).filter(
        _is_speech(threshold)
    )
    frame_positions = _with_running_count(speech_frames, "frame_no").select(
        "clip_id", "frame_no", "before"
    )
    indexed_frames = lookup(
        frames, frame_positions, ["clip_id", "frame_no"], weight=F.lit(1)
    )
    speech_samples = indexed_frames.select(
        "*", F.posexplode(F.sort_array("samples")).alias("offset", "sample")
    )
    new_idx = F.col("before") * F.col("size") + F.col("offset")
    return speech_samples.select(
        "clip_id", new_idx.alias("new_idx"), "sample.idx", "sr", "sample.amp"
    )
