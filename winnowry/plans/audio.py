"""Audio queries: loading, resampling and voice activity detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.jobs import speech
from winnowry.operators import audio
from winnowry.operators.resampling import DEFAULT_SAMPLE_RATE, resample
from winnowry.sources.tables import read_table, table_path
from winnowry.sources.wav_files import read_audio, write_audio
from winnowry.workspace import create_scratch_dir

# The default speech threshold and a stricter one.
COMPARED_THRESHOLDS = (0.01, 0.04)


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audio_samples")


def voice_activity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every 30 ms frame of each recording as speech or silence, with its time offset."""
    return speech.label_speech(spark, table_path(data_dir, "audio_samples"))


def resampled_voice_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the frames of each recording after resampling it to 22,050 Hz."""
    return speech.label_speech(
        spark, table_path(data_dir, "audio_samples"), rate=DEFAULT_SAMPLE_RATE
    )


def frame_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute amplitude of each complete frame."""
    return audio.frame_energy(_read_samples(spark, data_dir))


def read_audio_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recordings as 16-bit WAV files and read them back as samples."""
    output_dir = create_scratch_dir(spark, "recordings")
    write_audio(_read_samples(spark, data_dir), output_dir)
    return read_audio(spark, output_dir)


def resample_audio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all recordings to 22,050 Hz."""
    return resample(_read_samples(spark, data_dir))


def sample_time_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each sample's time offset in seconds, from 0 to the duration of its recording."""
    return audio.with_time_axis(_read_samples(spark, data_dir))


def speech_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contiguous speech segments of each recording, with start and end times."""
    return audio.speech_segments(_read_samples(spark, data_dir))


def speech_share_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of speech per recording at each of the `COMPARED_THRESHOLDS`."""
    shares = audio.speech_share(_read_samples(spark, data_dir), COMPARED_THRESHOLDS)
    threshold_pct = F.round(F.col("threshold") * 100).cast("int")
    return shares.withColumn("threshold", threshold_pct).withColumnRenamed(
        "threshold", "threshold_pct"
    )


def remove_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each recording with silence removed and return the saved samples."""
    input_path = table_path(data_dir, "audio_samples")
    return speech.cut_pauses(spark, input_path, create_scratch_dir(spark, "speech"))
