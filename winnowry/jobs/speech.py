"""Voice activity detection on a Parquet table of samples or a directory of PCM WAV files."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators.audio import (
    FRAME_SECONDS,
    SPEECH_THRESHOLD,
    detect_voice_activity,
    remove_silence,
)
from winnowry.operators.resampling import resample
from winnowry.sources.versions import VersionedDirectory
from winnowry.sources.wav_files import load_recordings


def label_speech(
    spark: SparkSession,
    recordings: str,
    frame_seconds: float = FRAME_SECONDS,
    threshold: float = SPEECH_THRESHOLD,
    rate: int | None = None,
) -> DataFrame:
    """Label each frame as speech or silence, first resampling all clips to ``rate`` if given."""
    samples = load_recordings(spark, recordings)
    return detect_voice_activity(
        resample(samples, rate) if rate else samples, frame_seconds, threshold
    )


def cut_pauses(
    spark: SparkSession,
    recordings: str,
    output: str,
    frame_seconds: float = FRAME_SECONDS,
    threshold: float = SPEECH_THRESHOLD,
) -> DataFrame:
    """Remove silence from each recording and write the remaining samples to ``speech``."""
    speech = remove_silence(
        load_recordings(spark, recordings), frame_seconds, threshold
    )
    return VersionedDirectory(spark, output).publish_tables(speech=speech)["speech"]
