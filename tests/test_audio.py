"""Tests for voice activity detection, resampling and WAV file I/O."""

import wave
from math import ceil

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import PythonException

from tests.comparison import assert_same_table, sorted_rows, run_sql, to_pandas
from tests.odd_tables import to_arrow
from winnowry.jobs.speech import label_speech
from winnowry.operators.audio import detect_voice_activity, frame_size
from winnowry.operators.resampling import resample
from winnowry.plans.audio import resample_audio, resampled_voice_activity
from winnowry.plans.audio_sql import VOICE_ACTIVITY_LABELS
from winnowry.sources.tables import read_table, table_path
from winnowry.sources.wav_files import read_audio, write_audio


def make_samples_df(spark, clips: dict[int, np.ndarray]):
    """Build a samples DataFrame with one clip per sample rate, using the rate as the clip ID."""
    rows = [
        (sr, sr, idx, amp) for sr, amps in clips.items() for idx, amp in enumerate(amps)
    ]
    return spark.createDataFrame(to_arrow("audio_samples", rows))


def make_sine_wave(frequency: float, rate: int, length: int) -> np.ndarray:
    return 0.5 * np.sin(2 * np.pi * frequency * np.arange(length) / rate)


def write_wav(
    path, frames: bytes, channels: int = 1, width: int = 2, rate: int = 8000
) -> None:
    with wave.open(str(path), "wb") as wav_file:
        wav_file.setparams((channels, width, rate, 0, "NONE", ""))
        wav_file.writeframes(frames)


def test_labels_follow_normalized_energy(spark, odd_dir):
    labels = detect_voice_activity(
        read_table(spark, odd_dir, "audio_samples").where("clip_id IN (1, 2)")
    )
    assert sorted_rows(labels, "clip_id", "frame_no", "norm_energy", "label") == [
        (1, 0, 0.0, 0),
        (1, 1, 0.5, 1),
        (1, 2, 1.0, 1),
        (2, 0, None, 0),
        (2, 1, None, 0),
    ]


def test_frame_sizes_are_exact(spark):
    rates = spark.createDataFrame([(100,), (22_050,)], "sr int")
    assert sorted_rows(rates, frame_size(0.03), frame_size(0.29)) == [
        (3, 29),
        (661, 6394),
    ]


def test_resampling_preserves_sine_wave(spark):
    rates = [4000, 11_025, 16_000, 22_050, 44_100, 48_000]
    samples = make_samples_df(
        spark, {sr: make_sine_wave(440, sr, 3001) for sr in rates}
    )
    result = to_pandas(
        resample(samples.union(samples), block_samples=256), "clip_id", "idx"
    )
    assert set(result.sr) == {22_050}
    for sr in rates:
        clip = result[result.clip_id == sr]
        length = ceil(3001 * 22_050 / sr)
        assert list(clip.idx) == list(range(length))
        assert_allclose(
            clip.amp[100:-100], make_sine_wave(440, 22_050, length)[100:-100], atol=1e-4
        )


def test_resampling_removes_frequencies_above_nyquist(spark):
    result = resample(
        make_samples_df(spark, {44_100: make_sine_wave(15_000, 44_100, 4000)})
    )
    assert to_pandas(result, "idx").amp[50:-50].abs().max() < 1e-4


def test_resampling_is_independent_of_block_size(spark):
    noise = make_samples_df(spark, {8000: np.random.default_rng(0).uniform(-1, 1, 900)})
    samples = noise.where("idx NOT BETWEEN 300 AND 420")
    small_blocks, large_blocks = (
        to_pandas(resample(samples, block_samples=n), "idx") for n in (7, 4096)
    )
    assert_allclose(small_blocks, large_blocks, atol=1e-12)


def test_resampled_indices_cover_same_intervals_as_input(spark, data_dir):
    sql = """
        SELECT DISTINCT clip_id,
               unnest(range((idx * 22050 + sr - 1) // sr, ((idx + 1) * 22050 + sr - 1) // sr))
        FROM audio_samples WHERE isfinite(amp) ORDER BY ALL
    """
    result = to_pandas(resample_audio(spark, data_dir), "clip_id", "idx")
    assert np.array_equal(
        result[["clip_id", "idx"]], run_sql(sql, data_dir).to_pandas()
    )
    assert result.amp.between(-1, 1).all()


def test_resampled_voice_activity_matches_sql_on_resampled_table(
    spark, data_dir, tmp_path
):
    resample_audio(spark, data_dir).write.parquet(
        table_path(str(tmp_path), "audio_samples")
    )
    expected = run_sql(VOICE_ACTIVITY_LABELS, str(tmp_path))
    assert_same_table(resampled_voice_activity(spark, data_dir).toArrow(), expected)


def test_wav_files_of_any_bit_depth_are_read_as_mono(spark, tmp_path):
    write_wav(tmp_path / "1.wav", bytes([0, 128, 192]), width=1)
    write_wav(
        tmp_path / "2.wav",
        np.array([16384, 0, -32768, -32768], "<i2").tobytes(),
        channels=2,
    )
    segment_path = tmp_path / "clip_id=3.idx=50.wav"
    write_wav(segment_path, (-(2**22)).to_bytes(3, "little", signed=True), width=3)
    write_wav(
        tmp_path / "4.wav", np.array([2**29], "<i4").tobytes(), width=4, rate=44_100
    )
    write_wav(tmp_path / "5.wav", b"")
    assert sorted_rows(read_audio(spark, str(tmp_path))) == [
        (1, 0, 8000, -1.0),
        (1, 1, 8000, 0.0),
        (1, 2, 8000, 0.5),
        (2, 0, 8000, 0.25),
        (2, 1, 8000, -1.0),
        (3, 50, 8000, -0.5),
        (4, 0, 44_100, 0.25),
    ]


def test_wav_round_trip_is_independent_of_file_and_slice_size(spark, tmp_path):
    samples = make_samples_df(spark, {8000: np.arange(-500, 500) / 32768}).where(
        "idx <> 77"
    )
    output_dir = str(tmp_path / "with space")
    assert write_audio(samples, output_dir, file_samples=400) == 4
    loaded_df = read_audio(spark, output_dir, slice_bytes=100)
    assert sorted_rows(loaded_df, *samples.columns) == sorted_rows(samples)


def test_contiguous_clip_is_written_as_one_file(spark, tmp_path):
    samples = spark.range(100_000).selectExpr(
        "1L clip_id", "8000 sr", "id idx", "id % 9 / 32 amp"
    )
    assert write_audio(samples, str(tmp_path)) == 1
    assert (
        read_audio(spark, str(tmp_path)).where("amp = idx % 9 / 32").count() == 100_000
    )


def test_files_named_by_date_are_separate_clips(spark, tmp_path):
    for name, frequency in ("2024_01.wav", 300), ("2024_02.wav", 500):
        write_wav(
            tmp_path / name,
            (make_sine_wave(frequency, 8000, 2400) * 32767).astype("<i2").tobytes(),
        )
    frame_counts = label_speech(spark, str(tmp_path)).groupBy("clip_id").count()
    assert sorted_rows(frame_counts, "count") == [(10,), (10,)]


@pytest.mark.parametrize(
    "kept_bytes, complaint", [(20, "is not a PCM WAV"), (60, "does not hold")]
)
def test_truncated_file_error_includes_file_name(
    spark, tmp_path, kept_bytes, complaint
):
    path = tmp_path / "cut.wav"
    write_wav(path, bytes(200))
    path.write_bytes(path.read_bytes()[:kept_bytes])
    with pytest.raises(PythonException, match=f"cut.wav {complaint}"):
        read_audio(spark, str(tmp_path)).collect()


def test_detects_speech_in_wav_file_after_resampling(spark, tmp_path):
    signal = np.concatenate(
        [np.zeros(2500), make_sine_wave(300, 8000, 2400), np.zeros(2300)]
    )
    write_wav(tmp_path / "talk.wav", (signal * 32767).astype("<i2").tobytes())
    labels = to_pandas(label_speech(spark, str(tmp_path), rate=22_050), "frame_no")
    assert list(labels.label) == [0] * 10 + [1] * 11 + [0] * 9
