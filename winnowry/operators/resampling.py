"""Audio resampling using band-limited interpolation."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.functions.numbers import ceil_div, div, is_finite
from winnowry.operators.arrays import Chunk, Record, map_records
from winnowry.operators.audio import collect_valid_samples

# Standard sample rate for audio analysis, in Hz.
DEFAULT_SAMPLE_RATE = 22_050

# The filter is a Kaiser-windowed sinc with this many zero crossings on each side.
_ZERO_CROSSINGS = 16
_KAISER_BETA = 8.6


def resample(
    samples: DataFrame, target_sr: int = DEFAULT_SAMPLE_RATE, block_samples: int = 4096
) -> DataFrame:
    """Resample to ``target_sr``; a complete clip of n samples yields ceil(n * target_sr / sr).

    Frequencies above the Nyquist frequency of the lower rate are filtered out. Gaps are preserved:
    an output sample is emitted only where an input sample exists, and missing neighbors are
    zero-filled. Clips are split into blocks that overlap by the filter radius to avoid boundary
    artifacts.
    """
    idx = F.col("idx")
    radius = ceil_div(
        F.greatest(F.col("sr"), F.lit(target_sr)).cast("long") * _ZERO_CROSSINGS,
        target_sr,
    )
    block_ids = F.sequence(
        div(F.greatest(idx - radius, F.lit(0)), block_samples),
        div(idx + radius, block_samples),
    )
    blocks = (
        samples.filter(is_finite(F.col("amp")))
        .withColumn("block", F.explode(block_ids))
        .groupBy("clip_id", "sr", "block")
        .agg(collect_valid_samples().alias("samples"))
        .select(
            "clip_id",
            "sr",
            "block",
            radius.alias("reach"),
            "samples.idx",
            "samples.amp",
        )
    )

    def process_block(block: Record) -> Iterator[Chunk]:
        new_idx, amp = _resample_block(
            block, block.block * block_samples, block_samples, target_sr
        )
        yield {"clip_id": block.clip_id, "sr": target_sr, "idx": new_idx, "amp": amp}

    return map_records(
        blocks, process_block, "clip_id bigint, sr int, idx bigint, amp double"
    )


def _resample_block(
    block: Record, start: int, length: int, target_sr: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return resampled indices and amplitudes for the input range ``[start, start + length)``."""
    origin = start - block.reach
    signal = np.zeros(length + 2 * block.reach)
    present = np.zeros(len(signal), bool)
    signal[block.idx - origin], present[block.idx - origin] = block.amp, True

    new_start, new_end = (
        -(-position * target_sr // block.sr) for position in (start, start + length)
    )
    new_idx = np.arange(new_start, new_end)
    old_idx, phase = np.divmod(new_idx * block.sr, target_sr)
    has_input = present[old_idx - origin]
    new_idx = new_idx[has_input]
    local_idx = old_idx[has_input] - origin
    phase = phase[has_input]
    if block.sr == target_sr:
        return new_idx, signal[local_idx]

    phases, phase_idx = np.unique(phase, return_inverse=True)
    offsets = np.arange(1 - block.reach, block.reach + 1)
    distance = offsets[:, None] - phases / target_sr
    window = np.i0(_KAISER_BETA * np.sqrt(1 - (distance / block.reach) ** 2))
    taps = np.sinc(min(1, target_sr / block.sr) * distance) * window
    taps /= taps.sum(axis=0)
    amp = sum(
        signal[local_idx + offset] * weights[phase_idx]
        for offset, weights in zip(offsets, taps)
    )
    return new_idx, amp.clip(-1, 1)
