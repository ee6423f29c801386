"""DuckDB reference SQL for the audio queries."""

_FRAMES_CTE = """
WITH samples AS (
    SELECT DISTINCT *, 3 * sr // 100 AS size, idx // size AS frame_no,
           max(idx) OVER (PARTITION BY clip_id) + 1 AS length
    FROM audio_samples
), complete AS (
    SELECT clip_id, sr, size, length, frame_no, avg(abs(amp)) AS energy
    FROM samples WHERE isfinite(amp) GROUP BY ALL HAVING count(*) = size
), frames AS (
    SELECT *, (energy - min(energy) OVER clip)
              / nullif(max(energy) OVER clip - min(energy) OVER clip, 0) AS norm_energy
    FROM complete WINDOW clip AS (PARTITION BY clip_id)
)"""

VOICE_ACTIVITY_LABELS = f"""{_FRAMES_CTE}
SELECT clip_id, frame_no,
       if(length // size = 1, 0, frame_no * (length / sr) / (length // size - 1)) AS time_s,
       energy, norm_energy, coalesce(norm_energy > 0.01, false)::INT AS label
FROM frames
"""

FRAME_ENERGY = f"""{_FRAMES_CTE}
SELECT clip_id, frame_no, frame_no * size / sr AS start_s, energy FROM frames
"""

READ_AUDIO_FILES = """
SELECT DISTINCT clip_id, idx, sr,
       greatest(-32768, least(32767, floor(amp * 32768 + 0.5))) / 32768 AS amp
FROM audio_samples WHERE isfinite(audio_samples.amp)
"""

SAMPLE_TIME_AXIS = f"""{_FRAMES_CTE}
SELECT clip_id, idx, amp, if(length = 1, 0, idx * (length / sr) / (length - 1)) AS time_s
FROM samples
"""

SPEECH_SEGMENTS = f"""{_FRAMES_CTE}, speech AS (
    SELECT *, frame_no - lag(frame_no, 1, -2) OVER (PARTITION BY clip_id ORDER BY frame_no) > 1
              AS begins
    FROM frames WHERE norm_energy > 0.01
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY clip_id ORDER BY frame_no) - 1
              AS segment_no
    FROM speech
)
SELECT clip_id, segment_no, min(frame_no) AS first_frame, count(*) AS n_frames,
       first_frame * size / sr AS start_s, (first_frame + n_frames) * size / sr AS end_s,
       avg(energy) AS mean_energy
FROM numbered GROUP BY clip_id, segment_no, size, sr
"""

SPEECH_SHARE_BY_THRESHOLD = f"""{_FRAMES_CTE}
SELECT clip_id, threshold_pct, count(frame_no) AS n_frames,
       count(*) FILTER (norm_energy > threshold_pct / 100) AS n_speech,
       n_speech * size / sr AS speech_s, n_speech / nullif(n_frames, 0) AS speech_share
FROM (SELECT DISTINCT clip_id, size, sr, unnest([1, 4]) AS threshold_pct FROM samples)
LEFT JOIN frames USING (clip_id, size, sr)
GROUP BY clip_id, threshold_pct, size, sr
"""

REMOVE_SILENCE = f"""{_FRAMES_CTE}
SELECT clip_id, row_number() OVER (PARTITION BY clip_id ORDER BY idx) - 1 AS new_idx, idx, sr, amp
FROM samples JOIN frames USING (clip_id, sr, frame_no) WHERE norm_energy > 0.01
"""
