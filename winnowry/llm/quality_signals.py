"""Count-based text quality signals, computed over the full text of each document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from winnowry.llm import ragged
from winnowry.llm.texts import (
    Spans,
    duplicate_mask,
    split_words,
    to_newline_terminated_bytes,
    make_text_udf,
    ngram_fingerprints,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)


def quality_signals(text: Column | str) -> Column:
    """Return a struct column of the `SIGNALS`; all are 0 if the text is null or has no words.

    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_capitals``, ``n_digits``: characters in `SYMBOLS`, A-Z and 0-9.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated n-gram of `REPEAT_WINDOW` words.
    """
    return make_text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )(text)


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    data, offsets = to_newline_terminated_bytes(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    word_bytes = ragged.sums(words.ends - words.starts, words.bounds)
    n_lines, n_dup_lines = _count_lines(words, offsets)
    signals = {
        "n_words": words.counts,
        "word_chars": word_bytes - byte_counts[:, 0x80:0xC0].sum(axis=1),
        "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeat_words(words),
        "n_lines": n_lines,
        "n_capitals": byte_counts[:, ord("A") : ord("Z") + 1].sum(axis=1),
        "n_digits": byte_counts[:, ord("0") : ord("9") + 1].sum(axis=1),
    }
    return pa.StructArray.from_arrays([signals[name] for name in SIGNALS], SIGNALS)


def _count_lines(words: Spans, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(
        words.starts, starts
    )
    starts, ends = starts[has_word], ends[has_word]
    lines = Spans(words.data, starts, ends, np.searchsorted(starts, offsets))
    is_duplicate = duplicate_mask(
        lines.fingerprints(), ragged.parent_indices(lines.counts)
    )
    return lines.counts, ragged.sums(is_duplicate, lines.bounds)


def _count_repeat_words(words: Spans) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = ragged.concat_ranges(words.bounds[:-1], ngram_counts)
    doc_indices = ragged.parent_indices(ngram_counts)
    hashes = ngram_fingerprints(words.fingerprints(), words.counts, REPEAT_WINDOW)[
        starts
    ]
    is_repeated = duplicate_mask(hashes, doc_indices, first_too=True)
    # Clip each repeated n-gram at the start of the next so overlapping words are counted once.
    n_covered = np.minimum(
        np.diff(starts[is_repeated], append=len(words.starts)), REPEAT_WINDOW
    )
    return np.bincount(doc_indices[is_repeated], n_covered, len(ngram_counts)).astype(
        np.int64
    )
