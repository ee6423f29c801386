"""Words and their fingerprints, computed for a whole Arrow batch of texts at once.

A word is a run of characters other than the space and U+0009 to U+000D. Words, lines and n-grams
are compared by 64-bit fingerprints, so two different ones are confused with probability 2^-64.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from winnowry.llm import ragged
from winnowry.operators.arrays import limit_arrow_batch_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Kernels allocate some 30 times the text they are given, so they get about this much at a time.
SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_ROW_OVERHEAD_BYTES = 64


def word_count(text: Column | str) -> Column:
    """The number of words of a text as a native expression; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def iter_batch_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Cut a batch into even runs of whole texts, of about ``slice_bytes`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    bounds = ragged.lengths_to_bounds(sizes)
    run = bounds[:-1] * round(bounds[-1] / slice_bytes) // bounds[-1]
    cuts = np.flatnonzero(np.diff(run, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*cuts, len(texts)]))


def make_text_udf(kernel: Callable[[pa.Array], pa.Array], result_type: str) -> Callable:
    """Turn a kernel on a slice of texts into a column function. Null texts reach it as empty."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_batch_slices(texts):
                yield kernel(texts[rows].fill_null(""))

    limit_arrow_batch_size(SparkSession.active())
    # The mark keeps the optimizer from copying the call into filters on its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that spreads every input bit over all output bits."""
    values = (values ^ (values >> 30)) * _HASH_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _HASH_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Spans:
    """Byte ranges of a batch of texts. Text ``i`` has the spans ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each span, taken eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        octets = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

        def digest(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            left = ends - starts
            octet = octets[starts] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            return mix64(octet + left.astype(np.uint64) * HASH_STEP)

        hashes = digest(self.starts, self.ends)
        longer = np.flatnonzero(self.ends - self.starts > 8)
        further = (self.ends[longer] - self.starts[longer] - 1) // 8
        span = np.repeat(longer, further)
        tails = digest(
            self.starts[span] + 8 * ragged.concat_ranges(1, further), self.ends[span]
        )
        np.add.at(hashes, span, tails)
        return hashes

    def strings(self, chosen: np.ndarray) -> list[str]:
        """The text of the chosen spans."""
        lengths = self.ends[chosen] - self.starts[chosen]
        content = self.data[ragged.concat_ranges(self.starts[chosen], lengths)]
        return (
            ragged.to_binary(content, ragged.lengths_to_bounds(lengths))
            .cast(pa.string())
            .to_pylist()
        )


def to_newline_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts with a line feed after each, and their bounds."""
    empty = pa.scalar("", texts.type)
    line_feed = pa.scalar("\n", texts.type)
    terminated = pc.binary_join_element_wise(texts.fill_null(""), empty, line_feed)
    return ragged.from_binary(terminated, np.uint8)


def split_words(texts: pa.Array) -> Spans:
    """The words of each text; a null text has none."""
    data, offsets = to_newline_terminated_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def ngram_fingerprints(words: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """For each word, the fingerprint of the ``width`` words from there, cut off at its text's end.

    ``words`` holds the word fingerprints of all texts and ``counts`` the words per text.
    """
    places = np.arange(len(words)) + width * ragged.parent_indices(counts)
    length = len(words) + width * len(counts)
    padded = np.zeros(length + width, np.uint64)
    padded[places] = words
    keys = np.zeros(length, np.uint64)
    for shift in range(width):
        keys *= HASH_STEP
        keys += padded[shift : shift + length]
    return mix64(keys[places])


def duplicate_mask(
    keys: np.ndarray, text: np.ndarray, *, first_too: bool = False
) -> np.ndarray:
    """Which keys occurred earlier in their text or, with ``first_too``, anywhere else in it."""
    in_text = pd.Series(keys + text.astype(np.uint64) * HASH_STEP, copy=False)
    return in_text.duplicated(keep=False if first_too else "first").to_numpy()
