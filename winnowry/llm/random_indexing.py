"""Word embeddings by random indexing (Kanerva et al., 2000), mean-pooled into document vectors.

Every word has a fixed, sparse, random index vector. Its context vector is the sum of its neighbors'
index vectors over the corpus, so all embeddings are learned in a single pass. Words are hashed into
a fixed-size embedding table. Because rare words collide, each word also gets a word shape embedding
based on its first, middle and last characters, its length, and whether its n-gram occurred earlier.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnowry.llm import ragged
from winnowry.llm.texts import (
    duplicate_mask,
    mix64,
    iter_batch_slices,
    split_words,
    ngram_fingerprints,
)
from winnowry.operators.arrays import limit_arrow_batch_size

_NONZEROS = 2
_PHRASE_WORDS = 3
_ROWS_PER_STRIPE = 512
_POOLING_BATCH_SIZE = 1 << 16

# Lower case, upper case, digits, sentence ends, other punctuation, symbols; 0 is everything else.
_CHARACTER_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b"!?",
    b",;:'\"()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = np.array(
    [
        sum(n * (b in chars) for n, chars in enumerate(_CHARACTER_CLASSES, 1))
        for b in range(256)
    ]
)
_SHAPE_AXES = (8, 8, 8, 4, 2)
_N_SHAPES = int(np.prod(_SHAPE_AXES))


@dataclass(frozen=True)
class _Rows:
    """Embedding table row indices for each word and its shape in a batch of texts."""

    word: np.ndarray
    shape: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_rows: int) -> "_Rows":
        words = split_words(texts)
        hashes = words.fingerprints()
        lengths = words.ends - words.starts
        ngram_hashes = ngram_fingerprints(hashes, words.counts, _PHRASE_WORDS)
        byte_offsets = (words.starts, words.starts + lengths // 2, words.ends - 1)
        shape_features = (
            *(_CLASS_OF_BYTE[words.data[offset]] for offset in byte_offsets),
            np.digitize(lengths, (2, 5, 20)),
            duplicate_mask(ngram_hashes, ragged.parent_indices(words.counts)).view(
                np.uint8
            ),
        )
        word_indices = _N_SHAPES + (hashes % np.uint64(n_rows - _N_SHAPES)).astype(
            np.int64
        )
        return cls(
            word_indices,
            np.ravel_multi_index(shape_features, _SHAPE_AXES),
            words.bounds,
        )


def learn_word_vectors(
    docs: DataFrame, n_buckets: int = 1 << 15, dimensions: int = 64
) -> np.ndarray:
    """Learn an L2-normalized embedding table from ``docs``: shape rows first, then word rows.

    The sums are integers, so the table does not depend on how the corpus is partitioned.
    """
    n_rows = _N_SHAPES + n_buckets
    axes, signs = _index_vectors(n_rows, dimensions)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_rows * dimensions, np.int64)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                _add_contexts(
                    sums, _Rows.of(batch["text"][batch_slice], n_rows), axes, signs
                )
        if sums.any():
            bounds = np.append(
                np.arange(0, len(sums), _ROWS_PER_STRIPE * dimensions), len(sums)
            )
            yield pa.record_batch(
                {"first": bounds[:-1], "sums": ragged.to_binary(sums, bounds)}
            )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        stripes: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, sums in zip(batch["first"].to_pylist(), batch["sums"]):
                stripes[offset] = stripes.get(offset, 0) + np.frombuffer(
                    sums.as_buffer(), np.int64
                )
        for offset, sums in stripes.items():
            yield pa.record_batch({"first": [offset], "sums": [sums.tobytes()]})

    limit_arrow_batch_size(docs.sparkSession)
    schema = "first long, sums binary"
    partial_sums = docs.select(F.col("text").alias("text")).mapInArrow(
        compute_partial_sums, schema
    )
    context_sums = np.zeros(n_rows * dimensions, np.float32)
    for offset, sums in (
        partial_sums.repartition("first")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    ):
        context_sums[offset : offset + len(sums) // 8] = np.frombuffer(sums, np.int64)

    # Add each row's own index vector to distinguish rows that share the same frequent neighbors.
    index_vectors = np.zeros((n_rows, dimensions), np.float32)
    np.add.at(index_vectors, (np.arange(n_rows), axes), signs)
    return _l2_normalize(
        _l2_normalize(context_sums.reshape(n_rows, dimensions))
        + _l2_normalize(index_vectors)
    )


def document_vectors(embeddings: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Concatenate each text's mean word vector, mean shape vector and ``1 / sqrt(word count)``."""
    rows = _Rows.of(texts, len(embeddings))
    pooled = np.zeros((len(texts), 2, embeddings.shape[1]), np.float32)
    row_indices = np.stack([rows.word, rows.shape], axis=1)
    for doc_idx, (start, end) in enumerate(pairwise(rows.bounds.tolist())):
        for batch_start in range(start, end, _POOLING_BATCH_SIZE):
            batch_indices = row_indices[
                batch_start : min(batch_start + _POOLING_BATCH_SIZE, end)
            ]
            pooled[doc_idx] += embeddings.take(batch_indices, axis=0).sum(axis=0)
    word_counts = np.maximum(np.diff(rows.bounds), 1).astype(np.float32)[:, None]
    return np.hstack([pooled.reshape(len(texts), -1) / word_counts, word_counts**-0.5])


def _index_vectors(n_rows: int, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the axes and signs of the non-zero entries in each row's sparse index vector."""
    bits = mix64(np.arange(1, _NONZEROS * n_rows + 1, dtype=np.uint64)).reshape(
        _NONZEROS, n_rows
    )
    bits = (bits >> 1).astype(np.int64)
    return (bits >> 1) % dimensions, (bits & 1) * 2 - 1


def _add_contexts(
    sums: np.ndarray, rows: _Rows, axes: np.ndarray, signs: np.ndarray
) -> None:
    dimensions = len(sums) // axes.shape[1]
    bigram_starts = ragged.concat_ranges(
        rows.bounds[:-1], np.maximum(np.diff(rows.bounds) - 1, 0)
    )
    for row_indices in (rows.word, rows.shape):
        left = row_indices[bigram_starts]
        right = row_indices[bigram_starts + 1]
        for center, neighbor in ((left, right), (right, left)):
            for axis, sign in zip(axes, signs):
                np.add.at(sums, center * dimensions + axis[neighbor], sign[neighbor])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
