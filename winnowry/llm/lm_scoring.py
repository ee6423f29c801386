"""Train an n-gram language model on a corpus and score every document with it.

The model is unpruned and stays distributed: counts are aggregated by hash range, and each block of
texts compiles its reachable states into a `BackoffAutomaton`.

Smoothing is Jelinek-Mercer interpolation down to an add-half unigram model. The interpolation weight
of a history depends on its count, and is fitted by leave-one-document-out estimation.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.llm import ragged
from winnowry.llm.backoff_automaton import BackoffAutomaton, NGrams
from winnowry.llm.tallies import BLOCK_BYTES, TextBlocks
from winnowry.llm.texts import HASH_STEP, mix64, split_words
from winnowry.workspace import materialize

_START, _END = mix64(np.array([1, 2], np.uint64))

# Histories share a weight if their counts have the same bit length.
_COUNT_CLASSES = 64
_WEIGHTS = np.linspace(0.02, 0.9, 45)
_RATIO_STEPS_PER_OCTAVE = 2
_RATIO_BINS = 256

_SCORES = "doc_id long, trained boolean, n_tokens long, n_known long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    is_training: Column,
    *,
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) matching ``is_training``; score all rows.

    Tokens are the ASCII-lowercased words plus an end marker. Each output row has ``doc_id``,
    ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probability of its text under the unigram model (``base_score``) and the full model
    (``score``), and its ``perplexity`` under the full model.

    A null or empty text consists of just the end marker, and texts are not truncated. A null
    ``is_training`` is treated as false. Duplicate rows are counted and returned once per
    occurrence, and ids may be null. With no training rows, every token maps to the same unknown
    word and scores 0. Other columns are ignored, and empty input returns an empty result.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(is_training, F.lit(False)), "text"
    )
    blocks = TextBlocks(texts.toDF("doc_id", "trained", "text"), block_bytes)
    ngram_counts = [
        blocks.tally(partial(_count_ngrams, length=n + 1)) for n in range(order)
    ]

    n_distinct, n_tokens = ngram_counts[0].summary()
    n_start_markers = docs.where(is_training).count()
    unigrams = _Unigrams(n_tokens - n_start_markers, n_distinct - bool(n_start_markers))

    block_histograms = blocks.map(
        partial(_leave_one_out_ratios, unigrams),
        ngram_counts,
        "cell long, tokens double",
    )
    # Materializing the histogram releases the shuffled blocks before scoring shuffles them again.
    histogram = materialize(
        block_histograms.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    )
    weights = _fit_weights(histogram.collect(), order)
    scores = blocks.map(partial(_score_block, unigrams, weights), ngram_counts, _SCORES)
    return scores.withColumns(
        {
            "train_tokens": F.lit(unigrams.tokens).cast("long"),
            "perplexity": F.pow(10, -F.col("score") / F.col("n_tokens")),
        }
    )


@dataclass(frozen=True)
class _Unigrams:
    tokens: int
    distinct: int

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


class _Tokens:
    """The hashed tokens of a block, with start and end markers around each text."""

    def __init__(self, block: pa.RecordBatch):
        words = split_words(pc.ascii_lower(block["text"]))
        self.bounds = ragged.lengths_to_bounds(words.counts + 2)
        self.starts = self.bounds[:-1]
        self.trains = np.repeat(block["trained"].to_numpy(False), words.counts + 2)
        self._hashes = np.full(self.bounds[-1], _END)
        self._hashes[self.starts] = _START
        self._hashes[ragged.concat_ranges(self.starts + 1, words.counts)] = (
            words.fingerprints()
        )

    def gram_keys(self) -> Iterator[np.ndarray]:
        """For n = 1, 2, ..., yield the hash of the start-padded n-gram ending at each token."""
        keys = self._hashes
        while True:
            yield keys
            keys = mix64(np.roll(keys, 1) * HASH_STEP + self._hashes)
            keys[self.starts] = _START

    def grams(self, totals: list[np.ndarray]) -> Iterator[tuple[NGrams, np.ndarray]]:
        """For each order, yield the distinct n-grams and the id of the one ending at each token."""
        word_ids = None
        lower_order_ids = np.zeros(len(self._hashes), np.int32)
        for counts, keys in zip(totals, self.gram_keys()):
            ngram_ids = np.unique(keys, return_inverse=True)[1].astype(np.int32)
            word_ids = ngram_ids if word_ids is None else word_ids
            pos = np.empty(len(counts), np.int64)
            pos[ngram_ids] = np.arange(len(ngram_ids))
            prev_pos = pos - (self._hashes[pos] != _START)
            yield NGrams(
                word_ids[pos], lower_order_ids[prev_pos], lower_order_ids[pos], counts
            ), ngram_ids
            lower_order_ids = ngram_ids


def _count_ngrams(block: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct n-gram keys and their counts in its training texts.

    Keys with a zero count are included so that the block still receives their global totals.
    """
    tokens = _Tokens(block)
    keys, ngram_ids = np.unique(
        next(islice(tokens.gram_keys(), length - 1, None)), return_inverse=True
    )
    return keys, np.bincount(ngram_ids[tokens.trains], minlength=len(keys))


def _count_class(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def _leave_one_out_ratios(
    unigrams: _Unigrams, block: pa.RecordBatch, totals: list[np.ndarray]
):
    """Build a histogram, by n-gram order and count class, of each training token's likelihood ratio
    against the next lower order, using counts that exclude the token's own document.
    """
    tokens = _Tokens(block)
    doc_indices = ragged.parent_indices(np.diff(tokens.bounds))
    target_positions = np.setdiff1d(
        np.flatnonzero(tokens.trains), tokens.starts, assume_unique=True
    )

    def leave_one_out_counts(counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        ngram_ids = np.unique(keys, return_inverse=True)[1]
        doc_ngram_ids = pd.factorize(doc_indices * len(counts) + ngram_ids)[0]
        return counts[ngram_ids] - np.bincount(doc_ngram_ids)[doc_ngram_ids]

    loo_counts = list(map(leave_one_out_counts, totals, tokens.gram_keys()))
    histogram = np.zeros((len(totals) - 1, _COUNT_CLASSES * _RATIO_BINS))
    backoff_prob = unigrams.probability(loo_counts[0][target_positions])
    for level, (lower_order_counts, ngram_counts) in enumerate(pairwise(loo_counts)):
        history_count = lower_order_counts[target_positions - 1]
        frequency = ngram_counts[target_positions] / np.maximum(history_count, 1)
        with np.errstate(divide="ignore"):
            steps = np.rint(_RATIO_STEPS_PER_OCTAVE * np.log2(frequency / backoff_prob))
        ratio_bin = np.clip(steps + _RATIO_BINS // 2, 0, _RATIO_BINS - 1).astype(
            np.int64
        )
        cells = _count_class(history_count) * _RATIO_BINS + ratio_bin
        histogram[level] = np.bincount(cells, minlength=histogram.shape[1])
        # Approximate the lower-order weights as 0.5 so that all orders can be fitted in one pass.
        backoff_prob = np.where(
            history_count > 0, (frequency + backoff_prob) / 2, backoff_prob
        )
    cells = np.flatnonzero(histogram)
    return pa.table({"cell": cells, "tokens": histogram.ravel()[cells]})


def _fit_weights(cells: list[tuple[int, float]], order: int) -> np.ndarray:
    """Select the weight maximizing leave-one-out likelihood per history length and count class."""
    histogram = np.zeros((order - 1, _COUNT_CLASSES, _RATIO_BINS))
    for cell, n_tokens in cells:
        histogram.flat[cell] = n_tokens
    ratios = np.exp2(
        (np.arange(_RATIO_BINS) - _RATIO_BINS // 2) / _RATIO_STEPS_PER_OCTAVE
    )
    log_likelihood_gains = np.log(np.outer(ratios, _WEIGHTS) + 1 - _WEIGHTS)
    weights = _WEIGHTS[(histogram @ log_likelihood_gains).argmax(axis=2)]
    weights[:, 0] = 0
    return weights


def _score_block(
    unigrams: _Unigrams,
    weights: np.ndarray,
    block: pa.RecordBatch,
    totals: list[np.ndarray],
) -> pa.Table:
    tokens = _Tokens(block)
    levels, (word_ids, *_) = zip(*tokens.grams(totals))
    unigram_probs = unigrams.probability(totals[0])
    history_weights = [
        weight[_count_class(counts)] for weight, counts in zip(weights, totals)
    ]
    automaton = BackoffAutomaton(levels, unigram_probs, history_weights)

    def sum_per_document(word_values: np.ndarray) -> np.ndarray:
        values = word_values[word_ids]
        values[tokens.starts] = 0
        return np.add.reduceat(values, tokens.starts)

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": np.diff(tokens.bounds) - 1,
            "n_known": sum_per_document(np.sign(totals[0])),
            "base_score": sum_per_document(np.log10(unigram_probs)),
            "score": automaton.score(word_ids, tokens.bounds),
        }
    )
