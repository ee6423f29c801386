"""A weighted automaton for the subset of an n-gram model needed to score one block of texts.

States are the histories seen in training. An arc consumes a word that followed the history and is
weighted by its smoothed log-probability; a failure arc consumes no input and backs off to the
history without its oldest word (Allauzen, Mohri and Roark, 2003).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from winnowry.llm import ragged

ROOT = 0

_LANE_LENGTH = 128


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order in a block.

    ``history`` and ``suffix`` index the (n-1)-grams obtained by dropping the last and first word,
    respectively. ``word`` is the ID of the last word, and ``count`` is the corpus-wide count.
    """

    word: np.ndarray
    history: np.ndarray
    suffix: np.ndarray
    count: np.ndarray


class BackoffAutomaton:
    """An interpolated n-gram model, compiled into states, arcs and failure arcs."""

    def __init__(
        self,
        levels: Sequence[NGrams],
        unigram_probs: np.ndarray,
        lambdas: Sequence[np.ndarray],
    ) -> None:
        """``unigram_probs`` holds each word's unigram probability. ``lambdas[k]`` holds the
        interpolation weight of each n-gram in ``levels[k]`` as a history, or 0 if it is unseen.
        """
        self._words = len(unigram_probs)
        self._memory = len(levels) - 1
        failure_targets = [np.array([ROOT])]
        failure_weights = [np.zeros(1)]
        arc_keys, arc_targets, arc_weights = [], [], []
        state, num_states = np.array([ROOT]), 1
        for level, ngrams in enumerate(levels):
            # The root has an arc for every word, even unseen ones, so backoff always terminates.
            has_arc = ngrams.count > 0 if level else slice(None)
            if level:
                weight = lambdas[level - 1][ngrams.history]
                frequency = ngrams.count / np.maximum(
                    levels[level - 1].count[ngrams.history], 1
                )
                probability = (
                    weight * frequency + (1 - weight) * probability[ngrams.suffix]
                )
            else:
                probability = unigram_probs
            source = state[ngrams.history]
            state = state[ngrams.suffix]
            if level < self._memory:
                seen = np.flatnonzero(ngrams.count)
                failure_targets.append(state[seen])
                failure_weights.append(np.log10(1 - lambdas[level][seen]))
                state[seen] = num_states + np.arange(len(seen))
                num_states += len(seen)
            arc_keys.append((source * self._words + ngrams.word)[has_arc])
            arc_targets.append(state[has_arc])
            arc_weights.append(np.log10(probability[has_arc]))
        self._arcs = pd.Index(np.concatenate(arc_keys))
        self._arc_target, self._arc_weight = map(
            np.concatenate, (arc_targets, arc_weights)
        )
        self._failure_target = np.concatenate(failure_targets)
        self._failure_weight = np.concatenate(failure_weights)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state and return the next states and log10 probabilities."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            source = states[pending]
            arc = self._arcs.get_indexer(source * self._words + words[pending])
            failed = arc < 0
            weights[pending] += np.where(
                failed, self._failure_weight[source], self._arc_weight[arc]
            )
            states[pending] = np.where(
                failed, self._failure_target[source], self._arc_target[arc]
            )
            pending = pending[failed]
        return states, weights

    def score(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text, conditioned on its leading start token.

        Scoring is vectorized across texts, one token per step. Long texts are split into parallel
        lanes. The state depends only on the last few words, so each lane initializes its state by
        consuming the preceding words without scoring them.
        """
        lane_counts = -(-(np.diff(bounds) - 1) // _LANE_LENGTH)
        text_idx = ragged.parent_indices(lane_counts)
        lane_starts = (
            bounds[text_idx] + 1 + _LANE_LENGTH * ragged.concat_ranges(0, lane_counts)
        )
        states = np.full(len(text_idx), ROOT)
        totals = np.zeros(len(text_idx))
        for offset in range(-self._memory, _LANE_LENGTH):
            positions = np.maximum(lane_starts + offset, bounds[text_idx])
            active = np.flatnonzero(positions < bounds[text_idx + 1])
            states[active], weights = self.step(
                states[active], words[positions[active]]
            )
            if offset >= 0:
                totals[active] += weights
        return np.bincount(text_idx, totals, len(lane_counts))
