"""Exact binomial tests for selecting a setting with a statistical bound on its error rate."""

import math

import numpy as np


def binomial_tail(n_errors: int, n_trials: int, rate: float) -> float:
    """Return the binomial CDF: the probability of at most ``n_errors`` errors in ``n_trials``."""
    if n_errors >= n_trials:
        return 1.0
    counts = np.arange(n_errors)
    log_ratios = np.log((n_trials - counts) / (counts + 1)) + math.log(
        rate / (1 - rate)
    )
    log_terms = n_trials * math.log1p(-rate) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    return min(1.0, math.exp(np.logaddexp.reduce(log_terms)))


def clopper_pearson_upper_bound(
    n_errors: int, n_trials: int, significance: float
) -> float:
    """Compute the Clopper-Pearson upper confidence bound on the error rate by bisection."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        is_rejected = binomial_tail(n_errors, n_trials, middle) <= significance
        low, high = (low, middle) if is_rejected else (middle, high)
    return high


def certified_count(
    error_counts: np.ndarray, n_trials: int, max_rate: float, significance: float
) -> int:
    """Count the leading settings whose error rate is significantly below ``max_rate``.

    Testing stops at the first failure. Fixed-sequence testing needs no multiple testing
    correction: the family-wise error rate is at most ``significance``.
    """
    for i, n_errors in enumerate(error_counts.tolist()):
        if binomial_tail(n_errors, n_trials, max_rate) > significance:
            return i
    return len(error_counts)
