"""Deterministic random numbers derived from a seed and a row's keys.

Unlike ``rand`` and ``randn``, the results are reproducible regardless of partitioning and task
retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(seed: int, *keys: Column | str) -> Column:
    """Sample from the uniform distribution on [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(1 - uniform(seed, *keys, F.lit(0))))
    return radius * F.cos(2 * math.pi * uniform(seed, *keys, F.lit(1)))
