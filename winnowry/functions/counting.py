"""Aggregates that count distinct values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_LG_CONFIG_K = 14


def distinct_sketch(value: Column) -> Column:
    """Build a mergeable HyperLogLog sketch (at most 16 KB) of the distinct non-null values."""
    return F.hll_sketch_agg(value, _SKETCH_LG_CONFIG_K)


def count_distinct_with_null(value: Column) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return F.count_distinct(F.struct(value))


def approx_count_distinct_with_null(value: Column) -> Column:
    """Estimate `count_distinct_with_null`. Values are hashed so null and the empty string count."""
    return F.hll_sketch_estimate(distinct_sketch(F.xxhash64(value)))
