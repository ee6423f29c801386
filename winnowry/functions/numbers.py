"""Numeric expressions with no built-in Spark equivalent."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above every number."""
    return value.isNotNull() & (F.abs(value) <= sys.float_info.max)


def div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    return div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative ``dividend`` by ``divisor``, rounding up."""
    return div(dividend.cast("long") + divisor - 1, divisor)


def index_range(count: Column) -> Column:
    """Return the integers 0 to ``count - 1`` as an array, or null unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))


def chunk_array(items: Column, length: Column) -> Column:
    """Split an array into consecutive chunks of the given length."""
    return F.transform(
        index_range(ceil_div(F.size(items), length)),
        lambda index: F.slice(
            items, (index * length + 1).cast("int"), length.cast("int")
        ),
    )


def linspace_value(
    step: Column, n_steps: Column | int, low: Column | float, high: Column | float
) -> Column:
    """Return point ``step`` of ``n_steps`` evenly spaced from ``low`` to ``high``, inclusive."""
    low, high = F.lit(low), F.lit(high)
    return F.when(
        F.lit(n_steps) > 1, low + step * (high - low) / (n_steps - 1)
    ).otherwise(low)


def minmax_normalize(value: Column, low: Column, high: Column) -> Column:
    """Scale a value so ``low`` maps to 0 and ``high`` to 1; return null if the bounds are equal."""
    return F.try_divide(value - low, high - low)
