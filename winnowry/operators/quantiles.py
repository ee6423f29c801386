"""Quartiles, box-plot fences and outlier filters, per group or over a whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.functions.names import named
from winnowry.functions.numbers import is_finite
from winnowry.operators.joins import lookup
from winnowry.operators.ordering import with_running_total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Tukey's rule: a fence lies this many interquartile ranges beyond its quartile.
IQR_MULTIPLIER = 1.5


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    shares: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the count ``n`` and exact quantiles of each group's finite values.

    ``shares`` maps output column names to probabilities. Groups with no finite values are omitted.

    Quantile ``p`` is interpolated linearly at position ``p * (n - 1)`` of the sorted values. Spark's
    ``percentile`` collects a group's values in one task; this function instead counts them, ranks
    them in range partitions and keeps only the two values adjacent to each position.
    """
    group_cols = [named(key) for key in keys]
    counts = (
        rows.filter(is_finite(named(value)))
        .groupBy(*group_cols, named(value).alias("_value"))
        .agg(F.count("*").alias("_count"))
    )
    ranked = with_running_total(counts, keys, "_value", F.col("_count"))

    def value_at(rank: Column) -> Column:
        contains_rank = rank.between(
            F.col("before"), F.col("before") + F.col("_count") - 1
        )
        return F.max(F.when(contains_rank, F.col("_value").cast("double")))

    def interpolate_quantile(probability: float) -> Column:
        position = probability * (F.col("total") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    quantiles = [interpolate_quantile(p).alias(name) for name, p in shares.items()]
    return (
        ranked.groupBy(*group_cols, "total")
        .agg(*quantiles)
        .withColumnRenamed("total", "n")
    )


def approximate_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    shares: Mapping[str, float] = QUARTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `exact_quantiles` in a single pass using bounded-memory sketches.

    Estimates are observed values and are not interpolated.
    """
    group_cols = [named(key) for key in keys]
    estimates = F.percentile_approx(
        named(value), list(shares.values()), round(1 / rank_error)
    )
    aggregated = (
        rows.filter(is_finite(named(value)))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("n"), estimates.cast("array<double>").alias("_estimates")
        )
    )
    quantiles = [F.col("_estimates")[i].alias(name) for i, name in enumerate(shares)]
    return aggregated.select(*group_cols, "n", *quantiles)


def iqr_fences(
    rows: DataFrame, keys: Sequence[str], value: str, exact: bool = True
) -> DataFrame:
    """Compute Tukey's fences per group: ``n, p25, p50, p75, iqr, lower_fence, upper_fence``."""
    quartiles = (exact_quantiles if exact else approximate_quantiles)(rows, keys, value)
    iqr = F.col("p75") - F.col("p25")
    return quartiles.withColumns(
        {
            "iqr": iqr,
            "lower_fence": F.col("p25") - IQR_MULTIPLIER * iqr,
            "upper_fence": F.col("p75") + IQR_MULTIPLIER * iqr,
        }
    )


def filter_outliers(
    rows: DataFrame, keys: Sequence[str], value: str, floor: float | None = None
) -> DataFrame:
    """Keep the rows strictly inside their group's fences; ``floor`` overrides the lower fence."""
    fences = iqr_fences(rows, keys, value).select(
        *map(named, keys), F.struct("n", "lower_fence", "upper_fence").alias("_fences")
    )
    lower_bound = F.col("_fences.lower_fence") if floor is None else F.lit(floor)
    is_inlier = (named(value) > lower_bound) & (
        named(value) < F.col("_fences.upper_fence")
    )
    return (
        lookup(rows, fences, keys, weight=F.col("_fences.n"))
        .filter(is_inlier)
        .drop("_fences")
    )


def box_plot_stats(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute box-plot statistics: ``n``, quartiles, ``whisker_low, whisker_high, n_outliers``.

    The whiskers are the minimum and maximum values within the fences, inclusive.
    """
    group_cols = [named(key) for key in keys]
    value_col = F.col("_value")
    values = rows.select(*group_cols, named(value).alias("_value")).filter(
        is_finite(value_col)
    )
    is_inlier = value_col.between(F.col("lower_fence"), F.col("upper_fence"))
    return (
        lookup(values, iqr_fences(values, keys, "_value"), keys, weight=F.col("n"))
        .groupBy(*group_cols, "n", *QUARTILES)
        .agg(
            F.min(F.when(is_inlier, value_col)).alias("whisker_low"),
            F.max(F.when(is_inlier, value_col)).alias("whisker_high"),
            F.count_if(~is_inlier).alias("n_outliers"),
        )
    )
