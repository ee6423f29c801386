"""Moments and least-squares linear regression per group.

A point table has the columns ``x`` and ``y`` plus its grouping keys. A point is valid if both
coordinates are finite. All statistics are mergeable aggregates of centered values, so large groups
are partially aggregated before the shuffle and a large offset in ``x`` causes no precision loss.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winnowry.functions.numbers import linspace_value, index_range, is_finite
from winnowry.operators.joins import lookup
from winnowry.operators.quantiles import iqr_fences
from winnowry.workspace import materialize


def is_valid_point() -> Column:
    """Return whether both coordinates are finite, as required for fitting."""
    return is_finite(F.col("x")) & is_finite(F.col("y"))


def _moment_aggregates(condition: Column) -> list[Column]:
    x, y = (F.when(condition, F.col(axis).cast("double")) for axis in "xy")
    return [
        F.count(x).alias("n_points"),
        F.avg(x).alias("mean_x"),
        F.avg(y).alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.covar_pop(x, y).alias("cov_xy"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
    ]


def _with_weights(moments: DataFrame) -> DataFrame:
    slope = F.when(F.col("max_x") > F.col("min_x"), F.try_divide("cov_xy", "var_x"))
    return moments.withColumns(
        {"w0": F.col("mean_y") - slope * F.col("mean_x"), "w1": slope}
    )


def _prediction() -> Column:
    return F.col("mean_y") + F.col("w1") * (F.col("x") - F.col("mean_x"))


def _with_model(
    points: DataFrame, fits: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    models = fits.select(*keys, "n_points", "mean_x", "mean_y", "w0", "w1")
    return lookup(points, models, keys, how, weight=F.col("n_points"))


def compute_moments(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_points``, means, population variances and covariance, and x range per group."""
    return points.groupBy(*keys).agg(*_moment_aggregates(is_valid_point()))


def linear_fit(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit a line per group, adding intercept ``w0`` and slope ``w1`` to `compute_moments`.

    Both coefficients are null if the group has fewer than two distinct x values.
    """
    return _with_weights(compute_moments(points, keys))


def linear_predict(
    points: DataFrame, fits: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``y_pred`` from each group's `linear_fit`; null if there is no fit or x is not finite."""
    y_pred = F.when(is_finite(F.col("x")), _prediction())
    return _with_model(points, fits, keys, "left").select(
        *points.columns, y_pred.alias("y_pred")
    )


def fitted_line(
    fits: DataFrame, keys: Sequence[str] = (), n_steps: int = 100
) -> DataFrame:
    """Evaluate each fit at ``n_steps`` evenly spaced points from ``min_x`` to ``max_x``."""
    x = linspace_value(F.col("step_no"), n_steps, F.col("min_x"), F.col("max_x"))
    return (
        fits.filter(F.col("w1").isNotNull())
        .withColumn("step_no", F.explode(index_range(F.lit(n_steps))))
        .withColumn("x", x)
        .select(
            *keys, "step_no", "n_points", "w0", "w1", "x", _prediction().alias("y_pred")
        )
    )


def cross_validate(
    points: DataFrame,
    keys: Sequence[str] = (),
    n_folds: int = 5,
    id_col: str = "point_id",
) -> DataFrame:
    """Run k-fold cross-validation per group, returning each fold's fit and held-out ``rmse``.

    A point's fold is its ID modulo ``n_folds``. Per-fold moments are pooled rather than
    recomputed, so only two passes over the points are needed regardless of the number of folds.
    """
    fold = F.pmod(F.col(id_col), F.lit(n_folds)).cast("int")
    fold_points = materialize(
        points.filter(is_valid_point()).select(*keys, fold.alias("fold"), "x", "y")
    )
    fold_keys = [*keys, "fold"]
    other_folds = F.explode(F.array_remove(index_range(F.lit(n_folds)), F.col("fold")))
    training_moments = compute_moments(fold_points, fold_keys).withColumn(
        "fold", other_folds
    )
    fits = _with_weights(_pool_moments(training_moments, fold_keys))

    error = F.col("y") - _prediction()
    return (
        _with_model(fold_points, fits, fold_keys, "left")
        .groupBy(*fold_keys)
        .agg(
            F.coalesce(F.max("n_points"), F.lit(0)).alias("n_train"),
            F.count("*").alias("n_test"),
            F.max("w0").alias("w0"),
            F.max("w1").alias("w1"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )
    )


def _pool_moments(partial_moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a small number of partial moments per group using the law of total covariance."""
    n = F.col("n_points")
    window = Window.partitionBy(*keys)

    def center(mean_col: str) -> Column:
        return F.col(mean_col) - F.sum(n * F.col(mean_col)).over(window) / F.sum(
            n
        ).over(window)

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    dx, dy = F.col("dx"), F.col("dy")
    return (
        partial_moments.withColumns({"dx": center("mean_x"), "dy": center("mean_y")})
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_points"),
            weighted_mean(F.col("mean_x")).alias("mean_x"),
            weighted_mean(F.col("mean_y")).alias("mean_y"),
            weighted_mean(F.col("var_x") + dx * dx).alias("var_x"),
            weighted_mean(F.col("cov_xy") + dx * dy).alias("cov_xy"),
            F.min("min_x").alias("min_x"),
            F.max("max_x").alias("max_x"),
        )
    )


def refit_without_outliers(
    points: DataFrame, keys: Sequence[str] = (), tolerance: float = 1e-6
) -> DataFrame:
    """Fit, drop the points whose residuals lie outside the IQR fences, and refit.

    Returns ``n_kept, n_dropped, w0, w1`` for each group that has an initial fit. ``tolerance``
    avoids dropping points from a perfect fit, whose residuals are only floating-point noise.
    """
    valid_points = materialize(points.filter(is_valid_point()).select(*keys, "x", "y"))
    fits = linear_fit(valid_points, keys).filter(F.col("w1").isNotNull())
    residuals = _with_model(valid_points, fits, keys, "inner").select(
        *keys, "x", "y", (F.col("y") - _prediction()).alias("residual")
    )
    with_fences = lookup(
        residuals, iqr_fences(residuals, keys, "residual"), keys, weight=F.col("n")
    )
    is_inlier = F.col("residual").between(
        F.col("lower_fence") - tolerance, F.col("upper_fence") + tolerance
    )
    n_dropped = F.count_if(~is_inlier).alias("n_dropped")
    inlier_moments = with_fences.groupBy(*keys).agg(
        *_moment_aggregates(is_inlier), n_dropped
    )
    n_kept = F.col("n_points").alias("n_kept")
    return _with_weights(inlier_moments).select(*keys, n_kept, "n_dropped", "w0", "w1")
