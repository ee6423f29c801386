"""Queries on measurement series: moments, linear regression and quartiles."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.jobs.numerics import fit_lines
from winnowry.operators import generators, regression
from winnowry.operators.quantiles import iqr_fences
from winnowry.sources.tables import read_table, table_path

_SERIES = ["series_id"]


def _load_distinct_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_points").distinct()


def series_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means, population variances and population covariance of each series."""
    return regression.compute_moments(
        _load_distinct_points(spark, data_dir), _SERIES
    ).drop("min_x", "max_x")


def regression_fitted_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to each series and evaluate it at 100 evenly spaced points."""
    return fit_lines(spark, table_path(data_dir, "series_points"))


def regression_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each point's target from its series' linear fit, even if the target is missing."""
    points = _load_distinct_points(spark, data_dir)
    predictions = regression.linear_predict(
        points, regression.linear_fit(points, _SERIES), _SERIES
    )
    is_valid = regression.is_valid_point().alias("usable")
    return predictions.select("point_id", "series_id", is_valid, "y_pred")


def regression_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each series' linear fit with 5-fold cross-validation."""
    return regression.cross_validate(_load_distinct_points(spark, data_dir), _SERIES)


def regression_refit_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each series' regression line after dropping residual outliers."""
    return regression.refit_without_outliers(
        _load_distinct_points(spark, data_dir), _SERIES
    )


def approx_series_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier fences of each series' targets."""
    return iqr_fences(
        _load_distinct_points(spark, data_dir), _SERIES, "y", exact=False
    ).drop("iqr")


def linear_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 100 reproducible points per series from y = 2x + 1 with Gaussian noise."""
    return generators.generate_linear_dataset(
        read_table(spark, data_dir, "series_points")
    )
