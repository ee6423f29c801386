"""Linear regression on measurement series and matrix checks, both reading Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators.matrices import matrix_checks
from winnowry.operators.regression import fitted_line, linear_fit
from winnowry.sources.tables import read_parquet_with_schema


def fit_lines(spark: SparkSession, points: str, n_steps: int = 100) -> DataFrame:
    """Fit a least-squares line to each series and predict at evenly spaced points."""
    fits = linear_fit(
        read_parquet_with_schema(spark, points, "series_points").distinct(),
        ["series_id"],
    )
    return fitted_line(fits, ["series_id"], n_steps)


def check_matrices(
    spark: SparkSession, cells: str, may_repeat: bool = True
) -> DataFrame:
    """Report each matrix's shape, mean and diagonal sum, and whether it has an all-zero column."""
    return matrix_checks(
        read_parquet_with_schema(spark, cells, "matrix_cells"), may_repeat
    )
