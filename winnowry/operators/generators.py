"""Deterministic synthetic data generators. Each value depends only on the seed and row keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.numbers import div, linspace_value
from winnowry.functions.randomness import standard_normal, uniform
from winnowry.operators.partitioning import explode_range, get_parallelism

SEED = 42


def range_source(spark: SparkSession, n: int) -> DataFrame:
    """Generate ``id`` values from 0 to ``n - 1``, partitioned for full parallelism."""
    return spark.range(n, numPartitions=get_parallelism(spark))


def random_matrix(spark: SparkSession, n: int, seed: int = SEED) -> DataFrame:
    """Generate an n by n matrix of uniform random values in [0, 1) as ``i, j, v`` rows."""
    cell_id = F.col("id")
    cells = range_source(spark, n * n).select(
        div(cell_id, n).alias("i"), (cell_id % n).cast("int").alias("j")
    )
    return cells.withColumn("v", uniform(seed, "i", "j"))


def _explode_positions(df: DataFrame, key: str, count: int) -> DataFrame:
    key_counts = df.select(key).distinct().withColumn("count", F.lit(count))
    return explode_range(key_counts, key, "count", "position")


def random_binary_grid(
    grids: DataFrame, size: int = 50, density: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Generate a square ``r, c, v`` grid per ``grid_id``; v is 1 with probability ``density``."""
    position = F.col("position")
    return _explode_positions(grids, "grid_id", size * size).select(
        "grid_id",
        div(position, size).cast("int").alias("r"),
        (position % size).cast("int").alias("c"),
        (uniform(seed, "grid_id", position) < density).cast("int").alias("v"),
    )


def generate_linear_dataset(
    series: DataFrame,
    n_points: int = 100,
    x_range: tuple[float, float] = (0.0, 10.0),
    slope: float = 2.0,
    intercept: float = 1.0,
    noise: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Generate evenly spaced ``step_no, x, y`` on a line with Gaussian noise per ``series_id``."""
    step = F.col("position")
    x = linspace_value(step, n_points, *x_range)
    y = slope * x + intercept + noise * standard_normal(seed, "series_id", step)
    return _explode_positions(series, "series_id", n_points).select(
        "series_id", step.cast("int").alias("step_no"), x.alias("x"), y.alias("y")
    )
