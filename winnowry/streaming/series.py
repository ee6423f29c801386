"""Streaming jobs for measurement series."""

from pyspark.sql import DataFrame, SparkSession

from winnowry.operators.regression import is_valid_point, linear_fit
from winnowry.sources.batch_table import merge_latest_by_key
from winnowry.streaming.repeats import deduplicate_stream
from winnowry.streaming.runner import StreamingJob


class IncrementalRegressionJob(StreamingJob):
    """Incrementally updates the least-squares linear fit of each series: ``n_points, w0, w1``.

    State holds a few statistical moments per series, plus the seen point IDs for deduplication.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir, merge_latest_by_key(["series_id"]))

    def transform(self, points: DataFrame) -> DataFrame:
        fits = linear_fit(
            deduplicate_stream(points.filter(is_valid_point()), "point_id"),
            ["series_id"],
        )
        return fits.select("series_id", "n_points", "w0", "w1")
