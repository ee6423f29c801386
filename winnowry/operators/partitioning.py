"""Partitioning helpers for workloads whose cost is not reflected in their input size."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.functions.numbers import ceil_div, index_range
from winnowry.workspace import is_local, session_setting

SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"

_POSITIONS_PER_CHUNK = 65_536
_FILES_PER_TASK = 500


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks in a fully parallel stage for this session."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY, None) is None:
        return cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)), cores)


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition at full parallelism before a row-expanding or compute-intensive step.

    The explicit partition count stops adaptive execution from coalescing seemingly small partitions.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


@contextmanager
def fixed_partitioning(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable adaptive execution and set shuffle partitions to `get_parallelism`.

    Checkpoints created in this context preserve their partitioning, so joins can avoid a reshuffle.
    """
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(
            spark, SHUFFLE_PARTITIONS_CONF_KEY, str(get_parallelism(spark))
        ),
    ):
        yield


def repartition_if_few_files(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Apply `repartition_by_keys` unless the scan has at least one input file per core."""
    if len(df._jdf.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism:
        return df
    return repartition_by_keys(df, *keys)


def coalesce_small_files(df: DataFrame) -> DataFrame:
    """Coalesce a scan to hundreds of files per task while preserving full parallelism.

    Spark costs even a tiny file at several megabytes, so each task gets only a few by default. Task
    and Python function startup then take far longer than reading the files.
    """
    n_partitions = math.ceil(len(df._jdf.inputFiles()) / _FILES_PER_TASK)
    return df.coalesce(max(n_partitions, get_parallelism(df.sparkSession)))


def explode_range(
    df: DataFrame, key: str, count_col: str, output_col: str
) -> DataFrame:
    """Repeat each row with ``output_col`` ranging from 0 to ``count_col - 1``.

    Long ranges are split into chunks and distributed across tasks.
    """
    chunks = df.withColumn(
        "_chunk",
        F.explode(index_range(ceil_div(F.col(count_col), _POSITIONS_PER_CHUNK))),
    )
    first = F.col("_chunk") * _POSITIONS_PER_CHUNK
    last = F.least(first + _POSITIONS_PER_CHUNK, F.col(count_col)) - 1
    positions = F.explode(F.sequence(first, last))
    return (
        repartition_by_keys(chunks, key, "_chunk")
        .withColumn(output_col, positions)
        .drop("_chunk")
    )
