"""Streaming sources backed by Parquet files."""

import math

from pyspark.sql import DataFrame, SparkSession

from winnowry.filesystem import count_matches
from winnowry.sources.tables import SCHEMAS, read_table, table_path
from winnowry.workspace import create_scratch_dir


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using a standard table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay(
    spark: SparkSession, data_dir: str, table_name: str, n_batches: int = 3
) -> DataFrame:
    """Replay a stored table in at least ``n_batches`` micro-batches to backfill a streaming job.

    A table with enough files is streamed in place. Otherwise, it is first copied into more files.
    """
    source_dir = table_path(data_dir, table_name)
    if count_matches(spark, f"{source_dir}/*.parquet") < n_batches:
        df = read_table(spark, data_dir, table_name)
        source_dir = f"{create_scratch_dir(spark, 'replay')}/{table_name}"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            source_dir
        )
    n_files = count_matches(spark, f"{source_dir}/*.parquet")
    return read_parquet_stream(
        spark, source_dir, table_name, max(n_files // n_batches, 1)
    )
