"""Helpers for directories with one file per item, such as a book, audio clip or image."""

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.filesystem import list_names, make_folder, write_in_task
from winnowry.operators.arrays import Chunk, Record, map_records


def id_from_path(path: Column) -> Column:
    """Extract the ID from a numeric filename such as ``17.txt``, falling back to a path hash."""
    numeric_id = F.regexp_extract(
        path, r"(?:^|/)(0|-?[1-9]\d*)(?:\.\w+)?$", 1
    ).try_cast("long")
    return F.coalesce(numeric_id, F.xxhash64(path))


def list_files(spark: SparkSession, path: str, **options: object) -> DataFrame:
    """List the ``path`` and ``length`` of the files a reader would load, without opening them."""
    return (
        spark.read.format("binaryFile")
        .options(**options)
        .load(path)
        .select("path", "length")
    )


def validate_unique_file_ids(files: DataFrame, *id_cols: Column | str) -> None:
    """Eagerly raise ``ValueError`` if two files share an ID, e.g. ``a/1.txt`` and ``b/1.txt``."""
    files_by_id = files.groupBy(*id_cols or [id_from_path(F.col("path"))])
    path_bounds = files_by_id.agg(
        F.min("path").alias("one"), F.max("path").alias("other")
    )
    if collision := path_bounds.filter("one <> other").first():
        raise ValueError(f"{collision.one} and {collision.other} would get the same id")


def write_files(
    df: DataFrame,
    directory: str,
    encode: Callable[[Record], Iterable[tuple[str, bytes]]],
) -> int:
    """Write the ``(name, content)`` pairs ``encode`` yields for each row; return the file count.

    Files are written in parallel by Spark tasks. The directory must be new or empty.
    """
    spark = df.sparkSession
    if list_names(spark, directory):
        raise FileExistsError(f"{directory} is not empty")
    output_path = make_folder(spark, directory)

    def write_record(record: Record) -> Iterator[Chunk]:
        for name, content in encode(record):
            write_in_task(f"{output_path}/{name}", content)
            yield {"name": name}

    return map_records(df, write_record, "name string").count()
