"""Readers and writers for survey tables (CSV with headers) and question dictionaries (JSON)."""

import json
import re
from collections.abc import Collection, Iterator
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winnowry.filesystem import is_file, qualify_path
from winnowry.functions.names import named
from winnowry.functions.numbers import div
from winnowry.operators.arrays import Record
from winnowry.operators.joins import lookup
from winnowry.operators.partitioning import repartition_by_keys
from winnowry.operators.survey import KEYS
from winnowry.operators.tabular import NULL_MARKERS, nullify_missing, value_columns
from winnowry.sources.files import (
    id_from_path,
    list_files,
    validate_unique_file_ids,
    write_files,
)
from winnowry.sources.tables import is_parquet_table
from winnowry.workspace import materialize

# Escape quotes inside quoted fields by doubling them, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable (one task reads each file), so limit the file size.
_ROWS_PER_FILE = 500_000


def write_survey_csv(df: DataFrame, path: str) -> None:
    """Write a survey table as CSV files with headers, key columns first."""
    reordered_df = df.select(*KEYS, *map(named, value_columns(df, KEYS)))
    reordered_df.write.options(**_CSV_DIALECT, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path
    )


def read_survey_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    missing_marks: Collection[str] = NULL_MARKERS,
) -> DataFrame:
    """Read CSV files with headers, loading answers as strings and missing-value markers as null.

    Files without key columns are treated as raw exports of one survey each, with ``row_no`` set to
    the record's position. ``survey_id`` comes from the filename, or is 0 if ``path`` is one file.
    """
    records = _read_records(spark, path, schema)
    if set(KEYS) <= set(records.columns):
        df = records.drop("_file").withColumns(
            {key: F.col(key).cast("long") for key in KEYS}
        )
    elif is_file(spark, path):
        df = _add_positional_keys(records, F.lit(0).cast("long"))
    else:
        validate_unique_file_ids(
            list_files(spark, path), _id_from_filename(F.col("path"))
        )
        df = _add_positional_keys(records, _id_from_filename(F.col("_file")))
    return nullify_missing(df, missing_marks)


def write_survey_exports(
    df: DataFrame, directory: str, rows_per_file: int = _ROWS_PER_FILE
) -> None:
    """Write each survey's rows in order and without key columns, for `read_survey_exports`."""
    partition_cols = ["survey_id", "file_no"]
    partitioned_df = repartition_by_keys(
        df.withColumn("file_no", div(F.col("row_no"), rows_per_file)), *partition_cols
    )
    sorted_df = partitioned_df.sortWithinPartitions(*partition_cols, "row_no").drop(
        "row_no"
    )
    sorted_df.write.partitionBy(*partition_cols).options(**_CSV_DIALECT).csv(directory)


def read_survey_exports(
    spark: SparkSession, directory: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read raw exports without key columns, converting missing-value markers to null.

    Each entry in ``directory`` is one survey: a file, or a subdirectory of files concatenated in
    natural sort order by path (``2.csv`` before ``10.csv``). ``survey_id`` is parsed from names such
    as ``7``, ``7.csv`` or ``survey_id=7``; other names are hashed. ``row_no`` is the record's
    position within its survey.
    """
    depth = len(re.split("/+", qualify_path(spark, directory)))
    entry_name = F.split("_file", "/+")[depth]
    records = _read_records(spark, directory, schema, recursiveFileLookup=True)
    survey_id = id_from_path(F.substring_index(entry_name, "=", -1))
    return nullify_missing(_add_positional_keys(records, survey_id))


def _id_from_filename(path: Column) -> Column:
    return id_from_path(F.substring_index(path, "/", -1))


def _read_records(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    **listing_options: object,
) -> DataFrame:
    """Read CSV records with their source path in ``_file``.

    The line separator is detected from each file's first line and set explicitly, because the
    parser's auto-detection would also alter line breaks inside fields.
    """
    file_col = F.col("_metadata.file_path").alias("_file")

    def read_csv(paths: str | list[str], line_sep: str) -> DataFrame:
        options = {
            **_CSV_DIALECT,
            **listing_options,
            "multiLine": True,
            "enforceSchema": False,
        }
        reader = spark.read.options(**options, lineSep=line_sep)
        return reader.csv(paths, schema).select("*", file_col)

    lines = spark.read.options(**listing_options).text(path, lineSep="\n")
    sep_expr = F.when(F.first(F.col("value").endswith("\r")), "\r\n").otherwise("\n")
    # Collects only one small row per file, comparable to Spark's own file listing.
    file_seps = (
        lines.filter("_metadata.file_block_start = 0")
        .groupBy(file_col)
        .agg(sep_expr)
        .collect()
    )
    paths_by_sep: dict[str, list[str]] = {}
    for file_uri, line_sep in file_seps:
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file_uri))
        paths_by_sep.setdefault(line_sep, []).append(escaped_path)
    if len(paths_by_sep) < 2:
        return read_csv(path, next(iter(paths_by_sep), "\n"))
    return reduce(
        DataFrame.unionByName,
        (read_csv(paths, sep) for sep, paths in paths_by_sep.items()),
    )


def _add_positional_keys(records: DataFrame, survey_id: Column) -> DataFrame:
    """Replace ``_file`` with key columns, numbering rows consecutively across a survey's files."""
    # A single task reads each file sequentially, so these IDs are consecutive within a file.
    indexed_df = materialize(
        records.withColumn("row_no", F.monotonically_increasing_id())
    )
    padded_path = F.regexp_replace("_file", r"\d+", "0" * 19 + "$0")
    natural_sort_key = F.regexp_replace(padded_path, r"0*(\d{19})", "$1")
    survey_window = Window.partitionBy("survey_id").orderBy(natural_sort_key, "_file")
    file_offsets = (
        indexed_df.groupBy("_file")
        .agg(F.min("row_no").alias("_first"), F.count("*").alias("_size"))
        .withColumn("survey_id", survey_id)
        .withColumn(
            "_shift",
            F.sum("_size").over(survey_window) - F.col("_size") - F.col("_first"),
        )
    )
    joined_df = lookup(indexed_df, file_offsets, ["_file"], weight=F.col("_size"))
    row_no = (F.col("row_no") + F.col("_shift")).alias("row_no")
    return joined_df.select(
        "survey_id", row_no, *map(named, records.drop("_file").columns)
    )


def load_survey(
    spark: SparkSession, path: str, missing_marks: Collection[str] = NULL_MARKERS
) -> DataFrame:
    """Load a survey table from Parquet or CSV, converting missing-value markers to null."""
    if is_parquet_table(spark, path):
        return nullify_missing(spark.read.parquet(path), missing_marks)
    return read_survey_csv(spark, path, missing_marks=missing_marks)


def write_question_json(dictionary: DataFrame, path: str) -> None:
    """Write one JSON line per survey, with ``questions`` mapping column names to question text."""
    dictionary.write.json(path, ignoreNullFields=False)


def read_question_json(spark: SparkSession, path: str) -> DataFrame:
    """Read saved question dictionaries as ``survey_id, column_name, question``."""
    df = spark.read.json(
        path, "survey_id bigint, questions map<string,string>", mode="FAILFAST"
    )
    return df.select(
        "survey_id", F.explode("questions").alias("column_name", "question")
    )


def write_flat_questions(dictionary: DataFrame, directory: str) -> int:
    """Write each survey's column-to-question mapping to ``<survey_id>.json`` as one JSON object."""

    def encode(survey: Record) -> Iterator[tuple[str, bytes]]:
        content = json.dumps(dict(survey.questions), ensure_ascii=False, indent=4)
        yield f"{survey.survey_id}.json", content.encode()

    return write_files(dictionary, directory, encode)


def read_flat_questions(spark: SparkSession, directory: str) -> DataFrame:
    """Read the output of `write_flat_questions` as ``survey_id, questions``."""
    return spark.read.text(directory, wholetext=True).select(
        id_from_path(F.col("_metadata.file_name")).alias("survey_id"),
        F.from_json("value", "map<string,string>", {"mode": "FAILFAST"}).alias(
            "questions"
        ),
    )
